"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of the links ``a``-``b``.

    Each round gives a node the smallest component among its neighbours, then
    follows that component's own component, so paths shorten by half or more.
    Tables of a round are checkpointed and stay distributed.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    found = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node").checkpoint()
    while True:
        near = edges.join(found, edges["b"] == found["node"]).groupBy("a").agg(F.min("component").alias("near"))
        step = found.join(near, found["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        up = found.select(F.col("node").alias("of"), F.col("component").alias("higher"))
        moved = step.join(up, step["component"] == up["of"], "left").select(
            "node", "old", F.least("component", "higher").alias("component")).checkpoint()
        found = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return found
