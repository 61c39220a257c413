"""Mixing sources to target weights by Poisson replication.

Every document gets a number of copies drawn from a Poisson distribution whose
mean is its source's target repetition rate. The draw inverts the distribution
at a point taken from a hash of the document, so each document is decided alone,
and any rerun or lost task decides it the same way. The copies are then dealt
over all partitions in the order of another hash, which shuffles them globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: More sources than this are joined by a shuffle instead of a broadcast.
BROADCAST_SOURCES = 10_000


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float, total: int | None
                     ) -> tuple[DataFrame, int]:
    """``source`` and its ``rate`` (expected copies of one document), and the number of sources."""
    sizes = docs.groupBy(F.col("source").alias("rate_source")).agg(F.count("*").alias("n"))
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), F.lit(temperature))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        weight = F.coalesce(F.try_element_at(named, "rate_source").cast("double") if weights else named, F.lit(0.0))
    sizes = sizes.withColumn("weight", weight)
    rows, all_weights, sources = sizes.agg(F.sum("n"), F.sum("weight"), F.count("*")).first()
    scale = (total or rows or 0) / all_weights if all_weights else 0.0
    return sizes.select("rate_source", (F.lit(scale) * F.col("weight") / F.col("n")).alias("rate")), sources


def poisson_copies(rate: Column, at: Column) -> Column:
    """The Poisson count with mean ``rate`` whose cumulative probability first exceeds ``at`` (0 to 1).

    Probabilities are carried as logarithms, so large means don't underflow;
    twelve standard deviations above the mean leave out less than a double holds.
    """
    most = (rate + 12 * F.sqrt(rate) + 24).cast("int")

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"), (state["below"] + F.exp(log_p)).alias("below"),
                        (state["n"] + (state["below"] <= state["at"]).cast("int")).alias("n"), state["at"].alias("at"))

    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("below"), F.lit(0).alias("n"), at.alias("at"))
    drawn = F.aggregate(F.sequence(F.lit(1), most), start, step, lambda state: state["n"])
    return F.when(rate > 0, drawn).otherwise(0)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                total: int | None = None, seed: int = 17) -> DataFrame:
    """Replicate and shuffle ``docs`` so that sources hold their target shares.

    ``weights`` maps sources to target shares of the result; sources it doesn't
    name get none. Without it, a source's share is proportional to its size to
    the power of ``temperature``, which lifts small sources. ``total`` is the
    expected number of rows, by default as many as ``docs`` has. Documents
    without a source form one source of their own. The columns of ``docs`` are
    returned unchanged, whatever their names; rows equal in ``doc_id`` and
    ``text`` get equally many copies.
    """
    rates, sources = repetition_rates(docs, weights, temperature, total)
    if sources <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct("*").alias("row"))
    of = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row.text"))
    at = F.shiftrightunsigned(of, 11) / F.lit(float(1 << 53))
    joined = rows.join(rates, F.col("row.source").eqNullSafe(F.col("rate_source")))
    counted = joined.select("row", of.alias("hash"), poisson_copies(F.col("rate"), at).alias("n"))
    numbers = F.when(F.col("n") > 0, F.sequence(F.lit(1), F.col("n")))
    copies = counted.select("row", "hash", F.explode(numbers).alias("copy"))
    place = F.xxhash64("hash", "copy")
    return copies.select("row", place.alias("place")).repartition("place").sortWithinPartitions("place").select("row.*")
