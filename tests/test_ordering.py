import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from payvigil.operators.ordering import exact_percentiles, ordered_prefix


@pytest.fixture(autouse=True, params=["true", "false"], ids=["one-range", "many-ranges"])
def ranges(spark, request):
    """Small tables would all fall into one range; without coalescing they spread over eight."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_positions_and_running_sums_with_heavy_ties(spark):
    rng = np.random.default_rng(3)
    n = 3000
    # Made-up rows: one value holds a third of all rows, like a rounded score.
    score = np.where(rng.random(n) < 0.33, 0.001, np.round(rng.random(n), 3))
    pdf = pd.DataFrame({"id": [f"k{i:05d}" for i in range(n)], "score": score, "w": rng.integers(0, 3, n)})
    df = spark.createDataFrame(pdf)
    got = ordered_prefix(df, [("score", False), ("id", True)], sums={"cum": F.col("w")}).toPandas()
    exp = pdf.sort_values(["score", "id"], ascending=[False, True]).reset_index(drop=True)
    exp["position"] = np.arange(n)
    exp["cum"] = exp["w"].cumsum()
    m = got.merge(exp, on="id", suffixes=("", "_e"))
    assert (m["position"] == m["position_e"]).all()
    assert (m["cum"] == m["cum_e"]).all()


def test_grouped_positions(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 800), "t": rng.integers(0, 50, 800), "id": [f"r{i}" for i in range(800)]})
    got = ordered_prefix(spark.createDataFrame(pdf), [("t", True), ("id", True)], ["g"]).toPandas()
    exp = pdf.sort_values(["g", "t", "id"]).copy()
    exp["position"] = exp.groupby("g").cumcount()
    m = got.merge(exp, on="id", suffixes=("", "_e"))
    assert (m["position"] == m["position_e"]).all()


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.normal(size=997), [5.0, 5.0, 5.0]])
    df = spark.createDataFrame(pd.DataFrame({"v": vals}))
    qs = [0.0, 0.1, 0.5, 0.95, 1.0]
    row = exact_percentiles(df, "v", qs).collect()[0]
    for i, q in enumerate(qs):
        assert abs(row[f"p_{i}"] - np.percentile(vals, q * 100)) < 1e-12


def test_grouped_exact_percentiles_with_ties_and_tiny_groups(spark):
    rng = np.random.default_rng(17)
    # Made-up groups: one mostly a single repeated value, one of a single row,
    # one of integers with many ties, one of spread-out values.
    parts = {
        "repeated": np.where(rng.random(900) < 0.7, 2.5, rng.normal(size=900)),
        "single": np.array([7.0]),
        "ties": rng.integers(0, 5, 400).astype(float),
        "spread": rng.exponential(size=1500),
    }
    pdf = pd.concat([pd.DataFrame({"g": g, "v": v}) for g, v in parts.items()], ignore_index=True)
    qs = [0.0, 0.05, 0.5, 0.7, 0.95, 1.0]
    got = {r["g"]: r for r in exact_percentiles(spark.createDataFrame(pdf), "v", qs, ["g"]).collect()}
    assert set(got) == set(parts)
    for g, v in parts.items():
        assert got[g]["n"] == len(v)
        for i, q in enumerate(qs):
            assert abs(got[g][f"p_{i}"] - np.percentile(v, q * 100)) < 1e-12, (g, q)


def test_running_sums_start_again_for_each_group(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", None], 900), "id": np.arange(900), "w": rng.integers(0, 9, 900)})
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        df = spark.createDataFrame(pdf.astype({"g": object}), "g string, id long, w long")
        got = ordered_prefix(df, [("id", False)], ["g"], {"cum": F.col("w")}, totals=True).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    exp = pdf.sort_values("id", ascending=False)
    by_group = exp.groupby("g", dropna=False)
    exp = exp.assign(position=by_group.cumcount(), cum=by_group["w"].cumsum(), total=by_group["w"].transform("sum"))
    m = got.merge(exp, on="id", suffixes=("", "_e"))
    assert len(m) == 900
    assert (m["position"] == m["position_e"]).all()
    assert (m["cum"] == m["cum_e"]).all()
    assert (m["_total_cum"] == m["total"]).all()


def test_rows_are_not_shuffled_again_once_in_order(spark, capsys):
    df = spark.range(500).withColumn("w", F.lit(1).cast("long"))
    ordered_prefix(df, [("id", True)], sums={"cum": F.col("w")}).explain()
    plan = capsys.readouterr().out
    assert "row_number" not in plan and "SortMergeJoin" not in plan
    # What is left is the table of ranges.
    assert all("id#" not in line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Window" in line)
