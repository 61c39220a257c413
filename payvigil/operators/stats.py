"""Headline statistics of payments and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.operators.ordering import exact_percentiles


def transaction_stats(payments: DataFrame) -> DataFrame:
    """Rows, fraud share, time range and amount summary (amounts summed across currencies)."""
    agg = payments.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("fraud_pattern").isNotNull()).cast("long").alias("fraud_rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.avg("amount").alias("_mean"),
        F.stddev_pop("amount").alias("_std"),
        F.min("amount").alias("_min"),
        F.max("amount").alias("_max"),
    )
    return agg.select(
        "rows",
        "fraud_rows",
        F.coalesce(F.try_divide(F.col("fraud_rows"), F.col("rows")), F.lit(0.0)).alias("fraud_rate"),
        "first_timestamp",
        "last_timestamp",
        F.bround("_mean", 4).alias("amount_mean"),
        F.bround("_std", 4).alias("amount_std"),
        F.bround("_min", 2).alias("amount_min"),
        F.bround("_max", 2).alias("amount_max"),
    )


def distinct_values(payments: DataFrame) -> DataFrame:
    """Distinct channels, cities and currencies with their payment counts."""
    long = payments.select(
        F.explode(
            F.array(
                F.struct(F.lit("channel").alias("column_name"), F.col("channel").alias("value")),
                F.struct(F.lit("location_city").alias("column_name"), F.col("location_city").alias("value")),
                F.struct(F.lit("currency").alias("column_name"), F.col("currency").alias("value")),
            )
        ).alias("cv")
    ).select("cv.column_name", "cv.value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def score_distribution(scores: DataFrame) -> DataFrame:
    """Scores per stored risk band and per stored decision, values as given."""
    long = scores.select(
        F.explode(
            F.array(
                F.struct(F.lit("risk_band").alias("dimension"), F.col("risk_band").alias("value")),
                F.struct(F.lit("decision").alias("dimension"), F.col("decision").alias("value")),
            )
        ).alias("dv")
    ).select("dv.dimension", "dv.value")
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def score_stats(scores: DataFrame) -> DataFrame:
    """Count, NaN count, mean, population std, min, max and exact p95 of the scores."""
    valid = scores.where(~F.isnan("fraud_score") & F.col("fraud_score").isNotNull())
    base = scores.agg(
        F.count_if(~F.isnan("fraud_score") & F.col("fraud_score").isNotNull()).cast("long").alias("rows"),
        F.count_if(F.isnan("fraud_score")).cast("long").alias("nan_rows"),
    )
    moments = valid.agg(
        F.avg("fraud_score").alias("score_mean"),
        F.stddev_pop("fraud_score").alias("score_std"),
        F.min("fraud_score").alias("score_min"),
        F.max("fraud_score").alias("score_max"),
    )
    p95 = exact_percentiles(valid, "fraud_score", [0.95]).select(F.col("p_0").alias("score_p95"))
    p95_row = p95.agg(F.max("score_p95").alias("score_p95"))
    return base.crossJoin(moments).crossJoin(p95_row)


def _inputs_sql() -> tuple[str, str]:
    from payvigil.operators.cleaning import CLEAN_PAYMENTS_SQL, LATEST_SCORES_SQL

    return CLEAN_PAYMENTS_SQL, LATEST_SCORES_SQL


_CP, _LS = _inputs_sql()

# Reference SQL (DuckDB): headline statistics of clean payments.
TRANSACTION_STATS_SQL = f"""
SELECT count(*) AS rows,
       count(fraud_pattern) AS fraud_rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(fraud_pattern) / count(*) END AS fraud_rate,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       round_even(avg(amount), 4) AS amount_mean, round_even(stddev_pop(amount), 4) AS amount_std,
       round_even(min(amount), 2) AS amount_min, round_even(max(amount), 2) AS amount_max
FROM ({_CP}) cp
"""

# Reference SQL (DuckDB): distinct channels, cities and currencies with counts.
DISTINCT_VALUES_SQL = f"""
WITH cp AS ({_CP})
SELECT 'channel' AS column_name, channel AS value, count(*) AS rows FROM cp GROUP BY channel
UNION ALL
SELECT 'location_city', location_city, count(*) FROM cp GROUP BY location_city
UNION ALL
SELECT 'currency', currency, count(*) FROM cp GROUP BY currency
"""

# Reference SQL (DuckDB): latest scores per stored band and per stored decision.
SCORE_DISTRIBUTION_SQL = f"""
WITH ls AS ({_LS})
SELECT 'risk_band' AS dimension, risk_band AS value, count(*) AS rows FROM ls GROUP BY risk_band
UNION ALL
SELECT 'decision', decision, count(*) FROM ls GROUP BY decision
"""

# Reference SQL (DuckDB): summary of latest non-NaN scores.
SCORE_STATS_SQL = f"""
WITH ls AS ({_LS}),
v AS (SELECT fraud_score FROM ls WHERE lower(CAST(fraud_score AS VARCHAR)) <> 'nan')
SELECT (SELECT count(*) FROM v) AS rows,
       (SELECT count(*) FROM ls WHERE lower(CAST(fraud_score AS VARCHAR)) = 'nan') AS nan_rows,
       avg(fraud_score) AS score_mean, stddev_pop(fraud_score) AS score_std,
       min(fraud_score) AS score_min, max(fraud_score) AS score_max,
       quantile_cont(fraud_score, 0.95) AS score_p95
FROM v
"""
