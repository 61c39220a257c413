"""Scores as text records for other systems, and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.functions import timecols
from payvigil.sources import schemas

TEXT_SCORES = ("transaction_id string, score_timestamp string, fraud_score double, risk_band string, decision string, "
               "reason_codes string, model_version string")


def json_list(names: str | Column) -> Column:
    """A list of texts as a JSON array with a comma and a space between its entries; null stays null."""
    one = F.transform(timecols.col_of(names), lambda n: F.to_json(F.array(n)))
    return F.concat(F.lit("["), F.array_join(F.transform(one, lambda t: F.substring(t, F.lit(2), F.length(t) - 2)), ", "), F.lit("]"))


def export_scores(scores: DataFrame, path: str) -> DataFrame:
    """Write scores as one JSON record a line, in place of an earlier export, and return them as written.

    Times are ISO text in UTC, reasons a JSON array in a text field; NaN scores become null.
    """
    score = F.when(~F.isnan("fraud_score"), F.col("fraud_score"))
    rows = scores.select(
        "transaction_id", timecols.iso_text("score_timestamp").alias("score_timestamp"), score.alias("fraud_score"), "risk_band",
        "decision", json_list("reason_codes").alias("reason_codes"), "model_version")
    rows.write.mode("overwrite").json(path)
    return scores.sparkSession.read.schema(TEXT_SCORES).json(path)


def read_exported_scores(spark: SparkSession, path: str) -> DataFrame:
    """An export as typed scores."""
    return spark.read.schema(TEXT_SCORES).json(path).select(
        "transaction_id", F.regexp_replace("score_timestamp", r"\+00:00$", "").cast("timestamp_ntz").alias("score_timestamp"),
        "fraud_score", "risk_band", "decision", F.from_json("reason_codes", "array<string>").alias("reason_codes"),
        "model_version").to(schemas.SCORES)


def _export_sql() -> str:
    from payvigil.operators.cleaning import LATEST_SCORES_SQL

    return f"""
SELECT transaction_id,
       strftime(score_timestamp, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(score_timestamp) % 1000000 <> 0 THEN strftime(score_timestamp, '.%f') ELSE '' END || '+00:00' AS score_timestamp,
       CASE WHEN isnan(fraud_score) THEN NULL ELSE fraud_score END AS fraud_score, risk_band, decision,
       '[' || array_to_string(list_transform(reason_codes, lambda x: CAST(to_json(x) AS VARCHAR)), ', ') || ']' AS reason_codes, model_version
FROM ({LATEST_SCORES_SQL}) s
"""


# Reference SQL (DuckDB): exported records of the latest scores.
EXPORTED_SCORES_SQL = _export_sql()
