"""Scores turned into fraud probabilities by isotonic regression on verdicts."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _usable() -> Column:
    return F.col("fraud_score").isNotNull() & ~F.isnan("fraud_score")


def fit_calibration(scores: DataFrame, labels: DataFrame) -> dict[str, IsotonicRegressionModel]:
    """A rising curve from score to fraud rate for each model version with labeled scores.

    Of all functions that never fall, the curve has the least squared error
    against the verdicts. Equal scores are counted first and enter as one weighted
    point. MLlib pools points in ranges of the score, one for each partition, and
    joins what is left of them on the driver: one point for each level of the
    curve, far fewer than scores.
    """
    known = scores.where(_usable()).select("transaction_id", "model_version", "fraud_score").join(labels.select("transaction_id", "is_fraud"), "transaction_id")
    points = known.groupBy("model_version", "fraud_score").agg(
        F.avg("is_fraud").alias("rate"), F.count("*").cast("double").alias("weight")).checkpoint()
    fit = IsotonicRegression(featuresCol="fraud_score", labelCol="rate", weightCol="weight")
    versions = [r["model_version"] for r in points.select("model_version").distinct().collect()]
    return {v: fit.fit(points.where(F.col("model_version").eqNullSafe(F.lit(v)))) for v in sorted(versions, key=str)}


def recalibrate(scores: DataFrame, curves: dict[str, IsotonicRegressionModel]) -> DataFrame:
    """``calibrated_score`` of each score by its version's curve, straight between the curve's points.

    It is null without a score (or with NaN) and for a version without a curve.
    """
    columns = ["transaction_id", "model_version", "fraud_score"]
    rows = scores.select(*columns)
    usable = F.coalesce(_usable(), F.lit(False))
    out = rows.where(~usable | ~F.coalesce(F.col("model_version").isin(list(curves)), F.lit(False))).withColumn(
        "calibrated_score", F.lit(None).cast("double"))
    for version, curve in curves.items():
        own = curve.setPredictionCol("calibrated_score").transform(rows.where(usable & (F.col("model_version") == version)))
        out = out.unionByName(own)
    return out
