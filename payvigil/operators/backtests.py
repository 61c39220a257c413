"""Replays of how models would have been trained and used in the past."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.functions import timecols
from payvigil.operators import metrics, modeling
from payvigil.session import materialize
from payvigil.settings import FEATURE_NAMES

RESULT = "cutoff date, train_rows long, train_positives long, test_rows long, test_positives long"


def with_verdict_history(features: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Features of judged payments with ``verdicts``, all that were ever given on each: (time, is_fraud)."""
    given = verdicts.groupBy("transaction_id").agg(F.collect_list(F.struct("verdict_time", "is_fraud")).alias("verdicts"))
    return features.join(given, "transaction_id")


def _midnight(day: datetime.date, later: int = 0) -> Column:
    return timecols.ntz_literal(f"{day + datetime.timedelta(days=later)} 00:00:00")


def known_at(moment: Column) -> Column:
    """``is_fraud`` of the latest verdict given by ``moment``, null if there was none; at equal times fraud wins."""
    return F.array_max(F.filter("verdicts", lambda v: v["verdict_time"] <= moment))["is_fraud"]


def weekly_retraining(features: DataFrame, verdicts: DataFrame, window_days: int = 28, delay_days: int = 7) -> DataFrame:
    """Train a logistic model each Monday on what was known then, and test it on the week that follows.

    Train rows are payments from ``window_days`` to ``delay_days`` before the
    Monday with a verdict by then; test rows are the week's payments with a
    verdict of any time. A Monday without either has no row, and the areas are null
    where the train rows are all of one class.
    """
    judged = materialize(with_verdict_history(features, verdicts))
    time = F.col("feature_timestamp")
    first, last = judged.agg(F.min(F.to_date(time)), F.max(F.to_date(time))).first()
    rows, scored, monday = [], None, first
    while monday is not None and monday <= last:
        if monday.weekday():
            monday += datetime.timedelta(days=7 - monday.weekday())
            continue
        train = judged.where((time >= _midnight(monday, -window_days)) & (time <= _midnight(monday, -delay_days)))
        train = train.withColumn("target", known_at(_midnight(monday)))
        train = train.where("target is not null").select("transaction_id", "target", *FEATURE_NAMES)
        test = judged.where((time >= _midnight(monday)) & (time < _midnight(monday, 7))).withColumn("target", F.array_max("verdicts")["is_fraud"])
        sizes = [df.agg(F.count("*"), F.count_if(F.col("target") == 1)).first() for df in (train, test)]
        if sizes[0][0] and sizes[1][0]:
            rows.append((monday, *sizes[0], *sizes[1]))
            if 0 < sizes[0][1] < sizes[0][0]:
                model = modeling.fit("logistic_regression", train)
                week = modeling.predict(model, test).select(
                    F.lit(monday).alias("cutoff"), F.col("fraud_score").alias("score"), F.col("target").alias("label"))
                scored = week if scored is None else scored.unionByName(week)
        monday += datetime.timedelta(days=7)
    report = features.sparkSession.createDataFrame(rows, RESULT)
    if scored is None:
        return report.withColumns({"pr_auc": F.lit(None).cast("double"), "roc_auc": F.lit(None).cast("double")})
    return report.join(metrics.ranking_areas(materialize(scored), ["cutoff"]), "cutoff", "left")
