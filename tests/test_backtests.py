"""Weekly retraining on made-up payments, against rows picked in pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from payvigil.operators import backtests
from payvigil.settings import FEATURE_NAMES
from payvigil.sources import schemas


@pytest.fixture(scope="module")
def made_up():
    r = np.random.default_rng(2)
    n = 900
    feats = pd.DataFrame({name: r.normal(size=n) for name in FEATURE_NAMES})
    feats.insert(0, "feature_timestamp", pd.Timestamp("2025-02-03") + pd.to_timedelta(r.integers(0, 42 * 24, n), unit="h"))
    feats.insert(0, "transaction_id", [f"t{i}" for i in range(n)])
    fraud = (feats["amount"] + r.normal(size=n) > 1).astype(int)
    first = pd.DataFrame({"transaction_id": feats["transaction_id"], "is_fraud": fraud,
                          "verdict_time": feats["feature_timestamp"] + pd.to_timedelta(r.integers(0, 20 * 24, n), unit="h")})
    second = first.sample(60, random_state=1).assign(is_fraud=lambda x: 1 - x["is_fraud"])
    second["verdict_time"] += pd.to_timedelta(r.choice([0, 5, 400], 60), unit="h")
    return feats, pd.concat([first, second]).sample(frac=1, random_state=3)


def run(spark, feats, verdicts):
    time = lambda c: F.col(c).cast("timestamp_ntz")
    f = spark.createDataFrame(feats).withColumn("feature_timestamp", time("feature_timestamp"))
    v = spark.createDataFrame(verdicts).withColumn("verdict_time", time("verdict_time"))
    return {str(r["cutoff"]): r for r in backtests.weekly_retraining(f, v).collect()}


def test_each_week_uses_what_was_known_then(spark, made_up):
    feats, verdicts = made_up
    got = run(spark, feats, verdicts)
    expected = {}
    for monday in pd.date_range("2025-02-03", "2025-03-16", freq="7D"):
        days = lambda n, monday=monday: monday + pd.Timedelta(days=n)
        current = verdicts.sort_values(["verdict_time", "is_fraud"]).groupby("transaction_id")["is_fraud"].last()
        known = verdicts[verdicts["verdict_time"] <= monday].sort_values(["verdict_time", "is_fraud"]).groupby("transaction_id")["is_fraud"].last()
        time = feats["feature_timestamp"]
        train = known.reindex(feats["transaction_id"][(time >= days(-28)) & (time <= days(-7))]).dropna()
        test = current.reindex(feats["transaction_id"][(time >= monday) & (time < days(7))]).dropna()
        if len(train) and len(test):
            expected[str(monday.date())] = (len(train), train.sum(), len(test), test.sum())
    assert {k: (r["train_rows"], r["train_positives"], r["test_rows"], r["test_positives"]) for k, r in got.items()} == expected
    assert len(got) >= 4 and all(r["roc_auc"] > 0.6 for r in got.values() if r["train_rows"] > 100)

    # Verdicts after a Monday leave its model, and so its scores of the same test rows, alone.
    cut = sorted(got)[-1]
    later = verdicts["verdict_time"] > pd.Timestamp(cut)
    old = set(feats["transaction_id"][feats["feature_timestamp"] < pd.Timestamp(cut)])
    turned = verdicts.assign(is_fraud=verdicts["is_fraud"].where(~(later & verdicts["transaction_id"].isin(old)), 1 - verdicts["is_fraud"]))
    again = run(spark, feats, turned)[cut]
    assert (again["pr_auc"], again["roc_auc"]) == pytest.approx((got[cut]["pr_auc"], got[cut]["roc_auc"]))


def test_without_payments_there_are_no_weeks(spark):
    none = spark.createDataFrame([], schemas.FEATURES)
    verdicts = spark.createDataFrame([], "transaction_id string, verdict_time timestamp_ntz, is_fraud int")
    assert backtests.weekly_retraining(none, verdicts).count() == 0
