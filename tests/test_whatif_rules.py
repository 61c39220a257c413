import pandas as pd
from pyspark.sql import functions as F

from payvigil.operators import checks, cleaning, features, whatif
from payvigil.plans import queries
from payvigil.settings import FEATURE_NAMES
from payvigil.sources import raw


def _inputs(spark, folder):
    payments = cleaning.clean_payments(raw.read_payments(spark, folder))
    labels = cleaning.clean_labels(raw.read_fraud_labels(spark, folder), payments)
    return payments, labels


def test_delay_and_lag_what_ifs(spark, data_dir):
    payments, labels = _inputs(spark, f"{data_dir}/sf0.001")
    delayed = whatif.delay_labels(labels).toPandas()
    assert (delayed["added_days"] > 0).sum() == max(1, len(delayed) // 2)
    assert delayed.loc[delayed["added_days"] > 0, "added_days"].between(7, 14).all()
    feats = features.build_features(payments)
    stale = whatif.stale_features(feats, payments, 3)
    rep = checks.feature_report(stale.drop("stale"), payments, FEATURE_NAMES).collect()[0]
    assert rep["stale_rows"] == stale.where("stale = 1").count() > 0
    assert checks.leakage_check(stale.drop("stale"), payments).collect()[0]["status"] == "PASS"
