"""Updates by key, and late batches against full rebuilds."""

import random

import pytest
from pyspark.sql import functions as F

from payvigil.operators import cleaning, features
from payvigil.plans import jobs, queries
from payvigil.sources import raw, schemas
from payvigil.sources.store import TableStore
from tests.conftest import assert_same


def made_up_feed(seed, n=260):
    """Payments of a few users over two months, with corrections, withdrawals and replays; all made up."""
    r = random.Random(seed)
    rows = []
    for i in range(n):
        sec = r.choice([r.randrange(60 * 86400), r.randrange(30) * 2 * 86400 + r.randrange(7200)])
        rows.append((f"t{r.randrange(10**6):06d}", f"u{r.randrange(12)}", f"m{r.randrange(4)}", f"d{r.randrange(9)}", sec,
                     float(r.randrange(1, 90)), "USD", "food", "web", r.choice(["Rome", "Oslo"]), 0, None, sec + r.choice([0, 60, 10**6])))
    for row in r.sample(rows, 40):
        later = list(row)
        later[12] += r.randrange(1, 3 * 10**6)
        if r.random() < 0.6:  # a correction
            later[4] += r.choice([0, 0, 5000])
            later[5] += r.randrange(5)
        else:  # without a needed value, the payment is withdrawn
            later[r.choice([1, 3, 5, 9])] = None
        rows.append(tuple(later))
    return rows + r.sample(rows, 10)


def as_feed(spark, rows):
    names = [f.name for f in schemas.PAYMENTS.fields]
    kinds = ["string"] * 4 + ["long", "double"] + ["string"] * 4 + ["int", "string", "long"]
    df = spark.createDataFrame(rows, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))
    time = lambda c: F.timestamp_seconds(F.col(c) + 1_738_540_800).cast("timestamp_ntz")
    return df.withColumns({"timestamp": time("timestamp"), "received_at": time("received_at")})


def test_late_batches_give_the_full_rebuild(spark, tmp_path):
    feed = as_feed(spark, made_up_feed(2, 400))
    cuts = [F.timestamp_seconds(F.lit(1_738_540_800 + d * 86400)).cast("timestamp_ntz") for d in (40, 50)]
    store = TableStore(spark, str(tmp_path))
    jobs.build_feature_table(store, jobs.ingest_payments(store, feed.where(F.col("received_at") <= cuts[0])))
    jobs.apply_late_payments(store, feed.where((F.col("received_at") > cuts[0]) & (F.col("received_at") <= cuts[1])))
    last = feed.where(F.col("received_at") > cuts[1])
    got = jobs.apply_late_payments(store, last).toPandas()
    full = features.build_features(cleaning.clean_payments(feed)).toPandas()
    assert_same(spark.createDataFrame(got.drop(columns="change")), full, "transaction_id")
    assert set(got["change"]) == {"added", "changed", "unchanged"}
    assert store.read("affected_payments").count() < len(full)
    again = jobs.apply_late_payments(store, last).toPandas()
    assert set(again["change"]) == {"unchanged"} and store.read("affected_payments").count() == 0
    assert_same(spark.createDataFrame(again.drop(columns="change")), full, "transaction_id")


def test_incremental_rebuild_of_the_sample(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = queries.incremental_feature_rebuild(spark, folder)
    full = features.build_features(cleaning.clean_payments(raw.read_payments(spark, folder))).toPandas()
    assert_same(got.drop("change"), full, "transaction_id")
