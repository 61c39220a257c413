import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payvigil.functions import history
from payvigil.operators import checks, cleaning, features, windows
from payvigil.settings import FEATURE_NAMES
from payvigil.sources import raw
from tests.conftest import assert_same, duck_for


def _payments(spark, rows):
    cols = "transaction_id string, user_id string, merchant_id string, device_id string, ts string, amount double, location_city string"
    df = spark.createDataFrame(rows, cols)
    return df.select(
        "transaction_id",
        "user_id",
        "merchant_id",
        "device_id",
        F.col("ts").cast("timestamp_ntz").alias("timestamp"),
        "amount",
        "location_city",
        F.lit(0).alias("is_international"),
    )


def test_ties_and_boundaries(spark):
    # Same-second rows, a row exactly one hour old, and flags that never expire.
    rows = [
        ("a", "u1", "m1", "d1", "2024-01-05 10:00:00", 10.0, "X"),
        ("b", "u1", "m2", "d1", "2024-01-05 10:00:00", 30.0, "X"),
        ("c", "u2", "m1", "d1", "2024-01-05 10:30:00", 5.0, "Y"),
        ("d", "u1", "m1", "d1", "2024-01-05 11:00:00", 50.0, "X"),
        ("e", "u1", "m1", "d2", "2024-01-05 11:00:01", 30.0, "X"),
        ("f", "u1", "m1", "d1", "2024-01-13 11:00:00", 20.0, "Z"),
    ]
    got = {r["transaction_id"]: r for r in features.build_features(_payments(spark, rows)).collect()}
    expected = {
        "a": (0, 0, 0, 0, 0, 0, 0, 1, 0),
        "b": (1, 1, 10, 0, 1, 0, 1, 0, 0),
        "c": (0, 0, 0, 0, 0, 1, 1, 1, 0),
        "d": (2, 2, 20, 3, 2, 2, 2, 0, 0),
        "e": (1, 3, 30, 0, 2, 2, 0, 1, 0),
        "f": (0, 0, 0, 0, 0, 0, 0, 0, 1),
    }
    for tid, exp in expected.items():
        r = got[tid]
        vals = tuple(r[n] for n in FEATURE_NAMES[:9])
        assert vals[:2] == exp[:2] and vals[4:] == exp[4:], (tid, vals, exp)
        assert abs(vals[2] - exp[2]) < 1e-9 and abs(vals[3] - exp[3]) < 1e-9, (tid, vals, exp)
    assert got["f"]["is_weekend"] == 1 and got["a"]["hour_of_day"] == 10


def test_single_row_and_extreme_amounts(spark):
    rows = [
        ("x1", "u", "m", "d", "2024-01-01 10:00:00", 0.01, "NY"),
        ("x2", "u", "m", "d", "2024-01-01 10:01:00", 1500000.0, "NY"),
        ("x3", "u", "m", "d", "2024-01-01 10:02:00", 50.0, "NY"),
    ]
    got = {r["transaction_id"]: r for r in features.build_features(_payments(spark, rows)).collect()}
    assert got["x1"]["is_new_device_for_user"] == 1 and got["x1"]["user_txn_count_24h"] == 0
    assert got["x2"]["user_amount_zscore_7d"] == 0.0
    assert abs(got["x3"]["user_amount_zscore_7d"] - (-0.999933)) < 1e-6


def test_features_match_self_join_reference(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duck_for(folder)
    got = features.build_features(cleaning.clean_payments(raw.read_payments(spark, folder)))
    assert_same(got, con.execute(features.FEATURES_SQL).df(), "transaction_id", rtol=1e-7, atol=1e-7)


def test_features_ignore_input_order_and_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    clean = cleaning.clean_payments(raw.read_payments(spark, folder))
    a = features.build_features(clean).toPandas().sort_values("transaction_id").reset_index(drop=True)
    shuffled = clean.repartition(13, "amount").orderBy(F.rand(7))
    b = features.build_features(shuffled)
    assert_same(b, a, "transaction_id")


def test_mean_and_spread_of_extreme_amounts(spark):
    # Made-up amounts that differ by cents near five million, and others beyond 1e12.
    amounts = {"u1": [5_000_000.01, 5_000_000.02, 5_000_000.04, 5_000_000.03], "u2": [2e12, 2e12 + 8, 3.0, 2e12 - 4]}
    rows = [
        (f"{u}-{i}", u, "m", "d", f"2024-01-05 10:0{i}:00", x, "X") for u, xs in amounts.items() for i, x in enumerate(xs)
    ]
    got = {r["transaction_id"]: r for r in features.build_features(_payments(spark, rows)).collect()}
    for u, xs in amounts.items():
        for i in range(2, 4):
            past = np.array(xs[:i])
            exact = past - past[0]
            mean, std = past[0] + exact.mean(), exact.std()
            row = got[f"{u}-{i}"]
            assert np.isclose(row["user_avg_amount_7d"], mean, rtol=1e-12)
            assert np.isclose(row["user_amount_zscore_7d"], (xs[i] - mean) / std, rtol=1e-5)


def test_busy_merchant_and_device(spark):
    # One merchant and one device hold all payments, made up by the second.
    n = 3000
    rows = spark.range(n).select(
        F.format_string("t%05d", "id").alias("transaction_id"), F.concat(F.lit("u"), F.col("id") % 50).alias("user_id"),
        F.lit("m").alias("merchant_id"), F.lit("d").alias("device_id"),
        F.timestamp_seconds(1_704_448_800 + 2 * F.col("id")).cast("timestamp_ntz").alias("timestamp"),
        F.lit(1.0).alias("amount"), F.lit("X").alias("location_city"), F.lit(0).alias("is_international"))
    got = features.build_features(rows).orderBy("transaction_id").toPandas()
    assert got["merchant_txn_count_1h"].tolist() == [min(i, 1800) for i in range(n)]
    assert got["device_user_count_24h"].tolist() == [min(i, 50) for i in range(n)]


def test_small_buckets_give_the_same_features(spark, data_dir):
    # Narrower time buckets split busy keys over more tasks; results must not change.
    folder = f"{data_dir}/sf0.001"
    clean = cleaning.clean_payments(raw.read_payments(spark, folder))
    a = features.build_features(clean).toPandas()
    b = features.build_features(
        clean,
        user_blocks=25,
        merchant_bucket_seconds=3600,
        device_bucket_seconds=86400,
        history_bucket_seconds=3600,
    )
    assert_same(b, a, "transaction_id")


def test_busy_user(spark):
    # One account makes all payments, every 40 seconds for ten days; amounts are made up.
    n = 21_600
    rows = spark.range(n).select(
        F.format_string("t%05d", "id").alias("transaction_id"), F.lit("u").alias("user_id"),
        F.concat(F.lit("m"), F.col("id") % 7).alias("merchant_id"), F.lit("d").alias("device_id"),
        F.timestamp_seconds(1_704_448_811 + 40 * F.col("id")).cast("timestamp_ntz").alias("timestamp"),
        (2e6 + F.pmod(F.hash("id"), F.lit(1000)) / 100).alias("amount"), F.lit("X").alias("location_city"),
        F.lit(0).alias("is_international"))
    got = features.build_features(rows).orderBy("transaction_id").toPandas()
    assert got["user_txn_count_1h"].tolist() == [min(i, 90) for i in range(n)]
    assert got["user_txn_count_24h"].tolist() == [min(i, 2160) for i in range(n)]
    assert got["user_unique_merchants_24h"].tolist() == [min(i, 7) for i in range(n)]
    away = got["amount"].to_numpy() - 2e6
    for i in (1, 2, 500, 15_119, 15_121, n - 1):
        past = away[max(0, i - 15_120) : i]
        assert np.isclose(got["user_avg_amount_7d"][i] - 2e6, past.mean(), atol=1e-8)
        z = (away[i] - past.mean()) / past.std() if past.std() > 0 else 0
        assert np.isclose(got["user_amount_zscore_7d"][i], z, atol=1e-6)


def test_too_many_rows_in_one_second_are_refused(spark, monkeypatch):
    monkeypatch.setattr(windows, "_HALF", 3)
    rows = spark.range(5).select(F.col("id").cast("string").alias("transaction_id"), F.lit("m").alias("k"), F.lit(7).alias("_sec"))
    with pytest.raises(Exception, match="share one k and second"):
        windows.with_event_ord(rows, "k").collect()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_payments_are_shuffled_once_for_each_kind_of_key(spark, data_dir):
    # One shuffle each by merchant, device and user; the rest is a summary of users' older payments.
    plan = _plan(features.build_features(raw.read_payments(spark, f"{data_dir}/sf0.001")))
    assert plan.count("Exchange hashpartitioning") <= 7


def test_features_and_joins_by_id_settle_the_feed_once(spark, data_dir):
    clean = cleaning.clean_payments(raw.read_payments(spark, f"{data_dir}/sf0.001"))
    report = checks.leakage_check(features.build_features(clean), clean)
    report.collect()
    final = _plan(report).split("Initial Plan")[0]
    assert final.count("ReusedExchange") >= 2


def test_users_are_known_by_their_oldest_payments(spark):
    # Made-up payments months apart: the device and the city before are older than any look-back.
    rows = [
        ("a", "u", "m", "d1", "2024-01-05 10:00:00", 10.0, "X"),
        ("b", "u", "m", "d2", "2024-01-05 11:00:00", 10.0, "Y"),
        ("c", "u", "m", "d2", "2024-04-20 10:00:00", 10.0, "y"),
        ("d", "u", "m", "d1", "2024-09-01 10:00:00", 10.0, "X"),
        ("e", "u", "m", "d3", "2024-09-02 10:00:00", 10.0, "X"),
        ("f", "u", "m", "d2", "2024-09-03 10:00:00", 10.0, "X"),
    ]
    got = features.build_features(_payments(spark, rows)).orderBy("transaction_id").collect()
    assert [r["is_new_device_for_user"] for r in got] == [1, 1, 0, 0, 1, 0]
    assert [r["city_change_flag_24h"] for r in got] == [0, 1, 0, 1, 0, 0]


def test_rows_held_between_batches(monkeypatch):
    # Batches of two payments give the same history as one.
    monkeypatch.setattr(history, "ROWS", 2)
    n = 40
    table = pa.table({"k": ["a"] * n, "s": range(n), "v": [i % 3 for i in range(n)], "own": [True] * n})

    def figures(rows):
        return {"n": rows.count(5), "d": rows.count_distinct("v", 5), "new": rows.is_first("v"), "p": rows.previous("s")}

    out = history.with_history(table.to_batches(2), ["k"], "s", 5, figures, "v", "own", ["n", "d", "new", "p"])
    got = pa.Table.from_batches(out).to_pydict()
    assert got["n"] == [min(i, 5) for i in range(n)] and got["d"] == [min(i, 3) for i in range(n)]
    assert got["new"] == [i < 3 for i in range(n)] and got["p"] == [None, *range(n - 1)]
