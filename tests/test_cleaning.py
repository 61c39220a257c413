from pyspark.sql import functions as F

from payvigil.operators import cleaning
from payvigil.sources import raw
from tests.conftest import assert_same, duck_for


def test_clean_payments_match_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duck_for(folder)
    got = cleaning.clean_payments(raw.read_payments(spark, folder))
    assert_same(got, con.execute(cleaning.CLEAN_PAYMENTS_SQL).df(), "transaction_id")


def test_quarantine_and_clean_partition_the_feed(spark, data_dir):
    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        feed = raw.read_payments(spark, folder)
        clean, quarantine = cleaning.split_payments(feed)
        assert clean.count() + quarantine.count() == feed.count()
        assert clean.select("transaction_id").distinct().count() == clean.count()


def test_quarantine_reasons_match_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duck_for(folder)
    got = cleaning.quarantine_payments(raw.read_payments(spark, folder))
    exp = con.execute(
        f"SELECT reason, count(*) AS n FROM ({cleaning.QUARANTINE_PAYMENTS_SQL}) GROUP BY reason"
    ).df()
    got_counts = {r["reason"]: r["count"] for r in got.groupBy("reason").count().collect()}
    assert got_counts == dict(zip(exp["reason"], exp["n"]))


def test_clean_labels_match_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duck_for(folder)
    payments = cleaning.clean_payments(raw.read_payments(spark, folder))
    got = cleaning.clean_labels(raw.read_fraud_labels(spark, folder), payments)
    assert_same(got, con.execute(cleaning.CLEAN_LABELS_SQL).df(), "transaction_id")


def test_profiles_and_latest_scores_match_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duck_for(folder)
    got = cleaning.current_merchant_profiles(raw.read_merchant_profiles(spark, folder))
    assert_same(got, con.execute(cleaning.CURRENT_MERCHANT_PROFILES_SQL).df(), "merchant_id")
    got = cleaning.latest_scores(raw.read_risk_scores(spark, folder)).drop("reason_codes")
    exp = con.execute(cleaning.LATEST_SCORES_SQL).df().drop(columns=["reason_codes"])
    assert_same(got, exp, "transaction_id")


def test_odd_rows(spark):
    # Made-up rows for the test: a replay, a correction that turns invalid, NaN and spaced enums.
    rows = [
        ("t1", "u1", "m1", "d1", "2025-02-03 10:00:00.250", 10.0, " usd", "Retail ", "MOBILE", " Paris ", 0, None, "2025-02-03 10:00:01"),
        ("t1", "u1", "m1", "d1", "2025-02-03 10:00:00.250", 10.0, " usd", "Retail ", "MOBILE", " Paris ", 0, None, "2025-02-03 10:00:01"),
        ("t2", "u1", "m1", "d1", "2025-02-03 11:00:00", 20.0, "EUR", "food", "web", "Paris", 0, "", "2025-02-03 11:00:01"),
        ("t2", "u1", "m1", "d1", "2025-02-03 11:00:00", -5.0, "EUR", "food", "web", "Paris", 0, "", "2025-02-03 12:00:00"),
        ("t3", "u1", "m1", "d1", "2025-02-03 12:00:00", float("nan"), "EUR", "food", "web", "Paris", 0, None, "2025-02-03 12:00:01"),
        ("t4", "u1", "m1", "d1", "2025-02-03 13:00:00", 5.0, "EUR", "crypto", "web", "Paris", 0, None, "2025-02-03 13:00:01"),
        ("t5", "u1", "m1", "d1", "2025-02-03 14:00:00", 5.0, "EUR", "food", "web", "   ", 0, None, "2025-02-03 14:00:01"),
    ]
    schema = raw.schemas.PAYMENTS
    df = spark.createDataFrame(
        [dict(zip(schema.fieldNames(), r)) for r in rows],
        "transaction_id string, user_id string, merchant_id string, device_id string, timestamp string, amount double,"
        " currency string, merchant_category string, channel string, location_city string, is_international int,"
        " fraud_pattern string, received_at string",
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz")).withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz")
    )
    clean = cleaning.clean_payments(df).collect()
    assert [r["transaction_id"] for r in clean] == ["t1"]
    row = clean[0]
    assert (row["currency"], row["merchant_category"], row["channel"], row["location_city"]) == ("USD", "retail", "mobile", "Paris")
    assert str(row["timestamp"]) == "2025-02-03 10:00:00"
    reasons = sorted((r["transaction_id"], r["reason"]) for r in cleaning.quarantine_payments(df).collect())
    assert reasons == [
        ("t1", "superseded"),
        ("t2", "bad_amount"),
        ("t2", "superseded"),
        ("t3", "bad_amount"),
        ("t4", "bad_category"),
        ("t5", "empty_city"),
    ]
