"""Text times, late and reversed verdicts, and cut-offs with ties, on rows made up for the tests."""

from datetime import date, datetime

from pyspark.sql import functions as F

from payvigil.operators import verdict_log

TIMES = {
    "2025-03-01T10:00:00": datetime(2025, 3, 1, 10),
    "2025-03-01T10:00:00.999999Z": datetime(2025, 3, 1, 10),
    "2025-03-01T00:10:00+05:30": datetime(2025, 2, 28, 18, 40),
    "2025-03-01T23:00:00-18:00": datetime(2025, 3, 2, 17),
    "2025-03-01T10:00:00+18:01": None,
    "2025-03-01T10:00:00.": None,
    "2025-03-01T10:00:00.1234567": None,
    "2025-02-29T10:00:00": None,
    "2025-03-01T24:00:00": None,
    "2025-03-01 10:00:00": None,
    "2025-03-01T10:00:00\n": None,
    " 2025-03-01T10:00:00": None,
    "": None,
    None: None,
}


def test_iso_times(spark):
    rows = spark.createDataFrame([(t,) for t in TIMES], "t string").select("t", verdict_log.parse_iso_time("t").alias("at")).collect()
    assert {r["t"]: r["at"] for r in rows} == TIMES


def _payments(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, timestamp string").withColumn(
        "timestamp", F.col("timestamp").cast("timestamp_ntz")).withColumn("event_date", F.to_date("timestamp"))


def test_reversed_verdicts_and_quarantine(spark):
    payments = _payments(spark, [("a", "2025-03-03 12:00:00"), ("b", "2025-03-09 12:00:00")])
    log = spark.createDataFrame([
        ("a", "2025-03-04T12:00:00", 1, " Manual Review "), ("a", "2025-03-04T12:00:00Z", 1, "manual_review"),
        ("a", "2025-03-06T12:00:01", 0, "chargeback"), ("b", "2025-03-01T00:00:00", 1, None),
        ("b", "yesterday", 0, None), ("x", "2025-03-01T00:00:00", 1, None),
    ], "transaction_id string, decided_at string, is_fraud int, source string")
    verdicts = verdict_log.log_verdicts(log, payments)
    assert sorted((r.transaction_id, r.is_fraud, r.is_current) for r in verdicts.collect()) == [("a", 0, 1), ("a", 1, 0), ("b", 1, 1)]
    assert {(r.transaction_id, r.reason) for r in verdict_log.unusable_lines(log, payments).collect()} == {
        ("b", "bad_time"), ("x", "no_payment")}
    curve = verdict_log.label_arrival_curve(payments, verdicts, "2025-03-15 00:00:00").orderBy("age_days").collect()
    assert [(r.age_days, r.payments, r.judged, r.frauds) for r in curve] == [
        (0, 2, 1, 1), (1, 2, 2, 2), (2, 2, 2, 2), (3, 2, 2, 2), (4, 2, 2, 1), (5, 2, 2, 1)]
    assert {r.cohort_week for r in curve} == {date(2025, 3, 3)}
