"""The case system's verdict log: true verdict times, label repair and arrival curves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payvigil.functions import normalize, timecols
from payvigil.operators.cleaning import CLEAN_LABELS_SQL, CLEAN_PAYMENTS_SQL

ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-5][0-9])?\z"
OFFSET = r"([+-])([0-9]{2}):([0-9]{2})\z"
VERDICT_COLUMNS = ("transaction_id", "verdict_time", "is_fraud", "label_source")


def parse_iso_time(text: str) -> Column:
    """ISO text as a zone-less UTC time in whole seconds; null for any other text.

    Text without ``Z`` or an offset is UTC. Offsets reach up to 18 hours.
    """
    part = lambda i: F.regexp_extract(text, OFFSET, i)
    minutes = F.coalesce(part(2).try_cast("int") * 60 + part(3).try_cast("int"), F.lit(0))
    ahead = F.when(part(1) == "-", -minutes).otherwise(minutes)
    local = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    return F.when(F.col(text).rlike(ISO_TIME) & (minutes <= 18 * 60), F.timestamp_add("MINUTE", -ahead, local))


def _parsed(log: DataFrame) -> DataFrame:
    return log.withColumn("verdict_time", parse_iso_time("decided_at"))


def log_verdicts(log: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct usable verdicts on clean payments with their delay; ``is_current`` marks the latest of each payment.

    At equal times a fraud verdict wins, then the larger source.
    """
    lines = _parsed(log).where("verdict_time is not null").withColumn("label_source", normalize.label_source("source"))
    verdicts = lines.select(*VERDICT_COLUMNS).distinct().join(payments.select("transaction_id", "timestamp"), "transaction_id")
    latest = Window.partitionBy("transaction_id").orderBy(
        F.desc("verdict_time"), F.desc("is_fraud"), F.desc_nulls_last("label_source"))
    return verdicts.select(
        *VERDICT_COLUMNS, timecols.hours_between("timestamp", "verdict_time").alias("delay_hours"),
        (F.row_number().over(latest) == 1).cast("int").alias("is_current"))


def unusable_lines(log: DataFrame, payments: DataFrame) -> DataFrame:
    """Lines of the log that give no verdict, as they stand there, with the ``reason``."""
    known = payments.select("transaction_id", F.lit(True).alias("known"))
    reason = F.when(F.col("verdict_time").isNull(), "bad_time").when(F.col("known").isNull(), "no_payment")
    return (_parsed(log).join(known, "transaction_id", "left").withColumn("reason", reason)
            .where("reason is not null").select(*log.columns, "reason"))


def repair_labels(labels: DataFrame, verdicts: DataFrame, as_of: str = "2025-04-02 00:00:00", days: int = 7) -> DataFrame:
    """Give labels the time of the latest logged verdict that agrees with them, and judge all maturities anew.

    ``repaired`` tells which labels have such a verdict; the others keep their time and delay.
    """
    true_times = verdicts.groupBy("transaction_id", "is_fraud").agg(
        F.max(F.struct("verdict_time", "delay_hours")).alias("verdict"))
    joined = labels.join(true_times, ["transaction_id", "is_fraud"], "left")
    at = F.coalesce("verdict.verdict_time", "label_timestamp")
    oldest = F.timestamp_add("DAY", F.lit(-days), timecols.ntz_literal(as_of))
    return joined.select(
        "transaction_id", at.alias("label_timestamp"), "is_fraud", "label_source",
        F.coalesce("verdict.delay_hours", "label_delay_hours").alias("label_delay_hours"),
        F.coalesce((at <= oldest).cast("int"), F.lit(0)).alias("is_mature"),
        F.col("verdict").isNotNull().cast("int").alias("repaired"))


def label_arrival_curve(payments: DataFrame, verdicts: DataFrame, as_of: str = "2025-04-02 00:00:00") -> DataFrame:
    """Payments of each calendar week, and how many were judged, and judged fraud, within ``age_days``.

    A payment enters the counts at the age of its first verdict and changes them
    where a later verdict differs, so each verdict is read once, whatever the
    number of ages. The running sums are over one row for each week and age.
    """
    week = F.date_sub(F.to_date("timestamp"), F.weekday("timestamp"))
    sizes = payments.groupBy(week.alias("cohort_week")).agg(F.count("*").alias("payments"))
    closed = F.date_add("cohort_week", 7)
    last_age = F.datediff(timecols.ntz_literal(as_of).cast("date"), closed)
    ages = sizes.where(last_age >= 0).select("cohort_week", "payments", F.explode(F.sequence(F.lit(0), last_age)).alias("age_days"))

    judged = verdicts.join(payments.select("transaction_id", "timestamp"), "transaction_id")
    age = F.greatest(F.ceil(F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("verdict_time")) / 8.64e10), F.lit(0))
    steps = judged.groupBy("transaction_id", week.alias("cohort_week"), age.cast("int").alias("age_days")).agg(
        F.max(F.struct("verdict_time", "is_fraud"))["is_fraud"].alias("is_fraud"))
    before = F.lag("is_fraud").over(Window.partitionBy("transaction_id").orderBy("age_days"))
    changes = steps.withColumn("before", before).groupBy("cohort_week", "age_days").agg(
        F.count_if(F.col("before").isNull()).alias("judged"),
        F.sum(F.col("is_fraud") - F.coalesce("before", F.lit(0))).alias("frauds"))
    so_far = Window.partitionBy("cohort_week").orderBy("age_days")
    return ages.join(changes, ["cohort_week", "age_days"], "left").select(
        "cohort_week", "age_days", "payments",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in ("judged", "frauds")])


# Reference SQL (DuckDB): distinct usable verdicts of the log on clean payments.
LOG_VERDICTS_SQL = rf"""
WITH lines AS (
    SELECT transaction_id, is_fraud,
           CASE WHEN regexp_replace(lower(trim(source)), ' +', '_', 'g') IN ('chargeback', 'manual_review', 'model_approved')
                THEN regexp_replace(lower(trim(source)), ' +', '_', 'g') END AS label_source,
           date_trunc('second', CAST(regexp_replace(decided_at, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP))
             - CASE WHEN regexp_matches(decided_at, '[+-]\d\d:\d\d$')
                    THEN to_minutes(CAST(CAST(left(right(decided_at, 6), 1) || '1' AS INT)
                         * (60 * CAST(left(right(decided_at, 5), 2) AS INT) + CAST(right(decided_at, 2) AS INT)) AS INT))
                    ELSE INTERVAL 0 MINUTE END AS verdict_time
    FROM verdict_log
    WHERE regexp_full_match(decided_at, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?')
      AND TRY_CAST(regexp_replace(decided_at, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) IS NOT NULL
)
SELECT v.transaction_id, verdict_time, is_fraud, label_source,
       date_diff('microsecond', cp."timestamp", verdict_time) / 3.6e9 AS delay_hours,
       CAST(row_number() OVER (PARTITION BY v.transaction_id
            ORDER BY verdict_time DESC, is_fraud DESC, label_source DESC NULLS LAST) = 1 AS INT) AS is_current
FROM (SELECT DISTINCT * FROM lines) v JOIN ({CLEAN_PAYMENTS_SQL}) cp USING (transaction_id)
"""

# Reference SQL (DuckDB): clean labels with the times of agreeing logged verdicts, as of 2025-04-02.
REPAIRED_LABELS_SQL = f"""
WITH v AS ({LOG_VERDICTS_SQL}),
latest AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY transaction_id, is_fraud ORDER BY verdict_time DESC) = 1)
SELECT cl.transaction_id, coalesce(latest.verdict_time, cl.label_timestamp) AS label_timestamp, cl.is_fraud, cl.label_source,
       coalesce(latest.delay_hours, cl.label_delay_hours) AS label_delay_hours,
       CAST(coalesce(latest.verdict_time, cl.label_timestamp) <= TIMESTAMP '2025-03-26 00:00:00' AS INT) AS is_mature,
       CAST(latest.transaction_id IS NOT NULL AS INT) AS repaired
FROM ({CLEAN_LABELS_SQL}) cl LEFT JOIN latest ON cl.transaction_id = latest.transaction_id AND cl.is_fraud = latest.is_fraud
"""

# Reference SQL (DuckDB): for every week and age, each payment's latest verdict by then.
LABEL_ARRIVAL_SQL = f"""
WITH cp AS ({CLEAN_PAYMENTS_SQL}), v AS ({LOG_VERDICTS_SQL}),
p AS (SELECT transaction_id, "timestamp", CAST(date_trunc('week', "timestamp") AS DATE) AS cohort_week FROM cp),
ages AS (SELECT cohort_week, count(*) AS payments,
                unnest(range(0, date_diff('day', cohort_week + 7, DATE '2025-04-02') + 1)) AS age_days FROM p GROUP BY cohort_week),
known AS (SELECT p.cohort_week, a.age_days, p.transaction_id, arg_max(v.is_fraud, (v.verdict_time, v.is_fraud)) AS is_fraud
          FROM ages a JOIN p USING (cohort_week) JOIN v ON v.transaction_id = p.transaction_id
           AND v.verdict_time <= p."timestamp" + to_days(CAST(a.age_days AS INT)) GROUP BY ALL)
SELECT a.cohort_week, CAST(a.age_days AS INT) AS age_days, a.payments, count(k.transaction_id) AS judged,
       count(*) FILTER (WHERE k.is_fraud = 1) AS frauds
FROM ages a LEFT JOIN known k ON a.cohort_week = k.cohort_week AND a.age_days = k.age_days GROUP BY ALL
"""
