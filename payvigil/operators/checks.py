"""Data checks: schema, declared constraints, keys, references, clocks and leakage.

Parquet enforces no constraints, so each rule becomes a count computed in one
aggregation pass over the table; no check collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from payvigil.functions import bands, timecols
from payvigil.settings import CATEGORIES, CHANNELS, DECISIONS, LABEL_SOURCES, RISK_BANDS
from payvigil.sources.schemas import REQUIRED_COLUMNS

STORED_TABLE_ORDER = ("transactions", "labels", "features", "scores", "review_queue")


def verify_schema(spark: SparkSession, tables: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """Per stored table: valid, missing or invalid, with the required columns it lacks.

    ``tables`` has the columns that each table's files hold, or None for an
    absent table. Names compare case-insensitively and extra columns are allowed.
    """
    rows = []
    for name in STORED_TABLE_ORDER:
        columns = tables.get(name)
        required = REQUIRED_COLUMNS[name]
        if columns is None:
            rows.append((name, "missing", [], 0))
            continue
        present = {c.lower() for c in columns}
        missing = sorted(c for c in required if c.lower() not in present)
        rows.append((name, "valid" if not missing else "invalid", missing, len(columns)))
    schema = StructType(
        [
            StructField("table_name", StringType(), False),
            StructField("status", StringType(), False),
            StructField("missing_columns", ArrayType(StringType()), False),
            StructField("column_count", IntegerType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _nan_or(c: Column, cond: Column) -> Column:
    return c.isNotNull() & (F.isnan(c) | cond)


def _rules_to_rows(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(rules)])
    pairs = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("long")
    )


def check_constraints(payments: DataFrame, labels: DataFrame, scores: DataFrame) -> DataFrame:
    """Violations of the declared not-null, range and enumeration rules, rows as given."""
    pay_rules = [
        (f"not_null:{c}", F.col(c).isNull())
        for c in (
            "transaction_id",
            "user_id",
            "merchant_id",
            "device_id",
            "timestamp",
            "amount",
            "currency",
            "merchant_category",
            "channel",
            "location_city",
            "is_international",
        )
    ]
    amount = F.col("amount")
    pay_rules += [
        ("amount_positive", _nan_or(amount, amount <= 0)),
        ("is_international_flag", F.col("is_international").isNotNull() & ~F.col("is_international").isin(0, 1)),
        ("category_enum", F.col("merchant_category").isNotNull() & ~F.col("merchant_category").isin(*CATEGORIES)),
        ("channel_enum", F.col("channel").isNotNull() & ~F.col("channel").isin(*CHANNELS)),
    ]
    delay = F.col("label_delay_hours")
    lab_rules = [
        (f"not_null:{c}", F.col(c).isNull())
        for c in (
            "transaction_id",
            "label_timestamp",
            "is_fraud",
            "label_source",
            "label_delay_hours",
            "is_mature",
        )
    ]
    lab_rules += [
        ("is_fraud_flag", F.col("is_fraud").isNotNull() & ~F.col("is_fraud").isin(0, 1)),
        ("is_mature_flag", F.col("is_mature").isNotNull() & ~F.col("is_mature").isin(0, 1)),
        ("source_enum", F.col("label_source").isNotNull() & ~F.col("label_source").isin(*LABEL_SOURCES)),
        ("delay_nonnegative", _nan_or(delay, delay < 0)),
    ]
    score = F.col("fraud_score")
    score_rules = [
        (f"not_null:{c}", F.col(c).isNull())
        for c in (
            "transaction_id",
            "score_timestamp",
            "fraud_score",
            "risk_band",
            "decision",
            "model_version",
        )
    ]
    score_rules += [
        ("score_range", _nan_or(score, (score < 0) | (score > 1))),
        ("band_enum", F.col("risk_band").isNotNull() & ~F.col("risk_band").isin(*RISK_BANDS)),
        ("decision_enum", F.col("decision").isNotNull() & ~F.col("decision").isin(*DECISIONS)),
    ]
    return (
        _rules_to_rows(payments, "payments", pay_rules)
        .unionByName(_rules_to_rows(labels, "fraud_labels", lab_rules))
        .unionByName(_rules_to_rows(scores, "risk_scores", score_rules))
    )


def _duplicate_keys(df: DataFrame, table: str, key: str = "transaction_id") -> DataFrame:
    others = [c for c in df.columns if c != key]
    # Rows that are equal in every column count once; grouping treats NaN as NaN and null as null.
    distinct_rows = df.groupBy(key, *others).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    )
    return per_key.where("row_count > 1").select(
        F.lit(table).alias("table_name"), key, "row_count", "distinct_rows"
    )


def check_unique_keys(payments: DataFrame, labels: DataFrame, scores: DataFrame) -> DataFrame:
    """Transaction ids occurring in more than one row of each raw table."""
    return (
        _duplicate_keys(payments, "payments")
        .unionByName(_duplicate_keys(labels, "fraud_labels"))
        .unionByName(_duplicate_keys(scores, "risk_scores"))
    )


def check_label_references(labels: DataFrame, scores: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct ids of verdicts and scores that name no row of the payment feed."""
    known = payments.select("transaction_id")

    def orphans(df: DataFrame, table: str) -> DataFrame:
        counted = df.groupBy("transaction_id").agg(F.count(F.lit(1)).cast("long").alias("rows"))
        return counted.join(known, "transaction_id", "left_anti").select(
            F.lit(table).alias("table_name"), "transaction_id", "rows"
        )

    return orphans(labels, "fraud_labels").unionByName(orphans(scores, "risk_scores"))


def label_time_order(labels: DataFrame, payments: DataFrame) -> DataFrame:
    """Verdicts not strictly after their event, and reported delays off by more than 0.01 h."""
    joined = labels.select(
        "transaction_id", "label_timestamp", "label_delay_hours"
    ).join(payments.select("transaction_id", "timestamp"), "transaction_id")
    hours = timecols.hours_between("timestamp", "label_timestamp")
    return joined.withColumn("_h", hours).agg(
        F.count(F.lit(1)).cast("long").alias("labeled_rows"),
        F.count_if(F.col("label_timestamp") <= F.col("timestamp")).cast("long").alias("not_after_event"),
        F.count_if(F.abs(F.col("label_delay_hours") - F.col("_h")) > 0.01).cast("long").alias("delay_mismatch"),
        F.min("_h").alias("min_delay_hours"),
        F.max("_h").alias("max_delay_hours"),
    )


def score_band_consistency(scores: DataFrame) -> DataFrame:
    """Stored scores whose band or decision disagrees with the published cut-offs."""
    expected_band = bands.risk_band("fraud_score")
    out = scores.withColumn("expected_band", expected_band).withColumn(
        "expected_decision", bands.decision_for_band("expected_band")
    )
    bad = (
        F.isnan("fraud_score")
        | F.col("expected_band").isNull()
        | ~F.col("risk_band").eqNullSafe(F.col("expected_band"))
        | ~F.col("decision").eqNullSafe(F.col("expected_decision"))
    )
    return out.where(bad).select(
        "transaction_id",
        "model_version",
        "fraud_score",
        "risk_band",
        "expected_band",
        "decision",
        "expected_decision",
    )


def leakage_check(features: DataFrame, payments: DataFrame) -> DataFrame:
    """One row: joined rows, rows whose feature time is after the event, PASS or FAIL.

    It compares clocks only; a look-ahead column inside the features is not seen.
    """
    joined = features.select("transaction_id", "feature_timestamp").join(
        payments.select("transaction_id", "timestamp"), "transaction_id"
    )
    counts = joined.agg(
        F.count(F.lit(1)).cast("long").alias("checked_rows"),
        F.count_if(F.col("feature_timestamp") > F.col("timestamp")).cast("long").alias("violations"),
    )
    return counts.withColumn(
        "status", F.when(F.col("violations") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
    )


class LeakageError(RuntimeError):
    """Raised by the leakage gate when features are stamped after their events."""


def enforce_leakage_gate(report_row) -> None:
    if report_row["status"] != "PASS":
        raise LeakageError(f"{report_row['violations']} feature rows are stamped after their event")


def feature_report(features: DataFrame, payments: DataFrame, feature_names) -> DataFrame:
    """Rows, names, and leaked / stale / missing counts of a feature build, in one join."""
    f = features.select("transaction_id", F.col("feature_timestamp").alias("_fts"), F.lit(1).alias("_f"))
    p = payments.select("transaction_id", F.col("timestamp").alias("_ts"), F.lit(1).alias("_p"))
    both = f.join(p, "transaction_id", "full_outer")
    has_f = F.col("_f").isNotNull()
    has_p = F.col("_p").isNotNull()
    return both.agg(
        F.count_if(has_f).cast("long").alias("feature_rows"),
        F.count_if(has_p).cast("long").alias("payment_rows"),
        F.array(*[F.lit(n) for n in feature_names]).alias("feature_names"),
        F.count_if(has_f & has_p & (F.col("_fts") > F.col("_ts"))).cast("long").alias("leaked_rows"),
        F.count_if(has_f & has_p & (F.col("_fts") < F.col("_ts"))).cast("long").alias("stale_rows"),
        F.count_if(has_p & ~has_f).cast("long").alias("missing_rows"),
    )


def _ctes() -> tuple[str, str, str]:
    from payvigil.operators.cleaning import CLEAN_LABELS_SQL, CLEAN_PAYMENTS_SQL
    from payvigil.operators.features import FEATURES_SQL

    return CLEAN_PAYMENTS_SQL, CLEAN_LABELS_SQL, FEATURES_SQL


_CP, _CL, _FE = _ctes()

# Reference SQL (DuckDB): ids occurring in more than one raw row, with distinct row counts.
CHECK_UNIQUE_KEYS_SQL = """
SELECT 'payments' AS table_name, transaction_id, count(*) AS row_count,
       count(DISTINCT (user_id, merchant_id, device_id, "timestamp", amount, currency, merchant_category,
                       channel, location_city, is_international, fraud_pattern, received_at)) AS distinct_rows
FROM payments GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'fraud_labels', transaction_id, count(*),
       count(DISTINCT (label_timestamp, is_fraud, label_source, label_delay_hours, is_mature))
FROM fraud_labels GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'risk_scores', transaction_id, count(*),
       count(DISTINCT (score_timestamp, fraud_score, risk_band, decision, reason_codes, model_version))
FROM risk_scores GROUP BY transaction_id HAVING count(*) > 1
"""

# Reference SQL (DuckDB): verdict and score ids with no payment row.
CHECK_LABEL_REFERENCES_SQL = """
SELECT 'fraud_labels' AS table_name, transaction_id, count(*) AS rows FROM fraud_labels
WHERE transaction_id NOT IN (SELECT transaction_id FROM payments) GROUP BY transaction_id
UNION ALL
SELECT 'risk_scores', transaction_id, count(*) FROM risk_scores
WHERE transaction_id NOT IN (SELECT transaction_id FROM payments) GROUP BY transaction_id
"""

# Reference SQL (DuckDB): verdicts not after their event and delays that disagree.
LABEL_TIME_ORDER_SQL = f"""
WITH j AS (
    SELECT cl.label_timestamp, cp."timestamp", cl.label_delay_hours,
           date_diff('microsecond', cp."timestamp", cl.label_timestamp) / 3.6e9 AS h
    FROM ({_CL}) cl JOIN ({_CP}) cp USING (transaction_id)
)
SELECT count(*) AS labeled_rows,
       count(*) FILTER (WHERE label_timestamp <= "timestamp") AS not_after_event,
       count(*) FILTER (WHERE abs(label_delay_hours - h) > 0.01) AS delay_mismatch,
       min(h) AS min_delay_hours, max(h) AS max_delay_hours
FROM j
"""

# Reference SQL (DuckDB): stored scores whose band or decision disagrees with the cut-offs.
SCORE_BAND_CONSISTENCY_SQL = """
WITH e AS (
    SELECT *,
           CASE WHEN lower(CAST(fraud_score AS VARCHAR)) = 'nan' THEN NULL
                WHEN fraud_score >= 0.85 THEN 'CRITICAL' WHEN fraud_score >= 0.65 THEN 'HIGH'
                WHEN fraud_score >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END AS expected_band
    FROM risk_scores
), d AS (
    SELECT *, CASE expected_band WHEN 'CRITICAL' THEN 'manual_review' WHEN 'HIGH' THEN 'manual_review'
                                 WHEN 'MEDIUM' THEN 'monitor' WHEN 'LOW' THEN 'approve' END AS expected_decision
    FROM e
)
SELECT transaction_id, model_version, fraud_score, risk_band, expected_band, decision, expected_decision
FROM d
WHERE expected_band IS NULL OR risk_band IS DISTINCT FROM expected_band OR decision IS DISTINCT FROM expected_decision
"""

# Reference SQL (DuckDB): the leakage gate's counts.
LEAKAGE_CHECK_SQL = f"""
SELECT count(*) AS checked_rows,
       count(*) FILTER (WHERE fe.feature_timestamp > cp."timestamp") AS violations,
       CASE WHEN count(*) FILTER (WHERE fe.feature_timestamp > cp."timestamp") = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM ({_FE}) fe JOIN ({_CP}) cp USING (transaction_id)
"""

# Reference SQL (DuckDB): declared-rule violations of the raw feeds.
CHECK_CONSTRAINTS_SQL = """
WITH p AS (
    SELECT
      count(*) FILTER (WHERE transaction_id IS NULL) AS "not_null:transaction_id",
      count(*) FILTER (WHERE user_id IS NULL) AS "not_null:user_id",
      count(*) FILTER (WHERE merchant_id IS NULL) AS "not_null:merchant_id",
      count(*) FILTER (WHERE device_id IS NULL) AS "not_null:device_id",
      count(*) FILTER (WHERE "timestamp" IS NULL) AS "not_null:timestamp",
      count(*) FILTER (WHERE amount IS NULL) AS "not_null:amount",
      count(*) FILTER (WHERE currency IS NULL) AS "not_null:currency",
      count(*) FILTER (WHERE merchant_category IS NULL) AS "not_null:merchant_category",
      count(*) FILTER (WHERE channel IS NULL) AS "not_null:channel",
      count(*) FILTER (WHERE location_city IS NULL) AS "not_null:location_city",
      count(*) FILTER (WHERE is_international IS NULL) AS "not_null:is_international",
      count(*) FILTER (WHERE lower(CAST(amount AS VARCHAR)) = 'nan' OR amount <= 0) AS amount_positive,
      count(*) FILTER (WHERE is_international NOT IN (0, 1)) AS is_international_flag,
      count(*) FILTER (WHERE merchant_category NOT IN ('retail', 'food', 'travel', 'entertainment', 'other')) AS category_enum,
      count(*) FILTER (WHERE channel NOT IN ('mobile', 'web', 'atm', 'phone')) AS channel_enum
    FROM payments
), l AS (
    SELECT
      count(*) FILTER (WHERE transaction_id IS NULL) AS "not_null:transaction_id",
      count(*) FILTER (WHERE label_timestamp IS NULL) AS "not_null:label_timestamp",
      count(*) FILTER (WHERE is_fraud IS NULL) AS "not_null:is_fraud",
      count(*) FILTER (WHERE label_source IS NULL) AS "not_null:label_source",
      count(*) FILTER (WHERE label_delay_hours IS NULL) AS "not_null:label_delay_hours",
      count(*) FILTER (WHERE is_mature IS NULL) AS "not_null:is_mature",
      count(*) FILTER (WHERE is_fraud NOT IN (0, 1)) AS is_fraud_flag,
      count(*) FILTER (WHERE is_mature NOT IN (0, 1)) AS is_mature_flag,
      count(*) FILTER (WHERE label_source NOT IN ('chargeback', 'manual_review', 'model_approved')) AS source_enum,
      count(*) FILTER (WHERE lower(CAST(label_delay_hours AS VARCHAR)) = 'nan' OR label_delay_hours < 0) AS delay_nonnegative
    FROM fraud_labels
), s AS (
    SELECT
      count(*) FILTER (WHERE transaction_id IS NULL) AS "not_null:transaction_id",
      count(*) FILTER (WHERE score_timestamp IS NULL) AS "not_null:score_timestamp",
      count(*) FILTER (WHERE fraud_score IS NULL) AS "not_null:fraud_score",
      count(*) FILTER (WHERE risk_band IS NULL) AS "not_null:risk_band",
      count(*) FILTER (WHERE decision IS NULL) AS "not_null:decision",
      count(*) FILTER (WHERE model_version IS NULL) AS "not_null:model_version",
      count(*) FILTER (WHERE lower(CAST(fraud_score AS VARCHAR)) = 'nan' OR fraud_score < 0 OR fraud_score > 1) AS score_range,
      count(*) FILTER (WHERE risk_band NOT IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')) AS band_enum,
      count(*) FILTER (WHERE decision NOT IN ('manual_review', 'monitor', 'approve')) AS decision_enum
    FROM risk_scores
)
SELECT 'payments' AS table_name, rule, violations FROM (UNPIVOT p ON COLUMNS(*) INTO NAME rule VALUE violations)
UNION ALL
SELECT 'fraud_labels', rule, violations FROM (UNPIVOT l ON COLUMNS(*) INTO NAME rule VALUE violations)
UNION ALL
SELECT 'risk_scores', rule, violations FROM (UNPIVOT s ON COLUMNS(*) INTO NAME rule VALUE violations)
"""
