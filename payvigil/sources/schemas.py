"""Declared schemas of the raw feeds and of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


PAYMENTS = _schema(
    ("transaction_id", StringType()),
    ("user_id", StringType()),
    ("merchant_id", StringType()),
    ("device_id", StringType()),
    ("timestamp", TimestampNTZType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("merchant_category", StringType()),
    ("channel", StringType()),
    ("location_city", StringType()),
    ("is_international", IntegerType()),
    ("fraud_pattern", StringType()),
    ("received_at", TimestampNTZType()),
)

FRAUD_LABELS = _schema(
    ("transaction_id", StringType()),
    ("label_timestamp", TimestampNTZType()),
    ("is_fraud", IntegerType()),
    ("label_source", StringType()),
    ("label_delay_hours", DoubleType()),
    ("is_mature", IntegerType()),
)

RISK_SCORES = _schema(
    ("transaction_id", StringType()),
    ("score_timestamp", TimestampNTZType()),
    ("fraud_score", DoubleType()),
    ("risk_band", StringType()),
    ("decision", StringType()),
    ("reason_codes", ArrayType(StringType())),
    ("model_version", StringType()),
)

MERCHANT_PROFILES = _schema(
    ("merchant_id", StringType()),
    ("merchant_name", StringType()),
    ("merchant_category", StringType()),
    ("merchant_risk", DoubleType()),
    ("country", StringType()),
    ("onboarded_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

MODEL_WEIGHTS = _schema(
    ("model_version", StringType()),
    ("feature_index", IntegerType()),
    ("feature_name", StringType()),
    ("coefficient", DoubleType()),
    ("center", DoubleType()),
    ("scale", DoubleType()),
)

VERDICT_LOG = _schema(
    ("transaction_id", StringType()),
    ("decided_at", StringType()),
    ("is_fraud", IntegerType()),
    ("source", StringType()),
)

RAW = {
    "payments": PAYMENTS,
    "fraud_labels": FRAUD_LABELS,
    "risk_scores": RISK_SCORES,
    "merchant_profiles": MERCHANT_PROFILES,
    "model_weights": MODEL_WEIGHTS,
    "verdict_log": VERDICT_LOG,
}

# Stored tables. ``transactions`` holds clean payments partitioned by event_date.
TRANSACTIONS = StructType(
    [f for f in PAYMENTS.fields if f.name != "received_at"]
    + [StructField("event_date", DateType(), True)]
)

LABELS = StructType(
    list(FRAUD_LABELS.fields) + [StructField("label_date", DateType(), True)]
)

FEATURES = _schema(
    ("transaction_id", StringType()),
    ("feature_timestamp", TimestampNTZType()),
    ("user_txn_count_1h", LongType()),
    ("user_txn_count_24h", LongType()),
    ("user_avg_amount_7d", DoubleType()),
    ("user_amount_zscore_7d", DoubleType()),
    ("user_unique_merchants_24h", LongType()),
    ("merchant_txn_count_1h", LongType()),
    ("device_user_count_24h", LongType()),
    ("is_new_device_for_user", IntegerType()),
    ("city_change_flag_24h", IntegerType()),
    ("amount", DoubleType()),
    ("hour_of_day", IntegerType()),
    ("is_weekend", IntegerType()),
    ("is_international", IntegerType()),
)

SCORES = RISK_SCORES

REVIEW_QUEUE = _schema(
    ("review_batch_id", StringType()),
    ("review_rank", LongType()),
    ("transaction_id", StringType()),
    ("fraud_score", DoubleType()),
    ("decision", StringType()),
    ("capacity_limit", LongType()),
)

# Columns every stored table must carry (names compare case-insensitively).
REQUIRED_COLUMNS = {
    "transactions": [f.name for f in PAYMENTS.fields if f.name != "received_at"],
    "labels": [f.name for f in FRAUD_LABELS.fields],
    "features": [f.name for f in FEATURES.fields],
    "scores": [f.name for f in RISK_SCORES.fields],
    "review_queue": [
        "transaction_id",
        "review_batch_id",
        "fraud_score",
        "review_rank",
        "decision",
        "capacity_limit",
    ],
}

STORED = {
    "transactions": TRANSACTIONS,
    "labels": LABELS,
    "features": FEATURES,
    "scores": SCORES,
    "review_queue": REVIEW_QUEUE,
}
