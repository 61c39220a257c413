"""Settle repeated ids, normalise enumerations and reject invalid rows.

Clean payments, clean labels, current merchant profiles and latest scores are
defined here; every other operator starts from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payvigil.functions import normalize, timecols
from payvigil.session import saved
from payvigil.settings import CATEGORIES, CHANNELS, CURRENCIES

PAYMENT_COLUMNS = (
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
    "fraud_pattern",
)

# Validation rules of a kept payment row, in the order their names are reported.
_REJECT_RULES = (
    "null_user",
    "null_device",
    "bad_amount",
    "bad_category",
    "bad_channel",
    "bad_currency",
    "empty_city",
)


def _normalised(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_currency": normalize.upper_trim("currency"),
            "_category": normalize.lower_trim("merchant_category"),
            "_channel": normalize.lower_trim("channel"),
            "_city": normalize.trim_spaces("location_city"),
        }
    )


def _reject_reason() -> Column:
    amount = F.col("amount")
    checks = [
        ("null_user", F.col("user_id").isNull()),
        ("null_device", F.col("device_id").isNull()),
        ("bad_amount", amount.isNull() | F.isnan(amount) | (amount <= 0)),
        ("bad_category", F.col("_category").isNull() | ~F.col("_category").isin(*CATEGORIES)),
        ("bad_channel", F.col("_channel").isNull() | ~F.col("_channel").isin(*CHANNELS)),
        ("bad_currency", F.col("_currency").isNull() | ~F.col("_currency").isin(*CURRENCIES)),
        ("empty_city", F.col("_city").isNull() | (F.col("_city") == "")),
    ]
    expr = None
    for name, cond in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def settle_payments(raw: DataFrame) -> DataFrame:
    """Tag every raw payment row with ``_kept_copy`` and ``_reason``.

    The kept copy of an id is its row with the latest ``received_at``; exact
    replays are interchangeable, so the remaining ordering only makes the pick
    repeatable. ``_reason`` is null for a row that becomes a clean payment.
    One shuffle on ``transaction_id``, after the rules have read the columns that
    only they need. Features and joins by id read the same columns from it, so one
    query that has both shuffles the feed once.
    """
    by_id = Window.partitionBy("transaction_id").orderBy(
        F.col("received_at").desc_nulls_last(),
        F.col("timestamp").desc_nulls_last(),
        F.col("amount").desc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("device_id").asc_nulls_last(),
        F.col("location_city").asc_nulls_last(),
        F.col("fraud_pattern").asc_nulls_last(),
        F.col("merchant_id").asc_nulls_last(),
        F.col("is_international").asc_nulls_last(),
    )
    judged = _normalised(raw).select(*raw.columns, _reject_reason().alias("_invalid"))
    tagged = _normalised(judged.withColumn("_kept_copy", F.row_number().over(by_id) == 1))
    return tagged.withColumn(
        "_reason",
        F.when(~F.col("_kept_copy"), F.lit("superseded")).otherwise(F.col("_invalid")),
    ).drop("_invalid")


def _clean_columns(settled: DataFrame, keep_received_at: bool = False) -> DataFrame:
    out = settled.where(F.col("_reason").isNull()).select(
        "transaction_id",
        "user_id",
        "merchant_id",
        "device_id",
        timecols.trunc_to_second("timestamp").alias("timestamp"),
        "amount",
        F.col("_currency").alias("currency"),
        F.col("_category").alias("merchant_category"),
        F.col("_channel").alias("channel"),
        F.col("_city").alias("location_city"),
        "is_international",
        "fraud_pattern",
        *(["received_at"] if keep_received_at else []),
    )
    return out.withColumn("event_date", F.to_date("timestamp"))


def clean_payments(raw: DataFrame, keep_received_at: bool = False) -> DataFrame:
    """One row per surviving transaction, timestamp cut to whole seconds.

    Enumerations are trimmed and case-folded, the city is trimmed with its case
    kept, and ``event_date`` is the date of the event. A rejected id is not
    replaced by an older copy.
    """
    return _clean_columns(settle_payments(raw), keep_received_at)


def quarantine_payments(raw: DataFrame) -> DataFrame:
    """Every raw row that is not kept as a clean payment, with its reason."""
    settled = settle_payments(raw)
    return settled.where(F.col("_reason").isNotNull()).select(
        *[F.col(c) for c in PAYMENT_COLUMNS],
        "received_at",
        F.col("_reason").alias("reason"),
    )


def split_payments(raw: DataFrame, keep_received_at: bool = False) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) from one settling pass, whose result is stored for both."""
    settled = saved(settle_payments(raw))
    clean = _clean_columns(settled, keep_received_at)
    quarantine = settled.where(F.col("_reason").isNotNull()).select(
        *[F.col(c) for c in PAYMENT_COLUMNS], "received_at", F.col("_reason").alias("reason")
    )
    return clean, quarantine


LABEL_COLUMNS = (
    "transaction_id",
    "label_timestamp",
    "is_fraud",
    "label_source",
    "label_delay_hours",
    "is_mature",
)


def normalize_labels(raw_labels: DataFrame) -> DataFrame:
    """Verdicts with their source normalised (unknown sources become null)."""
    return raw_labels.withColumn("label_source", normalize.label_source("label_source"))


def current_verdicts(norm_labels: DataFrame) -> DataFrame:
    """The current verdict of each transaction among normalised verdicts.

    The latest verdict wins; at equal times a fraud verdict wins, then the
    larger source text; exact repeats count once.
    """
    latest = Window.partitionBy("transaction_id").orderBy(
        F.col("label_timestamp").desc_nulls_last(),
        F.col("is_fraud").desc_nulls_last(),
        F.col("label_source").desc_nulls_last(),
        F.col("label_delay_hours").desc_nulls_last(),
        F.col("is_mature").desc_nulls_last(),
    )
    return (
        norm_labels.withColumn("_rn", F.row_number().over(latest))
        .where("_rn = 1")
        .select(*LABEL_COLUMNS)
    )


def clean_labels(raw_labels: DataFrame, payments: DataFrame) -> DataFrame:
    """One current verdict per clean payment, with ``label_date``.

    Verdicts naming no clean payment are dropped before the current one is
    chosen. The semi join and the window share one shuffle on
    ``transaction_id``.
    """
    known = normalize_labels(raw_labels).join(payments.select("transaction_id"), "transaction_id", "left_semi")
    return current_verdicts(known).withColumn("label_date", F.to_date("label_timestamp"))


def orphan_labels(raw_labels: DataFrame, payments: DataFrame) -> DataFrame:
    """Verdict rows whose transaction is not a clean payment (set aside at ingest)."""
    return raw_labels.join(payments.select("transaction_id"), "transaction_id", "left_anti")


def current_merchant_profiles(profiles: DataFrame) -> DataFrame:
    """One current profile per merchant: the version with the latest ``updated_at``.

    The category is trimmed and lower-cased, unknown categories become
    ``other``. Order of versions does not matter; replaying them is a no-op.
    """
    latest = Window.partitionBy("merchant_id").orderBy(
        F.col("updated_at").desc_nulls_last(),
        F.col("merchant_risk").desc_nulls_last(),
        F.col("merchant_name").asc_nulls_last(),
    )
    return (
        profiles.withColumn("_rn", F.row_number().over(latest))
        .where("_rn = 1")
        .select(
            "merchant_id",
            "merchant_name",
            normalize.profile_category("merchant_category").alias("merchant_category"),
            "merchant_risk",
            "country",
            "onboarded_at",
            "updated_at",
        )
    )


SCORE_COLUMNS = (
    "transaction_id",
    "score_timestamp",
    "fraud_score",
    "risk_band",
    "decision",
    "reason_codes",
    "model_version",
)


def latest_scores(scores: DataFrame) -> DataFrame:
    """Latest score of each transaction: later runs replace earlier ones."""
    latest = Window.partitionBy("transaction_id").orderBy(
        F.col("score_timestamp").desc_nulls_last(),
        F.col("model_version").desc_nulls_last(),
    )
    return (
        scores.withColumn("_rn", F.row_number().over(latest))
        .where("_rn = 1")
        .select(*SCORE_COLUMNS)
    )


# Reference SQL (DuckDB dialect) over the raw feeds registered under their names.
# Clean payments: latest copy per id, normalised, invalid kept copies rejected.
CLEAN_PAYMENTS_SQL = """
SELECT transaction_id, user_id, merchant_id, device_id,
       CAST(date_trunc('second', "timestamp") AS TIMESTAMP) AS "timestamp",
       amount, currency, merchant_category, channel, location_city,
       is_international, fraud_pattern,
       CAST(date_trunc('second', "timestamp") AS DATE) AS event_date
FROM (
    SELECT transaction_id, user_id, merchant_id, device_id, "timestamp", amount,
           upper(trim(currency)) AS currency,
           lower(trim(merchant_category)) AS merchant_category,
           lower(trim(channel)) AS channel,
           trim(location_city) AS location_city,
           is_international, fraud_pattern,
           row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) AS rn
    FROM payments
) t
WHERE rn = 1
  AND user_id IS NOT NULL AND device_id IS NOT NULL
  AND amount IS NOT NULL AND lower(CAST(amount AS VARCHAR)) <> 'nan' AND amount > 0
  AND merchant_category IN ('retail', 'food', 'travel', 'entertainment', 'other')
  AND channel IN ('mobile', 'web', 'atm', 'phone')
  AND currency IN ('USD', 'EUR', 'GBP', 'CAD')
  AND location_city IS NOT NULL AND location_city <> ''
"""

# Quarantined payment rows and the reason each was not kept.
QUARANTINE_PAYMENTS_SQL = """
SELECT transaction_id, user_id, merchant_id, device_id, "timestamp", amount, currency,
       merchant_category, channel, location_city, is_international, fraud_pattern, received_at,
       CASE WHEN rn > 1 THEN 'superseded'
            WHEN user_id IS NULL THEN 'null_user'
            WHEN device_id IS NULL THEN 'null_device'
            WHEN amount IS NULL OR lower(CAST(amount AS VARCHAR)) = 'nan' OR amount <= 0 THEN 'bad_amount'
            WHEN lower(trim(merchant_category)) IS NULL
              OR lower(trim(merchant_category)) NOT IN ('retail', 'food', 'travel', 'entertainment', 'other') THEN 'bad_category'
            WHEN lower(trim(channel)) IS NULL
              OR lower(trim(channel)) NOT IN ('mobile', 'web', 'atm', 'phone') THEN 'bad_channel'
            WHEN upper(trim(currency)) IS NULL
              OR upper(trim(currency)) NOT IN ('USD', 'EUR', 'GBP', 'CAD') THEN 'bad_currency'
            WHEN trim(location_city) IS NULL OR trim(location_city) = '' THEN 'empty_city'
       END AS reason
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) AS rn
    FROM payments
) t
WHERE rn > 1
   OR user_id IS NULL OR device_id IS NULL
   OR amount IS NULL OR lower(CAST(amount AS VARCHAR)) = 'nan' OR amount <= 0
   OR lower(trim(merchant_category)) IS NULL
   OR lower(trim(merchant_category)) NOT IN ('retail', 'food', 'travel', 'entertainment', 'other')
   OR lower(trim(channel)) IS NULL OR lower(trim(channel)) NOT IN ('mobile', 'web', 'atm', 'phone')
   OR upper(trim(currency)) IS NULL OR upper(trim(currency)) NOT IN ('USD', 'EUR', 'GBP', 'CAD')
   OR trim(location_city) IS NULL OR trim(location_city) = ''
"""

# Clean labels: normalised source, clean payments only, latest verdict per id.
CLEAN_LABELS_SQL = f"""
SELECT transaction_id, label_timestamp, is_fraud, label_source, label_delay_hours, is_mature,
       CAST(label_timestamp AS DATE) AS label_date
FROM (
    SELECT l.*, row_number() OVER (
               PARTITION BY l.transaction_id
               ORDER BY label_timestamp DESC, is_fraud DESC, label_source DESC NULLS LAST,
                        label_delay_hours DESC, is_mature DESC) AS rn
    FROM (
        SELECT transaction_id, label_timestamp, is_fraud,
               CASE WHEN regexp_replace(lower(trim(label_source)), ' +', '_', 'g')
                         IN ('chargeback', 'manual_review', 'model_approved')
                    THEN regexp_replace(lower(trim(label_source)), ' +', '_', 'g') END AS label_source,
               label_delay_hours, is_mature
        FROM fraud_labels
        WHERE transaction_id IN (SELECT transaction_id FROM ({CLEAN_PAYMENTS_SQL}) cp)
    ) l
) t
WHERE rn = 1
"""

# Current merchant profiles: latest version per merchant, category folded.
CURRENT_MERCHANT_PROFILES_SQL = """
SELECT merchant_id, merchant_name,
       CASE WHEN lower(trim(merchant_category)) IN ('retail', 'food', 'travel', 'entertainment', 'other')
            THEN lower(trim(merchant_category)) ELSE 'other' END AS merchant_category,
       merchant_risk, country, onboarded_at, updated_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY updated_at DESC) AS rn
    FROM merchant_profiles
) t
WHERE rn = 1
"""

# Latest score per transaction.
LATEST_SCORES_SQL = """
SELECT transaction_id, score_timestamp, fraud_score, risk_band, decision, reason_codes, model_version
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY score_timestamp DESC) AS rn
    FROM risk_scores
) t
WHERE rn = 1
"""
