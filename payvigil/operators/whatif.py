"""What-if transforms for back-testing models and monitors on real data.

Each returns new DataFrames; stored tables are never edited in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.functions import hashing, timecols
from payvigil.operators import windows
from payvigil.operators.features import FEATURE_COLUMNS
from payvigil.operators.ordering import exact_percentiles, ordered_prefix
from payvigil.settings import WEEK


def recent_by_age(payments: DataFrame, days: float = 3) -> DataFrame:
    """Payments at or after the newest event time minus ``days``.

    With a non-negative ``days`` the newest payment always qualifies; for a
    negative one the last max(1, floor(n / 10)) payments in event order are
    taken instead when nothing qualifies.
    """
    p = payments.select("transaction_id", "timestamp")
    newest = p.agg(F.max("timestamp").alias("_newest"))
    cutoff = F.timestamp_add("SECOND", F.lit(-int(round(days * 86400))), F.col("_newest"))
    tagged = p.crossJoin(F.broadcast(newest)).withColumn("_in", F.col("timestamp") >= cutoff)
    if days >= 0:
        return tagged.where("_in").select("transaction_id", "timestamp")
    ranked = ordered_prefix(tagged, [("timestamp", True), ("transaction_id", True)], position_col="_pos")
    stats = tagged.agg(F.count(F.lit(1)).alias("_n"), F.count_if("_in").alias("_k"))
    ranked = ranked.crossJoin(F.broadcast(stats))
    fallback = F.col("_pos") >= F.col("_n") - F.greatest(F.lit(1), F.floor(F.col("_n") / 10))
    keep = F.when(F.col("_k") > 0, F.col("_in")).otherwise(fallback)
    return ranked.where(keep).select("transaction_id", "timestamp")


def recent_by_quantile(payments: DataFrame, q: float = 0.8) -> DataFrame:
    """Payments whose epoch second is at or above the exact ``q``-quantile of event times."""
    p = payments.select("transaction_id", "timestamp", timecols.epoch_seconds("timestamp").alias("_sec"))
    cut = exact_percentiles(p, "_sec", [q]).select(F.col("p_0").alias("_cut"))
    return p.crossJoin(F.broadcast(cut)).where(F.col("_sec") >= F.col("_cut")).select("transaction_id", "timestamp")


def delay_labels(labels: DataFrame, seed: int = 42) -> DataFrame:
    """Push max(1, floor(n / 2)) verdicts, picked by a hash of the id, 7 to 14 days later.

    The picked verdicts are those with the smallest h(seed:id), ties by id.
    ``is_mature`` is left as stored; ``added_days`` is 0 for the others.
    """
    base = labels.select(
        "transaction_id", "label_timestamp", "is_fraud", "label_source", "label_delay_hours", "is_mature"
    ).withColumn("_r", hashing.keyed_unit_hash(f"{seed}:", "transaction_id"))
    ranked = ordered_prefix(base, [("_r", True), ("transaction_id", True)], position_col="_pos", totals=True)
    picked = F.col("_pos") < F.greatest(F.lit(1), F.floor(F.col("_total_rows") / 2))
    added = F.when(
        picked, F.lit(7.0) + F.lit(7.0) * hashing.keyed_unit_hash(f"days:{seed}:", "transaction_id")
    ).otherwise(F.lit(0.0))
    out = ranked.withColumn("added_days", added)
    return out.select(
        "transaction_id",
        timecols.add_seconds("label_timestamp", F.floor(F.col("added_days") * 86400)).alias("label_timestamp"),
        "is_fraud",
        "label_source",
        (F.col("label_delay_hours") + F.col("added_days") * 24.0).alias("label_delay_hours"),
        "is_mature",
        "added_days",
    )


_VELOCITY = (
    "user_txn_count_1h",
    "user_txn_count_24h",
    "user_avg_amount_7d",
    "user_amount_zscore_7d",
    "user_unique_merchants_24h",
    "merchant_txn_count_1h",
    "device_user_count_24h",
)


def stale_features(features: DataFrame, payments: DataFrame, lag_days: int = 3) -> DataFrame:
    """Features of the last ``lag_days`` made stale, as if the feature job lagged behind."""
    sel = recent_by_age(payments, lag_days).select("transaction_id", F.col("timestamp").alias("_pts"), F.lit(1).alias("_sel"))
    j = features.join(sel, "transaction_id", "left")
    hit = F.col("_sel").isNotNull()
    changes = {
        "feature_timestamp": F.when(hit, F.timestamp_add("DAY", F.lit(-int(lag_days)), F.col("_pts"))).otherwise(
            F.col("feature_timestamp")
        )
    }
    for c in _VELOCITY:
        zero = F.lit(0.0) if dict(features.dtypes)[c] == "double" else F.lit(0).cast("long")
        changes[c] = F.when(hit, zero).otherwise(F.col(c))
    for c in ("is_new_device_for_user", "city_change_flag_24h"):
        changes[c] = F.when(hit, F.lit(1)).otherwise(F.col(c))
    return j.withColumns(changes).select(*FEATURE_COLUMNS, hit.cast("int").alias("stale"))


def shift_amounts(
    features: DataFrame, payments: DataFrame, multiplier: float = 10.0, q: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Inflate amounts and velocity features of the latest events (at or after the ``q`` time quantile).

    Returns (shifted features with ``shifted``, payments with the same amounts multiplied).
    """
    sel = recent_by_quantile(payments, q).select("transaction_id", F.lit(1).alias("_sel"))
    m = F.lit(float(multiplier))
    fj = features.join(sel, "transaction_id", "left")
    hit = F.col("_sel").isNotNull()

    def bump(c: str, by) -> object:
        return F.when(hit, F.col(c) + by).otherwise(F.col(c))

    shifted = fj.withColumns(
        {
            "amount": F.when(hit, F.col("amount") * m).otherwise(F.col("amount")),
            "user_avg_amount_7d": F.when(hit, F.col("user_avg_amount_7d") * m).otherwise(F.col("user_avg_amount_7d")),
            "user_amount_zscore_7d": bump("user_amount_zscore_7d", F.lit(4.0)),
            "user_txn_count_24h": bump("user_txn_count_24h", F.lit(4)),
            "user_txn_count_1h": bump("user_txn_count_1h", F.lit(2)),
            "merchant_txn_count_1h": bump("merchant_txn_count_1h", F.lit(2)),
            "user_unique_merchants_24h": bump("user_unique_merchants_24h", F.lit(1)),
        }
    ).select(*FEATURE_COLUMNS, hit.cast("int").alias("shifted"))
    pj = payments.join(sel, "transaction_id", "left")
    new_payments = pj.withColumn(
        "amount", F.when(F.col("_sel").isNotNull(), F.col("amount") * m).otherwise(F.col("amount"))
    ).drop("_sel")
    return shifted, new_payments


def attach_lookahead(
    features: DataFrame, payments: DataFrame, labels: DataFrame, bucket_seconds: int = WEEK
) -> DataFrame:
    """Add ``future_fraud_count``: the user's labeled fraud payments strictly later in event order.

    A deliberately leaking audit column (never a model input): the user's
    fraud total minus the running total up to and including the payment;
    0 for a payment that has no verdict itself.
    """
    base = payments.select(
        "transaction_id", "user_id", timecols.epoch_seconds("timestamp").alias("_sec")
    ).join(labels.select("transaction_id", "is_fraud"), "transaction_id", "left")
    fraud = F.coalesce((F.col("is_fraud") == 1).cast("long"), F.lit(0).cast("long"))
    base = base.withColumn("_fraud", fraud)
    prior = windows.prior_totals(base, ["user_id"], {"_before": F.col("_fraud")}, bucket_seconds=bucket_seconds)
    totals = base.groupBy("user_id").agg(F.sum("_fraud").alias("_total"))
    later = F.col("_total") - F.col("_before") - F.col("_fraud")
    future = prior.join(totals, "user_id").select(
        "transaction_id",
        F.when(F.col("is_fraud").isNull(), F.lit(0)).otherwise(later).cast("long").alias("future_fraud_count"),
    )
    return features.join(future, "transaction_id", "left").select(
        *FEATURE_COLUMNS, F.coalesce(F.col("future_fraud_count"), F.lit(0).cast("long")).alias("future_fraud_count")
    )


def _ctes() -> tuple[str, str, str]:
    from payvigil.operators.cleaning import CLEAN_LABELS_SQL, CLEAN_PAYMENTS_SQL
    from payvigil.operators.features import FEATURES_SQL

    return CLEAN_PAYMENTS_SQL, CLEAN_LABELS_SQL, FEATURES_SQL


_CP, _CL, _FE = _ctes()


def _h(text: str) -> str:
    return f"(('0x' || substr(md5({text}), 1, 8))::BIGINT / 4294967296.0)"


# Reference SQL (DuckDB): payments of the last 3 days before the newest event.
RECENT_BY_AGE_SQL = f"""
SELECT transaction_id, "timestamp" FROM ({_CP}) cp
WHERE "timestamp" >= (SELECT max("timestamp") FROM ({_CP}) x) - INTERVAL 3 DAY
"""

# Reference SQL (DuckDB): payments at or after the 0.8 quantile of event seconds.
RECENT_BY_QUANTILE_SQL = f"""
SELECT transaction_id, "timestamp" FROM ({_CP}) cp
WHERE epoch("timestamp") >= (SELECT quantile_cont(epoch("timestamp"), 0.8) FROM ({_CP}) x)
"""

# Reference SQL (DuckDB): half of the verdicts moved 7 to 14 days later (seed 42).
DELAY_LABELS_SQL = f"""
WITH r AS (
    SELECT *, row_number() OVER (ORDER BY {_h("'42:' || transaction_id")}, transaction_id) - 1 AS pos,
           count(*) OVER () AS n
    FROM ({_CL}) cl
), a AS (
    SELECT *, CASE WHEN pos < greatest(1, n // 2) THEN 7 + 7 * {_h("'days:42:' || transaction_id")} ELSE 0.0 END
                  AS added_days
    FROM r
)
SELECT transaction_id,
       label_timestamp + to_seconds(CAST(floor(added_days * 86400) AS BIGINT)) AS label_timestamp,
       is_fraud, label_source, label_delay_hours + added_days * 24 AS label_delay_hours, is_mature, added_days
FROM a
"""

# Reference SQL (DuckDB): features of the last 3 days made stale.
STALE_FEATURES_SQL = f"""
SELECT fe.transaction_id,
       CASE WHEN s.transaction_id IS NULL THEN fe.feature_timestamp ELSE s."timestamp" - INTERVAL 3 DAY END AS feature_timestamp,
       CASE WHEN s.transaction_id IS NULL THEN fe.user_txn_count_1h ELSE 0 END AS user_txn_count_1h,
       CASE WHEN s.transaction_id IS NULL THEN fe.user_txn_count_24h ELSE 0 END AS user_txn_count_24h,
       CASE WHEN s.transaction_id IS NULL THEN fe.user_avg_amount_7d ELSE 0.0 END AS user_avg_amount_7d,
       CASE WHEN s.transaction_id IS NULL THEN fe.user_amount_zscore_7d ELSE 0.0 END AS user_amount_zscore_7d,
       CASE WHEN s.transaction_id IS NULL THEN fe.user_unique_merchants_24h ELSE 0 END AS user_unique_merchants_24h,
       CASE WHEN s.transaction_id IS NULL THEN fe.merchant_txn_count_1h ELSE 0 END AS merchant_txn_count_1h,
       CASE WHEN s.transaction_id IS NULL THEN fe.device_user_count_24h ELSE 0 END AS device_user_count_24h,
       CASE WHEN s.transaction_id IS NULL THEN fe.is_new_device_for_user ELSE 1 END AS is_new_device_for_user,
       CASE WHEN s.transaction_id IS NULL THEN fe.city_change_flag_24h ELSE 1 END AS city_change_flag_24h,
       fe.amount, fe.hour_of_day, fe.is_weekend, fe.is_international,
       CASE WHEN s.transaction_id IS NULL THEN 0 ELSE 1 END AS stale
FROM ({_FE}) fe LEFT JOIN ({RECENT_BY_AGE_SQL}) s USING (transaction_id)
"""

# Reference SQL (DuckDB): recent amounts and velocity features inflated (multiplier 10).
SHIFT_AMOUNTS_SQL = f"""
SELECT fe.transaction_id, fe.feature_timestamp,
       fe.user_txn_count_1h + CASE WHEN s.transaction_id IS NULL THEN 0 ELSE 2 END AS user_txn_count_1h,
       fe.user_txn_count_24h + CASE WHEN s.transaction_id IS NULL THEN 0 ELSE 4 END AS user_txn_count_24h,
       fe.user_avg_amount_7d * CASE WHEN s.transaction_id IS NULL THEN 1.0 ELSE 10.0 END AS user_avg_amount_7d,
       fe.user_amount_zscore_7d + CASE WHEN s.transaction_id IS NULL THEN 0.0 ELSE 4.0 END AS user_amount_zscore_7d,
       fe.user_unique_merchants_24h + CASE WHEN s.transaction_id IS NULL THEN 0 ELSE 1 END AS user_unique_merchants_24h,
       fe.merchant_txn_count_1h + CASE WHEN s.transaction_id IS NULL THEN 0 ELSE 2 END AS merchant_txn_count_1h,
       fe.device_user_count_24h, fe.is_new_device_for_user, fe.city_change_flag_24h,
       fe.amount * CASE WHEN s.transaction_id IS NULL THEN 1.0 ELSE 10.0 END AS amount,
       fe.hour_of_day, fe.is_weekend, fe.is_international,
       CASE WHEN s.transaction_id IS NULL THEN 0 ELSE 1 END AS shifted
FROM ({_FE}) fe LEFT JOIN ({RECENT_BY_QUANTILE_SQL}) s USING (transaction_id)
"""

# Reference SQL (DuckDB): features plus each labeled payment's count of the user's later fraud.
ATTACH_LOOKAHEAD_SQL = f"""
WITH j AS (
    SELECT cp.transaction_id, cp.user_id, cp."timestamp", cl.is_fraud
    FROM ({_CP}) cp LEFT JOIN ({_CL}) cl USING (transaction_id)
), f AS (
    SELECT a.transaction_id,
           CASE WHEN a.is_fraud IS NULL THEN 0 ELSE
             (SELECT count(*) FROM j b WHERE b.user_id = a.user_id AND b.is_fraud = 1
                AND (b."timestamp" > a."timestamp" OR (b."timestamp" = a."timestamp" AND b.transaction_id > a.transaction_id)))
           END AS future_fraud_count
    FROM j a
)
SELECT fe.*, f.future_fraud_count FROM ({_FE}) fe JOIN f USING (transaction_id)
"""
