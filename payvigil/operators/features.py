"""The 13 point-in-time model features of every clean payment.

Per payment, from the history strictly before it in event order
(timestamp, transaction_id):

* user_txn_count_1h / _24h: payments of the user in the last hour / day;
* user_avg_amount_7d and user_amount_zscore_7d: mean of the user's amounts in
  the last 7 days (0 if none) and the payment's z-score against them (0 with
  fewer than two amounts or no spread);
* user_unique_merchants_24h: distinct merchants of the user in the last day;
* merchant_txn_count_1h: payments at the merchant in the last hour;
* device_user_count_24h: distinct users of the device in the last day;
* is_new_device_for_user: the user never used the device before;
* city_change_flag_24h: the user's previous payment, of any age, was in
  another city (case-insensitive); 0 on the first payment;
* amount, hour_of_day, is_weekend, is_international from the payment itself.

``feature_timestamp`` equals the event time. The path is the same whatever the
sizes of the keys. Rows are shuffled once by merchant, once by device and once by
user, each time with the features so far, so no results are joined by id and
disk use stays in proportion to the payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.functions import timecols
from payvigil.operators import windows
from payvigil.settings import DAY, FEATURE_NAMES, HOUR, WEEK

FEATURE_COLUMNS = ("transaction_id", "feature_timestamp") + FEATURE_NAMES


def build_features(
    payments: DataFrame,
    user_blocks: int = 2,
    merchant_bucket_seconds: int = DAY,
    device_bucket_seconds: int = 2 * WEEK,
    history_bucket_seconds: int = 4 * WEEK,
) -> DataFrame:
    """Features of every row of ``payments`` (clean payments: whole-second times, no null keys)."""
    base = payments.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        "user_id",
        "merchant_id",
        "device_id",
        "amount",
        "location_city",
        "is_international",
        timecols.epoch_seconds("timestamp").alias("_sec"),
    )
    rows = windows.sweep_prior_count(
        base, "merchant_id", HOUR, "merchant_txn_count_1h", bucket_seconds=merchant_bucket_seconds
    )
    rows = windows.sweep_prior_count(
        rows, "device_id", DAY, "_d_users", distinct="user_id", bucket_seconds=device_bucket_seconds
    )
    rows = windows.trailing_summary(
        rows,
        "user_id",
        {"user_txn_count_1h": HOUR, "user_txn_count_24h": DAY},
        "amount",
        WEEK,
        distinct={"_u_merchants": ("merchant_id", DAY)},
        seen="device_id",
        previous="location_city",
        past=base,
        blocks=user_blocks,
        bucket_seconds=history_bucket_seconds,
    ).withColumn("timestamp", timecols.from_epoch_seconds("_sec"))
    return rows.select(
        "transaction_id",
        F.col("timestamp").alias("feature_timestamp"),
        F.col("user_txn_count_1h").cast("long"),
        F.col("user_txn_count_24h").cast("long"),
        F.coalesce(F.col("mean"), F.lit(0.0)).alias("user_avg_amount_7d"),
        F.when(F.col("std") > 0, (F.col("amount") - F.col("mean")) / F.col("std"))
        .otherwise(F.lit(0.0))
        .alias("user_amount_zscore_7d"),
        F.col("_u_merchants").cast("long").alias("user_unique_merchants_24h"),
        F.col("merchant_txn_count_1h").cast("long"),
        F.col("_d_users").cast("long").alias("device_user_count_24h"),
        F.col("is_new").cast("int").alias("is_new_device_for_user"),
        F.when(F.col("before").isNull(), F.lit(0))
        .otherwise((F.lower("before") != F.lower("location_city")).cast("int"))
        .alias("city_change_flag_24h"),
        "amount",
        timecols.hour_of_day("timestamp").alias("hour_of_day"),
        timecols.is_weekend("timestamp").alias("is_weekend"),
        "is_international",
    )


def _features_sql() -> str:
    from payvigil.operators.cleaning import CLEAN_PAYMENTS_SQL

    return f"""
WITH cp AS (
    SELECT *, CAST(epoch("timestamp") AS BIGINT) AS sec FROM ({CLEAN_PAYMENTS_SQL}) c
),
u AS (
    SELECT a.transaction_id,
           count(b.transaction_id) FILTER (WHERE b.sec >= a.sec - 3600) AS c1h,
           count(b.transaction_id) FILTER (WHERE b.sec >= a.sec - 86400) AS c24h,
           count(DISTINCT b.merchant_id) FILTER (WHERE b.sec >= a.sec - 86400) AS m24h,
           count(b.transaction_id) AS n7,
           avg(b.amount) AS avg7,
           stddev_pop(b.amount) AS std7,
           min(b.amount) AS min7,
           max(b.amount) AS max7
    FROM cp a LEFT JOIN cp b
      ON a.user_id = b.user_id AND b.sec >= a.sec - 604800
     AND (b.sec < a.sec OR (b.sec = a.sec AND b.transaction_id < a.transaction_id))
    GROUP BY a.transaction_id
),
m AS (
    SELECT a.transaction_id, count(b.transaction_id) AS mc1h
    FROM cp a LEFT JOIN cp b
      ON a.merchant_id = b.merchant_id AND b.sec >= a.sec - 3600
     AND (b.sec < a.sec OR (b.sec = a.sec AND b.transaction_id < a.transaction_id))
    GROUP BY a.transaction_id
),
d AS (
    SELECT a.transaction_id, count(DISTINCT b.user_id) AS du24h
    FROM cp a LEFT JOIN cp b
      ON a.device_id = b.device_id AND b.sec >= a.sec - 86400
     AND (b.sec < a.sec OR (b.sec = a.sec AND b.transaction_id < a.transaction_id))
    GROUP BY a.transaction_id
),
h AS (
    SELECT transaction_id,
           row_number() OVER (PARTITION BY user_id, device_id ORDER BY sec, transaction_id) AS pair_rn,
           lag(lower(location_city)) OVER (PARTITION BY user_id ORDER BY sec, transaction_id) AS prev_city
    FROM cp
)
SELECT cp.transaction_id,
       cp."timestamp" AS feature_timestamp,
       u.c1h AS user_txn_count_1h,
       u.c24h AS user_txn_count_24h,
       coalesce(u.avg7, 0.0) AS user_avg_amount_7d,
       CASE WHEN u.n7 >= 2 AND u.max7 > u.min7 THEN (cp.amount - u.avg7) / u.std7 ELSE 0.0 END
           AS user_amount_zscore_7d,
       u.m24h AS user_unique_merchants_24h,
       m.mc1h AS merchant_txn_count_1h,
       d.du24h AS device_user_count_24h,
       CASE WHEN h.pair_rn = 1 THEN 1 ELSE 0 END AS is_new_device_for_user,
       CASE WHEN h.prev_city IS NULL THEN 0 WHEN h.prev_city <> lower(cp.location_city) THEN 1 ELSE 0 END
           AS city_change_flag_24h,
       cp.amount,
       CAST(hour(cp."timestamp") AS INTEGER) AS hour_of_day,
       CASE WHEN isodow(cp."timestamp") >= 6 THEN 1 ELSE 0 END AS is_weekend,
       cp.is_international
FROM cp JOIN u USING (transaction_id) JOIN m USING (transaction_id)
        JOIN d USING (transaction_id) JOIN h USING (transaction_id)
"""


# Reference SQL (DuckDB) for the features of every clean payment, as self-joins.
FEATURES_SQL = _features_sql()
