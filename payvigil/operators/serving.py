"""Recent history of every user, merchant and device, published for scoring live payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.functions import timecols
from payvigil.settings import DAY, HOUR, WEEK


def serving_state(payments: DataFrame, as_of: str) -> DataFrame:
    """One row for each user, merchant and device with a payment before ``as_of``.

    Payments from ``as_of`` on never count. Look-backs of an hour, a day and a week
    include their first moment. The last payment, of any age, gives time and city.
    ``known_devices`` lists all devices of a user, and is null for others.
    Sets are counted in two steps, so no task holds all users of a busy merchant.
    """
    end = timecols.ntz_literal(as_of)
    past = payments.where(F.col("timestamp") < end)

    def since(seconds: int) -> Column:
        return F.col("timestamp") >= timecols.look_back_start(end, seconds)

    kinds = ("user", "merchant", "device")
    entity = F.explode(F.array(*[F.struct(F.lit(k).alias("entity_type"), F.col(f"{k}_id").alias("entity_id")) for k in kinds]))
    rows = past.select("*", entity.alias("_e")).select("*", "_e.*").drop("_e")
    key = ["entity_type", "entity_id"]
    amount = F.when(since(WEEK), F.col("amount"))
    last = F.max(F.struct("timestamp", "transaction_id", "location_city"))
    figures = rows.groupBy(*key).agg(
        F.count_if(since(HOUR)).alias("txn_count_1h"), F.count_if(since(DAY)).alias("txn_count_24h"),
        F.coalesce(F.avg(amount), F.lit(0.0)).alias("avg_amount_7d"),
        F.when(F.min(amount) < F.max(amount), F.stddev_pop(amount)).otherwise(0.0).alias("std_amount_7d"), last.alias("_last"))
    met = rows.where(since(DAY)).groupBy(*key).agg(
        F.count_distinct("merchant_id").alias("merchants_24h"), F.count_distinct("user_id").alias("users_24h"))
    devices = past.select(F.lit("user").alias("entity_type"), F.col("user_id").alias("entity_id"), "device_id").distinct().groupBy(*key).agg(
        F.array_sort(F.collect_list("device_id")).alias("known_devices"))
    return figures.join(met, key, "left").join(devices, key, "left").select(
        *key, "txn_count_1h", "txn_count_24h", F.coalesce("merchants_24h", F.lit(0)).alias("merchants_24h"),
        F.coalesce("users_24h", F.lit(0)).alias("users_24h"), "avg_amount_7d", "std_amount_7d",
        F.col("_last.timestamp").alias("last_timestamp"), F.col("_last.location_city").alias("last_city"), "known_devices")


def _serving_sql(as_of: str = "2025-03-20 00:00:00") -> str:
    from payvigil.operators.cleaning import CLEAN_PAYMENTS_SQL

    return f"""
WITH p AS (SELECT * FROM ({CLEAN_PAYMENTS_SQL}) c WHERE "timestamp" < TIMESTAMP '{as_of}'),
e AS (
    SELECT 'user' AS entity_type, user_id AS entity_id, * FROM p
    UNION ALL SELECT 'merchant', merchant_id, * FROM p
    UNION ALL SELECT 'device', device_id, * FROM p
),
f AS (
    SELECT *, "timestamp" >= TIMESTAMP '{as_of}' - INTERVAL 1 HOUR AS h, "timestamp" >= TIMESTAMP '{as_of}' - INTERVAL 1 DAY AS d,
           "timestamp" >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY AS w,
           row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY "timestamp" DESC, transaction_id DESC) AS rn
    FROM e
)
SELECT entity_type, entity_id,
       count(*) FILTER (WHERE h) AS txn_count_1h, count(*) FILTER (WHERE d) AS txn_count_24h,
       count(DISTINCT merchant_id) FILTER (WHERE d) AS merchants_24h, count(DISTINCT user_id) FILTER (WHERE d) AS users_24h,
       coalesce(avg(amount) FILTER (WHERE w), 0) AS avg_amount_7d,
       CASE WHEN min(amount) FILTER (WHERE w) < max(amount) FILTER (WHERE w) THEN stddev_pop(amount) FILTER (WHERE w) ELSE 0 END AS std_amount_7d,
       max("timestamp") AS last_timestamp, max(location_city) FILTER (WHERE rn = 1) AS last_city,
       CASE WHEN entity_type = 'user' THEN list_sort(list(DISTINCT device_id)) END AS known_devices
FROM f GROUP BY entity_type, entity_id
"""


# Reference SQL (DuckDB): serving state as of 20 March 2025.
SERVING_STATE_SQL = _serving_sql()
