"""Fraud rings: accounts connected through shared devices, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.session import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected to, for both ends of the links ``a``-``b``.

    In each round a node takes the smallest root among its neighbours, and then
    the root of that root, so that long chains shorten by half or more. Rounds end
    when no root changes. Every table stays distributed.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("root")))
    while True:
        near = edges.join(roots, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        step = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("higher"))
        moved = materialize(step.join(above, "root", "left").select("node", "old", F.least("root", "higher").alias("root")))
        roots = moved.select("node", "root")
        if moved.where("root != old").isEmpty():
            return roots


def account_rings(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """The ring of each user with its numbers of users, devices, payments and known frauds.

    Two users are linked if payments of both name the same device, at any time. A
    ring is named after its smallest user; a user who shares no device is a ring
    of one. A device links all its users to the smallest of them, so a device
    shared by very many costs one link each.
    """
    frauds = labels.where("is_fraud = 1").select("transaction_id", F.lit(1).alias("fraud"))
    used = materialize(
        payments.select("transaction_id", "user_id", "device_id").join(frauds, "transaction_id", "left")
        .groupBy("user_id", "device_id").agg(F.count("*").alias("payments"), F.count("fraud").alias("frauds")))
    devices = used.groupBy("device_id").agg(F.min("user_id").alias("first_user"))
    links = used.join(devices, "device_id").where("user_id != first_user").select(F.col("user_id").alias("a"), F.col("first_user").alias("b"))
    groups = connected_groups(links)

    users = used.groupBy("user_id").agg(F.sum("payments").alias("payments"), F.sum("frauds").alias("frauds"))
    owned = devices.groupBy(F.col("first_user").alias("user_id")).agg(F.count("*").alias("devices"))
    ring = F.coalesce("root", "user_id").alias("ring_id")
    members = materialize(
        users.join(owned, "user_id", "left").join(groups, F.col("user_id") == F.col("node"), "left")
        .select("user_id", ring, "payments", "frauds", "devices"))
    totals = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_users"), F.coalesce(F.sum("devices"), F.lit(0)).alias("ring_devices"),
        F.sum("payments").alias("ring_payments"), F.sum("frauds").alias("ring_frauds"))
    return members.select("user_id", "ring_id").join(totals, "ring_id").select(
        "user_id", "ring_id", "ring_users", "ring_devices", "ring_payments", "ring_frauds")
