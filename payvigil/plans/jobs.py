"""Batch jobs: each reads feeds or stored tables, writes stored tables, and returns what it wrote.

Tables live in a ``TableStore`` under a root folder (normally below the
cluster's shared ``spark.checkpoint.dir``). Every write is a new committed
version, so a rerun replaces rather than appends, and a job that stops
half-way leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.operators import calibration, checks, cleaning, datasets, features, modeling, review, scoring, updates, verdict_log
from payvigil.operators.features import FEATURE_COLUMNS
from payvigil.session import materialize
from payvigil.sources import models as model_io
from payvigil.sources import schemas
from payvigil.sources.store import TableStore

DERIVED_TABLES = ("labels", "features", "scores", "review_queue")


class EmptyInputError(ValueError):
    """Raised before anything is replaced when a feed is empty or unreadable."""


def _require_rows(df: DataFrame, what: str) -> None:
    try:
        empty = df.limit(1).count() == 0
    except Exception as exc:  # an unreadable feed must not replace stored tables
        raise EmptyInputError(f"{what} cannot be read: {exc}") from exc
    if empty:
        raise EmptyInputError(f"{what} is empty")


def stored_payments(store: TableStore) -> DataFrame:
    """Clean payments as stored (with the ``received_at`` of each kept copy)."""
    return store.read("transactions")


def ingest_payments(store: TableStore, raw_payments: DataFrame) -> DataFrame:
    """Settle, validate and store payments by event date; quarantine the rest.

    Returns the stored clean table. The feed is read and settled once for both outputs.
    """
    clean, quarantine = cleaning.split_payments(raw_payments, keep_received_at=True)
    store.write(quarantine, "payments_quarantine")
    store.write(clean, "transactions", partition_by="event_date")
    return stored_payments(store)


def ingest_labels(store: TableStore, raw_labels: DataFrame, payments: DataFrame) -> DataFrame:
    """Store one current verdict per clean payment by label date; set orphans aside and count them."""
    store.write(cleaning.orphan_labels(raw_labels, payments), "labels_orphans")
    store.write(store.read("labels_orphans").agg(F.count("*").alias("orphans")), "labels_report")
    store.write(cleaning.clean_labels(raw_labels, payments), "labels", partition_by="label_date")
    return store.read("labels")


def ingest_verdict_log(store: TableStore, log: DataFrame, payments: DataFrame) -> DataFrame:
    """Store the verdicts of the case system's log; its unusable lines go to a quarantine with their reason."""
    store.write(verdict_log.unusable_lines(log, payments), "verdict_log_quarantine")
    store.write(verdict_log.log_verdicts(log, payments), "verdicts")
    return store.read("verdicts")


def repair_label_times(store: TableStore, as_of: str) -> DataFrame:
    """Update the stored labels with the times of the stored verdicts."""
    store.write(verdict_log.repair_labels(store.read("labels"), store.read("verdicts"), as_of), "labels_repaired")
    repaired = store.read("labels_repaired")
    store.write(repaired.drop("repaired").withColumn("label_date", F.to_date("label_timestamp")), "labels", partition_by="label_date")
    return repaired


def init_tables(store: TableStore) -> DataFrame:
    """Create the stored tables that are missing, empty and typed; existing ones stay as they are."""
    rows = []
    for name, schema in schemas.STORED.items():
        created = not store.exists(name)
        if created:
            store.write(store.spark.createDataFrame([], schema), name)
        rows.append((name, sorted(schemas.REQUIRED_COLUMNS[name]), int(created), store.read(name).count()))
    return store.spark.createDataFrame(rows, "table_name string, required_columns array<string>, created int, rows bigint")


def upsert_merchant_profiles(store: TableStore, versions: DataFrame) -> DataFrame:
    """Merge profile versions into the stored current-profile table (order-independent)."""
    incoming = versions.select(*[f.name for f in schemas.MERCHANT_PROFILES.fields])
    if store.exists("merchant_profiles"):
        incoming = store.read("merchant_profiles", schemas.MERCHANT_PROFILES).unionByName(incoming)
    store.write(cleaning.current_merchant_profiles(incoming), "merchant_profiles")
    return store.read("merchant_profiles", schemas.MERCHANT_PROFILES)


def upsert_scores(store: TableStore, run: DataFrame) -> DataFrame:
    """Merge a scoring run into the stored scores: the latest score of each id wins."""
    incoming = run.select(*cleaning.SCORE_COLUMNS)
    if store.exists("scores"):
        incoming = store.read("scores", schemas.SCORES).unionByName(incoming)
    store.write(cleaning.latest_scores(incoming), "scores")
    return store.read("scores", schemas.SCORES)


def build_feature_table(store: TableStore, payments: DataFrame, gate: bool = True) -> DataFrame:
    """Write features partitioned by feature date, then run the leakage gate.

    The gate's report is written before it can stop the run.
    """
    feats = features.build_features(payments).withColumn("feature_date", F.to_date("feature_timestamp"))
    store.write(feats, "features", partition_by="feature_date")
    stored = store.read("features").select(*FEATURE_COLUMNS)
    if gate:
        leakage_gate(store, stored, payments)
    return stored


def leakage_gate(store: TableStore, feats: DataFrame, payments: DataFrame) -> DataFrame:
    report = checks.leakage_check(feats, payments)
    store.write(report, "leakage_report")
    stored = store.read("leakage_report")
    checks.enforce_leakage_gate(stored.first())
    return stored


def recalibrate_scores(store: TableStore, scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit each version's calibration curve, save it below ``calibration/`` for later runs, and store calibrated scores."""
    scores = materialize(scores)
    curves = calibration.fit_calibration(scores, labels)
    for version, curve in curves.items():
        curve.write().overwrite().save(f"{store.root}/calibration/{version}")
    store.write(calibration.recalibrate(scores, curves), "calibrated_scores")
    return store.read("calibrated_scores")


def score_with_weights(
    store: TableStore, feats: DataFrame, weights: DataFrame, version: str, scored_at: str
) -> DataFrame:
    """Replace the scores table with a run of the stored logistic model ``version``."""
    scoring.require_version(weights, version)
    store.write(scoring.logistic_score(feats, weights, version, scored_at), "scores")
    return store.read("scores", schemas.SCORES)


def build_queue(
    store: TableStore,
    scores: DataFrame,
    labels: DataFrame | None,
    payments: DataFrame,
    capacity: int,
    batch_id: str,
) -> DataFrame:
    cands = review.review_candidates(scores, labels, payments)
    store.write(review.build_review_queue(cands, capacity, batch_id), "review_queue")
    return store.read("review_queue", schemas.REVIEW_QUEUE)


def reload_replace(spark: SparkSession, store: TableStore, raw_payments: DataFrame) -> DataFrame:
    """Replace transactions with the clean payments of the feed and empty the derived tables.

    Fails before anything is replaced when the feed is empty or unreadable.
    Returns (table_name, rows) for the five stored tables.
    """
    _require_rows(raw_payments, "payment feed")
    clean = cleaning.clean_payments(raw_payments, keep_received_at=True)
    store.write(clean, "transactions", partition_by="event_date")
    for name in DERIVED_TABLES:
        store.write(spark.createDataFrame([], schemas.STORED[name]), name)
    return table_counts(spark, store)


def table_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    parts = []
    for name in ("transactions",) + DERIVED_TABLES:
        df = store.read(name, schemas.STORED[name] if name != "transactions" else None)
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_payments(store: TableStore, batch: DataFrame) -> DataFrame:
    """Append a batch of raw payments to the stored clean table and rebuild features.

    The stored rows keep the ``received_at`` of their kept copy, so settling
    the union again applies the same rules as a full load: a later copy
    replaces an id, an invalid later copy removes it, and re-appending the
    same batch changes nothing. Features are rebuilt over the whole table
    because a late event changes the history of later ones.
    """
    stored = stored_payments(store).select(*[f.name for f in schemas.PAYMENTS.fields])
    merged = cleaning.clean_payments(stored.unionByName(batch.select(*stored.columns)), keep_received_at=True)
    store.write(merged, "transactions", partition_by="event_date")
    return build_feature_table(store, stored_payments(store))


def apply_late_payments(store: TableStore, batch: DataFrame) -> DataFrame:
    """Bring stored payments and features up to date with a batch of raw payments, whatever its order.

    Only features that the batch can affect are computed anew, from the rows they
    depend on; all others are carried over. Returns the stored features with
    ``change``: ``added``, ``changed`` or ``unchanged`` by this run.

    The changed places are stored before the payments and cleared after the
    features. A run that stops in between leaves them behind, and the next one,
    with the same batch or another, finishes their features too.
    """
    stored = stored_payments(store)
    columns = [f.name for f in schemas.PAYMENTS.fields]
    batch = batch.select(*columns)
    clean, rejected = updates.settle_batch(stored, store.read("payments_quarantine"), batch)
    store.write(clean, "settled_batch")
    clean = store.read("settled_batch")
    ids = batch.select("transaction_id").distinct()
    places = updates.payment_changes(stored.join(ids, "transaction_id", "left_semi"), clean)
    if store.exists("changed_places"):
        places = places.unionByName(store.read("changed_places")).distinct()
    store.write(places, "changed_places")

    others = store.read("payments_quarantine").join(ids, "transaction_id", "left_anti")
    store.write(others.unionByName(rejected), "payments_quarantine")
    store.write(updates.replace_rows(stored, ids, clean, "transaction_id"), "transactions", partition_by="event_date")
    payments, places = stored_payments(store), store.read("changed_places")

    old = store.read("features")
    store.write(updates.affected_payments(payments, places), "affected_payments")
    affected = store.read("affected_payments")
    store.write(updates.rebuilt_features(payments, affected), "rebuilt_features")
    rebuilt = store.read("rebuilt_features")
    store.write(updates.feature_changes(old, rebuilt), "feature_changes")
    gone = affected.union(places.select("transaction_id")).distinct()
    dated = rebuilt.withColumn("feature_date", F.to_date("feature_timestamp"))
    store.write(updates.replace_rows(old, gone, dated, "transaction_id"), "features", partition_by="feature_date")
    feats = store.read("features").select(*FEATURE_COLUMNS)
    leakage_gate(store, feats, payments)
    store.write(places.limit(0), "changed_places")
    return updates.update_by_key(feats, store.read("feature_changes"), "transaction_id", {"change": F.lit("unchanged")})


def train_models(
    spark: SparkSession,
    store: TableStore,
    model_root: str,
    payments: DataFrame,
    labels: DataFrame,
    feats: DataFrame,
    maturity_days: int = 7,
    production_name: str = "production_model_v1",
) -> tuple[DataFrame, str]:
    """Build the training set, split it, train and compare candidates, save them and the winner.

    Writes the training summary, the evaluation report, the features by
    importance, and the production model's scores of the test rows as given
    before it is saved; returns (evaluation report, winner name).
    """
    data = datasets.temporal_split(datasets.training_set(payments, labels, feats, maturity_days))
    store.write(data, "training_split")
    split = store.read("training_split")
    store.write(datasets.split_summary(split), "training_report")
    report, fitted, winner, production = modeling.train_and_select(split)
    store.write(modeling.rank_features(spark, fitted, winner), "feature_ranking")
    test = split.where(F.col("split") == "test")
    store.write(modeling.predict(production, test).select("transaction_id", "fraud_score"), "test_scores")
    for name, model in fitted.items():
        model_io.save_model(model, f"{model_root}/candidates/{name}")
    model_io.save_model(production, f"{model_root}/{production_name}")
    store.write(report, "evaluation_report")
    return store.read("evaluation_report"), winner
