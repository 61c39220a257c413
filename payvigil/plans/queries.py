"""Named queries over a folder of feeds (``payments.parquet``, ``fraud_labels.parquet`` ...).

Every function takes ``(spark, feeds_dir)`` and returns a DataFrame. Queries
whose job stores tables write them below the session's shared root
(``spark.checkpoint.dir``) in a folder named after the query, and return the
stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.functions import timecols
from payvigil.operators import (
    backtests,
    checks,
    cleaning,
    features,
    rings,
    serving,
    stats,
    verdict_log,
    whatif,
)
from payvigil.operators.features import FEATURE_COLUMNS
from payvigil.operators.ordering import ordered_prefix
from payvigil.plans import jobs
from payvigil.session import run_root, saved
from payvigil.settings import DEFAULTS, FEATURE_NAMES
from payvigil.sources import exports, raw, schemas
from payvigil.sources.store import TableStore

SCORED_AT = DEFAULTS.extraction_time
BATCH_ID = "2025-04-02T00:00:00"
CLEAN_COLUMNS = cleaning.PAYMENT_COLUMNS + ("event_date",)
LABEL_OUT = cleaning.LABEL_COLUMNS + ("label_date",)


class Feeds:
    """Lazily derived inputs of one feeds folder (nothing is read until an action)."""

    def __init__(self, spark: SparkSession, feeds_dir: str):
        self.spark = spark
        self.dir = feeds_dir

    def raw(self, name: str) -> DataFrame:
        return raw.read_feed(self.spark, self.dir, name)

    def payments(self, reuse: bool = False) -> DataFrame:
        """Clean payments; ``reuse`` stores them for queries that would settle the feed several times."""
        clean = cleaning.clean_payments(self.raw("payments"))
        return saved(clean) if reuse else clean

    def labels(self, payments: DataFrame | None = None) -> DataFrame:
        return cleaning.clean_labels(self.raw("fraud_labels"), payments if payments is not None else self.payments())

    def latest_scores(self) -> DataFrame:
        return cleaning.latest_scores(self.raw("risk_scores"))

    def profiles(self) -> DataFrame:
        return cleaning.current_merchant_profiles(self.raw("merchant_profiles"))

    def features(self, payments: DataFrame | None = None, reuse: bool = False) -> DataFrame:
        """Features of the clean payments; ``reuse`` stores them for plans with several branches."""
        feats = features.build_features(payments if payments is not None else self.payments())
        return saved(feats) if reuse else feats


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, run_root(spark, name))


# Ingestion and stored tables -------------------------------------------------


def ingest_payments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    stored = jobs.ingest_payments(_store(spark, "ingest_payments"), Feeds(spark, feeds_dir).raw("payments"))
    return stored.select(*CLEAN_COLUMNS)


def quarantine_payments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return cleaning.quarantine_payments(Feeds(spark, feeds_dir).raw("payments"))


def ingest_labels(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    store = _store(spark, "ingest_labels")
    payments = jobs.ingest_payments(store, f.raw("payments"))
    return jobs.ingest_labels(store, f.raw("fraud_labels"), payments).select(*LABEL_OUT)


def _stored_verdicts(f: Feeds, store: TableStore) -> tuple[DataFrame, DataFrame]:
    payments = jobs.ingest_payments(store, f.raw("payments"))
    return payments, jobs.ingest_verdict_log(store, f.raw("verdict_log"), payments)


def ingest_verdict_log(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _stored_verdicts(Feeds(spark, feeds_dir), _store(spark, "ingest_verdict_log"))[1]


def repair_label_times(spark: SparkSession, feeds_dir: str, as_of: str = DEFAULTS.extraction_time) -> DataFrame:
    f, store = Feeds(spark, feeds_dir), _store(spark, "repair_label_times")
    payments, _ = _stored_verdicts(f, store)
    jobs.ingest_labels(store, f.raw("fraud_labels"), payments)
    return jobs.repair_label_times(store, as_of)


def label_arrival_curve(spark: SparkSession, feeds_dir: str, as_of: str = DEFAULTS.extraction_time) -> DataFrame:
    payments, verdicts = _stored_verdicts(Feeds(spark, feeds_dir), _store(spark, "label_arrival_curve"))
    return verdict_log.label_arrival_curve(payments, verdicts, as_of)


def current_merchant_profiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store = _store(spark, "current_merchant_profiles")
    return jobs.upsert_merchant_profiles(store, Feeds(spark, feeds_dir).raw("merchant_profiles"))


def latest_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return jobs.upsert_scores(_store(spark, "latest_scores"), Feeds(spark, feeds_dir).raw("risk_scores"))


def build_features(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store = _store(spark, "build_features")
    payments = jobs.ingest_payments(store, Feeds(spark, feeds_dir).raw("payments"))
    return jobs.build_feature_table(store, payments)


def leakage_check(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    payments = f.payments()
    return jobs.leakage_gate(_store(spark, "leakage_check"), f.features(payments), payments)


def score_payments(spark: SparkSession, feeds_dir: str, version: str = DEFAULTS.scoring_version,
                   scored_at: str = SCORED_AT) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    store = _store(spark, "score_payments")
    return jobs.score_with_weights(store, f.features(), f.raw("model_weights"), version, scored_at)


def build_review_queue(spark: SparkSession, feeds_dir: str, capacity: int = DEFAULTS.review_capacity,
                       batch_id: str = BATCH_ID) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    payments = f.payments()
    queue = jobs.build_queue(
        _store(spark, "build_review_queue"), f.latest_scores(), f.labels(payments), payments, capacity, batch_id
    )
    return queue


def append_late_payments(spark: SparkSession, feeds_dir: str, cutoff: str = "2025-03-20 00:00:00") -> DataFrame:
    f = Feeds(spark, feeds_dir)
    store = _store(spark, "append_late_payments")
    feed = f.raw("payments")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    jobs.ingest_payments(store, feed.where(F.col("received_at") <= cut))
    return jobs.append_payments(store, feed.where(F.col("received_at") > cut))


def incremental_feature_rebuild(spark: SparkSession, feeds_dir: str, cutoff: str = "2025-03-20 00:00:00") -> DataFrame:
    """Features after the rows received later than ``cutoff`` came as a batch, with what it changed."""
    store = _store(spark, "incremental_feature_rebuild")
    feed = Feeds(spark, feeds_dir).raw("payments")
    late = F.col("received_at") > F.lit(cutoff).cast("timestamp_ntz")
    jobs.build_feature_table(store, jobs.ingest_payments(store, feed.where(~late)))
    return jobs.apply_late_payments(store, feed.where(late))


# Checks ----------------------------------------------------------------------


def verify_schema(spark: SparkSession, feeds_dir: str) -> DataFrame:
    files = {"transactions": "payments", "labels": "fraud_labels", "scores": "risk_scores",
             "features": "features", "review_queue": "review_queue"}
    return checks.verify_schema(spark, {table: raw.stored_columns(spark, feeds_dir, name) for table, name in files.items()})


def init_tables(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store = _store(spark, "init_tables")
    jobs.ingest_payments(store, Feeds(spark, feeds_dir).raw("payments"))
    return jobs.init_tables(store)


def check_constraints(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return checks.check_constraints(f.raw("payments"), f.raw("fraud_labels"), f.raw("risk_scores"))


def check_unique_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return checks.check_unique_keys(f.raw("payments"), f.raw("fraud_labels"), f.raw("risk_scores"))


def check_label_references(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return checks.check_label_references(f.raw("fraud_labels"), f.raw("risk_scores"), f.raw("payments"))


def label_time_order(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    payments = f.payments()
    return checks.label_time_order(f.labels(payments), payments)


def score_band_consistency(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return checks.score_band_consistency(Feeds(spark, feeds_dir).raw("risk_scores"))


def feature_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    payments = f.payments()
    return checks.feature_report(f.features(payments), payments, FEATURE_NAMES)


# Accounts, serving and hand-over ------------------------------------------------


def link_accounts_by_device(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    payments = f.payments()
    return rings.account_rings(payments, f.labels(payments))


def recalibrate_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f, store = Feeds(spark, feeds_dir), _store(spark, "recalibrate_scores")
    return jobs.recalibrate_scores(store, f.latest_scores(), f.labels())


def publish_serving_state(spark: SparkSession, feeds_dir: str, as_of: str = "2025-03-20 00:00:00") -> DataFrame:
    store = _store(spark, "publish_serving_state")
    store.write(serving.serving_state(Feeds(spark, feeds_dir).payments(), as_of), "serving_state")
    return store.read("serving_state")


def export_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return exports.export_scores(Feeds(spark, feeds_dir).latest_scores(), f"{run_root(spark, 'export_scores')}/scores")


# Statistics and labels ---------------------------------------------------------


def transaction_stats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.transaction_stats(Feeds(spark, feeds_dir).payments())


def distinct_values(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.distinct_values(Feeds(spark, feeds_dir).payments())


# Training data -----------------------------------------------------------------


# Monitoring --------------------------------------------------------------------


def score_distribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.score_distribution(Feeds(spark, feeds_dir).latest_scores())


def score_stats(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.score_stats(Feeds(spark, feeds_dir).latest_scores())


# Rules and what-ifs --------------------------------------------------------------


def event_positions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    payments = Feeds(spark, feeds_dir).payments().select("transaction_id", "timestamp")
    return ordered_prefix(payments, [("timestamp", True), ("transaction_id", True)]).select(
        "transaction_id", "timestamp", "position"
    )


def recent_by_age(spark: SparkSession, feeds_dir: str, days: float = 3) -> DataFrame:
    return whatif.recent_by_age(Feeds(spark, feeds_dir).payments(), days)


def recent_by_quantile(spark: SparkSession, feeds_dir: str, q: float = 0.8) -> DataFrame:
    return whatif.recent_by_quantile(Feeds(spark, feeds_dir).payments(), q)


def delay_labels(spark: SparkSession, feeds_dir: str, seed: int = 42) -> DataFrame:
    return whatif.delay_labels(Feeds(spark, feeds_dir).labels(), seed)


def stale_features(spark: SparkSession, feeds_dir: str, lag_days: int = 3) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    payments = f.payments()
    return whatif.stale_features(f.features(payments), payments, lag_days)


def shift_amounts(spark: SparkSession, feeds_dir: str, multiplier: float = 10.0) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    payments = f.payments(reuse=True)
    shifted, _ = whatif.shift_amounts(f.features(payments), payments, multiplier)
    return shifted


def attach_lookahead(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    payments = f.payments()
    return whatif.attach_lookahead(f.features(payments), payments, f.labels(payments))


# Back-tests --------------------------------------------------------------------------


def backtest_feature_lag(spark: SparkSession, feeds_dir: str, lag_days: int = 3) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    payments = f.payments(reuse=True)
    feats = f.features(payments, reuse=True)
    lagged = whatif.stale_features(feats, payments, lag_days)

    def scenario(name: str, fr: DataFrame, changed) -> DataFrame:
        rep = checks.feature_report(fr.select(*FEATURE_COLUMNS), payments, FEATURE_NAMES)
        gate = checks.leakage_check(fr.select(*FEATURE_COLUMNS), payments)
        n = fr.agg(F.sum(changed).cast("long").alias("rows_changed"))
        return n.crossJoin(rep.select("stale_rows", "leaked_rows")).crossJoin(
            gate.select(F.col("status").alias("leakage_status"))
        ).select(F.lit(name).alias("scenario"), F.coalesce("rows_changed", F.lit(0)).cast("long").alias("rows_changed"),
                 "stale_rows", "leaked_rows", "leakage_status")

    return scenario("baseline", feats, F.lit(0)).unionByName(scenario("lagged", lagged, F.col("stale")))


def weekly_retraining_backtest(spark: SparkSession, feeds_dir: str, window_days: int = 28) -> DataFrame:
    store = _store(spark, "weekly_retraining_backtest")
    payments, verdicts = _stored_verdicts(Feeds(spark, feeds_dir), store)
    return backtests.weekly_retraining(jobs.build_feature_table(store, payments), verdicts, window_days)


# Models -------------------------------------------------------------------------------


def _trained(spark: SparkSession, feeds_dir: str, name: str):
    f = Feeds(spark, feeds_dir)
    store = _store(spark, name)
    payments = jobs.ingest_payments(store, f.raw("payments"))
    labels = jobs.ingest_labels(store, f.raw("fraud_labels"), payments)
    feats = jobs.build_feature_table(store, payments)
    model_root = f"{store.root}/models"
    report, winner = jobs.train_models(spark, store, model_root, payments, labels, feats)
    return store, model_root, report, winner, feats


def train_and_select_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    _, _, report, _, _ = _trained(spark, feeds_dir, "train_and_select_model")
    return report


def trained_feature_importance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _trained(spark, feeds_dir, "trained_feature_importance")[0].read("feature_ranking")


# End to end --------------------------------------------------------------------------


# Streaming ---------------------------------------------------------------------------


def _feed_stream(spark: SparkSession, feeds_dir: str, name: str, batches: int = 4) -> DataFrame:
    """A feed of ``feeds_dir`` as a file stream that comes in ``batches`` micro-batches, or one for each file if fewer.

    A micro-batch looks for its transactions among all rows before it, so with one
    for each file the work would grow with the square of their number.
    """
    files = len(raw.read_feed(spark, feeds_dir, name).inputFiles())
    stream = spark.readStream.schema(schemas.RAW[name]).option("maxFilesPerTrigger", max(1, -(-files // batches)))
    path = raw.feed_path(feeds_dir, name)
    if raw.is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(feeds_dir)
