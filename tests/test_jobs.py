from pyspark.sql import functions as F

from payvigil.operators import cleaning, features
from payvigil.plans import jobs
from payvigil.sources import raw
from payvigil.sources.store import TableStore
from tests.conftest import assert_same


def test_append_equals_full_rebuild_and_is_idempotent(spark, data_dir, tmp_path):
    feed = raw.read_payments(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, str(tmp_path / "store"))
    cut = F.lit("2025-03-20 00:00:00").cast("timestamp_ntz")
    jobs.ingest_payments(store, feed.where(F.col("received_at") <= cut))
    batch = feed.where(F.col("received_at") > cut)
    jobs.append_payments(store, batch)
    again = jobs.append_payments(store, batch)
    expected = features.build_features(cleaning.clean_payments(feed)).toPandas()
    assert_same(again, expected, "transaction_id")


def test_reload_replace_empties_derived_tables(spark, data_dir, tmp_path):
    feed = raw.read_payments(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, str(tmp_path / "store"))
    payments = jobs.ingest_payments(store, feed)
    jobs.build_feature_table(store, payments)
    counts = {r["table_name"]: r["rows"] for r in jobs.reload_replace(spark, store, feed).collect()}
    assert counts["transactions"] == cleaning.clean_payments(feed).count()
    assert all(counts[t] == 0 for t in ("labels", "features", "scores", "review_queue"))
    assert store.read("features").columns[:2] == ["transaction_id", "feature_timestamp"]


def test_reload_refuses_empty_input(spark, data_dir, tmp_path):
    feed = raw.read_payments(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, str(tmp_path / "store"))
    jobs.ingest_payments(store, feed)
    try:
        jobs.reload_replace(spark, store, feed.limit(0))
    except jobs.EmptyInputError:
        assert store.read("transactions").count() > 0
        return
    raise AssertionError("empty input must fail before replacing")
