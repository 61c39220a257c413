"""Defined results for empty tables, missing tables and feeds made of part files."""

import pytest
from pyspark.sql import functions as F
from payvigil.plans import jobs, queries
from payvigil.sources import raw, schemas
from payvigil.sources.store import TableStore


@pytest.fixture(scope="module")
def nothing(spark):
    return {name: spark.createDataFrame([], schema) for name, schema in schemas.RAW.items()}


def test_schema_check_reads_the_files(spark, data_dir, tmp_path):
    payments = raw.read_payments(spark, f"{data_dir}/sf0.001")
    payments.drop("amount", "channel").withColumnRenamed("user_id", "USER_ID").write.parquet(f"{tmp_path}/payments.parquet")
    raw.read_risk_scores(spark, f"{data_dir}/sf0.001").write.parquet(f"{tmp_path}/risk_scores.parquet")
    got = {r["table_name"]: tuple(r)[1:] for r in queries.verify_schema(spark, str(tmp_path)).collect()}
    assert got["transactions"] == ("invalid", ["amount", "channel"], 11)
    assert got["labels"] == ("missing", [], 0) and got["features"] == ("missing", [], 0)
    assert got["scores"][0] == "valid"


def test_missing_tables_are_created_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.createDataFrame([], schemas.LABELS).unionByName(
        spark.range(3).select(F.col("id").cast("string").alias("transaction_id")), allowMissingColumns=True), "labels")
    first = {r["table_name"]: (r["created"], r["rows"]) for r in jobs.init_tables(store).collect()}
    assert first == {"transactions": (1, 0), "labels": (0, 3), "features": (1, 0), "scores": (1, 0), "review_queue": (1, 0)}
    assert {r["created"] for r in jobs.init_tables(store).collect()} == {0}
    assert store.read("features").schema["amount"].dataType == schemas.FEATURES["amount"].dataType
