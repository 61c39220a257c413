"""Typed reads of the raw feeds.

Every feed is read with its declared schema, so a file whose physical types
drift fails at read time instead of flowing on with inferred types.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from payvigil.sources import schemas


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the raw feed ``name`` (payments, fraud_labels, ...) under ``root``."""
    return spark.read.schema(schemas.RAW[name]).parquet(feed_path(root, name))


def stored_columns(spark: SparkSession, root: str, name: str) -> list[str] | None:
    """The columns that the feed's files really have, or None where there is no such feed."""
    try:
        return spark.read.parquet(feed_path(root, name)).columns
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path, in any store that Spark reads, is a folder of part files."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def read_payments(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "payments")


def read_fraud_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "fraud_labels")


def read_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "risk_scores")


def read_merchant_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "merchant_profiles")


def read_model_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "model_weights")
