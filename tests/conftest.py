import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

FEEDS = ("payments", "fraud_labels", "risk_scores", "merchant_profiles", "model_weights", "verdict_log")


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("payvigil-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="payvigil-test-ckpt-"))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def assert_same(spark_df, expected: pd.DataFrame, key, rtol=1e-9, atol=1e-9):
    """Compare a Spark result with expected rows, matched on ``key``, floats with a tolerance."""
    got = spark_df.toPandas()
    keys = [key] if isinstance(key, str) else list(key)
    assert len(got) == len(expected), (len(got), len(expected))
    got = got.sort_values(keys).reset_index(drop=True)
    exp = expected[list(got.columns)].sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], exp[c]
        if a.dtype.kind in "fiub" and b.dtype.kind in "fiub":
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rtol, atol=atol, equal_nan=True)
        else:
            ok = (a.astype(str) == b.astype(str)).to_numpy()
        assert ok.all(), f"column {c}: {int((~ok).sum())} rows differ, e.g. {a[~ok].head(3).tolist()} vs {b[~ok].head(3).tolist()}"
