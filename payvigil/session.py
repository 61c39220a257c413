"""Session helpers: a configured SparkSession, the shared storage root, shipped code."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "payvigil", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and zone-less time semantics pinned to UTC."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, the same for every application.

    Stored tables, models and streaming checkpoints live below it, beside the
    random subfolder that Spark makes for each application's own checkpoints.
    When the setting is absent, a local-mode session (tests, a laptop) gets one
    temporary folder for its lifetime; any other master must name a folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            root = _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="payvigil-")
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_root(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's stored tables below the shared root."""
    return "/".join([shared_root(spark), "payvigil", *parts])


def run_root(spark: SparkSession, name: str) -> str:
    """A new folder for the tables of one run, so that no run sees another's."""
    return job_root(spark, "runs", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where one intermediate result feeds several branches of a plan: the
    branches then read the checkpoint instead of re-planning (and
    recomputing) the whole upstream plan, and a lost executor only costs the
    tasks after it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Writes made within it remove their shuffle files once they are done.

    Spark otherwise keeps these until the driver collects garbage, so a job of
    several writes holds the shuffles of all of them on the executors' disks.
    """
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)


def saved(df: DataFrame, name: str = "saved") -> DataFrame:
    """``df`` written as Parquet below the shared root and read back, for a large table that feeds several branches.

    It takes a fraction of a checkpoint's disk, each branch reads only the
    columns it needs, and joins are planned with its real size.
    """
    folder = run_root(df.sparkSession, name)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Functions given to pandas and Arrow operators are pickled by reference, so
    executors must be able to import ``payvigil``; this zips the installed
    package and adds it with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="payvigil-pkg-")
    archive = os.path.join(folder, "payvigil.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
