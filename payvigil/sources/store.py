"""Stored tables with an atomic switch between versions.

A table is a folder of versions ``v00000001``, ``v00000002``, ...; a version
becomes current once its Parquet write has committed (``_SUCCESS``), so a
reader sees either the old or the new table, never a half-written one, and a
job that dies mid-write leaves the previous version current. Rerunning a job
writes a new version with the same rows, which makes reruns idempotent.
Versions written earlier by the same store object are removed after a switch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payvigil.session import shuffles_dropped

class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}

    # Hadoop file system access (works for local, HDFS and object stores).
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def _versions(self, name: str) -> list[str]:
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("v") and leaf[1:].isdigit():
                out.append(leaf)
        return sorted(out)

    def _committed(self, name: str, version: str) -> bool:
        fs, p = self._fs_path(f"{self.root}/{name}/{version}/_SUCCESS")
        return bool(fs.exists(p))

    def current_path(self, name: str) -> str | None:
        for version in reversed(self._versions(name)):
            if self._committed(name, version):
                return f"{self.root}/{name}/{version}"
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: str | None = None,
    ) -> str:
        """Write ``df`` as the next version of ``name`` and make it current."""
        versions = self._versions(name)
        nxt = int(versions[-1][1:]) + 1 if versions else 1
        path = f"{self.root}/{name}/v{nxt:08d}"
        writer_df = df
        if partition_by:
            # Co-locate each partition value in few files; AQE splits a skewed value.
            writer_df = df.hint("rebalance", partition_by)
        writer = writer_df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        with shuffles_dropped(self.spark):
            writer.parquet(path)
        previous = self._written.get(name, [])
        for old in previous:
            fs, p = self._fs_path(old)
            if fs.exists(p):
                fs.delete(p, True)
        self._written[name] = [path]
        return path

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"stored table {name!r} has no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def columns(self, name: str) -> list[str] | None:
        path = self.current_path(name)
        if path is None:
            return None
        return self.spark.read.parquet(path).columns
