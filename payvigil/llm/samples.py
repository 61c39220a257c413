"""Small samples of large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(table: DataFrame, key: str, count: int, rows: int) -> DataFrame:
    """About ``rows`` of the table's ``count`` rows, twice as many at most, picked by a hash of ``key``.

    No task sees more than its own share before the limit.
    """
    share = min(1 << 30, -(-(rows << 30) // max(1, count)))
    return table.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share).limit(2 * rows)
