"""Deterministic pseudo-random draws from identifiers.

``unit_hash(text)`` reads the first eight hex digits of ``md5(text)`` as an
integer and divides by 2^32, giving a value in [0, 1) that every engine with
md5 reproduces exactly. It replaces random draws so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(text: Column) -> Column:
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("double") / F.lit(4294967296.0)


def keyed_unit_hash(prefix: str, key: str | Column) -> Column:
    """``unit_hash(prefix || key)``."""
    k = F.col(key) if isinstance(key, str) else key
    return unit_hash(F.concat(F.lit(prefix), k))
