"""Clean-up rules for enumerated text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payvigil.settings import CATEGORIES, LABEL_SOURCES


def trim_spaces(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col)


def lower_trim(c: str | Column) -> Column:
    return F.lower(trim_spaces(c))


def upper_trim(c: str | Column) -> Column:
    return F.upper(trim_spaces(c))


def label_source(c: str | Column) -> Column:
    """Trim, lower-case, inner spaces to underscores; unknown values become null."""
    v = F.regexp_replace(lower_trim(c), " +", "_")
    return F.when(v.isin(*LABEL_SOURCES), v)


def profile_category(c: str | Column) -> Column:
    """Trim and lower-case; a value outside the known categories becomes ``other``."""
    v = lower_trim(c)
    return F.when(v.isin(*CATEGORIES), v).otherwise(F.lit("other"))
