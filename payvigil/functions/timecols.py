"""Time arithmetic on ``timestamp_ntz`` columns.

All clocks are zone-less. Epoch values are measured from an NTZ epoch literal
with ``timestamp_diff``, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970-01-01 (fractions cut toward the past)."""
    micros = epoch_micros(c)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def epoch_micros(c: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col_of(c))


def from_epoch_seconds(c: str | Column) -> Column:
    """NTZ timestamp at ``c`` whole seconds after the epoch."""
    return F.timestamp_add("SECOND", col_of(c), F.expr(_EPOCH))


def trunc_to_second(c: str | Column) -> Column:
    """Cut an NTZ timestamp down to whole seconds, keeping the NTZ type."""
    return from_epoch_seconds(epoch_seconds(c))


def add_seconds(ts: str | Column, seconds: str | Column) -> Column:
    return F.timestamp_add("SECOND", col_of(seconds), col_of(ts))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Signed fractional hours from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(3.6e9)


def days_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(8.64e10)


def ntz_literal(value: str) -> Column:
    """An NTZ timestamp literal from ISO text such as ``2025-04-02 00:00:00``."""
    return F.lit(value).cast("timestamp_ntz")


def look_back_start(end: str | Column, seconds: int) -> Column:
    """First moment of a look-back of ``seconds`` that ends at ``end``; payments at that moment belong to it."""
    return add_seconds(end, F.lit(-int(seconds)))


def iso_text(c: str | Column) -> Column:
    """ISO text in UTC, such as ``2025-04-02T00:00:00+00:00``, with six more digits where there is a fraction."""
    text = col_of(c).cast("string")
    fraction = F.when(F.length(text) > 19, F.rpad(F.substring(text, 20, 7), 7, "0")).otherwise("")
    return F.concat(F.replace(F.substring(text, 1, 19), F.lit(" "), F.lit("T")), fraction, F.lit("+00:00"))


def hour_of_day(c: str | Column) -> Column:
    return F.hour(col_of(c)).cast("int")


def is_weekend(c: str | Column) -> Column:
    """1 on Saturday or Sunday (``weekday`` is 0 on Monday)."""
    return (F.weekday(col_of(c)) >= 5).cast("int")
