"""Global positions, running totals and exact percentiles without a single-partition window.

An unpartitioned window sends every row to one task. Instead rows are dealt to
ranges of the full sort order, whose number adaptive execution fits to their size,
and sorted, numbered and summed inside their range before they are stored. One row
for each range, with running sums over the ranges before, gives its offset. So rows
are shuffled once. As the order ends with a unique key, a value that very many rows
share is spread over ranges like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payvigil.session import saved, ship_package

OrderKey = tuple[str, bool]  # (column, ascending)


def _summed(batches: Iterable[pa.RecordBatch], groups: list[str], sums: list[str]) -> Iterator[pa.RecordBatch]:
    """Sorted batches with running totals in place of the values of ``sums``, from 0 again for each group."""
    last, reached = None, dict.fromkeys(sums, 0)
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = np.zeros(batch.num_rows, bool)
        for name in groups:
            codes = batch.column(name).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            starts[1:] |= np.diff(codes) != 0
        run = np.cumsum(starts)
        first, end = (batch.select(groups).slice(i, 1).to_pylist() for i in (0, batch.num_rows - 1))
        for name in sums:
            values = batch.column(name)
            total = pd.Series(values.to_numpy(zero_copy_only=False)).groupby(run).cumsum().to_numpy(copy=True)
            if first == last:
                total[run == 0] += reached[name]
            reached[name] = total[-1]
            batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(total, values.type))
        last = end
        yield batch


def ordered_prefix(
    df: DataFrame,
    order: Sequence[OrderKey],
    group_cols: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    position_col: str | None = "position",
    totals: bool = False,
) -> DataFrame:
    """Add a zero-based ``position_col`` in ``order`` (per group) and inclusive running sums.

    With ``totals`` the group's row count (``_total_rows``) and the group
    total of each sum (``_total_<name>``) are added too, taken from the small
    range table, so callers need no second pass over the input.

    ``order`` must be a total order (end with a unique key). ``sums`` maps output
    names to long or double expressions whose running totals, in order and including
    the row itself, are added. All columns of ``df`` are stored once on the way, so
    callers pass only those that they need. Groups should be few: the range table has
    at most one row for each range and group, and is broadcast.
    """
    sums, group_cols = dict(sums or {}), list(group_cols)
    sort = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]
    by_group = [F.col(c) for c in group_cols]
    work = df.withColumns({f"_v_{name}": F.coalesce(expr, F.lit(0)) for name, expr in sums.items()}) if sums else df
    work = work.repartitionByRange(*by_group, *sort).sortWithinPartitions(*by_group, *sort)
    work = work.withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    if sums:
        ship_package(df.sparkSession)
        names = [f"_v_{name}" for name in sums]
        work = work.mapInArrow(lambda batches: _summed(batches, group_cols, names), work.schema)
    # The ranges are drawn from a sample, so they must be stored before two branches read them.
    work = saved(work)

    keys = [*group_cols, "_range"]
    sizes = work.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"), *[F.max_by(f"_v_{n}", "_row").alias(f"_s_{n}") for n in sums])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    extra = []
    if totals:
        extra = [F.sum("_n").over(whole).alias("_total_rows"), *[F.sum(f"_s_{n}").over(whole).alias(f"_total_{n}") for n in sums]]
    offsets = sizes.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in sums],
        *extra,
    )
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    work = work.join(F.broadcast(offsets), same).drop(*[f"_k_{k}" for k in keys])

    cols = {n: F.col(f"_off_{n}") + F.col(f"_v_{n}") for n in sums}
    if position_col:
        cols[position_col] = (F.col("_off_n") + F.col("_row")).cast("long")
    return work.withColumns(cols).drop("_range", "_row", "_off_n", *[f"_off_{n}" for n in sums], *[f"_v_{n}" for n in sums])


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    qs: Sequence[float],
    group_cols: Sequence[str] = (),
    prefix: str = "p",
    weight: str | None = None,
) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics.

    Equal values are counted first, so a value that most rows share is one row
    from then on. Running counts over the distinct values tell which of them holds
    each wanted rank. Returns one row per group with ``n`` and one column per q
    named ``{prefix}_{i}`` in the order of ``qs``. Null values are ignored.
    ``weight`` names a column that tells how many rows each row stands for.
    """
    group_cols = list(group_cols)
    keys = group_cols or ["_all"]
    rows = df.withColumn("_all", F.lit(0)) if not group_cols else df
    number = F.sum(weight) if weight else F.count(F.lit(1))
    values = rows.where(F.col(value_col).isNotNull()).groupBy(*keys, F.col(value_col).alias("_v")).agg(number.alias("_times"))
    ranked = ordered_prefix(values, [("_v", True)], keys, {"_upto": F.col("_times")}, position_col=None, totals=True)
    aggs = []
    for i, q in enumerate(qs):
        rank = (F.col("_total__upto") - 1).cast("double") * F.lit(float(q))

        def at(r: Column) -> Column:
            return F.max(F.when((r < F.col("_upto")) & (r >= F.col("_upto") - F.col("_times")), F.col("_v")))

        low, high = at(F.floor(rank)), at(F.ceil(rank))
        aggs.append((low + (high - low) * F.max(rank - F.floor(rank))).alias(f"{prefix}_{i}"))
    result = ranked.groupBy(*keys).agg(F.max("_total__upto").alias("n"), *aggs)
    return result.drop("_all") if not group_cols else result


def _event_positions_sql() -> str:
    from payvigil.operators.cleaning import CLEAN_PAYMENTS_SQL

    return f"""
SELECT transaction_id, "timestamp", row_number() OVER (ORDER BY "timestamp", transaction_id) - 1 AS position
FROM ({CLEAN_PAYMENTS_SQL}) cp
"""


# Reference SQL (DuckDB): zero-based position of every clean payment in event order.
EVENT_POSITIONS_SQL = _event_positions_sql()
