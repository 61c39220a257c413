"""Point-in-time window primitives over an event stream.

Event order is (``sec``, ``tie``): whole epoch seconds, then a unique text id.
``prior(key, W)`` holds the rows with the same key that come earlier in event
order and whose time is at least ``t - W``; the row itself is excluded and
earlier rows of the same second are included.

Spark frames cannot express that bound on two sort keys, and scan a sliding frame
anew for each row. Look-backs therefore sort the rows of a key by time and find the
ends of each frame by binary search, a batch of rows at a time.

Skew: a single key (a busy merchant, a shared device, an automated account) may
hold a large share of all rows. Partitions are therefore (key, time bucket). What
lies before a bucket comes from copies of the rows that its look-backs reach, or
from small tables of one row for each bucket, so one key spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from payvigil.functions import history
from payvigil.session import ship_package

M = 1 << 21
_HALF = M // 2


def _looking_back(
    df: DataFrame,
    key: str,
    reach: int,
    needed: Sequence[str],
    figures: Callable[[history.Rows], dict],
    types: Mapping[str, str],
    bucket_seconds: int,
    sec: str,
    tie: str,
    older: DataFrame | None = None,
    keep_first: str | None = None,
) -> DataFrame:
    """``df`` with ``figures`` (of ``types``) over rows of the same key that are at most ``reach`` seconds older.

    Rows are shuffled once, by key and time bucket. A row also goes to the later
    buckets that its age still reaches, there with the ``needed`` columns only.
    ``older`` adds rows to buckets (``_bk``) that need them at any age.
    """
    ship_package(df.sparkSession)
    home = F.floor(F.col(sec) / F.lit(int(bucket_seconds))).cast("long")
    last = F.floor((F.col(sec) + reach) / F.lit(int(bucket_seconds))).cast("long")
    copies = df.withColumn("_bk", F.explode(F.sequence(home, last))).withColumn("_own", F.col("_bk") == home)
    needed = {key, sec, tie, *needed}
    rows = copies.select("_bk", "_own", *[F.col(c) if c in needed else F.when(F.col("_own"), F.col(c)).alias(c) for c in df.columns])
    if older is not None:
        rows = rows.unionByName(older.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    schema = StructType([StructField(f.name, f.dataType) for f in df.schema])
    for name, kind in types.items():
        schema = schema.add(name, kind)
    columns = schema.names

    def compute(batches):
        return history.with_history(batches, [key, "_bk"], sec, reach, figures, keep_first, "_own", columns)

    ordered = rows.repartition(key, "_bk").sortWithinPartitions(key, "_bk", sec, tie)
    return ordered.mapInArrow(compute, schema)


def _last_seen(
    df: DataFrame, key: str, seen: str, previous: str, reach: int, bucket_seconds: int, sec: str, tie: str
) -> DataFrame:
    """Rows older than ``reach`` that a time bucket needs to know the past of a key.

    These are the key's last row before the bucket, and for each value of ``seen``
    in the bucket, the last row before it with that value.
    """
    home = F.floor(F.col(sec) / F.lit(int(bucket_seconds))).cast("long")
    last = df.groupBy(key, seen, home.alias("_at")).agg(F.max(F.struct(sec, tie, previous)).alias("_last"))

    def next_bucket(*keys: str) -> Column:
        later = Window.partitionBy(*keys).orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
        return F.min("_at").over(later)

    newest = F.col("_last") == F.max("_last").over(Window.partitionBy(key, "_at"))
    wanted = last.select(
        key, seen, "_last.*", F.array_distinct(F.array(F.when(newest, next_bucket(key)), next_bucket(key, seen))).alias("_to"))
    near = F.floor((F.col(sec) + reach) / F.lit(int(bucket_seconds)))
    return wanted.withColumn("_bk", F.explode("_to")).where(F.col("_bk") > near).drop("_to")


def trailing_summary(
    df: DataFrame,
    key: str,
    counts: Mapping[str, int],
    value: str,
    width: int,
    distinct: Mapping[str, tuple[str, int]],
    seen: str,
    previous: str,
    past: DataFrame | None = None,
    sec: str = "_sec",
    tie: str = "transaction_id",
    blocks: int = 2,
    bucket_seconds: int = 28 * 86400,
) -> DataFrame:
    """Add what the earlier rows of a key say, from one shuffle.

    * ``counts`` maps an output to the width in seconds of its ``prior(key, W)``;
    * ``mean`` and ``std`` (population) of ``value`` over ``prior(key, width)``, null
      without earlier rows; ``std`` is exactly 0 where all values are equal;
    * ``distinct`` maps an output to a column and a width, and counts its values;
    * ``is_new``: no earlier row of the key, of any age, had this value of ``seen``;
    * ``before``: ``previous`` of the key's previous row, of any age.

    ``past`` may name a table with the same rows that costs less to read twice.
    ``blocks`` values are merged to a block, as many blocks to a larger one, and so
    on, so means and spreads are exact for amounts of any size.
    """
    reach = max(width, *counts.values(), *[w for _, w in distinct.values()])

    def figures(rows: history.Rows) -> dict:
        mean, std = rows.mean_and_deviation(value, width, blocks)
        return {**{name: rows.count(w) for name, w in counts.items()}, "mean": mean, "std": std,
                **{name: rows.count_distinct(c, w) for name, (c, w) in distinct.items()},
                "is_new": rows.is_first(seen), "before": rows.previous(previous)}

    types = {**dict.fromkeys(counts, "long"), "mean": "double", "std": "double", **dict.fromkeys(distinct, "long"),
             "is_new": "boolean", "before": df.schema[previous].dataType}
    older = _last_seen(df if past is None else past, key, seen, previous, reach, bucket_seconds, sec, tie)
    needed = [value, seen, previous, *[c for c, _ in distinct.values()]]
    return _looking_back(df, key, reach, needed, figures, types, bucket_seconds, sec, tie, older, keep_first=seen)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    values: Mapping[str, Column],
    inclusive: bool = True,
) -> DataFrame:
    """Add running totals of ``values`` per ``keys`` in ``order`` (ascending, a total order).

    ``bucket`` must never decrease along ``order`` (a time bucket of the
    leading sort key). Bucket totals get running offsets on a small table and
    rows add their in-bucket running sums, so a key with a large share of all
    rows is spread over many tasks. ``inclusive`` counts the row itself.
    """
    keys = list(keys)
    work = df.withColumn("_bk", bucket)
    for name, expr in values.items():
        work = work.withColumn(f"_v_{name}", expr)
    totals = work.groupBy(*keys, "_bk").agg(*[F.sum(f"_v_{n}").alias(f"_s_{n}") for n in values])
    earlier = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_bk",
        *[F.coalesce(F.sum(f"_s_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in values],
    )
    work = work.join(offsets, keys + ["_bk"], "inner")
    upper = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    out = work.withColumns(
        {
            n: F.col(f"_o_{n}") + F.coalesce(F.sum(f"_v_{n}").over(within), F.lit(0))
            for n in values
        }
    )
    return out.drop("_bk", *[f"_v_{n}" for n in values], *[f"_o_{n}" for n in values])


def prior_totals(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    sec: str = "_sec",
    tie: str = "transaction_id",
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Add, per row, totals of ``values`` over all earlier rows (event order) with the same keys.

    No time limit; time buckets split a hot key (see ``running_totals``).
    """
    bucket = F.floor(F.col(sec) / F.lit(int(bucket_seconds))).cast("long")
    return running_totals(df, keys, bucket, [sec, tie], values, inclusive=False)


def with_event_ord(df: DataFrame, key: str, sec: str = "_sec", tie: str = "transaction_id", out: str = "_ord") -> DataFrame:
    """``sec * M + seq`` with ``seq`` the position by id among rows of the same key and second.

    Fails where more than ``M / 2`` rows share a key and a second, as frames would then be wrong.
    """
    seq = F.row_number().over(Window.partitionBy(key, sec).orderBy(tie)) - 1
    seq = F.when(seq < _HALF, seq).otherwise(F.raise_error(F.lit(f"more than {_HALF} rows share one {key} and second")).cast("int"))
    return df.withColumn(out, F.col(sec) * F.lit(M) + seq)


def sweep_prior_count(
    df: DataFrame,
    key: str,
    width: int,
    out: str,
    distinct: str | None = None,
    sec: str = "_sec",
    tie: str = "transaction_id",
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Add ``out``: the rows (or distinct ``distinct`` values) in ``prior(key, width)``, in linear time."""
    def figures(rows: history.Rows) -> dict:
        return {out: rows.count_distinct(distinct, width) if distinct else rows.count(width)}

    return _looking_back(df, key, width, [distinct] if distinct else [], figures, {out: "long"}, bucket_seconds, sec, tie)


def previous_value(
    df: DataFrame,
    key: str,
    value: str,
    out: str,
    sec: str = "_sec",
    tie: str = "transaction_id",
    bucket_seconds: int = 7 * 86400,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in event order, of any age."""
    b = F.floor(F.col(sec) / F.lit(int(bucket_seconds))).cast("long")
    work = df.withColumn("_bk", b)
    last = work.groupBy(key, "_bk").agg(
        F.max_by(F.col(value), F.struct(F.col(sec), F.col(tie))).alias("_last")
    )
    prev_bucket = last.select(
        key,
        "_bk",
        F.lag("_last").over(Window.partitionBy(key).orderBy("_bk")).alias("_prev_bucket"),
    )
    work = work.join(prev_bucket, [key, "_bk"], "inner")
    within = Window.partitionBy(key, "_bk").orderBy(sec, tie)
    first_in_bucket = F.row_number().over(within) == 1
    result = work.withColumn(
        out,
        F.when(first_in_bucket, F.col("_prev_bucket")).otherwise(F.lag(value).over(within)),
    )
    return result.drop("_bk", "_prev_bucket")
