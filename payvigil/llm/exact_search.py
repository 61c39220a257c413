"""Exact search for the largest inner products with a table of pivot distances.

Vectors get one more coordinate that makes them all equally long, and queries
get a zero there, so that the largest inner product with a query is the smallest
distance to it. Distances to a few dozen pivot vectors are computed once and
stored beside each vector. For a query, the largest difference between its own
and a vector's pivot distances bounds their distance from below, hence the inner
product from above. Candidates are evaluated in the order of that bound, until
it falls below the k-th best product found: no other vector can then belong to
the result.

Vectors and queries travel in blocks of bounded size. Each pair of blocks is one
unit of work, and returns at most k rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payvigil.session import shared_root, ship_package

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
BLOCK = "id long, ids binary, vectors binary, pivots binary"


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Rows without an id or a vector, or with a null or non-finite component, are left out.
    """
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def _padded(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


class PivotTable:
    """Distances to fixed vectors, after the coordinate that makes all vectors equally long."""

    def __init__(self, rows: np.ndarray, longest: float, count: int):
        self.longest = longest
        picked, far = [0], np.full(len(rows), np.inf)
        points = self.lift(rows)
        while len(picked) < min(count, len(rows)):  # the next pivot is the one farthest from all before
            far = np.minimum(far, ((points - points[picked[-1]]) ** 2).sum(axis=1))
            picked.append(int(far.argmax()))
        self.points = points[picked]

    def lift(self, rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest - (rows**2).sum(axis=1)))
        return np.concatenate([rows, rest[:, None]], axis=1)

    def level(self, queries: np.ndarray) -> np.ndarray:
        """Queries keep their length: only then does a distance follow from the inner product alone."""
        return np.pad(queries, ((0, 0), (0, 1)))

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        square = (lifted**2).sum(axis=1)[:, None] + (self.points**2).sum(axis=1) - 2 * lifted @ self.points.T
        return np.sqrt(np.maximum(0, square))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, query_pivots: np.ndarray, vectors: np.ndarray,
                  ids: np.ndarray, pivots: np.ndarray, longest: float, k: int, first: int = 256
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, product) places of each query's k best in this block, ties to the smaller id."""
    bound = np.zeros((len(queries), len(vectors)), np.float32)
    for p in range(pivots.shape[1]):
        np.maximum(bound, np.abs(query_pivots[:, p, None] - pivots[None, :, p]), out=bound)
    lengths = (queries.astype(float) ** 2).sum(axis=1)
    slack = 1e-3 * np.sqrt(longest) + 1e-3  # distances are kept as 32-bit numbers
    found = []
    for q in range(len(queries)):
        nearest = bound[q]
        products = np.full(len(vectors), -np.inf)
        done, size, kth = np.zeros(len(vectors), bool), min(first, len(vectors)), -np.inf
        reach = np.inf
        while True:
            # Candidates whose bound still allows a product of kth or more, the smallest bounds first.
            left = np.flatnonzero((nearest <= reach) & ~done)
            if not len(left):
                break
            if len(left) > size:
                left = left[np.argpartition(nearest[left], size - 1)[:size]]
            products[left] = vectors[left] @ queries[q]
            products[left[ids[left] == query_ids[q]]] = -np.inf
            done[left] = True
            seen = products[done]
            if len(seen) >= k:
                kth = np.partition(seen, len(seen) - k)[len(seen) - k]
                if np.isfinite(kth):
                    reach = np.sqrt(max(0.0, lengths[q] + longest - 2 * kth)) + slack
            size *= 8
        top = np.flatnonzero(products >= kth) if np.isfinite(kth) else np.flatnonzero(np.isfinite(products))
        top = top[np.lexsort((ids[top], -products[top]))[:k]]
        found.append((np.full(len(top), q), top, products[top]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_inner_products(vectors: DataFrame, is_query, k: int = 20, pivots: int = 32) -> DataFrame:
    """The ``k`` largest inner products of each query row with all rows of another ``vec_id``.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers; vectors of other
    lengths are compared as if they ended in zeros), and ``is_query`` is a
    condition on it. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores rank by ``vec_id``. A repeated row takes part as
    often as it stands there, as a candidate; as a query it counts once.
    Products are exact up to 2^53.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    ship_package(spark)
    square = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v)
    shape = vectors.agg(F.max(F.size("vector")), F.max(square)).first()
    width, longest = int(shape[0] or 0), float(shape[1] or 0)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(16 * pivots).collect()
    rows = np.zeros((max(1, len(sample)), width))
    for i, r in enumerate(sample):
        rows[i, : len(r["vector"])] = r["vector"]
    table = PivotTable(rows, longest, pivots)
    kind = np.float32 if longest < 1 << 24 else np.float64  # every partial sum stays a whole number

    def in_blocks(size: int, place):
        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number, waiting = TaskContext.get().partitionId() << 32, []

            def block() -> pa.RecordBatch:
                together = pa.Table.from_batches(waiting).combine_chunks()
                x = _padded(together.column(1).chunk(0), width)
                parts = (number, together.column(0).to_numpy().tobytes(), x.astype(kind).tobytes(),
                         table.distances(place(x)).astype(np.float32).tobytes())
                return pa.RecordBatch.from_arrays([pa.array([v]) for v in parts], names=["id", "ids", "vectors", "pivots"])

            for batch in batches:
                for at in range(0, batch.num_rows, size):
                    part = batch.slice(at, size)
                    if waiting and sum(b.num_rows for b in waiting) + part.num_rows > size:
                        yield block()
                        number, waiting = number + 1, []
                    waiting.append(part)
            if waiting:
                yield block()

        return gather

    data = vectors.select("vec_id", "vector").coalesce(max(1, spark.sparkContext.defaultParallelism))
    stored = data.mapInArrow(in_blocks(BLOCK_VECTORS, table.lift), BLOCK).checkpoint()
    asked = vectors.where(is_query).dropDuplicates(["vec_id", "vector"]).select("vec_id", "vector")
    asked = asked.mapInArrow(in_blocks(BLOCK_QUERIES, table.level), BLOCK).checkpoint()
    # Block numbers only, one for each few thousand vectors.
    numbers = [r["id"] for r in stored.select("id").collect()]
    query_numbers = [r["id"] for r in asked.select("id").collect()]
    every = lambda ids: F.explode(F.from_json(F.lit(str(ids)), "array<long>"))
    left = asked.select(F.col("id").alias("q"), every(numbers).alias("v"), F.col("ids").alias("query_ids"),
                        F.col("vectors").alias("queries"), F.col("pivots").alias("query_pivots"))
    right = stored.select(every(query_numbers).alias("q"), F.col("id").alias("v"), "ids", "vectors", "pivots")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(j)[i].as_py() for j, name in enumerate(batch.schema.names)}
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                matrix = lambda name, n, t: np.frombuffer(row[name], t).reshape(n, -1)
                q, v, score = best_in_block(
                    matrix("queries", len(query_ids), kind), query_ids, matrix("query_pivots", len(query_ids), np.float32),
                    matrix("vectors", len(ids), kind), ids, matrix("pivots", len(ids), np.float32), longest, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[q]), pa.array(ids[v]), pa.array(score.astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

    pairs = left.join(right, ["q", "v"]).select("query_ids", "queries", "query_pivots", "ids", "vectors", "pivots")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
