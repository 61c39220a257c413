"""Nearest vectors by a block matrix join: products of 8-bit tiles decide which pairs are measured.

Each vector is rounded to whole numbers from -127 to 127 times a step of its
own. The product of two tiles of such codes gives every inner product up to an
error that follows from the lengths of what rounding cut off, and so a lower
bound for every distance. Only pairs whose bound lies within the query's k-th
smallest distance so far are measured on the original vectors and offered to the
query's heap. No pair within the true k nearest can fail that test, so the
result is exact.

The searched vectors stay where they are stored. Queries travel to them in
rounds of bounded size, and each round's result is written before the next.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payvigil.llm.samples import hashed_sample
from payvigil.llm.vectors import as_matrix
from payvigil.session import run_root, ship_package

#: Components of all queries of one round, about 40 MB with their codes.
ROUND_COMPONENTS = 1 << 22
#: Vectors that give each query its first limit.
SAMPLE = 4096
STRIP = 1024


class Tile:
    """Vectors with their 8-bit codes and what is needed to bound the error of a product."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.step = np.maximum(np.abs(rows).max(axis=1, initial=0), 1e-300) / 127
        self.codes = np.rint(rows / self.step[:, None]).astype(np.int8)
        rounded = self.codes * self.step[:, None]
        self.square = (rows**2).sum(axis=1)
        self.length, self.rounded = np.sqrt(self.square), np.sqrt((rounded**2).sum(axis=1))
        self.cut = np.sqrt(((rows - rounded) ** 2).sum(axis=1))

    def part(self, which: slice) -> Tile:
        out = object.__new__(Tile)
        out.__dict__.update({name: value[which] for name, value in self.__dict__.items()})
        return out

    def least_squares_to(self, other: Tile) -> np.ndarray:
        """A lower bound for the squared distance of each own vector to each of ``other``."""
        # Sums of so many products of codes are whole numbers that 32-bit floats hold exactly.
        kind = np.float32 if self.codes.shape[1] * 127 * 127 < 1 << 24 else np.float64
        product = self.codes.astype(kind) @ other.codes.astype(kind).T
        most = product * self.step[:, None] * other.step + np.outer(self.rounded, other.cut) + np.outer(self.cut, other.length)
        total = self.square[:, None] + other.square
        return total - 2 * most - 1e-9 * total  # the last term covers the rounding of this very line


def first_limits(queries: np.ndarray, ids: np.ndarray, sample: np.ndarray, sample_ids: np.ndarray, k: int) -> np.ndarray:
    """For each query, a distance within which the sample alone has ``k`` vectors (infinite without them)."""
    out = np.full(len(queries), np.inf)
    if len(sample) < k:
        return out
    squares = (sample**2).sum(axis=1)
    for at in range(0, len(queries), STRIP):
        part = queries[at : at + STRIP]
        total = (part**2).sum(axis=1)[:, None] + squares
        far = np.maximum(0, total - 2 * part @ sample.T) + 1e-9 * total
        far[ids[at : at + STRIP, None] == sample_ids] = np.inf
        out[at : at + STRIP] = np.sqrt(np.partition(far, k - 1, axis=1)[:, k - 1])
    return out


class Nearest:
    """The ``k`` nearest vectors of each query among those offered so far, in heaps with the farthest on top."""

    def __init__(self, queries: Tile, ids: np.ndarray, limits: np.ndarray, k: int):
        self.queries, self.ids, self.limits, self.k = queries, ids, limits.copy(), k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]

    def offer(self, rows: np.ndarray, ids: np.ndarray) -> None:
        vectors = Tile(rows)
        for at in range(0, len(self.ids), STRIP):
            part = slice(at, at + STRIP)
            bound = self.queries.part(part).least_squares_to(vectors)
            q, v = np.nonzero(bound <= (self.limits[part] ** 2)[:, None])
            for first in range(0, len(q), 1 << 16):
                self._measure(q[first : first + (1 << 16)] + at, v[first : first + (1 << 16)], rows, ids)

    def _measure(self, q: np.ndarray, v: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> None:
        far = np.sqrt(((self.queries.rows[q] - rows[v]) ** 2).sum(axis=1))
        near = (far <= self.limits[q]) & (self.ids[q] != ids[v])
        for query, distance, name in zip(q[near].tolist(), far[near].tolist(), ids[v[near]].tolist(), strict=True):
            heap, entry = self.heaps[query], (-distance, -name)
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.k:
                self.limits[query] = min(self.limits[query], -heap[0][0])

    def found(self) -> pa.RecordBatch:
        rows = [(query, -name, -distance) for query, heap in zip(self.ids.tolist(), self.heaps, strict=True)
                for distance, name in heap]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
            names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of another ``vec_id`` for each query row, by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``vector`` without nulls (see
    ``usable_vectors``), and ``is_query`` is a condition on it. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance in
    double precision; equal distances rank by ``vec_id``. Zero vectors take no
    part. Shorter vectors are compared as if they ended in zeros. A repeated row
    is found as often as it stands there; of several query rows with one
    ``vec_id``, the smallest vector asks. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select("vec_id", "vector").where(F.exists("vector", lambda v: v != 0))
    asked = vectors.where(is_query)
    width, count = vectors.agg(F.max(F.size("vector")), F.count("*")).first()
    width = width or 1
    rounds = -(-asked.count() * width // ROUND_COMPONENTS) or 1
    sample = hashed_sample(vectors, "vec_id", count, SAMPLE).toArrow().combine_chunks()

    def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        if not table.num_rows:
            return np.zeros(0, np.int64), np.zeros((0, width))
        return table["vec_id"].to_numpy(), as_matrix(table["vector"].combine_chunks(), width)

    sample_ids, sample_rows = unpacked(sample)
    folder = run_root(spark, "nearest")
    for number in range(rounds):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == number).groupBy("vec_id").agg(F.min("vector").alias("vector"))
        ids, rows = unpacked(own.toArrow().combine_chunks())
        sent = spark.sparkContext.broadcast((ids, rows, first_limits(rows, ids, sample_rows, sample_ids, k)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, rows, limits = sent.value
            nearest = Nearest(Tile(rows), ids, limits, k)
            for batch in batches:
                for at in range(0, batch.num_rows, STRIP):
                    part = batch.slice(at, STRIP)
                    nearest.offer(as_matrix(part.column(1), width), part.column(0).to_numpy())
            yield nearest.found()

        vectors.mapInArrow(search, "query_id long, vec_id long, score double").write.parquet(f"{folder}/round={number}")
        sent.destroy()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = spark.read.schema("query_id long, vec_id long, score double").parquet(folder)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
