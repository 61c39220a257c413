"""Whitening: vectors rotated and scaled so that their covariance is the identity.

The eigenvectors of the covariance are built up incrementally. Every task keeps
the eigenvalues and eigenvectors of what it has seen and adds to them by
rank-one updates. Each update solves the secular equation, whose roots are the
new eigenvalues, after deflation has set aside the directions that the added row
doesn't touch. The rows of a batch are centred first and folded into as many
rows as there are dimensions, with the same sum of outer products, so that the
number of updates depends on batches and not on rows. Spectra of tasks are merged
by the same updates, a few at a time.

A last pass over all vectors (Rayleigh-Ritz) forms the exact covariance in the
basis found and rotates the basis by what is left, which removes the rounding
errors of all updates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.llm.vectors import as_matrix
from payvigil.session import shared_root, ship_package

#: Spectra merged by one task.
MERGED_TOGETHER = 16
PART = "id long, rows long, sums binary, values binary, vectors binary"
_EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each root r of ``1 + sum(weights / (poles - r)) = 0``, as ``r - poles`` (one row a root).

    ``poles`` rise strictly, ``weights`` are positive. One root lies above each
    pole and below the next. It is sought as a distance from the nearer of the
    two, so that it keeps all its digits.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    above = middle >= 0
    above[-1] = True
    nearest = np.where(above, np.arange(len(poles)), np.arange(len(poles)) + 1)
    from_nearest, sign = poles[nearest][:, None] - poles, np.where(above, 1.0, -1.0)
    high = np.where(np.arange(len(poles)) < len(poles) - 1, gaps / 2, gaps * (1 + 4 * _EPS))
    low = high * 1e-40
    step = np.sqrt(low) * np.sqrt(high)
    for number in range(26):
        share = 1 / (from_nearest + (sign * step)[:, None])
        value = 1 - share @ weights
        far = value * sign > 0
        high, low = np.where(far, step, high), np.where(far, low, step)
        half = np.sqrt(low) * np.sqrt(high)
        if number < 18:
            step = half
            continue
        # Close to the root, steps along the tangent double the digits; times the distance, the function is almost a line.
        slope = sign * (share**2 @ weights)
        ahead = step - step * value / (value + step * slope)
        step = np.where((ahead >= low) & (ahead <= high), ahead, half)
    return from_nearest + (sign * step)[:, None]


def add_row(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of a matrix after the outer product of ``row`` is added to it."""
    z = vectors.T @ row
    small = 8 * _EPS * max(values[-1], z @ z)
    if small == 0:
        return values, vectors
    vectors = vectors.copy()
    # Among equal eigenvalues the basis is free: turn it so that one vector carries the whole row.
    ends = np.flatnonzero(np.append(np.diff(values) > small, True))
    for first, last in zip(np.append(0, ends[:-1] + 1), ends, strict=True):
        part = slice(first, last + 1)
        length = np.linalg.norm(z[part])
        if first < last and length > 0:
            mirror = z[part].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            turned = vectors[:, part]
            vectors[:, part] = turned - np.outer(turned @ mirror, mirror * (2 / (mirror @ mirror)))
            z[last] = -np.copysign(length, z[last])
            z[first:last] = 0
    touched = np.abs(z) * np.sqrt(z @ z) > small
    if not touched.any():
        return values, vectors
    poles = values[touched]
    beyond = secular_roots(poles, z[touched] ** 2)
    # The row for which these roots are exact; it keeps the new vectors orthogonal.
    apart = poles[:, None] - poles
    np.fill_diagonal(apart, 1)
    exact = np.copysign(np.sqrt(np.abs(np.prod(beyond / apart, axis=0))), z[touched])
    turn = exact / beyond
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    values = values.copy()
    values[touched] = poles + np.diag(beyond)
    vectors[:, touched] = vectors[:, touched] @ turn.T
    order = np.argsort(values)
    return values[order], vectors[:, order]


class Spectrum:
    """Number, sums and spectrum (of the sum of centred outer products) of the vectors seen so far."""

    def __init__(self, width: int):
        self.rows, self.sums = 0, np.zeros(width, np.int64)
        self.values, self.vectors = np.zeros(width), np.eye(width)

    def _join(self, rows: int, sums: np.ndarray, centred: np.ndarray) -> None:
        for row in centred:
            self.values, self.vectors = add_row(self.values, self.vectors, row)
        if self.rows and rows:
            shift = (sums / rows - self.sums / self.rows) * np.sqrt(self.rows * (rows / (self.rows + rows)))
            self.values, self.vectors = add_row(self.values, self.vectors, shift)
        self.rows, self.sums = self.rows + rows, self.sums + sums

    def add(self, x: np.ndarray) -> None:
        """Add whole-number vectors."""
        sums = x.sum(axis=0)
        centred = x - sums / len(x)
        self._join(len(x), sums, np.linalg.qr(centred, mode="r"))

    def merge(self, other: Spectrum) -> None:
        self._join(other.rows, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def packed(self, number: int) -> dict:
        return {"id": [number], "rows": [self.rows], "sums": [self.sums.tobytes()],
                "values": [self.values.tobytes()], "vectors": [np.ascontiguousarray(self.vectors).tobytes()]}

    @classmethod
    def unpacked(cls, row) -> Spectrum:
        out = cls(0)
        out.rows, out.sums, out.values = int(row.rows), np.frombuffer(row.sums, np.int64), np.frombuffer(row.values)
        out.vectors = np.frombuffer(row.vectors).reshape(len(out.values), -1)
        return out


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector: ``components`` holds one unit eigenvector in each column."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centred(self, column: pa.Array) -> np.ndarray:
        """Vectors less the mean; subtracted as whole numbers, so nothing is lost to a large mean."""
        return (as_matrix(column, len(self.sums)).astype(np.int64) * self.rows - self.sums) / self.rows


def _summed(vectors: DataFrame, project) -> np.ndarray:
    """Sum of outer products of what ``project`` makes of the first column, added up across tasks."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                y = project(batch.column(0))
                total = total + y.T @ y
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "part"])

    cells = vectors.mapInArrow(products, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("total"))
    found = cells.toPandas().sort_values("cell")["total"].to_numpy()  # one number for each pair of dimensions
    size = int(np.sqrt(len(found)))
    return found.reshape(size, size)


def fit(vectors: DataFrame) -> Whitening | None:
    """Mean, eigenvalues and eigenvectors of the covariance (divisor n) of all rows of ``vector``.

    ``vector`` holds whole numbers; shorter vectors end in zeros. Directions
    without variance are left out, so equal vectors have none. An empty table
    gives None.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    ship_package(spark)
    only = vectors.select(F.col("vector").cast("array<long>").alias("vector"))
    width = only.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return None

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        spectrum = Spectrum(width)
        for batch in batches:
            if batch.num_rows:
                spectrum.add(as_matrix(batch.column(0), width).astype(np.int64))
        if spectrum.rows:
            yield pa.RecordBatch.from_pydict(spectrum.packed(TaskContext.get().partitionId()))

    def merged(part: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Spectrum.unpacked(row) for row in part.sort_values("id").itertuples())
        for other in others:
            first.merge(other)
        return pd.DataFrame(first.packed(int(part["id"].min()) // MERGED_TOGETHER))

    parts = only.mapInArrow(gather, PART).checkpoint()
    while parts.count() > 1:
        parts = parts.groupBy(F.expr(f"id div {MERGED_TOGETHER}")).applyInPandas(merged, PART).checkpoint()
    found = Spectrum.unpacked(parts.first())
    start = Whitening(found.rows, found.sums, found.values, found.vectors, 0.0)
    exact = _summed(only, lambda column: start.centred(column) @ start.components) / found.rows
    values, turn = np.linalg.eigh((exact + exact.T) / 2)
    values, components = values[::-1], (found.vectors @ turn)[:, ::-1]
    real = values > max(values[0], 0) * width * 4 * _EPS
    return Whitening(found.rows, found.sums, values[real], components[:, real], float(np.trace(exact)))


def whiten(vectors: DataFrame, model: Whitening | None, count: int | None = None) -> DataFrame:
    """All columns with ``whitened``: the vector along the first ``count`` eigenvectors, each with variance 1.

    Eigenvectors come by falling variance. Without a model the column is an empty array.
    An own column ``whitened`` is replaced.
    """
    kept = vectors.drop("whitened")
    if model is None:
        return kept.withColumn("whitened", F.array().cast("array<double>"))
    ship_package(vectors.sparkSession)
    scaled = (model.components / np.sqrt(model.variances))[:, :count]

    @F.pandas_udf("array<double>")
    def along(vector: pd.Series) -> pd.Series:
        column = pa.array(vector, pa.list_(pa.int64()))
        return pd.Series(list(model.centred(column) @ scaled))

    return kept.withColumn("whitened", along(F.col("vector").cast("array<long>")))


def identity_error(whitened: DataFrame) -> float:
    """Largest absolute difference of the covariance of ``whitened`` from the identity (0 without dimensions)."""
    only = whitened.select("whitened").where(F.size("whitened") > 0)
    width = only.agg(F.max(F.size("whitened"))).first()[0]
    if not width:
        return 0.0
    # One more coordinate of 1 yields the number of rows and the sums besides the products.
    total = _summed(only, lambda column: np.pad(as_matrix(column, width), ((0, 0), (0, 1)), constant_values=1))
    rows, sums = total[-1, -1], total[-1, :-1]
    covariance = total[:-1, :-1] / rows - np.outer(sums / rows, sums / rows)
    return float(np.abs(covariance - np.eye(width)).max())
