"""Vectors of a table as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``, without rows that lack either or hold a null or non-finite component."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select(
        F.col("vec_id").cast("long"), x.alias("vector"))


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column without nulls as rows of doubles; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out
