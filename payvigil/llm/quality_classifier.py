"""A quality classifier over learned word and character n-gram vectors.

Words and runs of three and four bytes of a text are hashed to rows of one
table of vectors; their average goes through a softmax layer. Table and layer
are trained together by stochastic gradient descent in numpy on a bounded
sample of labelled texts. As the layer is linear, each table row contributes a
fixed number to the final score, so scoring adds up one looked-up number for
each word and n-gram, whatever the vectors' size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.llm.words import Block, blocks, column_texts
from payvigil.session import ship_package

BITS = 17
DIMENSIONS = 8
MAX_TRAINING_TEXTS = 4_000


def _features(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Table rows of the words and of the n-grams, each with the byte where it starts."""
    data = block.data.astype(np.uint32)
    out = [((block.word_hashes() >> np.uint64(64 - BITS)).astype(np.int64), block.word_starts)]
    code = data[:-1] | data[1:] << np.uint32(8)
    for n in (3, 4):
        size = max(0, len(data) - n + 1)
        code = code[:size] | data[n - 1 :] << np.uint32(8 * (n - 1))
        rows = (code * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - BITS)
        out.append((rows, np.arange(size)))
    return out


def _bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct table rows and their shares."""
    rows = np.concatenate([r.astype(np.int64) for r, _ in _features(Block([text]))])
    rows, times = np.unique(rows, return_counts=True)
    return rows, (times / max(1, times.sum())).astype(np.float32)


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 5, rate: float = 4.0, seed: int = 3
        ) -> tuple[np.ndarray, float]:
    """Each table row's contribution to the log-odds of label 1, and the constant part."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1, 1, (1 << BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    bags = [_bag(t) for t in texts]
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            rows, share = bags[i]
            now = rate * (1 - step / steps)
            step += 1
            hidden = share @ table[rows]
            odds = hidden @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= now * 0.1 * np.outer(hidden, error)
            bias -= now * 0.01 * error
            table[rows] -= now * share[:, None] * back * min(len(rows), 64)
    return table @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def log_odds(texts: list[bytes], weights: np.ndarray, constant: float) -> np.ndarray:
    """Log-odds of label 1 for texts laid end to end in one block."""
    b = Block(texts)
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for rows, starts in _features(b):
        sums = np.concatenate([[0], np.cumsum(weights[rows], dtype=np.float64)])
        if len(rows) == len(b.word_starts) and starts is b.word_starts:
            low, high = b.bounds[:-1], b.bounds[1:]
        else:  # n-grams up to the line feed that closes each text
            beyond = len(b.data) - len(rows)
            low, high = np.minimum(b.starts, len(rows)), np.maximum(np.minimum(b.ends + 1 - beyond, len(rows)), 0)
            high = np.maximum(low, high)
        total += sums[high] - sums[low]
        count += high - low
    return total / np.maximum(count, 1) + constant


def train(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> tuple[np.ndarray, float]:
    """Fit on at most ``max_texts`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality``; rows with another value than 0 or
    1 are left out. The texts go to one task, bounded by ``max_texts``, and only
    the trained numbers come back. Without usable rows every text scores 0.5.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            rows += zip(batch.column(0).to_pylist(), column_texts(batch.column(1)), batch.column(2).to_pylist(), strict=True)
        rows.sort()
        if rows:
            weights, constant = fit([r[1] for r in rows], np.array([r[2] for r in rows]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([weights.astype("<f4").tobytes()]), pa.array([constant])], names=["weights", "constant"])

    ship_package(docs.sparkSession)
    # The broadcast side holds at most ``max_texts`` ids.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    one_each = texts.dropDuplicates(["doc_id"])
    model = one_each.repartition(1).mapInArrow(fitted, "weights binary, constant double").collect()
    if not model:
        return np.zeros(1 << BITS, np.float32), 0.0
    return np.frombuffer(model[0]["weights"], "<f4"), model[0]["constant"]


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher: good likelier) to the rows of ``docs``.

    A null text counts as empty. An own column of that name is replaced.
    """
    weights, constant = model
    sent = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(weights, np.float32))
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def good(column: pa.Array) -> pa.Array:
        texts = column_texts(column)
        odds = [log_odds(texts[a:b], sent.value, constant) for a, b in blocks(texts)]
        return pa.array(1 / (1 + np.exp(-np.concatenate(odds))) if odds else np.zeros(0))

    return docs.withColumn("quality_score", good(F.col("text").cast("string")))
