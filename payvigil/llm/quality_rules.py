"""Quality rules whose statistics an isolation forest judges together.

Every text gets counts (words, symbols, repeated lines and word windows) and
ratios made from them. Two fixed rules fail a text outright. The rest goes to a
forest of random splits grown on texts that reviewers called good: a text whose
ratios are isolated after few splits is unlike them. The path length from which
a text is rejected is calibrated on all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.llm.words import Block, blocks, column_texts, mix, windows
from payvigil.session import shared_root, ship_package

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = ("word_length", "symbols", "capitals", "digits", "marks", "dup_lines", "repeat_words", "distinct_words")
STATS = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in RATIOS)])
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
DIGITS = np.isin(np.arange(256), list(range(48, 58)))
MARKS = np.isin(np.arange(256), list(b"!?=_~^+{}[]\\/@"))


def text_stats(texts: list[bytes]) -> np.ndarray:
    """COUNTS and RATIOS of texts laid end to end in one block, a row for each."""
    b = Block(texts)
    n, doc = len(texts), np.repeat(np.arange(len(texts)), np.diff(b.bounds))
    n_words = np.diff(b.bounds)
    letters = b.solid & ((b.data & 0xC0) != 0x80)
    chars, symbols = b.per_text(letters), b.per_text(SYMBOLS[b.data])

    # Lines that hold a word and equal an earlier one of the same text.
    feeds = np.flatnonzero(b.data == 10)
    starts = np.concatenate([[0], feeds[:-1] + 1])
    has_word = np.searchsorted(b.word_starts, feeds) > np.searchsorted(b.word_starts, starts)
    starts, feeds = starts[has_word], feeds[has_word]
    line_doc = np.searchsorted(b.ends, starts)
    key = mix(b.hashes(starts, feeds) + line_doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.unique(key, return_index=True)[1]
    lines = np.bincount(line_doc, minlength=n)
    dup_lines = lines - np.bincount(line_doc[first], minlength=n)

    # Words covered by a window of three that the text holds twice or more.
    words = b.word_hashes()
    repeated = np.zeros(len(words), bool)
    three = windows(words, 3)
    inside = np.flatnonzero(doc[: len(three)] == doc[len(words) - len(three) :]) if len(three) else np.zeros(0, np.int64)
    key = mix(three[inside] + doc[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = inside[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(order) else inside
    for k in range(3):
        repeated[again + k] = True
    repeat_words = np.bincount(doc[repeated], minlength=n)
    key = mix(words + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    distinct = np.bincount(doc[np.unique(key, return_index=True)[1]], minlength=n)

    some, any_chars = np.maximum(n_words, 1), np.maximum(chars, 1)
    ratios = (chars / some, symbols / any_chars, b.per_text(CAPITALS[b.data]) / any_chars,
              b.per_text(DIGITS[b.data]) / any_chars, b.per_text(MARKS[b.data]) / any_chars,
              dup_lines / np.maximum(lines, 1), repeat_words / some,
              # Longer texts repeat more words, so compare with what their length lets expect.
              np.log1p(distinct) / np.log1p(some))
    return np.stack([n_words, chars, symbols, dup_lines, repeat_words, *ratios], axis=1)


def rule_stats(docs: DataFrame) -> DataFrame:
    """One row of counts and ratios for each row of ``docs``; a null text has no words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column_texts(batch.column(1))
            found = [text_stats(texts[a:b]) for a, b in blocks(texts)]
            table = np.concatenate(found) if found else np.zeros((0, len(COUNTS) + len(RATIOS)))
            columns = [pa.array(table[:, k].astype(np.int64)) for k in range(len(COUNTS))]
            columns += [pa.array(table[:, len(COUNTS) + k]) for k in range(len(RATIOS))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *COUNTS, *RATIOS])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, STATS)


class IsolationForest:
    """Trees of random splits over small random samples of the rows."""

    def __init__(self, rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.usual = self._expected(min(sample, len(rows)))
        self.trees = []
        for _ in range(trees):
            picked = rows[rng.permutation(len(rows))[:sample]]
            nodes: list[list[float]] = []  # feature or -1, cut or path length, left, right
            self._grow(picked, 0, int(np.ceil(np.log2(max(2, len(picked))))), rng, nodes)
            self.trees.append(np.array(nodes))

    @staticmethod
    def _expected(n: int) -> float:
        """Mean path length of an unsuccessful search among ``n`` rows."""
        return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    def _grow(self, rows: np.ndarray, depth: int, most: int, rng: np.random.Generator, nodes: list) -> int:
        at = len(nodes)
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        if depth >= most or not len(varied):
            nodes.append([-1, depth + self._expected(len(rows)), 0, 0])
            return at
        feature = int(rng.choice(varied))
        # The range is widened a little, so that values beyond all those seen are split off.
        margin = (high[feature] - low[feature]) / 2
        cut = rng.uniform(low[feature] - margin, high[feature] + margin)
        nodes.append([feature, cut, 0, 0])
        nodes[at][2] = self._grow(rows[rows[:, feature] < cut], depth + 1, most, rng, nodes)
        nodes[at][3] = self._grow(rows[rows[:, feature] >= cut], depth + 1, most, rng, nodes)
        return at

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; higher is more unlike the rows of the fit."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for tree in self.trees:
            at = np.zeros(len(rows), np.int64)
            feature = tree[:, 0].astype(np.int64)
            while len(move := each[feature[at] >= 0]):
                here = at[move]
                right = rows[move, feature[here]] >= tree[here, 1]
                at[move] = np.where(right, tree[here, 3], tree[here, 2]).astype(np.int64)
            total += tree[at, 1]
        return 2.0 ** (-total / len(self.trees) / max(self.usual, 1e-9))


def judge_documents(docs: DataFrame, labels: DataFrame, trees: int = 100, sample: int = 256,
                    max_good_lost: float = 0.05) -> DataFrame:
    """Counts, ``base_failed``, the forest's ``anomaly`` and whether each document is ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The forest takes
    at most ``trees * sample`` good rows, chosen by a hash of their ids. The
    threshold is the one that judges most labelled rows rightly without losing
    more than ``max_good_lost`` of the good ones; without labels only the fixed
    rules count. Repeated rows are judged alike.
    """
    spark = docs.sparkSession
    shared_root(spark)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = rule_stats(docs).withColumn("base_failed", failed).checkpoint()
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").alias("quality"))
    labelled = stats.where(~F.col("base_failed")).join(known, "doc_id")
    good = labelled.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(trees * sample)
    rows = np.array([tuple(r) for r in good.select(*RATIOS).collect()], float).reshape(-1, len(RATIOS))
    if not len(rows):
        return stats.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed")).alias("kept"),
                            F.lit(None).cast("double").alias("anomaly"))
    forest = IsolationForest(rows, trees, sample)

    ship_package(spark)

    @F.arrow_udf("double")
    def anomaly(*columns: pa.Array) -> pa.Array:
        return pa.array(forest.score(np.stack([c.to_numpy(zero_copy_only=False) for c in columns], axis=1)))

    scored = stats.withColumn("anomaly", anomaly(*RATIOS))
    counted = (scored.where(~F.col("base_failed")).join(known, "doc_id")
               .groupBy(F.floor(F.col("anomaly") * 1000).cast("int").alias("bin"), "quality").count().collect())
    threshold = calibrate([(r["bin"], r["quality"], r["count"]) for r in counted], max_good_lost) / 1000
    kept = ~F.col("base_failed") & (F.col("anomaly") < threshold)
    return scored.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "anomaly")


def calibrate(counts: list[tuple[int, int, int]], max_good_lost: float) -> int:
    """The bin from which on texts are rejected, given (bin, quality, rows) of labelled texts."""
    bins = np.zeros((2, 1002), np.int64)
    for at, quality, rows in counts:
        bins[quality, at] += rows
    lost, caught = (np.cumsum(b[::-1])[::-1] for b in (bins[1], bins[0]))
    allowed = lost <= max_good_lost * bins[1].sum()
    return int(np.argmax(np.where(allowed, caught - lost, -1)))
