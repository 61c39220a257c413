"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation.

Words are counted over all training texts. The most frequent ones form classes
of their own, the others share classes by their last two bytes. The neural
model predicts a word's class from the classes of the two words before it: each
context class has a vector, each position a matrix, and their sum is multiplied
with the vector of every possible next class. Within its class, a word has its
smoothed share of the counts. A text's score is the sum of both logarithms.

Every training text takes part: after a warm start on a few, each partition
trains on its own texts and Spark averages the parameters. Normalising constants
for all pairs of context classes come from one matrix product, so scoring looks
up a handful of numbers for each token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.llm.words import Block, blocks, column_texts
from payvigil.session import shared_root, ship_package

CLASSES, TOP = 512, 255
DIMENSIONS, NOISE, BATCH = 16, 64, 1024
FREQUENT_WORDS, SLOT_BITS = 1 << 18, 21
WARM_TEXTS = 512
END = np.uint64(0)


def _endings(block: Block) -> np.ndarray:
    """A class number from 0 to 255 from each word's last two bytes."""
    last = block.data[block.word_ends - 1].astype(np.int64)
    before = np.where(block.word_ends - block.word_starts > 1, block.data[block.word_ends - 2], 0)
    return (last * 131 + before * 7) % 256


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` over the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, endings, held = [], [], 0

        def counted() -> pa.RecordBatch:
            found, first, n = np.unique(np.concatenate(words), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.concatenate(endings)[first].astype(np.int32)), pa.array(n)],
                names=["word", "ending", "n"])

        for batch in batches:
            data = column_texts(batch.column(0))
            for a, b in blocks(data):
                block = Block(data[a:b], lower=True)
                words.append(block.word_hashes())
                endings.append(_endings(block).astype(np.uint8))
                held += len(words[-1])
                if held > 1 << 22:
                    yield counted()
                    words, endings, held = [], [], 0
        if held:
            yield counted()

    found = texts.select("text").mapInArrow(count, "word long, ending int, n long")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary:
    """The frequent words: their class and the logarithm of their count plus one, looked up by hash."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        """``words`` come in descending order of ``counts``."""
        self.words, self.counts = words, counts
        self._slots()

    def _slots(self) -> None:
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.logs = np.zeros(1 << SLOT_BITS)
        self.classes = np.full(1 << SLOT_BITS, -1, np.int16)
        slot = (self.words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        # Of words that meet in a slot the most frequent stays; the others count as rare.
        self.keys[slot[::-1]] = self.words[::-1]
        self.logs[slot[::-1]] = np.log10(self.counts[::-1] + 1.0)
        holds = np.flatnonzero(self.keys[slot] == self.words)[:TOP]
        self.top = holds
        self.classes[slot[holds]] = 1 + np.arange(len(holds))

    def __getstate__(self) -> dict:
        return {"words": self.words, "counts": self.counts}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def find(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word: whether it is held here, its logarithm if so, and its class."""
        slot = (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        held = self.keys[slot] == words
        own = np.where(held, self.classes[slot], -1)
        return held, np.where(held, self.logs[slot], 0.0), np.where(own >= 0, own, 256 + endings)


def _contexts(block: Block, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all tokens with an end mark (class 0) after each text, those one and two before, and text bounds."""
    n = np.diff(block.bounds)
    bounds = np.concatenate([[0], np.cumsum(n + 1)])
    tokens = np.zeros(bounds[-1], np.int64)
    inside = np.ones(len(tokens), bool)
    inside[bounds[1:] - 1] = False
    tokens[inside] = classes
    one = np.concatenate([[0], tokens[:-1]])
    two = np.concatenate([[0, 0], tokens[:-2]])[: len(tokens)]
    starts = bounds[:-1]
    two[starts] = 0
    two[np.minimum(starts + 1, len(tokens) - 1)] = 0
    return tokens, one, two, bounds


class LogBilinear:
    """Parameters of the class model: context vectors, position matrices, target vectors and biases."""

    SHAPES = ((CLASSES, DIMENSIONS), (DIMENSIONS, DIMENSIONS), (DIMENSIONS, DIMENSIONS), (CLASSES, DIMENSIONS), (CLASSES,))

    def __init__(self, share: np.ndarray, values: np.ndarray | None = None, seed: int = 5):
        """``share``: each class's part of the training tokens, which is also the noise distribution."""
        self.share = share
        rng = np.random.default_rng(seed)
        if values is None:
            r, q = (rng.normal(0, 0.1, s) for s in (self.SHAPES[0], self.SHAPES[3]))
            values = np.concatenate([x.ravel() for x in (r, np.eye(DIMENSIONS), np.eye(DIMENSIONS), q, np.log(share))])
        self.values = values.astype(np.float32)
        self.rng, self.step = rng, 0
        self.mean, self.square = np.zeros_like(self.values), np.zeros_like(self.values)

    def parts(self, flat: np.ndarray) -> list[np.ndarray]:
        out, at = [], 0
        for shape in self.SHAPES:
            size = int(np.prod(shape))
            out.append(flat[at : at + size].reshape(shape))
            at += size
        return out

    def train(self, tokens: np.ndarray, one: np.ndarray, two: np.ndarray, rate: float) -> None:
        """One pass over the tokens in random order; noise words are shared by a batch."""
        log_noise = np.log(NOISE * self.share).astype(np.float32)
        order = self.rng.permutation(len(tokens))
        for at in range(0, len(order), BATCH):
            pick = order[at : at + BATCH]
            w, a, b = tokens[pick], one[pick], two[pick]
            noise = self.rng.choice(CLASSES, NOISE, p=self.share)
            r, c1, c2, q, bias = self.parts(self.values)
            ra, rb, qw, qn = r[a], r[b], q[w], q[noise]
            context = ra @ c1 + rb @ c2
            real = 1 / (1 + np.exp(-((context * qw).sum(axis=1) + bias[w] - log_noise[w]))) - 1
            false = 1 / (1 + np.exp(-(context @ qn.T + bias[noise] - log_noise[noise])))
            back = real[:, None] * qw + false @ qn
            gradient = np.zeros_like(self.values)
            gr, g1, g2, gq, gb = self.parts(gradient)
            to_a, to_b, to_w = back @ c1.T, back @ c2.T, real[:, None] * context
            for k in range(DIMENSIONS):
                gr[:, k] = np.bincount(a, to_a[:, k], CLASSES) + np.bincount(b, to_b[:, k], CLASSES)
                gq[:, k] = np.bincount(w, to_w[:, k], CLASSES)
            np.add.at(gq, noise, false.T @ context)
            g1[:], g2[:] = ra.T @ back, rb.T @ back
            gb[:] = np.bincount(w, real, CLASSES) + np.bincount(noise, false.sum(axis=0), CLASSES)
            self._move(gradient / len(pick), rate)

    def _move(self, gradient: np.ndarray, rate: float) -> None:
        """A step scaled by running means of the gradient and its square."""
        self.step += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        fair = np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        self.values -= np.float32(rate * fair) * self.mean / (np.sqrt(self.square) + 1e-8)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logarithms (base 10) by context and next class for each position, and the normalising constants."""
        r, c1, c2, q, bias = (x.astype(float) for x in self.parts(self.values))
        near, far = r @ c1 @ q.T + bias, r @ c2 @ q.T
        high, low = near.max(axis=1), far.max(axis=1)
        total = np.exp(near - high[:, None]) @ np.exp(far - low[:, None]).T
        constants = np.log(total) + high[:, None] + low
        return tuple((x / np.log(10)).astype(np.float32) for x in (near, far, constants))


def _train_part(texts: DataFrame, words, share: np.ndarray, start: np.ndarray | None, passes: int, rate: float) -> np.ndarray:
    """Parameters after training on every partition of ``texts``, averaged by its tokens."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = LogBilinear(share, start, seed=5), 0
        for batch in batches:
            data = column_texts(batch.column(0))
            for a, b in blocks(data, 1 << 22):
                block = Block(data[a:b], lower=True)
                tokens, one, two, _ = _contexts(block, words.value.find(block.word_hashes(), _endings(block))[2])
                for k in range(passes):
                    model.train(tokens, one, two, rate * (1 - k / passes))
                seen += len(tokens)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(model.values))), pa.array(model.values.astype(float) * seen), pa.array(np.full(len(model.values), seen))],
                names=["place", "value", "weight"])

    sums = texts.mapInArrow(fit, "place long, value double, weight long").groupBy("place").agg(
        (F.sum("value") / F.sum("weight")).alias("value"))
    out = np.zeros(sum(int(np.prod(s)) for s in LogBilinear.SHAPES))
    for row in sums.collect():  # as many rows as the model has parameters
        out[row["place"]] = row["value"]
    return out


def score_documents(docs: DataFrame, held_out=None) -> DataFrame:
    """Score every document with a model that learned from those where ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed word frequencies alone) and ``score`` (this model),
    both as sums of base-10 logarithms. Words are compared after lower-casing A
    to Z, and the end of a text is a token. A null text is empty. Repeated rows
    each get a row.
    """
    spark = docs.sparkSession
    shared_root(spark)
    ship_package(spark)
    if held_out is None:
        held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    training = rows.where("not held_out")
    counts = count_words(training).checkpoint()
    ends = training.count()
    by_ending = {r["ending"]: (r["n"], r["v"]) for r in
                 counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    vocabulary = Vocabulary(frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64))
    train_tokens = sum(n for n, _ in by_ending.values()) + ends
    distinct = sum(v for _, v in by_ending.values()) + (ends > 0)

    # Tokens and distinct words of each class.
    n, v = np.zeros(CLASSES), np.zeros(CLASSES)
    n[0], v[0] = ends, ends > 0
    for ending, (tokens, types) in by_ending.items():
        n[256 + ending], v[256 + ending] = tokens, types
    for k, i in enumerate(vocabulary.top):
        times, ending = frequent["n"].iloc[i], frequent["ending"].iloc[i]
        n[1 + k], v[1 + k] = times, 1
        n[256 + ending] -= times
        v[256 + ending] -= 1
    share = (n + 1) / (n + 1).sum()
    within = np.log10(n + v + 1)

    words = spark.sparkContext.broadcast(vocabulary)  # at most FREQUENT_WORDS hashes and counts
    texts = training.select("text", "doc_id")
    few = texts.orderBy(F.xxhash64("doc_id"), "doc_id").limit(WARM_TEXTS).select("text").repartition(1)
    model = None
    if ends:
        model = _train_part(few, words, share, None, 6, 0.02)
        model = _train_part(texts.select("text"), words, share, model, 1, 0.002)
    tables = spark.sparkContext.broadcast((*LogBilinear(share, model).tables(), within))
    log_end = np.log10(ends + 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        near, far, constants, within = tables.value
        for batch in batches:
            data = column_texts(batch.column(1))
            out = []
            for a, b in blocks(data):
                block = Block(data[a:b], lower=True)
                hashes = block.word_hashes()
                held, logs, classes = words.value.find(hashes, _endings(block))
                tokens, one, two, bounds = _contexts(block, classes)
                sums = lambda x, at: np.diff(np.concatenate([[0], np.cumsum(x, dtype=float)])[at])
                chosen = near[one, tokens] + far[two, tokens] - constants[one, two] - within[tokens]
                rare = np.flatnonzero(~held)
                parts = np.searchsorted(rare, block.bounds)
                out.append((np.diff(bounds), sums(held, block.bounds) + (ends > 0), sums(logs, block.bounds) + log_end,
                            sums(chosen, bounds), np.diff(parts), hashes[rare].view(np.int64)))
            if not out:
                continue
            n_tokens, known, logs, chosen, n_rare, rare = (np.concatenate(x) for x in zip(*out, strict=True))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_rare)]), pa.int32()), pa.array(rare))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(data))), batch.column(0), batch.column(2), pa.array(n_tokens),
                 pa.array(known.astype(np.int64)), pa.array(logs), pa.array(chosen), lists],
                names=["row", "doc_id", "held_out", "n_tokens", "known", "logs", "chosen", "rare"])
            row += len(data)

    found = rows.mapInArrow(score, "row long, doc_id long, held_out boolean, n_tokens long, known long, logs double, "
                                   "chosen double, rare array<long>").checkpoint()
    rare = found.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return found.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (logs + F.col("chosen")).alias("score"))
