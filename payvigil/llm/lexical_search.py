"""Ranked search for words: posting lists in geometric blocks that exact bounds allow to skip.

Documents are reduced to the words that any item asks for, and indexed in shards
of bounded size where they lie. In a shard, documents are ordered so that similar
ones are neighbours, and each word's posting list is cut along that order into
blocks of similar documents. A block's summary holds, for every word, the greatest
share that it adds to a score in any document of the block. The summary's product
with an item is therefore an upper bound for each document in the block, and
blocks below the item's k-th best score so far are skipped. Nothing else is, so
the result is exact.

Lists are visited by the greatest score that they can add. Once the lists left
can't lift an unseen document to the k-th best score, an item is finished; this
spares the long lists of common words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payvigil.llm.samples import hashed_sample
from payvigil.llm.words import column_texts, small_batches
from payvigil.session import run_root, ship_package

#: Bytes of item texts that are searched for in one pass over the documents.
ROUND_BYTES = 1 << 25
SHARD_POSTINGS = 1 << 20
BLOCK_DOCUMENTS = 32
#: Documents that give each item its first limit.
SAMPLE = 4096
# Letters A-Z become small, and all other ASCII characters but letters and digits separate terms.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_FOLD).split()


def similar_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the points in which each run of about ``leaf`` lies close together.

    Halves every part across the line between two points far apart.
    """
    order, parts = np.arange(len(points)), [(0, len(points))]
    while parts:
        start, end = parts.pop()
        if end - start <= leaf:
            continue
        own = points[order[start:end]]
        one = own[((own - own[0]) ** 2).sum(axis=1).argmax()]
        other = own[((own - one) ** 2).sum(axis=1).argmax()]
        middle = (end - start) // 2
        order[start:end] = order[start:end][np.argpartition(own @ (one - other), middle)]
        parts += [(start, start + middle), (start + middle, end)]
    return order


class Search:
    """The best documents of each item among the shards searched so far.

    ``weights`` has a row for each term and a column for each item. All numbers
    are whole and below 2^53, so sums of products in doubles are exact.
    """

    def __init__(self, weights: np.ndarray, limits: np.ndarray, k: int):
        self.weights, self.limits, self.k = weights, limits.copy(), k
        self.best = [np.zeros((3, 0), np.int64) for _ in limits]  # score, document, its number among all rows
        self.rows = 0
        self.directions = np.random.default_rng(1).normal(size=(len(weights), 16))

    def add(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, shares: np.ndarray) -> None:
        """Search documents with ``sizes`` terms each; ``terms`` and their ``shares`` stand end to end."""
        owner = np.repeat(np.arange(len(ids)), sizes)
        sketch = np.zeros((len(ids), self.directions.shape[1]))
        heavy = self.weights.max(axis=1)[terms] * shares
        for axis in range(sketch.shape[1]):
            sketch[:, axis] = np.bincount(owner, heavy * self.directions[terms, axis], len(ids))
        sketch /= np.maximum(np.linalg.norm(sketch, axis=1), 1e-300)[:, None]
        place = np.empty(len(ids), np.int64)
        place[similar_order(sketch, BLOCK_DOCUMENTS)] = np.arange(len(ids))

        lists = np.lexsort((place[owner], terms))
        edges = np.searchsorted(terms[lists], np.arange(len(self.weights) + 1))
        starts = np.cumsum(sizes) - sizes
        most = np.zeros(len(self.weights))
        np.maximum.at(most, terms, shares)
        left = self.weights.copy()
        reach = most @ left
        for term in np.argsort(-self.weights.max(axis=1) * most, kind="stable"):
            asking = np.flatnonzero((left[term] > 0) & (reach >= self.limits))
            if len(asking) and edges[term] < edges[term + 1]:
                docs = owner[lists[edges[term] : edges[term + 1]]]
                self._visit(ids, docs, starts[docs], sizes[docs], terms, shares, left, asking)
            reach -= most[term] * left[term]
            left[term] = 0
        self.rows += len(ids)

    def _visit(self, ids, docs, starts, sizes, terms, shares, left, asking) -> None:
        """Offer the documents of one posting list to the items that ask for its term."""
        weights = left[:, asking]
        wanted = np.flatnonzero(weights.any(axis=1))
        column = np.full(len(left), -1)
        column[wanted] = np.arange(len(wanted))
        row = np.repeat(np.arange(len(docs)), sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
        to = column[terms[at]]
        table = np.zeros((len(docs), len(wanted)))
        table[row[to >= 0], to[to >= 0]] = shares[at[to >= 0]]
        summaries = np.maximum.reduceat(table, np.arange(0, len(docs), BLOCK_DOCUMENTS), axis=0)
        weights = weights[wanted]
        bounds = summaries @ weights
        for i, item in enumerate(asking):
            near = np.flatnonzero(np.repeat(bounds[:, i] >= self.limits[item], BLOCK_DOCUMENTS)[: len(docs)])
            if len(near):
                score = table[near] @ weights[:, i]
                good = score >= self.limits[item]
                if good.any():
                    near = docs[near[good]]
                    self._keep(item, np.stack([score[good].astype(np.int64), ids[near], near + self.rows]))

    def _keep(self, item: int, found: np.ndarray) -> None:
        found = np.concatenate([self.best[item], found], axis=1)
        # A document met again in a later list lacks the terms of earlier ones there: its greatest score is the whole one.
        found = found[:, np.lexsort((-found[0], found[2]))]
        found = found[:, np.append(True, found[2, 1:] != found[2, :-1])]
        self.best[item] = found = found[:, np.lexsort((found[1], -found[0]))[: self.k]]
        if found.shape[1] == self.k:
            self.limits[item] = max(self.limits[item], found[0, -1])


def _shares(counts: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What each term adds to a score before its weight: more for repeats, less in long documents."""
    norm = np.repeat(100 - 90 + 90 * lengths * documents // total, sizes)
    counts = counts.astype(np.int64)
    return (1_000_000_000 * counts // (1000 * counts + 8 * norm)).astype(float)


def _postings(batch: pa.RecordBatch | pa.Table, documents: int, total: int) -> tuple[np.ndarray, ...]:
    ids, lengths, terms, counts = (batch[name] for name in ("doc_id", "length", "terms", "counts"))
    sizes = np.diff(terms.offsets.to_numpy())
    return (ids.to_numpy(), sizes, terms.flatten().to_numpy(),
            _shares(counts.flatten().to_numpy(), sizes, lengths.to_numpy(), documents, total))


def _reduced(docs: DataFrame, terms: dict[bytes, int], folder: str) -> DataFrame:
    """Each document with a term: its number of terms, and how often it holds each of ``terms``."""
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(terms)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in small_batches(batches, 500):
            numbers, lengths = [], []
            for text in column_texts(batch.column(1)):
                own = terms_of(text)
                lengths.append(len(own))
                numbers.append(np.fromiter(map(known.get, own, repeat(-1)), np.int64, len(own)))
            owner = np.repeat(np.arange(len(lengths)), lengths)
            numbers = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
            pairs, counts = np.unique((owner * len(known) + numbers)[numbers >= 0], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(lengths) + 1) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (pairs % max(1, len(known)), counts)]
            out = pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists],
                                             names=["doc_id", "length", "terms", "counts"])
            yield out.filter(pa.array(np.array(lengths) > 0, pa.bool_()))

    schema = "doc_id long, length long, terms array<int>, counts array<int>"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(reduce, schema).write.parquet(folder)
    sent.destroy()
    return spark.read.schema(schema).parquet(folder)


def _best_of(docs: DataFrame, items: pa.Table, item_type, k: int, folder: str) -> None:
    """Write the best documents of each item in every task; ``items`` has ``item_id`` and a list of texts."""
    spark = docs.sparkSession
    asked = [set().union(*(terms_of((text or "").encode()) for text in texts)) for texts in items["texts"].to_pylist()]
    terms = {term: number for number, term in enumerate(sorted(set().union(*asked)))}
    reduced = _reduced(docs, terms, f"{folder}/documents")
    documents, total = reduced.agg(F.count("*"), F.sum("length")).first()
    holding = np.zeros(len(terms), np.int64)
    for row in reduced.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], float)
    weights = np.zeros((len(terms), len(asked)))
    for item, own in enumerate(asked):
        at = [terms[term] for term in own]
        weights[at, item] = weight[at]

    first = Search(weights, np.ones(len(asked)), k)
    sample = hashed_sample(reduced, "doc_id", documents, SAMPLE).toArrow().combine_chunks()
    for batch in sample.to_batches():
        first.add(*_postings(batch, documents, total))
    sent = spark.sparkContext.broadcast((weights, first.limits, items["item_id"].combine_chunks()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, limits, names = sent.value
        found, waiting, size = Search(weights, limits, k), [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = _postings(batch.slice(at, 1000), documents, total)
                waiting.append(part)
                size += len(part[2])
                if size >= SHARD_POSTINGS:
                    found.add(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
                    waiting, size = [], 0
        if waiting:
            found.add(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
        item = np.repeat(np.arange(len(found.best)), [b.shape[1] for b in found.best])
        score, doc, _ = np.concatenate([np.zeros((3, 0), np.int64), *found.best], axis=1)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(item)), pa.array(doc), pa.array(score)],
                                         names=["item_id", "doc_id", "score"])

    reduced.mapInArrow(search, f"item_id {item_type}, doc_id long, score long").write.parquet(f"{folder}/found")
    sent.destroy()


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A
    document's score is the sum over the item's distinct terms of a weight, higher
    for terms in few documents, times a share that grows with the term's repeats
    and falls with the document's length. Equal scores rank by ``doc_id``; documents
    without a common term are left out. Null texts have no terms. Rows with one
    ``item_id`` are one item with the terms of all; a repeated document is found as
    often as it stands there. Empty tables give no rows. Texts are held in memory
    whole, with about 60 bytes for each word.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = run_root(spark, "lexical-search")
    item_type = items.schema["item_id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = -(-size // ROUND_BYTES) or 1
    for number in range(rounds):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == number)
        texts = own.groupBy("item_id").agg(F.collect_set("text").alias("texts")).toArrow()
        if texts.num_rows:
            _best_of(docs, texts, item_type, k, f"{folder}/{number}")
    schema = f"item_id {item_type}, doc_id long, score long"
    if items.isEmpty():
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    found = spark.read.schema(schema).parquet(f"{folder}/*/found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
