"""Exact Jaccard join of documents on their word n-grams through parity sketches.

A document's set of n-gram hashes is folded into a sketch of 64-bit words: each
n-gram flips the bits of its hash in one word. An n-gram that only one of two
documents has can change one word, so the number of differing words never
exceeds the size of the sets' symmetric difference. For a similarity threshold
that difference is at most ``k``, given both sizes; by the pigeonhole principle
two similar documents then agree in one of any ``k + 1`` words. Sketches have
the same number of words within a band of sizes, and a document near the upper
end of a band also gets a sketch for the next one.

Words are looked up by their content. Those that no other set shares settle most
documents at once: with ``k + 1`` of them, a document has no partner. Otherwise
its rarest words are the ones joined. Equal sets are one class from the start.
In each bucket all classes are first compared with the one that shares most
words, which links large groups of near copies without trying all pairs. After that
only pairs still in different components are left, and of these only the ones
whose short sketches of single parity bits differ in no more bits than their
sets may. Every link counted is verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payvigil.llm.components import connected_components
from payvigil.llm.words import Block, blocks, column_texts, mix, small_batches, windows
from payvigil.session import saved, shared_root, ship_package

#: Up to so many rows, a table of ids is broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000
PARITY_BITS = 1024


def shingle_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``n`` words; all words are one run if they are fewer."""
    out = []
    for a, b in blocks(texts):
        block = Block(texts[a:b], lower=True)
        words = block.word_hashes()
        for first, last in zip(block.bounds[:-1], block.bounds[1:], strict=True):
            out.append(np.unique(windows(words[first:last], min(n, last - first))) if last > first else words[:0])
    return out


def set_digest(shingles: np.ndarray) -> int:
    """A 64-bit name of the set, equal for equal sets."""
    total = np.add.reduce(mix(shingles + np.uint64(1)), dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].view(np.int64))


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """One bit for each class of hashes: whether the set holds an odd number of them."""
    held = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits(held.astype(np.uint8) & 1).view(np.int64)


class Bands:
    """How large sketches are, and how many of their words may differ, for a threshold in percent."""

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = np.ceil(8 * 2 ** (np.arange(80) / 2)).astype(np.int64)

    def differing(self, size: int, top: int) -> int:
        """The largest symmetric difference with a similar set that is no smaller, in the band up to ``top``."""
        partner = min(top, size * 100 // self.percent)
        return (100 - self.percent) * (size + partner) // (100 + self.percent)

    def sketches(self, shingles: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """(band, words that need not be looked up, keys of the words) for the set's own band and perhaps the next."""
        size, out = len(shingles), []
        own = int(np.searchsorted(self.tops, size))
        for band in (own, own + 1):
            top = int(self.tops[band])
            lower = int(self.tops[band - 1]) if band else 0
            k = self.differing(size, top)
            if k == 0 or (band > own and size * 100 < self.percent * (lower + 1)):
                continue
            words = self.differing(top, top) + 1 + max(2, top // 25)
            part = ((shingles >> np.uint64(32)) * np.uint64(words) >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            sketch = np.zeros(words, np.uint64)
            sketch[part[first]] = np.bitwise_xor.reduceat(mix(shingles), first)
            place = np.arange(words, dtype=np.uint64) + np.uint64(band << 32)
            keys = mix(sketch + mix(place + np.uint64(1))) & ~np.uint64(1) | np.uint64(band & 1)
            out.append((band & 1, words - k - 1, keys.view(np.int64)))
        return out


def _sketched(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """For each document and band: ``doc_id``, ``n_shingles``, ``digest``, ``odd`` band, ``spare`` words, ``keys``.

    Exactly one row of each document is ``main``; it has the parity ``bits``.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in small_batches(batches):
            rows = ([], [], [], [], [], [])
            keys, ends, bits = [], [0], []
            for doc_id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(column_texts(batch.column(1)), n), strict=True):
                digest, parity = set_digest(shingles), parity_bits(shingles).tolist()
                found = bands.sketches(shingles) or [(-1, 0, np.zeros(0, np.int64))]
                for i, (odd, spare, words) in enumerate(found):
                    for column, value in zip(rows, (doc_id, len(shingles), digest, i == 0, odd, spare), strict=True):
                        column.append(value)
                    bits.append(parity if i == 0 else None)
                    keys.append(words)
                    ends.append(ends[-1] + len(words))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys) if keys else [], pa.int64()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(rows, kinds, strict=True)), lists,
                                              pa.array(bits, pa.list_(pa.int64()))],
                                             names=["doc_id", "n_shingles", "digest", "main", "odd", "spare", "keys", "bits"])

    return docs.mapInArrow(
        sketch, "doc_id long, n_shingles long, digest long, main boolean, odd int, spare int, keys array<long>, bits array<long>")


def _bounded(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _verified(docs: DataFrame, classes: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``, names of sets) whose sets reach the threshold."""
    wanted = pairs.select(F.col("a").alias("digest")).union(pairs.select("b")).distinct()
    ids = wanted.join(classes, "digest").select(F.col("first_id").alias("doc_id")).distinct().checkpoint()

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = shingle_sets(column_texts(batch.column(0)), n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_digest(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["digest", "shingles"])

    sets = docs.join(_bounded(ids), "doc_id", "left_semi").select("text").mapInArrow(again, "digest long, shingles binary")
    sets = sets.groupBy("digest").agg(F.first("shingles").alias("shingles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * common >= percent * (len(both) - common)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    left = sets.select(F.col("digest").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("digest").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def link_documents(docs: DataFrame, n: int = 4, percent: int = 85) -> DataFrame:
    """Components of documents linked by similar sets of ``n``-word runs.

    Words are lower-cased from A to Z. Two documents link when their sets'
    Jaccard similarity is ``percent`` hundredths or more. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links. A text without words, or a null one, links with nothing, and neither
    does a row without ``doc_id``. A repeated row stands in the result as often
    as in ``docs``.
    """
    spark = docs.sparkSession
    shared_root(spark)
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = saved(_sketched(docs, n, percent), "sets")
    usable = sketched.where("doc_id is not null and n_shingles > 0")
    classes = usable.where("main").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("size"), F.count("*").alias("rows"))

    # Sketch words that different sets share, and of each sketch the rarest of them.
    same = Window.partitionBy("key")
    shared = (usable.select(F.explode("keys").alias("key"), "digest")
              .select("key", "digest", F.count("*").over(same).alias("times"),
                      F.min("digest").over(same).alias("low"), F.max("digest").over(same).alias("high"))
              .where("low < high").select("digest", F.col("key").bitwiseAND(1).cast("int").alias("odd"), "times", "key"))
    spare = usable.groupBy("digest", "odd").agg(F.first("spare").alias("spare"))
    words = shared.groupBy("digest", "odd").agg(F.sort_array(F.collect_set(F.struct("times", "key"))).alias("words"))
    members = saved(words.join(spare, ["digest", "odd"]).where("size(words) > spare")
               .select("digest", F.size("words").alias("shares"),
                       F.explode(F.expr("slice(words, 1, size(words) - spare)")).alias("word"))
               .select("digest", "shares", F.col("word.key").alias("key")).join(classes.select("digest", "size"), "digest"), "sets")

    # First every class of a bucket with the one that shares most words.
    order = Window.partitionBy("key").orderBy(F.desc("shares"), "digest")
    first = members.select(F.first("digest").over(order).alias("hub"), "digest").where("hub != digest")
    first = first.select(F.least("hub", "digest").alias("a"), F.greatest("hub", "digest").alias("b")).distinct().checkpoint()
    links = _verified(docs, classes, first, n, percent).checkpoint()

    # Then the pairs of a bucket that are still apart.
    parts = connected_components(links)
    placed = members.join(parts, members["digest"] == parts["node"], "left").select(
        "key", "digest", "size", F.coalesce("component", "digest").alias("part"))
    mixed = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    bits = usable.where("main").select("digest", "bits").dropDuplicates(["digest"])
    placed = saved(placed.join(mixed.select("key"), "key").join(bits, "digest"), "sets")
    x, y = placed.alias("x"), placed.alias("y")
    differing = " + ".join(f"bit_count(x.bits[{i}] ^ y.bits[{i}])" for i in range(PARITY_BITS // 64))
    near = F.expr(f"x.key = y.key and x.digest < y.digest and x.part != y.part "
                  f"and 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size) "
                  f"and {100 + percent} * ({differing}) <= {100 - percent} * (x.size + y.size)")
    rest = x.join(y, near).select(F.col("x.digest").alias("a"), F.col("y.digest").alias("b")).distinct()
    rest = rest.join(first, ["a", "b"], "left_anti").checkpoint()
    if not rest.isEmpty():
        more = _verified(docs, classes, rest, n, percent).checkpoint()
        parts = connected_components(links.union(more))

    # Each class's smallest reachable document; classes of one document need no lookup.
    named = classes.join(parts, classes["digest"] == parts["node"], "left").select(
        "digest", "first_id", "rows", "component", F.coalesce("component", "digest").alias("part"))
    lowest = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = named.where("component is not null or rows > 1").join(lowest, "part").select("digest", "component_id").checkpoint()
    rows = sketched.where("main").select("doc_id", "n_shingles", "digest")
    return rows.join(_bounded(named), "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
