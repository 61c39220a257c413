"""Token files that can be searched while compressed: one wavelet matrix for each segment.

``write_tokens`` turns documents into token ids in ascending ``doc_id`` order
and writes one Parquet file for each shard. A row of it is a segment: whole
documents of about four million ids, held as bit planes instead of numbers.
Plane by plane from the highest bit, the ids are split stably into those with a
0 and those with a 1; counts of ones before every 512th bit make rank and select
quick. So a single id, the number of occurrences of a token in a range, and the
place of its k-th occurrence are read from the planes without decoding them.

Columns of a segment:

* ``shard``, ``shard_start``: the file's number, in document order, and the ids before the segment in it;
* ``doc_ids``, ``doc_lengths``: the documents and their numbers of ids;
* ``n_tokens``; ``symbols``: the distinct ids in ascending order, as unsigned 32-bit integers;
* ``zeros``: for each plane, its number of 0 bits;
* ``planes``: the planes from the highest bit on, each padded to whole 64-byte blocks, first bit lowest;
* ``ranks``: for each plane, the ones before each block, as unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvigil.llm.tokens import read_tokenizer, word_ids
from payvigil.llm.words import column_texts, small_batches
from payvigil.session import run_root, ship_package

SEGMENT_IDS = 1 << 22
BLOCK_BITS = 512
SEGMENTS = (
    "shard int, shard_start long, doc_ids array<long>, doc_lengths array<long>, n_tokens long, "
    "symbols binary, zeros array<long>, planes binary, ranks binary"
)
_ARROW = pa.schema([
    ("shard", pa.int32()), ("shard_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("symbols", pa.binary()),
    ("zeros", pa.list_(pa.int64())), ("planes", pa.binary()), ("ranks", pa.binary()),
])


class WaveletMatrix:
    """A sequence of ids as bit planes with rank and select."""

    def __init__(self, n: int, symbols: np.ndarray, zeros: list[int], planes: np.ndarray, ranks: np.ndarray):
        self.n, self.symbols, self.zeros, self.planes, self.ranks = n, symbols, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        ids = ids.astype(np.uint32, copy=False)
        used = np.zeros(int(ids.max(initial=0)) + 1, bool)
        used[ids] = True
        symbols = np.flatnonzero(used).astype(np.uint32)
        code = np.zeros(len(used), np.uint16 if len(symbols) <= 1 << 16 else np.uint32)
        code[symbols] = np.arange(len(symbols))
        rest = code[ids]
        depth = max(1, int(len(symbols) - 1).bit_length())
        width = -(-max(len(ids), 1) // BLOCK_BITS) * BLOCK_BITS // 8
        planes = np.zeros((depth, width), np.uint8)
        ranks = np.zeros((depth, width // 64), np.uint32)
        zeros = []
        for level in range(depth):
            ones = (rest & rest.dtype.type(1 << (depth - 1 - level))) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[level, : len(packed)] = packed
            count = np.bitwise_count(planes[level].view("<u8")).reshape(-1, 8).sum(axis=1, dtype=np.uint32)
            np.cumsum(count[:-1], out=ranks[level, 1:])
            low = rest[~ones]
            zeros.append(len(low))
            rest = np.concatenate([low, rest[ones]])
        return cls(len(ids), symbols, zeros, planes, ranks)

    @classmethod
    def load(cls, n: int, symbols: bytes, zeros: list[int], planes: bytes, ranks: bytes) -> WaveletMatrix:
        depth = len(zeros)
        return cls(n, np.frombuffer(symbols, "<u4"), zeros, np.frombuffer(planes, np.uint8).reshape(depth, -1),
                   np.frombuffer(ranks, "<u4").reshape(depth, -1))

    def decode(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest plane up."""
        values = np.zeros(self.n, np.uint16 if len(self.symbols) <= 1 << 16 else np.uint32)
        for level in reversed(range(len(self.zeros))):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            before = np.empty_like(values)
            before[~ones] = values[: self.zeros[level]]
            before[ones] = values[self.zeros[level] :] | values.dtype.type(1 << (len(self.zeros) - 1 - level))
            values = before
        return self.symbols[values] if self.n else np.zeros(0, np.uint32)

    def _rank(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        if end <= 0:
            return 0
        block = min(end // BLOCK_BITS, self.ranks.shape[1] - 1)
        bits = np.unpackbits(self.planes[level, block * 64 : -(-end // 8)], bitorder="little")
        return int(self.ranks[level, block]) + int(bits[: end - block * BLOCK_BITS].sum())

    def _select(self, level: int, bit: int, k: int) -> int:
        """Where the k-th (from 0) such bit of a plane stands."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK_BITS - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * 64 : block * 64 + 64], bitorder="little")
        return block * BLOCK_BITS + int(np.flatnonzero(bits == bit)[k - before[block]])

    def access(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, at)
            bit = self._rank(level, at + 1) - ones
            at = zeros + ones if bit else at - ones
            value = 2 * value + bit
        return int(self.symbols[value])

    def _path(self, token: int) -> list[int] | None:
        code = int(np.searchsorted(self.symbols, token))
        if code == len(self.symbols) or self.symbols[code] != token:
            return None
        return [code >> (len(self.zeros) - 1 - level) & 1 for level in range(len(self.zeros))]

    def _narrow(self, path: list[int], start: int, end: int) -> tuple[int, int]:
        for level, bit in enumerate(path):
            a, b = self._rank(level, start), self._rank(level, end)
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if bit else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs from ``start`` to before ``end``."""
        if (path := self._path(token)) is None:
            return 0
        start, end = self._narrow(path, start, self.n if end is None else end)
        return end - start

    def locate(self, token: int, k: int) -> int:
        """The place of a token's k-th occurrence, from 0."""
        path = self._path(token)
        first, last = self._narrow(path, 0, self.n) if path else (0, 0)
        if not 0 <= k < last - first:
            raise IndexError(k)
        at = first + k
        for level in reversed(range(len(path))):
            at = self._select(level, path[level], at - self.zeros[level] if path[level] else at)
        return at


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 1,
                 segment_ids: int = SEGMENT_IDS) -> str:
    """Write the ids of every document, each closed by ``end_id``, below ``folder``.

    A null text counts as empty. Documents with equal ``doc_id`` stand side by
    side, ordered by a hash of their text; those without one come first.
    """
    tokenizer = read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard, written = word_ids(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def segment() -> pa.RecordBatch:
            m = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
            row = (shard, written, doc_ids, [len(x) // 4 for x in ids], m.n, m.symbols.tobytes(), m.zeros,
                   m.planes.tobytes(), m.ranks.tobytes())
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(row, _ARROW, strict=True)], schema=_ARROW)

        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), column_texts(batch.column(1)), strict=True):
                found = table.encode(text) + end
                if ids and size + len(found) > 4 * segment_ids:
                    yield segment()
                    written += size // 4
                    doc_ids, ids, size = [], [], 0
                doc_ids.append(doc_id)
                ids.append(found)
                size += len(found)
        if ids:
            yield segment()

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = (F.col("doc_id"), F.xxhash64("text"))
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, SEGMENTS)
     .write.option("compression", "zstd").parquet(folder))
    return folder


def _shard_starts(segments: DataFrame) -> DataFrame:
    """Ids before each shard; one row for each file."""
    totals = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before_shard"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}
            yield row, WaveletMatrix.load(row["n_tokens"], row["symbols"], row["zeros"], row["planes"], row["ranks"])


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            data = memoryview(matrix.decode().astype("<u4", copy=False)).cast("B")
            lengths = np.array(row["doc_lengths"], np.int64)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(data[4 * (b - n) : 4 * b]) for n, b in zip(lengths.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["shard"]] * len(sums), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(row["shard_start"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    ship_package(spark)
    segments = spark.read.schema(SEGMENTS).parquet(folder)
    rows = segments.mapInArrow(decode, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    # One row for each file, so the broadcast side is bounded by the number of partitions written.
    return rows.join(F.broadcast(_shard_starts(segments)), "shard").select(
        "doc_id", (F.col("start") + F.col("before_shard")).alias("start"), "n_tokens", "ids_crc32")


def count_tokens(spark: SparkSession, folder: str, tokens: list[int]) -> DataFrame:
    """Occurrences of the given tokens in all files, read from the planes: ``token``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in _matrices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens, pa.int64()), pa.array([matrix.count(t) for t in tokens], pa.int64())],
                names=["token", "n"])

    ship_package(spark)
    found = spark.read.schema(SEGMENTS).parquet(folder).mapInArrow(count, "token long, n long")
    return found.groupBy("token").agg(F.sum("n").alias("n"))


def token_round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents to new token files and describe each document as read back from them."""
    folder = run_root(docs.sparkSession, "token-files")
    return read_documents(docs.sparkSession, write_tokens(docs, folder, tokenizer_path))
