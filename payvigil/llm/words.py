"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are laid end to end in blocks of about a quarter
of a megabyte, so each step is one pass over a small array and memory stays bounded
by the block, or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: list[np.ndarray] = []


def column_texts(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; a null text is empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [t or b"" for t in column.cast(kind).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds what it makes of a few texts only."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes; a longer text is a range of its own."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS.clear()
        for factor in (_BASE, _INVERSE):
            table = np.full(max(n, 2 * BLOCK_BYTES), factor, np.uint64)
            table[0] = 1
            _POWERS.append(np.cumprod(table, dtype=np.uint64))
    return _POWERS[0], _POWERS[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def windows(h: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive hashes."""
    size = max(0, len(h) - n + 1)
    out = h[:size].copy()
    for k in range(1, n):
        out = mix(out * np.uint64(3) + h[k : k + size])
    return mix(out)


class Block:
    """Texts laid end to end, each closed by a line feed."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        data = b"\n".join(texts) + b"\n"
        self.data = np.frombuffer(data.lower() if lower else data, np.uint8)  # lower() changes A-Z only
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self.solid = ~(((self.data - np.uint8(9)) <= 4) | (self.data == 32))
        edges = np.flatnonzero(self.solid[1:] != self.solid[:-1]) + 1
        if self.solid[0]:
            edges = np.concatenate([[0], edges])
        self.word_starts, self.word_ends = edges[0::2], edges[1::2]
        #: Words before each text, and all words last.
        self.bounds = np.concatenate([np.searchsorted(self.word_starts, self.starts), [len(self.word_starts)]])
        self._prefix = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans, equal for equal bytes wherever they stand."""
        up, down = _powers(len(self.data) + 1)
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=self._prefix[1:])
        return mix((self._prefix[ends] - self._prefix[starts]) * down[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.word_starts, self.word_ends)

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[self.ends] - total[self.starts]
