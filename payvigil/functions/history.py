"""Figures over the earlier rows of the same group, for Arrow batches that come sorted by group and time.

Batches are taken some hundred thousand rows at a time. Of those before, only the
rows are held that later ones of the same group can still look back on. The work
is linear in the rows for counts, and all but linear for means, whatever the
number of rows a look-back spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

ROWS = 1 << 17


def _codes(table: pa.Table, name: str) -> np.ndarray:
    """A number for each distinct value, null included."""
    return table[name].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)


class Rows:
    """Rows sorted by (``group`` columns, ``sec``), with look-backs of at most ``reach`` seconds."""

    def __init__(self, table: pa.Table, group: list[str], sec: str, reach: int):
        self.table, self.index = table, np.arange(table.num_rows)
        self.starts = np.ones(table.num_rows, bool)
        self.starts[1:] = np.any([np.diff(_codes(table, name)) != 0 for name in group], axis=0)
        self.group = np.cumsum(self.starts)
        seconds = table[sec].to_numpy()
        # One ascending line of time, with a gap between groups that no look-back spans.
        self.at = seconds - seconds.min() + self.group * (int(np.ptp(seconds)) + reach + 1)
        self.recent = self.at >= self.at[-1] - reach

    def first_within(self, seconds: int) -> np.ndarray:
        """Index of the first row of the group that is at most ``seconds`` older."""
        return np.searchsorted(self.at, self.at - seconds)

    def count(self, seconds: int) -> np.ndarray:
        return self.index - self.first_within(seconds)

    def _next_same(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """The next row of the group with the same value (else the number of rows), and whether none came before."""
        value = _codes(self.table, name) + 1
        value += self.group * (int(value.max()) + 1)
        order = np.argsort(value, kind="stable")
        same = np.diff(value[order]) == 0
        following, first = np.full(len(order), len(order)), np.ones(len(order), bool)
        following[order[:-1][same]] = order[1:][same]
        first[order[1:][same]] = False
        return following, first

    def is_first(self, name: str) -> np.ndarray:
        return self._next_same(name)[1]

    def count_distinct(self, name: str, seconds: int) -> np.ndarray:
        """A row stands for its value until it is too old or the value comes again."""
        oldest = np.searchsorted(self.at, self.at + seconds, side="right") - 1
        gone = np.bincount(np.minimum(self._next_same(name)[0], oldest) + 1, minlength=len(self.index))
        return self.index - np.cumsum(gone)[: len(self.index)]

    def previous(self, name: str) -> pa.Array:
        return self.table[name].combine_chunks().take(pa.array(self.index - 1, mask=self.starts))

    def mean_and_deviation(self, name: str, seconds: int, blocks: int) -> tuple[pa.Array, pa.Array]:
        """Null without earlier rows."""
        values = self.table[name].to_numpy().astype(float)
        count, mean, squares = _merged_ranges(values, self.first_within(seconds), self.index, blocks)
        none = count == 0
        return pa.array(mean, mask=none), pa.array(np.sqrt(squares / np.maximum(count, 1)), mask=none)


def _merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """(count, mean, summed squared deviation) of two sets of values together; equal means stay what they are."""
    count, away = a[0] + b[0], b[1] - a[1]
    share = b[0] / np.maximum(count, 1)
    return np.stack([count, a[1] + away * share, a[2] + b[2] + away * away * a[0] * share])


def _merged_ranges(values: np.ndarray, low: np.ndarray, high: np.ndarray, blocks: int) -> np.ndarray:
    """(count, mean, summed squared deviation) of ``values[low:high]`` for each pair.

    ``blocks`` neighbours make a block, as many of these a larger one, and so on;
    a range takes the largest blocks that fit. Nothing is subtracted again, so
    large amounts lose no digits of small ones.
    """
    found = np.zeros((3, len(low)))
    level = np.stack([np.ones(len(values)), values, np.zeros(len(values))])
    low, high = low.copy(), high.copy()
    while (low < high).any():
        for _ in range(blocks - 1):
            some = np.flatnonzero((low < high) & (low % blocks > 0))
            found[:, some] = _merge(found[:, some], level[:, low[some]])
            low[some] += 1
            some = np.flatnonzero((low < high) & (high % blocks > 0))
            high[some] -= 1
            found[:, some] = _merge(found[:, some], level[:, high[some]])
        low, high = low // blocks, high // blocks
        level = np.pad(level, ((0, 0), (0, -level.shape[1] % blocks)))
        larger = level[:, ::blocks]
        for i in range(1, blocks):
            larger = _merge(larger, level[:, i::blocks])
        level = larger
    return found


def with_history(
    batches: Iterable[pa.RecordBatch],
    group: list[str],
    sec: str,
    reach: int,
    figures: Callable[[Rows], dict],
    keep_first: str | None,
    own: str,
    columns: list[str],
) -> Iterator[pa.RecordBatch]:
    """The rows marked ``own`` with ``figures``; the others only serve as their history.

    ``keep_first`` names a column whose first row of each value is held at any age.
    """
    held, waiting, size = None, [], 0

    def finished() -> Iterator[pa.RecordBatch]:
        nonlocal held, waiting, size
        table = pa.Table.from_batches(waiting)
        old = held.num_rows if held else 0
        rows = Rows((pa.concat_tables([held, table]) if old else table).combine_chunks(), group, sec, reach)
        out = rows.table
        for name, values in figures(rows).items():
            out = out.append_column(name, pa.array(values))
        out = out.slice(old)
        yield from out.filter(out[own]).select(columns).combine_chunks().to_batches()
        needed = rows.recent
        if keep_first:
            needed = needed | ((rows.group == rows.group[-1]) & rows.is_first(keep_first))
        held, waiting, size = rows.table.filter(pa.array(needed)), [], 0

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += batch.num_rows
        if size >= max(ROWS, held.num_rows if held else 0):
            yield from finished()
    if waiting:
        yield from finished()
