"""Packing of whole documents into training sequences by vector best fit.

Each document becomes token ids and an end mark; only a document longer than a
sequence is cut. A sequence has three capacities: tokens, documents, and
attention cost (the sum of squared piece lengths). Pieces are taken longest
first, and each goes to the open sequence that fits it under every capacity and
whose remaining capacity, as a weighted norm, is then smallest.

The tokens are counted once and kept as one narrow row for each piece. These
rows are dealt evenly to groups of bounded size that are packed apart, so no
task grows with the input and a group wastes at most a few part-filled sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvigil.llm.tokens import read_tokenizer, word_ids
from payvigil.llm.words import column_texts, small_batches
from payvigil.session import shared_root, ship_package

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
GROUP_PIECES = 8_192


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """One row for each piece: where it starts in its document, its length and its ids' checksum.

    A null text counts as empty, so its one piece is the end mark alone.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(tokenizer)
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), column_texts(batch.column(1)), strict=True):
                ids = table.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit(
    lengths: np.ndarray, capacity: int, max_docs: int, max_cost: int, weights: tuple[float, float, float], rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there.

    ``rule`` "norm" takes the sequence left with the smallest weighted norm,
    "dot" the one whose free capacity has the largest weighted product with the
    piece. Ties go to the sequence opened first.
    """
    limits = np.array([capacity, max_docs, max_cost], float)
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / limits
    weight = np.array(weights, float)
    order = np.argsort(-lengths, kind="stable")
    shortest = need[order[-1]] if len(order) else limits
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free = np.empty((1024, 3))
    names = np.empty(1024, np.int64)
    n_open = opened = 0
    for i in order:
        item, slack = need[i], free[:n_open] - need[i]
        fits = np.flatnonzero((slack > -1e-12).all(axis=1))
        if len(fits):
            if rule == "norm":
                best = fits[np.argmin((slack[fits] ** 2) @ weight)]
            else:
                best = fits[np.argmax(free[fits] @ (weight * item))]
            where[i] = names[best]
            offset[i] = round((1 - free[best, 0]) * capacity)
            free[best] -= item
        else:
            where[i], best = opened, n_open
            opened += 1
            if n_open == len(free):
                free, names = np.concatenate([free, free]), np.concatenate([names, names])
            free[best], names[best] = 1 - item, where[i]
            n_open += 1
        if (free[best] - shortest < -1e-12).any():  # nothing that is left fits: close it
            n_open -= 1
            free[best], names[best] = free[n_open], names[n_open]
    return where, offset


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    max_docs: int | None = None,
    max_cost: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    rule: str = "norm",
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Add ``sequence_id`` and the ``offset`` there to rows with a ``length`` of at most ``capacity``.

    Capacities that are not given never bind. A piece that alone costs more
    than ``max_cost`` can't be placed and raises an error.
    """
    max_docs, max_cost = max_docs or capacity, max_cost or capacity**2
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        if len(lengths) and (lengths.max() > capacity or int(lengths.max()) ** 2 > max_cost):
            raise ValueError("a piece is larger than a sequence")
        where, offset = best_fit(lengths, capacity, max_docs, max_cost, weights, rule)
        return rows.drop(columns="pack_group").assign(sequence_id=(int(key[0]) << 32) + where, offset=offset)

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048, **limits) -> DataFrame:
    """Pack every document; returns one row for each piece with its sequence and offset.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Repeated
    rows are packed once each, and an empty table gives an empty result. The
    tokenizer's file defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shared_root(docs.sparkSession)
    pieces = cut_documents(docs, path, capacity).checkpoint()
    return pack_pieces(pieces, capacity, **limits)
