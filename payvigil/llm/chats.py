"""Chat transcripts for training, without logged snapshots of longer conversations.

A chat service that logs the whole conversation after each reply leaves a chain
of transcripts, each the beginning of the next. A rolling hash over the turns
gives every conversation one digest for each of its beginnings. A conversation
whose digest is a shorter beginning of another one is dropped, and of equal ones
the smallest ``conv_id`` stays. Only digests are shuffled for that; the texts are
grouped once, for the conversations that remain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvigil.session import shared_root, ship_package

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _turn(text) -> list:
    """Order of the turns, then role and text; nulls are the role "unknown" and an empty text."""
    return [F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), text.alias("text")]


def prefix_digests(conversations: DataFrame) -> DataFrame:
    """One row for each turn: ``conv_id``, ``digest`` of the conversation up to it, and whether it is the ``last``."""
    said = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    turns = conversations.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.array_sort(F.collect_set(F.struct(*_turn(said)))).alias("turns"))
    spoken = turns.select("conv_id", F.transform("turns", lambda t: F.concat_ws("\n", t["role"], t["text"])).alias("turns"))

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests, last = [], [], []
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                so_far = b""
                for turn in turns:
                    so_far = hashlib.md5(so_far + turn.encode()).digest()
                    digests.append(so_far)
                ids += [conv_id] * len(turns)
                last += [False] * (len(turns) - 1) + [True]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), pa.array(last, pa.bool_())],
                names=["conv_id", "digest", "last"])

    ship_package(conversations.sparkSession)
    return spoken.mapInArrow(roll, "conv_id long, digest binary, last boolean")


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id`` of each conversation that no longer one begins with, and its number of equal ``copies``."""
    shared_root(conversations.sparkSession)
    digests = prefix_digests(conversations).checkpoint()
    whole = digests.where("last").groupBy("digest").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    begun = digests.where("not last").select("digest").distinct()
    return whole.join(begun, "digest", "left_anti").select("conv_id", "copies")


def _unmarked(text: Column) -> Column:
    """Break turn marks by a space."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1|>")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render the maximal conversations: ``conv_id``, ``n_turns``, ``copies``, ``text``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns are put in the order of ``turn`` (those without a
    number come first); a turn logged twice counts once. Rows without a
    ``conv_id`` belong to no conversation. Turn marks inside a text or a role are
    broken by a space, and line ends in a role become spaces, so neither can open
    or close a turn. An empty table gives no rows. A conversation is held in
    memory whole, with all its texts.
    """
    kept = maximal_conversations(conversations)
    rows = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), *_turn(F.coalesce("text", F.lit(""))))
    turns = rows.join(kept, "conv_id").groupBy("conv_id").agg(
        F.first("copies").alias("copies"), F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    line = lambda t: F.concat(
        F.lit(OPEN), F.regexp_replace(_unmarked(t["role"]), r"[\r\n]+", " "), F.lit("\n"), _unmarked(t["text"]), F.lit(CLOSE + "\n"))
    return turns.select("conv_id", F.size("turns").alias("n_turns"), "copies",
                        F.array_join(F.transform("turns", line), "").alias("text"))
