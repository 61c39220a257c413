"""Each operator on whole tables: functions of (spark, tables_dir) with production settings.

``tables_dir`` holds ``documents``, ``labels``, ``embeddings``, ``benchmark``
and ``conversations`` as ``<name>.parquet``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.llm import (
    chats,
    exact_search,
    language_model,
    lexical_search,
    mixing,
    nearest,
    ngram_join,
    packing,
    quality_classifier,
    quality_rules,
    token_files,
    vectors,
    whitening,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every 20th vector with all others."""
    vectors = exact_search.quantize(_table(spark, tables_dir, "embeddings"))
    return exact_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations that aren't a snapshot of a longer one, rendered for training."""
    return chats.format_chats(_table(spark, tables_dir, "conversations"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files, as read back from them."""
    return token_files.token_round_trip(_table(spark, tables_dir, "documents"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word runs."""
    return ngram_join.link_documents(_table(spark, tables_dir, "documents"))


def scored_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by a language model that learned from six sevenths of them."""
    return language_model.score_documents(_table(spark, tables_dir, "documents"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of all documents and whether the rules keep them."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents repeated and shuffled so that small sources weigh more."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def classified_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """All documents with a quality score learned from four fifths of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_classifier.train(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest of all other vectors for every 100th vector."""
    usable = vectors.usable_vectors(_table(spark, tables_dir, "embeddings"))
    return nearest.nearest_neighbours(usable, F.col("vec_id") % 100 == 0)


def matching_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by their words."""
    return lexical_search.search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, tables_dir: str, scale: int = 64, offset: int = 1_000_000, count: int = 32) -> DataFrame:
    """All vectors along the ``count`` strongest directions of their covariance, with figures to check the result."""
    usable = vectors.usable_vectors(_table(spark, tables_dir, "embeddings"))
    whole = usable.select("vec_id", F.transform("vector", lambda c: F.floor(c.cast("double") * scale) + offset).alias("vector"))
    model = whitening.fit(whole)
    white = whitening.whiten(whole, model, count)
    rows, sums, shares = 0, [], []
    if model is not None:
        rows, sums, shares = model.rows, model.sums.tolist(), (model.variances / model.total_variance).tolist()
    centre, parts = (F.from_json(F.lit(json.dumps(x)), f"array<{t}>") for x, t in ((sums, "long"), (shares, "double")))
    away = F.zip_with("vector", centre, lambda x, total: (rows * x - total) * (rows * x - total))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda a, b: a + b)
    error = whitening.identity_error(white)
    each = white.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(rows).cast("long").alias("n"), "deviation",
                       "whitened", F.get(parts, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
