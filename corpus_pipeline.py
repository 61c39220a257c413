"""From raw documents to packed training sequences, one written table for each stage.

``run(spark, tables_dir)`` reads ``documents`` and ``labels`` from the folder,
sends the documents through all stages and returns the packed pieces. Each
stage's result is written as Parquet and read again, so a lost executor or a
rerun repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payvigil.llm import line_dedup, mixing, ngram_join, packing, quality_classifier
from payvigil.session import run_root

MIN_QUALITY = 0.3


def _named(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def _wrapped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole ``row``, so that a stage's own columns never meet those of the documents."""
    return docs.select("doc_id", "text", F.struct(*[_named(c) for c in docs.columns]).alias("row"))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose quality score, learned from the labels, is at least ``MIN_QUALITY``."""
    model = quality_classifier.train(docs.select("doc_id", "text"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_classifier.score(_wrapped(docs), model).where(F.col("quality_score") >= MIN_QUALITY).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and documents of which nothing is left.

    ``n_chars`` follows the new text where documents have it.
    """
    rows = line_dedup.dedup_lines(_wrapped(docs))
    shorter = F.col("removed_lines") > 0
    kept = rows.where(~F.coalesce(shorter & (F.trim("text") == ""), F.lit(False)))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(shorter, length).otherwise(F.col("row.n_chars"))
    return kept.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by shared five-word runs.

    Documents are known by ``doc_id``: repeated rows of one id stay or go together,
    and documents without an id stay.
    """
    links = ngram_join.link_documents(docs, n=5, percent=80)
    copies = links.where("doc_id != component_id").select("doc_id").distinct().checkpoint()
    if copies.count() <= ngram_join.BROADCAST_ROWS:
        copies = F.broadcast(copies)
    return docs.join(copies, "doc_id", "left_anti").select(*[_named(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources more often than those of large ones, and shuffle."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the table that the one before has written."""
    root = run_root(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
