"""From raw documents to training sequences.

Toxic documents go first, then all but one of every group of equal texts, all but
one of every group of near copies, and documents that hold benchmark passages.
What is left is packed into sequences of tokens.  Every stage's result is written
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarkit.llm import contamination, exact_copies, near_copies, packing, toxicity
from scholarkit.runtime import broadcast_if_small, stage

# Dropped documents whose keys are sent to every executor; beyond this they are joined by shuffle.
MAX_BROADCAST_DROPPED = 1_000_000


def _without(docs: DataFrame, dropped: DataFrame, same: Column) -> DataFrame:
    """``docs`` without the rows that match one of ``dropped``, whatever their columns are called."""
    wrapped = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    dropped = stage(dropped.distinct(), "dropped")
    return wrapped.join(broadcast_if_small(dropped, MAX_BROADCAST_DROPPED), same, "left_anti").select("_doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is not predicted toxic by a model learned from ``labels``."""
    wrapped = docs.select(F.struct("*").alias("_doc"), "doc_id", "text")
    scored = toxicity.scored(wrapped, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where("predicted = 0").select("_doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies; documents without words all stay."""
    extra = near_copies.near_copies(docs).where("not kept").select(F.col("doc_id").alias("_drop_id"), F.col("key").alias("_key"))
    key = F.unhex(F.md5(F.coalesce("_text", F.lit(""))))
    return _without(docs, extra, F.col("_id").eqNullSafe(F.col("_drop_id")) & (key == F.col("_key")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = contamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = found.where(contamination.is_contaminated()).select("text_md5")
    return _without(docs, found, F.md5("_text") == F.col("text_md5"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, laid into sequences of 4096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
