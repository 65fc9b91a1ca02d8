"""Exact copies: texts that are equal once runs of white space count as one space.

Rows are grouped by a 128-bit hash of the normalised text.  Inside groups of more
than one row the bytes themselves are grouped too, so texts that merely share a
hash are told apart.  Only those groups' texts are ever shuffled, one per task and
distinct text however many copies there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import broadcast_if_small, stage

# Hashes of repeated texts that are sent to every executor (16 bytes each); beyond this they are joined by shuffle.
MAX_BROADCAST_HASHES = 1_000_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def copies(docs: DataFrame, digest: Callable[[Column], Column] = lambda text: F.unhex(F.md5(text))) -> DataFrame:
    """Which row of every group of equal texts stays.

    One row per input row: ``doc_id``, ``keep_id`` (the group's smallest doc_id;
    null only if all are null), ``group_size``, ``kept``, ``text_sha256``.  Where
    the smallest doc_id itself is repeated, one of its rows is kept.  Null and
    empty texts are equal; other columns are not read.
    """
    text = normalised(F.col("text"))
    # Written once: the row numbers must stay the same for every later reader.
    rows = stage(
        docs.select(
            "doc_id",
            digest(text).alias("_hash"),
            F.sha2(text, 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "text-hashes",
    )
    repeated = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    distinct_texts = stage(
        docs.select(digest(text).alias("_hash"), text.alias("_text"))
        .join(broadcast_if_small(repeated, MAX_BROADCAST_HASHES), "_hash", "left_semi")
        .groupBy("_hash", "_text")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_hash", F.sha2("_text", 256).alias("text_sha256")),
        "repeated-texts",
    )
    # Hashes shared by different texts; there are none unless the hash collides.
    collided = distinct_texts.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    members = distinct_texts.join(collided, "_hash", "left_semi").withColumn("_other", F.col("text_sha256"))
    rows = rows.join(members, ["_hash", "text_sha256"], "left").withColumn("_other", F.coalesce("_other", F.lit("")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("_row")))
    groups = rows.groupBy("_hash", "_other").agg(first.alias("_first"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, ["_hash", "_other"]).select(
        "doc_id",
        F.col("_first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_first._row")).alias("kept"),
        "text_sha256",
        "_row",
    )


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy of its text that stays and how many copies there are."""
    return copies(spark.read.parquet(f"{root}/documents.parquet")).drop("_row")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, its columns unchanged."""
    found = copies(docs).where("not kept").select("doc_id", "text_sha256", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("_twin"))
    extra = stage(found.distinct(), "extra-copies")
    keyed = docs.select(
        F.struct("*").alias("_doc"), F.col("doc_id").alias("_id"), F.sha2(normalised(F.col("text")), 256).alias("_sha")
    )

    def matching(rows: DataFrame, how: str) -> DataFrame:
        same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_sha") == F.col("text_sha256"))
        return keyed.join(broadcast_if_small(rows, MAX_BROADCAST_HASHES), same, how)

    # Where the row that stays has twins of the same doc_id, only one of them is taken.
    twins = matching(extra.where("_twin"), "left_semi").dropDuplicates(["_id", "_sha"])
    return matching(extra, "left_anti").unionByName(twins).select("_doc.*")
