"""Derived relations shared by the analytic jobs.

These are lazy plans, not materialised tables: each job that uses one gets it
inlined and optimised with the rest of its plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import numeric_key
from ..runtime import broadcast_if_small

# Fixed-size reference tables (concepts, institutions, venues and concept
# ancestry) are broadcast only after a row-count check against this bound.
DIMENSION_ROWS = 2_000_000


def distinct_edges(refs: DataFrame) -> DataFrame:
    """Citation edges ``work_id -> referenced_work_id`` without repeats."""
    return refs.select("work_id", "referenced_work_id").distinct()


def citing_counts(refs: DataFrame) -> DataFrame:
    """``work_id, n_citing``: distinct citing works of every cited work.

    Counting distinct citers is planned as an aggregation on (cited, citing)
    followed by a partial count per cited work, so a work cited from everywhere
    is spread over many tasks before its final sum.
    """
    return refs.groupBy(F.col("referenced_work_id").alias("work_id")).agg(
        F.count_distinct("work_id").alias("n_citing")
    )


def authorship_keys(authorships: DataFrame) -> DataFrame:
    """Authorship rows with author and institution text keys as BIGINT."""
    return authorships.select(
        "work_id",
        "author_position",
        numeric_key("author_id").alias("author_id"),
        numeric_key("institution_id").alias("institution_id"),
    )


def author_works(authorships: DataFrame) -> DataFrame:
    """Distinct ``author_id, work_id`` links with a numeric author key."""
    return (
        authorship_keys(authorships)
        .where(F.col("author_id").isNotNull())
        .select("author_id", "work_id")
        .distinct()
    )


def work_years(works: DataFrame) -> DataFrame:
    """``work_id, year`` of works with a publication year."""
    return works.where(F.col("publication_year").isNotNull()).select(
        F.col("id").alias("work_id"), F.col("publication_year").alias("year")
    )


def root_concepts(concepts: DataFrame) -> DataFrame:
    """``concept_id`` of the level-0 concepts, broadcast after a size check."""
    roots = concepts.where(F.col("level") == 0).select(F.col("id").alias("concept_id"))
    return broadcast_if_small(roots, DIMENSION_ROWS)


def work_fields(works_concepts: DataFrame, concepts: DataFrame) -> DataFrame:
    """``work_id, field_id``: each work's level-0 concept with the highest
    non-NULL score, ties to the smaller concept id."""
    tagged = works_concepts.where(F.col("score").isNotNull()).join(
        root_concepts(concepts), "concept_id", "left_semi"
    )
    best = tagged.groupBy("work_id").agg(
        F.min(F.struct((-F.col("score")).alias("neg_score"), F.col("concept_id"))).alias("best")
    )
    return best.select("work_id", F.col("best.concept_id").alias("field_id"))


def with_citing(df: DataFrame, refs: DataFrame, key: str = "work_id") -> DataFrame:
    """Append ``n_citing`` (0 when never cited) to rows keyed by a work id column."""
    counts = citing_counts(refs).withColumnRenamed("work_id", key)
    return df.join(counts, key, "left").withColumn("n_citing", F.coalesce("n_citing", F.lit(0)))
