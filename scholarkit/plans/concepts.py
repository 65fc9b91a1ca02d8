"""Concept analytics: yearly counts, hierarchy roll-ups, co-occurrence, depth.

``works_concepts`` is the largest table by rows and one root concept sits on
almost every work, so concept groupings rely on partial aggregation and the
two-phase distinct count; the concept hierarchy (a fixed-size table) is
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import numeric_key
from ..operators.pairs import pair_counts
from ..runtime import broadcast_if_small, cut_lineage
from ..sources.snapshot import Snapshot
from .base import DIMENSION_ROWS, with_citing, work_years
from .citations import top_k_per_group


def concept_works(works_concepts: DataFrame) -> DataFrame:
    """Distinct ``concept_id, work_id`` tags (any score)."""
    return works_concepts.select("concept_id", "work_id").distinct()


def ancestor_links(ancestors: DataFrame) -> DataFrame:
    """``concept_id, ancestor_id`` with numeric ancestor keys, NULLs dropped, repeats removed."""
    return (
        ancestors.select("concept_id", numeric_key("ancestor_id").alias("ancestor_id"))
        .where(F.col("ancestor_id").isNotNull())
        .distinct()
    )


def concept_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tagged works and the sum of their in-snapshot citations per concept and year."""
    snap = Snapshot(spark, root)
    dated = concept_works(snap["works_concepts"]).join(work_years(snap["works"]), "work_id")
    scored = with_citing(dated, snap["works_referenced_works"])
    return scored.groupBy("concept_id", "year").agg(
        F.count(F.lit(1)).alias("works_count"), F.sum("n_citing").alias("cited_by_count")
    )


def concept_rollup_counts(spark: SparkSession, root: str) -> DataFrame:
    """Works tagged with each concept directly and through any descendant.

    One pass over the tags: every tag is lifted to its own concept (direct) and
    to each of its ancestors through the broadcast hierarchy, and one
    aggregation counts distinct works of both kinds.
    """
    snap = Snapshot(spark, root)
    concepts = snap["concepts"].select(F.col("id").alias("concept_id"), "level")
    lifts = ancestor_links(snap["concepts_ancestors"]).withColumn("direct", F.lit(False)).unionByName(
        concepts.select("concept_id", F.col("concept_id").alias("ancestor_id"), F.lit(True).alias("direct"))
    )
    lifted = snap["works_concepts"].select("concept_id", "work_id").join(
        broadcast_if_small(lifts, DIMENSION_ROWS), "concept_id"
    )
    counts = lifted.groupBy(F.col("ancestor_id").alias("concept_id")).agg(
        F.count_distinct(F.when(F.col("direct"), F.col("work_id"))).alias("n_direct"),
        F.count_distinct("work_id").alias("n_rollup"),
    )
    out = concepts.join(counts, "concept_id", "left")
    return out.select(
        "concept_id",
        "level",
        F.coalesce("n_direct", F.lit(0)).alias("n_direct"),
        F.coalesce("n_rollup", F.lit(0)).alias("n_rollup"),
    )


def concept_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Works tagged with both concepts of every concept pair."""
    tags = Snapshot(spark, root)["works_concepts"]
    return pair_counts(tags, "work_id", "concept_id", 1, ("concept_a", "concept_b", "n_works"))


def top_concepts_per_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` concepts tagged on most works in every publication year."""
    snap = Snapshot(spark, root)
    dated = concept_works(snap["works_concepts"]).join(work_years(snap["works"]), "work_id")
    counts = dated.groupBy("year", "concept_id").agg(F.count(F.lit(1)).alias("n_works"))
    top = top_k_per_group(counts, "year", [F.desc("n_works"), F.asc("concept_id")], k)
    return top.select("year", F.col("rank").cast("int").alias("rank"), "concept_id", "n_works")


def concept_depths(concepts: DataFrame, ancestors: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``concept_id, depth``: 0 without ancestors, else 1 + the deepest parent.

    Parents are the ancestors that are not an ancestor of another of the
    concept's ancestors.  Depths are relaxed round by round (longest path in the
    parent graph) until no depth changes; the hierarchy is a fixed-size table.
    """
    links = ancestor_links(ancestors)
    # a is not a parent of c when some other ancestor b of c lists a as its ancestor.
    via = links.alias("cb").join(
        links.alias("ba"), F.col("cb.ancestor_id") == F.col("ba.concept_id")
    ).select(F.col("cb.concept_id").alias("concept_id"), F.col("ba.ancestor_id").alias("ancestor_id"))
    parents = links.join(via, ["concept_id", "ancestor_id"], "left_anti").withColumnRenamed("ancestor_id", "parent_id")
    ids = concepts.select(F.col("id").alias("concept_id"))
    depth = ids.withColumn("depth", F.lit(0))
    for _ in range(max_rounds):
        parent_depth = depth.select(F.col("concept_id").alias("parent_id"), F.col("depth").alias("pd"))
        step = (
            parents.join(parent_depth, "parent_id", "left")
            .groupBy("concept_id")
            .agg((F.max(F.coalesce("pd", F.lit(0))) + 1).alias("nd"))
        )
        new = ids.join(step, "concept_id", "left").select(
            "concept_id", F.coalesce("nd", F.lit(0)).alias("depth")
        )
        new = cut_lineage(new)
        changed = (
            new.join(depth.withColumnRenamed("depth", "_old"), "concept_id")
            .where(F.col("depth") != F.col("_old"))
            .limit(1)
            .count()
        )
        depth = new
        if changed == 0:
            return depth
    raise RuntimeError("concept hierarchy has a cycle: depths did not settle")


def concept_depth_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored level beside the depth recomputed from ancestor lists."""
    snap = Snapshot(spark, root)
    depths = concept_depths(snap["concepts"], snap["concepts_ancestors"])
    concepts = snap["concepts"].select(F.col("id").alias("concept_id"), "level")
    return concepts.join(depths, "concept_id").select("concept_id", "level", F.col("depth").cast("int"))


CONCEPT_COUNTS_BY_YEAR_SQL = """
WITH t AS (SELECT DISTINCT concept_id, work_id FROM works_concepts),
n AS (SELECT referenced_work_id AS work_id, count(DISTINCT work_id) AS n FROM works_referenced_works GROUP BY 1)
SELECT t.concept_id, w.publication_year AS year, count(*) AS works_count,
       CAST(sum(coalesce(n.n, 0)) AS BIGINT) AS cited_by_count
FROM t JOIN works w ON w.id = t.work_id LEFT JOIN n ON n.work_id = t.work_id
WHERE w.publication_year IS NOT NULL GROUP BY 1, 2
"""

CONCEPT_ROLLUP_COUNTS_SQL = r"""
WITH a AS (
  SELECT DISTINCT concept_id,
         TRY_CAST(NULLIF(regexp_extract(ancestor_id, '(?:^|/)[WACIV]?([0-9]+)$', 1), '') AS BIGINT) AS anc
  FROM concepts_ancestors
), t AS (SELECT DISTINCT concept_id, work_id FROM works_concepts),
r AS (
  SELECT concept_id, work_id FROM t
  UNION SELECT a.anc, t.work_id FROM t JOIN a ON a.concept_id = t.concept_id WHERE a.anc IS NOT NULL
)
SELECT c.id AS concept_id, c.level,
       (SELECT count(*) FROM t WHERE t.concept_id = c.id) AS n_direct,
       (SELECT count(*) FROM r WHERE r.concept_id = c.id) AS n_rollup
FROM concepts c
"""

CONCEPT_COOCCURRENCE_SQL = """
WITH t AS (SELECT DISTINCT concept_id, work_id FROM works_concepts)
SELECT a.concept_id AS concept_a, b.concept_id AS concept_b, count(*) AS n_works
FROM t a JOIN t b ON a.work_id = b.work_id AND a.concept_id < b.concept_id GROUP BY 1, 2
"""

TOP_CONCEPTS_PER_YEAR_SQL = """
WITH t AS (SELECT DISTINCT concept_id, work_id FROM works_concepts),
c AS (
  SELECT w.publication_year AS year, t.concept_id, count(*) AS n_works
  FROM t JOIN works w ON w.id = t.work_id WHERE w.publication_year IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_works DESC, concept_id) AS rank FROM c
)
SELECT year, CAST(rank AS INTEGER) AS rank, concept_id, n_works FROM r WHERE rank <= 10
"""
