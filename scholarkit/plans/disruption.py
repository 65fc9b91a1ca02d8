"""How far works displace the works they build on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import stage
from ..sources.snapshot import Snapshot
from .base import distinct_edges, work_years

# References cited by more works than this are counted by groups of works instead of work by work.
HEAVY_CITERS = 200

DISRUPTION_INDEX_SQL = """
WITH edges AS (
  SELECT DISTINCT work_id, referenced_work_id AS ref FROM works_referenced_works WHERE work_id <> referenced_work_id
), dated AS (
  SELECT id, publication_year AS year FROM works WHERE publication_year IS NOT NULL
), focal AS (
  SELECT d.id, d.year FROM dated d WHERE d.id IN (SELECT work_id FROM edges)
), citing AS (
  SELECT DISTINCT f.id, c.id AS later FROM focal f JOIN edges e ON e.ref = f.id JOIN dated c ON c.id = e.work_id AND c.year > f.year
), building AS (
  SELECT DISTINCT f.id, c.id AS later
  FROM focal f JOIN edges r ON r.work_id = f.id JOIN edges e ON e.ref = r.ref JOIN dated c ON c.id = e.work_id AND c.year > f.year
), counted AS (
  SELECT f.id AS work_id,
    COUNT(c.later) FILTER (b.later IS NULL) AS n_only,
    COUNT(c.later) FILTER (b.later IS NOT NULL) AS n_both,
    COUNT(b.later) FILTER (c.later IS NULL) AS n_refs_only
  FROM (citing c FULL JOIN building b ON c.id = b.id AND c.later = b.later) RIGHT JOIN focal f ON f.id = COALESCE(c.id, b.id)
  GROUP BY f.id
)
SELECT *, (n_only - n_both) / NULLIF(n_only + n_both + n_refs_only, 0)::DOUBLE AS disruption FROM counted
"""


def _first_shared(a: str, b: str) -> F.Column:
    """The smallest element that two arrays share; null if there is none."""
    return F.array_min(F.array_intersect(a, b))


def disruption(works: DataFrame, refs: DataFrame, heavy_citers: int = HEAVY_CITERS) -> DataFrame:
    """``work_id, n_only, n_both, n_refs_only, disruption`` of every dated work with references.

    ``n_only`` later works cite the work and none of its references, ``n_both``
    cite it and some of them, and ``n_refs_only`` cite some of them but not it.

    Which later works cite any of a work's references is counted in two parts:

    * Through references that at most ``heavy_citers`` works cite, two works meet
      once for each reference they share, and count where that is the smallest.
      These meetings are neither stored nor sorted.
    * Works that share a much-cited reference never meet.  What they cite among
      the much-cited works puts them into groups; groups meet instead, and each
      brings along how many works of each year it has.
    """
    edges = stage(distinct_edges(refs).where("work_id != referenced_work_id").toDF("work_id", "ref"), "edges")
    years = work_years(works)
    heavy = edges.groupBy("ref").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > heavy_citers)
    marked = edges.join(heavy.select("ref", F.lit(True).alias("is_heavy")), "ref", "left")
    lists = marked.groupBy("work_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("is_heavy").isNull(), F.col("ref")))).alias("light"),
        F.sort_array(F.collect_list(F.when(F.col("is_heavy"), F.col("ref")))).alias("heavy"),
    )
    dated = stage(lists.join(years, "work_id"), "reference-lists")

    # Later works that cite the work itself, and those of them that cite a reference of it too.
    cited = dated.select(F.col("work_id").alias("ref"), "year", F.concat("light", "heavy").alias("refs"))
    later = dated.select("work_id", F.col("year").alias("later"), F.concat("light", "heavy").alias("later_refs"))
    direct = (
        edges.join(later, "work_id")
        .join(cited, "ref")
        .where("later > year")
        .groupBy(F.col("ref").alias("work_id"))
        .agg(F.count(F.lit(1)).alias("n_citing"), F.count_if(F.arrays_overlap("refs", "later_refs")).alias("n_both"))
    )

    own = dated.select("work_id", "year", "light", "heavy", F.explode("light").alias("ref"))
    other = own.select("ref", *(F.col(c).alias(f"later_{c}") for c in ("year", "light", "heavy")))
    through_light = (
        own.join(other, "ref")
        .where("later_year > year")
        .where((F.col("ref") == _first_shared("light", "later_light")) & ~F.arrays_overlap("heavy", "later_heavy"))
        .groupBy("work_id")
        .agg(F.count(F.lit(1)).alias("n_light"))
    )

    groups = dated.where(F.size("heavy") > 0).groupBy("heavy", "year").agg(F.count(F.lit(1)).alias("n"))
    groups = stage(groups, "citing-groups")
    member = groups.select("heavy").distinct().select("heavy", F.explode("heavy").alias("ref"))
    meeting = groups.select(F.col("heavy").alias("later_heavy"), "year", "n", F.explode("heavy").alias("ref"))
    through_heavy = (
        member.join(meeting, "ref")
        .where(F.col("ref") == _first_shared("heavy", "later_heavy"))
        .groupBy("heavy", "year")
        .agg(F.sum("n").alias("n"))
        .groupBy("heavy")
        .agg(F.collect_list(F.struct("year", "n")).alias("by_year"))
    )
    after = F.aggregate(
        F.filter("by_year", lambda y: y["year"] > F.col("year")), F.lit(0).cast("long"), lambda total, y: total + y["n"]
    )
    counted = (
        dated.select("work_id", "year", "heavy")
        .join(through_heavy, "heavy", "left")
        .join(through_light, "work_id", "left")
        .join(direct, "work_id", "left")
        .select(
            "work_id",
            (F.coalesce("n_citing", F.lit(0)) - F.coalesce("n_both", F.lit(0))).alias("n_only"),
            F.coalesce("n_both", F.lit(0)).alias("n_both"),
            (F.coalesce("n_light", F.lit(0)) + F.coalesce(after, F.lit(0)) - F.coalesce("n_both", F.lit(0))).alias("n_refs_only"),
        )
    )
    total = F.col("n_only") + F.col("n_both") + F.col("n_refs_only")
    return counted.withColumn("disruption", F.when(total > 0, (F.col("n_only") - F.col("n_both")) / total))


def disruption_index(spark: SparkSession, root: str) -> DataFrame:
    """The disruption of every work by the later works of the snapshot."""
    snap = Snapshot(spark, root)
    return disruption(snap["works"], snap["works_referenced_works"])
