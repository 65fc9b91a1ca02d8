"""Venue and open-access analytics over ``works_host_venues``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.checks import issn_is_valid
from ..functions.lists import STRIPPED_CHARS
from ..runtime import broadcast_if_small
from ..sources.snapshot import Snapshot
from .base import DIMENSION_ROWS, work_years


def hosted_works(hosts: DataFrame) -> DataFrame:
    """``venue_id, work_id, oa``: one row per hosted work, oa when any host row is open access."""
    return hosts.groupBy("venue_id", "work_id").agg(
        F.coalesce(F.max(F.col("is_oa") == F.lit(True)), F.lit(False)).alias("oa")
    )


def venue_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hosted works and open-access hosted works per venue and year."""
    snap = Snapshot(spark, root)
    dated = hosted_works(snap["works_host_venues"]).join(work_years(snap["works"]), "work_id")
    return dated.groupBy("venue_id", "year").agg(
        F.count(F.lit(1)).alias("n_works"), F.count_if("oa").alias("n_oa")
    )


def oa_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Works per publication year and the share with an open-access host."""
    snap = Snapshot(spark, root)
    oa = snap["works_host_venues"].where(F.col("is_oa")).select("work_id").distinct().withColumn("oa", F.lit(1))
    works = work_years(snap["works"]).join(oa, "work_id", "left")
    agg = works.groupBy("year").agg(F.count(F.lit(1)).alias("n_works"), F.count("oa").alias("n_oa"))
    return agg.withColumn("share", F.col("n_oa") / F.col("n_works"))


def publisher_summary(spark: SparkSession, root: str) -> DataFrame:
    """Venues, hosted works and open-access works per trimmed publisher name."""
    snap = Snapshot(spark, root)
    trimmed = F.trim("publisher")
    venues = snap["venues"].select(
        F.col("id").alias("venue_id"), F.when(trimmed != "", trimmed).alias("publisher")
    )
    n_venues = venues.groupBy("publisher").agg(F.count(F.lit(1)).alias("n_venues"))
    per_work = hosted_works(snap["works_host_venues"]).join(
        broadcast_if_small(venues, DIMENSION_ROWS), "venue_id"
    )
    # A work hosted at two venues of one publisher counts once; oa if any such row is.
    works = per_work.groupBy("publisher", "work_id").agg(F.max("oa").alias("oa"))
    n_works = works.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("n_works"), F.count_if("oa").alias("n_oa_works")
    )
    out = n_venues.join(n_works, n_venues["publisher"].eqNullSafe(n_works["publisher"]), "left")
    return out.select(
        n_venues["publisher"],
        "n_venues",
        F.coalesce("n_works", F.lit(0)).alias("n_works"),
        F.coalesce("n_oa_works", F.lit(0)).alias("n_oa_works"),
    )


def issn_check(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct (venue, ISSN, source) with its form and check-character validity."""
    venues = Snapshot(spark, root)["venues"]
    listed = venues.select(
        "id",
        F.explode(F.split(F.translate("issn", STRIPPED_CHARS, ""), ",", -1)).alias("issn"),
        F.lit("issn").alias("source"),
    ).select("id", F.trim("issn").alias("issn"), "source")
    linking = venues.select("id", F.col("issn_l").alias("issn"), F.lit("issn_l").alias("source"))
    cands = linking.unionByName(listed).where(F.col("issn").isNotNull() & (F.col("issn") != "")).distinct()
    return cands.withColumn("valid", issn_is_valid("issn"))


VENUE_COUNTS_BY_YEAR_SQL = """
SELECT h.venue_id, w.publication_year AS year, count(DISTINCT h.work_id) AS n_works,
       count(DISTINCT h.work_id) FILTER (WHERE h.is_oa) AS n_oa
FROM works_host_venues h JOIN works w ON w.id = h.work_id
WHERE w.publication_year IS NOT NULL GROUP BY 1, 2
"""

OA_SHARE_BY_YEAR_SQL = """
SELECT publication_year AS year, count(*) AS n_works,
       count(*) FILTER (WHERE id IN (SELECT work_id FROM works_host_venues WHERE is_oa)) AS n_oa,
       count(*) FILTER (WHERE id IN (SELECT work_id FROM works_host_venues WHERE is_oa)) / count(*) AS share
FROM works WHERE publication_year IS NOT NULL GROUP BY 1
"""

PUBLISHER_SUMMARY_SQL = """
WITH v AS (SELECT id, nullif(trim(publisher), '') AS publisher FROM venues),
hw AS (
  SELECT v.publisher, h.work_id, bool_or(coalesce(h.is_oa, false)) AS oa
  FROM works_host_venues h JOIN v ON v.id = h.venue_id GROUP BY 1, 2
), nv AS (SELECT publisher, count(*) AS n_venues FROM v GROUP BY 1),
nw AS (SELECT publisher, count(*) AS n_works, count(*) FILTER (WHERE oa) AS n_oa_works FROM hw GROUP BY 1)
SELECT nv.publisher, nv.n_venues, coalesce(nw.n_works, 0) AS n_works, coalesce(nw.n_oa_works, 0) AS n_oa_works
FROM nv LEFT JOIN nw ON nv.publisher IS NOT DISTINCT FROM nw.publisher
"""
