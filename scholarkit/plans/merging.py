"""Works that carry the same DOI, merged into one record each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.checks import doi_key
from ..operators.graph import min_label_components
from ..runtime import broadcast_if_small, scratch_path, stage
from ..sources.editions import replace
from ..sources.snapshot import Snapshot, table_path

# Tables keyed by work_id, with their further work ids.
LINK_TABLES = {
    "works_ids": (),
    "works_referenced_works": ("referenced_work_id",),
    "works_concepts": (),
    "works_authorships": (),
    "works_mesh": (),
    "works_host_venues": (),
    "works_open_access": (),
    "works_related_works": ("related_work_id",),
}
# Merged works whose new ids are sent to every executor; beyond this they are joined by shuffle.
MAX_BROADCAST_MERGED = 2_000_000


def publications(works: DataFrame, works_ids: DataFrame) -> DataFrame:
    """``work_id, kept_id`` of every work that goes into another one, which has the smallest id.

    Works belong together when they share a DOI, directly or through other works.
    DOIs of ids that no works row has connect nothing.
    """
    known = works_ids.join(works.select(F.col("id").alias("work_id")), "work_id", "left_semi")
    carried = works.select(F.col("id").alias("work_id"), "doi").unionByName(known.select("work_id", "doi"))
    keyed = carried.select("work_id", doi_key("doi").alias("doi")).where("doi IS NOT NULL")
    found = min_label_components(keyed, "work_id", "doi")
    return found.where("work_id <> component_id").withColumnRenamed("component_id", "kept_id")


def with_kept_ids(rows: DataFrame, merged: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the ids of merged works in ``columns`` replaced; rows equal after that are kept once."""
    order = rows.columns
    for column in columns:
        new = merged.select(F.col("work_id").alias(column), F.col("kept_id").alias("_kept_id"))
        rows = rows.join(new, column, "left").withColumn(column, F.coalesce("_kept_id", column)).drop("_kept_id")
    return rows.select(order).distinct()


def merge_duplicate_works(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge works that carry the same DOI, and count records and citations of those that remain.

    ``out`` receives the merged works table, every link table with its new ids, and
    ``merged_works``, which tells the new id of each work that is gone.  A further run
    takes the place of an earlier one there.  Links from a work to itself are dropped.
    """
    snap = Snapshot(spark, root, declared=False)
    merged = stage(publications(snap["works"], snap["works_ids"]), "merged-works")
    moved = broadcast_if_small(merged, MAX_BROADCAST_MERGED)

    def write(folder: str) -> None:
        merged.write.parquet(table_path(folder, "merged_works"))
        kept = snap["works"].join(moved.select(F.col("work_id").alias("id")), "id", "left_anti")
        kept.select(snap["works"].columns).write.parquet(table_path(folder, "works"))
        for table, others in LINK_TABLES.items():
            rows = with_kept_ids(snap[table], moved, "work_id", *others)
            for other in others:
                rows = rows.where(F.col("work_id") != F.col(other))
            rows.write.parquet(table_path(folder, table))

    result = Snapshot(spark, replace(spark, out or scratch_path(spark, "merged_snapshot"), write), declared=False)
    records = merged.groupBy(F.col("kept_id").alias("work_id")).agg(F.count("*").alias("_merged"))
    links = result["works_referenced_works"]
    references = links.groupBy("work_id").agg(F.count("*").alias("_references"))
    citing = links.groupBy(F.col("referenced_work_id").alias("work_id")).agg(F.count("*").alias("_citing"))
    found = result["works"].select(F.col("id").alias("work_id"))
    for counts in (records, references, citing):
        found = found.join(counts, "work_id", "left")
    return found.select(
        "work_id",
        (F.coalesce("_merged", F.lit(0)) + 1).alias("n_records"),
        F.coalesce("_references", F.lit(0)).alias("n_references"),
        F.coalesce("_citing", F.lit(0)).alias("n_citing"),
    )


MERGE_DUPLICATE_WORKS_SQL = """
WITH RECURSIVE keys AS (
  SELECT DISTINCT id, lower(trim(substr(doi, strpos(doi, '10.')))) AS doi
  FROM (SELECT id, doi FROM works
        UNION ALL SELECT work_id, i.doi FROM works_ids i JOIN works w ON w.id = i.work_id)
  WHERE strpos(doi, '10.') > 0
), near AS (
  SELECT DISTINCT a.id, b.id AS other FROM keys a JOIN keys b USING (doi)
), reach AS (
  SELECT id, id AS other FROM works
  UNION
  SELECT r.id, n.other FROM reach r JOIN near n ON n.id = r.other
), kept AS (
  SELECT id, min(other) AS kept_id FROM reach GROUP BY id
), links AS (
  SELECT DISTINCT coalesce(a.kept_id, work_id) AS src, coalesce(b.kept_id, referenced_work_id) AS dst
  FROM works_referenced_works LEFT JOIN kept a ON a.id = work_id LEFT JOIN kept b ON b.id = referenced_work_id
)
SELECT kept_id AS work_id, count(*) AS n_records,
       (SELECT count(*) FROM links WHERE src = kept_id AND src <> dst) AS n_references,
       (SELECT count(*) FROM links WHERE dst = kept_id AND src <> dst) AS n_citing
FROM kept GROUP BY kept_id
"""
