"""One field of research, cut out of the snapshot as a smaller snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import numeric_key
from ..runtime import broadcast_if_small, scratch_path, stage
from ..sources.editions import replace
from ..sources.snapshot import Snapshot, table_path
from .base import DIMENSION_ROWS

# Tables keyed by work_id, with the further work id that must stay in the field too.
WORK_TABLES = {
    "works_ids": None,
    "works_referenced_works": "referenced_work_id",
    "works_concepts": None,
    "works_authorships": None,
    "works_mesh": None,
    "works_host_venues": None,
    "works_open_access": None,
    "works_related_works": "related_work_id",
}
FIELD_TABLES = (
    "works", *WORK_TABLES, "authors", "authors_counts_by_year", "institutions", "venues",
    "concepts", "concepts_ids", "concepts_ancestors",
)


def largest_subfield(snap: Snapshot) -> int | None:
    """The level-1 concept with the most works, ties to the smaller id; None without any."""
    level = snap["concepts"].where("level = 1").select(F.col("id").alias("concept_id"))
    tagged = snap["works_concepts"].join(broadcast_if_small(level, DIMENSION_ROWS), "concept_id", "left_semi")
    counts = tagged.groupBy("concept_id").agg(F.count_distinct("work_id").alias("n"))
    best = counts.orderBy(F.desc("n"), "concept_id").first()
    return best and best.concept_id


def _keys(*columns: tuple[DataFrame, Column | str]) -> DataFrame:
    """``key``: the distinct non-NULL values of the given columns."""
    parts = [df.select((F.col(c) if isinstance(c, str) else c).alias("key")) for df, c in columns]
    return reduce(DataFrame.unionByName, parts).where("key IS NOT NULL").distinct()


def _among(rows: DataFrame, column: Column | str, keys: DataFrame) -> DataFrame:
    """``rows`` unchanged, repeats included, whose ``column`` is one of ``keys``."""
    value = F.col(column) if isinstance(column, str) else column
    return rows.join(keys, value == keys["key"], "left_semi")


def extract_field_snapshot(
    spark: SparkSession, root: str, out: str | None = None, concept_id: int | None = None
) -> DataFrame:
    """Write the works of a concept and of all below it, with everything linked to them, and count the rows.

    ``out`` receives a snapshot of its own, whose tables refer to each other as
    before; a further run takes the place of an earlier one.  Without
    ``concept_id`` the level-1 concept with the most works is cut out.
    """
    snap = Snapshot(spark, root, declared=False)
    if concept_id is None:
        concept_id = largest_subfield(snap)
    root_key = spark.range(1).select(F.lit(concept_id).cast("bigint").alias("key"))
    ancestors = snap["concepts_ancestors"]
    below = ancestors.where(numeric_key("ancestor_id") == F.lit(concept_id))
    field = broadcast_if_small(_keys((root_key, "key"), (below, "concept_id")), DIMENSION_ROWS)
    tagged = _keys((_among(snap["works_concepts"], "concept_id", field), "work_id"))
    works = stage(_keys((_among(snap["works"], "id", tagged), "id")), "field-works")

    def write(folder: str) -> None:
        cut = Snapshot(spark, folder, declared=False)

        def keep(table: str, rows: DataFrame) -> None:
            rows.write.parquet(table_path(folder, table))

        keep("works", _among(snap["works"], "id", works))
        for table, other in WORK_TABLES.items():
            rows = _among(snap[table], "work_id", works)
            keep(table, _among(rows, other, works) if other else rows)
        authorships = cut["works_authorships"]
        authors = stage(_keys((authorships, numeric_key("author_id"))), "field-authors")
        keep("authors", _among(snap["authors"], "id", authors))
        keep("authors_counts_by_year", _among(snap["authors_counts_by_year"], "author_id", authors))
        named = _keys(
            (authorships, numeric_key("institution_id")), (cut["authors"], numeric_key("last_known_institution"))
        )
        keep("institutions", _among(snap["institutions"], "id", named))
        keep("venues", _among(snap["venues"], "id", _keys((cut["works_host_venues"], "venue_id"))))
        concepts = stage(_keys((cut["works_concepts"], "concept_id"), (root_key, "key")), "field-concepts")
        keep("concepts", _among(snap["concepts"], "id", concepts))
        keep("concepts_ids", _among(snap["concepts_ids"], "concept_id", concepts))
        keep("concepts_ancestors", _among(_among(ancestors, "concept_id", concepts), numeric_key("ancestor_id"), concepts))

    cut = Snapshot(spark, replace(spark, out or scratch_path(spark, "field_snapshot"), write), declared=False)
    counts = [cut[t].agg(F.count("*").alias("n_rows")).select(F.lit(t).alias("table_name"), "n_rows") for t in FIELD_TABLES]
    return reduce(DataFrame.unionByName, counts)


EXTRACT_FIELD_SNAPSHOT_SQL = r"""
WITH top AS (
  SELECT concept_id AS id FROM works_concepts
  WHERE concept_id IN (SELECT id FROM concepts WHERE level = 1)
  GROUP BY concept_id ORDER BY count(DISTINCT work_id) DESC, concept_id LIMIT 1
), above AS (
  SELECT concept_id, TRY_CAST(NULLIF(regexp_extract(ancestor_id, '(?:^|/)[WACIV]?([0-9]+)$', 1), '') AS BIGINT) AS ancestor
  FROM concepts_ancestors
), w AS (
  SELECT id FROM works WHERE id IN (
    SELECT work_id FROM works_concepts
    WHERE concept_id IN (SELECT id FROM top UNION SELECT concept_id FROM above WHERE ancestor IN (SELECT id FROM top)))
), ships AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(author_id, '(?:^|/)[WACIV]?([0-9]+)$', 1), '') AS BIGINT) AS author,
         TRY_CAST(NULLIF(regexp_extract(institution_id, '(?:^|/)[WACIV]?([0-9]+)$', 1), '') AS BIGINT) AS institution
  FROM works_authorships WHERE work_id IN (SELECT id FROM w)
), a AS (
  SELECT id, TRY_CAST(NULLIF(regexp_extract(last_known_institution, '(?:^|/)[WACIV]?([0-9]+)$', 1), '') AS BIGINT) AS institution
  FROM authors WHERE id IN (SELECT author FROM ships WHERE author IS NOT NULL)
), i AS (
  SELECT institution FROM ships UNION SELECT institution FROM a
), c AS (
  SELECT concept_id AS id FROM works_concepts WHERE work_id IN (SELECT id FROM w) UNION SELECT id FROM top
)
SELECT 'works' AS table_name, count(*) AS n_rows FROM w
UNION ALL SELECT 'works_ids', count(*) FROM works_ids WHERE work_id IN (SELECT id FROM w)
UNION ALL SELECT 'works_referenced_works', count(*) FROM works_referenced_works
  WHERE work_id IN (SELECT id FROM w) AND referenced_work_id IN (SELECT id FROM w)
UNION ALL SELECT 'works_concepts', count(*) FROM works_concepts WHERE work_id IN (SELECT id FROM w)
UNION ALL SELECT 'works_authorships', count(*) FROM ships
UNION ALL SELECT 'works_mesh', count(*) FROM works_mesh WHERE work_id IN (SELECT id FROM w)
UNION ALL SELECT 'works_host_venues', count(*) FROM works_host_venues WHERE work_id IN (SELECT id FROM w)
UNION ALL SELECT 'works_open_access', count(*) FROM works_open_access WHERE work_id IN (SELECT id FROM w)
UNION ALL SELECT 'works_related_works', count(*) FROM works_related_works
  WHERE work_id IN (SELECT id FROM w) AND related_work_id IN (SELECT id FROM w)
UNION ALL SELECT 'authors', count(*) FROM a
UNION ALL SELECT 'authors_counts_by_year', count(*) FROM authors_counts_by_year WHERE author_id IN (SELECT author FROM ships)
UNION ALL SELECT 'institutions', count(*) FROM institutions WHERE id IN (SELECT institution FROM i)
UNION ALL SELECT 'venues', count(*) FROM venues
  WHERE id IN (SELECT venue_id FROM works_host_venues WHERE work_id IN (SELECT id FROM w))
UNION ALL SELECT 'concepts', count(*) FROM concepts WHERE id IN (SELECT id FROM c)
UNION ALL SELECT 'concepts_ids', count(*) FROM concepts_ids WHERE concept_id IN (SELECT id FROM c)
UNION ALL SELECT 'concepts_ancestors', count(*) FROM above
  WHERE concept_id IN (SELECT id FROM c) AND ancestor IN (SELECT id FROM c)
"""
