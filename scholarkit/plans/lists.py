"""List columns: the snapshot's list text turned into arrays, per table.

Each job appends ``<column>_array`` after the text column it comes from, using
the stripping rule of :mod:`scholarkit.functions.lists`.  ``text_to_array``
returns one row per element for any table and column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.lists import explode_list, text_to_array as to_array
from ..sources.snapshot import Snapshot, read_table


def append_array(df: DataFrame, keep: list[str], column: str) -> DataFrame:
    return df.select(*keep, column, to_array(column).alias(f"{column}_array"))


def text_to_array(
    spark: SparkSession, root: str, table: str = "venues", key: str = "id", column: str = "issn"
) -> DataFrame:
    """One row per list element of ``table.column``: key, position, value."""
    return explode_list(Snapshot(spark, root)[table], key, column)


def author_name_alternatives(spark: SparkSession, root: str) -> DataFrame:
    authors = Snapshot(spark, root)["authors"]
    return append_array(authors, ["id", "updated_date"], "display_name_alternatives")


def institution_acronyms(spark: SparkSession, root: str) -> DataFrame:
    return append_array(Snapshot(spark, root)["institutions"], ["id"], "display_name_acronyms")


def institution_name_alternatives(spark: SparkSession, root: str) -> DataFrame:
    return append_array(Snapshot(spark, root)["institutions"], ["id"], "display_name_alternatives")


def venue_issns(spark: SparkSession, root: str) -> DataFrame:
    return append_array(Snapshot(spark, root)["venues"], ["id"], "issn")


def venue_id_issns(venues_ids: DataFrame) -> DataFrame:
    """Venue external-id rows with ``issn_array`` appended."""
    return venues_ids.withColumn("issn_array", to_array("issn"))


def concept_umls_aui(spark: SparkSession, root: str) -> DataFrame:
    """Concept external-id rows with the array of their UMLS atom ids appended."""
    return read_table(spark, root, "concepts_ids").withColumn("umls_aui_array", to_array("umls_aui"))


def concept_umls_cui(spark: SparkSession, root: str) -> DataFrame:
    """Concept external-id rows with the array of their UMLS concept ids appended."""
    return read_table(spark, root, "concepts_ids").withColumn("umls_cui_array", to_array("umls_cui"))


TEXT_TO_ARRAY_SQL = r"""
WITH s AS (
  SELECT id, string_split(replace(replace(replace(issn, '"', ''), '[', ''), ']', ''), ',') AS arr
  FROM venues
)
SELECT id, CAST(NULL AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS value FROM s WHERE arr IS NULL
UNION ALL
SELECT id, CAST(g.i - 1 AS INTEGER) AS position, arr[g.i] AS value
FROM s, LATERAL (SELECT unnest(range(1, len(arr) + 1)) AS i) g
WHERE arr IS NOT NULL
"""
