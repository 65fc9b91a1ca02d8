"""Per-entity loading: open an entity's tables together and check what was read.

Each job opens the tables of one entity group by their declared schemas (list
arrays appended), and reports every column's row, non-NULL and distinct counts
as a load check.  The profile is one aggregation per table, unioned into a
single job.  With ``text`` the tables are read from tab-separated text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.snapshot import Snapshot
from .quality import profile_table

# Delivered tables of each entity group, in load order.
TABLE_GROUPS = {
    "authors": ("authors", "authors_counts_by_year"),
    "concepts": ("concepts", "concepts_ancestors", "concepts_ids"),
    "institutions": ("institutions",),
    "works": (
        "works",
        "works_ids",
        "works_referenced_works",
        "works_concepts",
        "works_authorships",
        "works_mesh",
        "works_host_venues",
        "works_open_access",
        "works_related_works",
    ),
    "venues": ("venues",),
}


def load_group(spark: SparkSession, root: str, group: str, text: bool = False) -> dict[str, DataFrame]:
    """The group's tables by name, read by declared schema with list arrays appended."""
    snap = Snapshot(spark, root, with_arrays=True, text=text)
    return {name: snap[name] for name in TABLE_GROUPS[group]}


def scan_table_group(spark: SparkSession, root: str, group: str, text: bool = False) -> DataFrame:
    tables = load_group(spark, root, group, text)
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])


def scan_author_tables(spark: SparkSession, root: str, text: bool = False) -> DataFrame:
    return scan_table_group(spark, root, "authors", text)


def scan_concept_tables(spark: SparkSession, root: str, text: bool = False) -> DataFrame:
    return scan_table_group(spark, root, "concepts", text)


def scan_institution_tables(spark: SparkSession, root: str, text: bool = False) -> DataFrame:
    return scan_table_group(spark, root, "institutions", text)


def scan_work_tables(spark: SparkSession, root: str, text: bool = False) -> DataFrame:
    return scan_table_group(spark, root, "works", text)


def scan_venue_tables(spark: SparkSession, root: str, text: bool = False) -> DataFrame:
    return scan_table_group(spark, root, "venues", text)


def column_report(df: DataFrame, table: str) -> DataFrame:
    """One row per column: type, rows, non-NULL values and, for text, all characters; one pass over the table."""
    measures = [F.count(F.lit(1)).alias("n_rows")]
    for i, field in enumerate(df.schema.fields):
        is_text = isinstance(field.dataType, T.StringType)
        characters = F.coalesce(F.sum(F.length(field.name)), F.lit(0)) if is_text else F.max(F.lit(None).cast("bigint"))
        measures += [F.count(field.name).alias(f"values_{i}"), characters.alias(f"characters_{i}")]
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("n_rows"),
            F.col(f"values_{i}").alias("n_non_null"),
            F.col(f"characters_{i}").alias("n_characters"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return df.agg(*measures).select(F.inline(F.array(*rows)))


def open_text_snapshot(spark: SparkSession, root: str, tables: tuple[str, ...]) -> DataFrame:
    """Open tab-separated tables by name, list arrays appended, and report what every column holds."""
    snap = Snapshot(spark, root, with_arrays=True, text=True)
    return reduce(DataFrame.unionByName, [column_report(snap[name], name) for name in tables])
