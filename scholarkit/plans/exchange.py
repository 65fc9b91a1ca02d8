"""Export and re-import jobs: CSV folders, tab-separated snapshot text and nested JSON records.

Each job writes through Spark's distributed writer into a folder it owns under
the shared work root (or a folder that the caller names), then reads it back as a
new relation.  The two CSV exports may name the same folder again: the new output
then takes the place of the earlier one (see :mod:`scholarkit.sources.editions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..runtime import scratch_path
from ..sources.delimited import (
    read_csv_inferred,
    read_csv_lossless,
    read_typed_tsv,
    write_csv_lossless,
    write_tsv,
)
from ..sources.editions import current, replace
from ..sources.snapshot import Snapshot

# Link tables of a work's nested record: one struct for the first two, an array of rows for the others.
RECORD_PARTS = ("ids", "open_access")
RECORD_LISTS = ("host_venues", "authorships", "concepts", "mesh", "referenced_works", "related_works")
LOSSLESS_COLUMNS = ("id", "doi", "title", "display_name", "abstract_inverted_index")


def export_reload(spark: SparkSession, root: str, out: str | None = None, n: int = 1000) -> DataFrame:
    """Export ``n`` (id, doi) pairs as CSV with headers, then read the folder back with inferred types.

    A DOI is text whatever it looks like, so ``10.1000`` does not turn into a number."""
    out = out or scratch_path(spark, "id_doi")
    sample = Snapshot(spark, root)["works"].select("id", "doi").limit(n)
    replace(spark, out, lambda folder: write_csv_lossless(sample, folder))
    back = read_csv_inferred(spark, current(spark, out), text=("doi",))
    return back.select(F.col("id").cast("bigint").alias("id"), F.col("doi").cast("string").alias("doi"))


def csv_lossless_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write all works' text columns as CSV and read them back with every value intact."""
    out = out or scratch_path(spark, "works_text")
    works = Snapshot(spark, root)["works"].select(*LOSSLESS_COLUMNS)
    replace(spark, out, lambda folder: write_csv_lossless(works, folder))
    return read_csv_lossless(spark, current(spark, out), works.schema)


def scan_typed_tsv(spark: SparkSession, root: str, out: str | None = None, table: str = "works") -> DataFrame:
    """Stage ``table`` as tab-separated text with a header, then read it by its declared schema."""
    out = out or scratch_path(spark, f"{table}_tsv")
    write_tsv(Snapshot(spark, root)[table], out)
    return read_typed_tsv(spark, out, catalog.schema(table))


def nested_works(snapshot: Snapshot) -> DataFrame:
    """One row per work with its rows of the other work tables nested in it.

    ``ids`` and ``open_access`` are structs, NULL for a work without such a row.
    The other parts are sorted arrays of distinct rows, empty for a work without
    any.  Every table is grouped and joined on the work's id, so each is shuffled once.
    """
    records = snapshot["works"]
    for part in (*RECORD_PARTS, *RECORD_LISTS):
        rows = snapshot[f"works_{part}"]
        columns = [c for c in rows.columns if c != "work_id"]
        value = F.col(columns[0]) if len(columns) == 1 else F.struct(*columns)
        # Rows of the first two tables that share a work are copies of each other.
        nested = F.first(value) if part in RECORD_PARTS else F.sort_array(F.collect_set(value))
        grouped = rows.groupBy(F.col("work_id").alias("_work_id")).agg(nested.alias(part))
        records = records.join(grouped, F.col("id") == F.col("_work_id"), "left").drop("_work_id")
    return records.withColumns({part: F.coalesce(part, F.array()) for part in RECORD_LISTS})


def nested_work_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every work's nested record as one line of JSON, and read the records back from there."""
    out = out or scratch_path(spark, "work_records")
    records = nested_works(Snapshot(spark, root))
    records.write.json(out)
    return spark.read.schema(records.schema).json(out)
