"""Convert a snapshot once into columnar tables with numeric keys and list arrays.

Later jobs then skip text parsing: text entity keys are BIGINT, list text has
its ``<column>_array`` beside it, and Parquet gives column pruning and pushed
filters.  The restartable form records each finished table in a durable
progress log and, when run again after a stop, rewrites only unfinished tables.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from .. import catalog
from ..functions.ids import numeric_key
from ..functions.lists import append_list_arrays
from ..runtime import scratch_path, shared_root
from .editions import replace
from .snapshot import Snapshot

_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("input_state", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


def columnar_form(df: DataFrame, table: str) -> DataFrame:
    """The table with text keys as BIGINT and list arrays appended."""
    keys = catalog.TEXT_KEY_COLUMNS.get(table, ())
    converted = df.withColumns({c: numeric_key(c) for c in keys}) if keys else df
    return append_list_arrays(converted, table)


def unconverted_rows(df: DataFrame, table: str) -> DataFrame:
    """``n_unconverted``: rows where a converted key is NULL although its text was not."""
    keys = catalog.TEXT_KEY_COLUMNS.get(table, ())
    if not keys:
        return df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("n_unconverted"))
    lost = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & numeric_key(c).isNull() for c in keys])
    return df.agg(F.count_if(lost).alias("n_unconverted"))


def write_columnar_table(snap: Snapshot, table: str, out: str) -> None:
    columnar_form(snap[table], table).write.parquet(f"{out}/{table}")


_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_unconverted", T.LongType()),
    ]
)


def _report(snap: Snapshot, out: str, tables) -> DataFrame:
    """One row per written table; each figure is one aggregated scalar."""
    spark = snap.spark
    rows = [
        (t, spark.read.parquet(f"{out}/{t}").count(), unconverted_rows(snap[t], t).first()[0])
        for t in tables
    ]
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def snapshot_to_columnar(spark: SparkSession, root: str, out: str | None = None, text: bool = False) -> DataFrame:
    """Write every core table as Parquet to ``current(spark, out)/<table>``; report rows and unconverted keys.

    A further run with the same ``out`` takes the place of the earlier one.
    With ``text`` the snapshot is tab-separated text, one ``<table>.tsv`` per table.
    """
    out = out or scratch_path(spark, "columnar")
    snap = Snapshot(spark, root, text=text)

    def write(folder: str) -> None:
        for t in catalog.CORE_TABLES:
            write_columnar_table(snap, t, folder)

    return _report(snap, replace(spark, out, write), catalog.CORE_TABLES)


def input_state(snap: Snapshot, table: str) -> int:
    """A number that changes when a file of the table is added, removed or rewritten; no file is read."""
    files = snap.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(snap.path(table))
    return files.agg(F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()[0] or 0


def finished_tables(spark: SparkSession, out: str) -> set[tuple[str, int]]:
    """Tables written whole, each with the state of the input it was written from."""
    try:
        rows = spark.read.schema(_PROGRESS_SCHEMA).parquet(f"{out}/_progress").collect()
    except AnalysisException:
        return set()
    return {(r.table_name, r.input_state) for r in rows}


def loaded_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The tables that :func:`restartable_load` finished in ``out``, each as last written."""
    progress = spark.read.schema(_PROGRESS_SCHEMA).parquet(f"{out}/_progress")
    newest = progress.groupBy("table_name").agg(F.max_by("path", "finished_at").alias("path"))
    return {r.table_name: spark.read.parquet(r.path) for r in newest.collect()}


def restartable_load(spark: SparkSession, root: str, out: str, stop_after: int | None = None) -> DataFrame:
    """Convert the snapshot into ``out``, resuming after a stop without redoing finished tables.

    Each run writes into a folder of its own under ``out`` and records every finished
    table, with its ``path``, in ``out/_progress``.  A table that was being written at a
    stop has no record, so it is never read and the next run writes it again.
    A table whose input files have changed since is written anew.
    ``stop_after`` ends the run after that many newly written tables (for drills).
    """
    snap = Snapshot(spark, root)
    done = finished_tables(spark, out)
    states = {t: input_state(snap, t) for t in catalog.CORE_TABLES}
    written, folder = 0, f"{out}/run-{uuid.uuid4().hex[:12]}"
    for t, state in states.items():
        if (t, state) in done:
            continue
        if stop_after is not None and written >= stop_after:
            raise InterruptedError(f"stopped after {written} tables")
        write_columnar_table(snap, t, folder)
        n = spark.read.parquet(f"{folder}/{t}").count()
        spark.createDataFrame([(t, n, state, f"{folder}/{t}", datetime.now(UTC))], _PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/_progress")
        written += 1
    progress = spark.read.schema(_PROGRESS_SCHEMA).parquet(f"{out}/_progress")
    # A table recorded twice (stop after its log write, then a rerun) has one row count.
    current = spark.createDataFrame(list(states.items()), "table_name string, input_state long")
    return progress.join(current, ["table_name", "input_state"], "left_semi").groupBy("table_name").agg(F.max("n_rows").alias("n_rows"))


def restartable_snapshot_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Convert the snapshot, going on where an earlier, stopped run of the same ``root`` ended.

    By default the tables go to a folder under the shared work root that is the same in every run.
    """
    name = hashlib.md5(root.rstrip("/").encode()).hexdigest()[:12]
    return restartable_load(spark, root, out or f"{shared_root(spark)}/columnar_load-{name}")
