"""Structured Streaming plumbing: file sources and exactly-once table sinks.

Sources are Parquet file streams (``maxFilesPerTrigger`` sets the batch size).
Sinks are ``foreachBatch`` writers into a
:class:`~scholarkit.operators.tables.VersionedTable`: micro-batch ``e`` always
writes version ``e + 1`` from version ``e``, so a batch replayed after a restart
from the checkpoint rewrites the same version instead of counting twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.latest import merge_by_key
from ..operators.tables import VersionedTable, upsert


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``; lets a single Parquet file be a stream source."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(exact_glob(path))


def table_sink(table: VersionedTable, reduce: Callable[[DataFrame], DataFrame]):
    """``foreachBatch`` function merging each micro-batch into ``table`` as version epoch + 1."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        upsert(table, batch, reduce, version=epoch_id + 1)

    return write_batch


def keyed_update_sink(table: VersionedTable, keys: list[str]):
    """Sink for update-mode aggregates: emitted rows replace earlier rows of the same key."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        upsert_by_key(table, batch, keys, version=epoch_id + 1)

    return write_batch


def upsert_by_key(table: VersionedTable, batch: DataFrame, keys: list[str], version: int) -> None:
    current = table.read(version - 1)
    table.write(batch if current is None else merge_by_key(current, batch, keys), version)


def run_to_end(query_builder) -> None:
    """Start a streaming query with an available-now trigger and wait until it has drained."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
