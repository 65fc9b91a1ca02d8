"""Keyed merges into persistent tables: the author feed and works deliveries.

Targets are :class:`~scholarkit.operators.tables.VersionedTable` folders, so a
merge is one Spark write of the new state and a rerun, a replayed batch or a
reordered batch gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.latest import latest_by_key, merge_by_key
from ..operators.tables import VersionedTable, upsert
from ..runtime import scratch_path
from ..sources.snapshot import Snapshot


def merge_authors(table: VersionedTable, batch: DataFrame, version: int | None = None) -> DataFrame:
    """Merge an author batch into ``table``: per id the newest updated_date wins."""
    return upsert(table, batch, lambda rows: latest_by_key(rows, "id", "updated_date"), version)


def upsert_authors(spark: SparkSession, root: str, target: str | None = None, n_batches: int = 2) -> DataFrame:
    """Apply the author feed to a persistent author table in ``n_batches`` hash-split batches."""
    table = VersionedTable(spark, target or scratch_path(spark, "authors_current"))
    feed = Snapshot(spark, root)["authors"]
    state = None
    for b in range(n_batches):
        batch = feed.where(F.pmod(F.xxhash64(*feed.columns), F.lit(n_batches)) == b)
        state = merge_authors(table, batch)
    return state


def apply_delivery(
    spark: SparkSession, target: str, delta: DataFrame, base: DataFrame | None = None, key: str = "id"
) -> DataFrame:
    """Merge ``delta`` into the table at ``target`` by ``key``, delta rows winning.

    ``base`` seeds the table when it has no version yet.  Applying the same delta
    again writes an identical version.
    """
    table = VersionedTable(spark, target)
    if table.latest_version() is None:
        if base is None:
            raise ValueError(f"no table at {target!r} and no base given")
        table.write(base, 1)
    current = table.read()
    merged = merge_by_key(current, delta, key)
    table.write(merged, table.next_version())
    return table.read()
