"""Rerunnable table writes on plain Parquet folders.

Spark cannot overwrite a folder it is reading, and a stopped overwrite leaves a
folder half-replaced.  A :class:`VersionedTable` therefore writes every new
state of a table into a folder of its own and records finished versions in a
small append-only log (itself a Spark-written Parquet table).  Readers use the
newest logged version, so a version that was being written when a job
stopped is invisible and is simply written again.  Writing version n always
reads version n - 1, so replaying the same step (a rerun, or a micro-batch
replayed after a restart) gives the same version again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("folder", T.StringType()),
    ]
)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.path}/_versions"

    def _folders(self) -> dict[int, str]:
        """The folder of every finished version."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log)
        except AnalysisException:
            return {}
        return {r.version: r.folder for r in log.orderBy("version", F.desc("folder")).collect()}

    def versions(self) -> list[int]:
        return list(self._folders())

    def latest_version(self, at_most: int | None = None) -> int | None:
        vs = [v for v in self.versions() if at_most is None or v <= at_most]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table at ``version`` (default: newest), or None when it has no version yet."""
        v = self.latest_version(version)
        return None if v is None else self.spark.read.parquet(f"{self.path}/{self._folders()[v]}")

    def write(self, df: DataFrame, version: int) -> int:
        """Write ``df`` as ``version`` and log it; a logged version stays as it is, unfinished attempts are never read."""
        if version in self.versions():
            return self.read(version).count()
        folder = f"{version:012d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.path}/{folder}")
        n = self.spark.read.parquet(f"{self.path}/{folder}").count()
        log = self.spark.createDataFrame([(version, n, folder)], _LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(self._log)
        return n

    def next_version(self) -> int:
        v = self.latest_version()
        return 1 if v is None else v + 1


def upsert(table: VersionedTable, batch: DataFrame, reduce, version: int | None = None) -> DataFrame:
    """Merge ``batch`` into ``table`` with ``reduce(current UNION batch)`` and return the new state.

    ``version`` pins the version written (e.g. a micro-batch id + 1), which makes
    replays of the same step idempotent; by default the next version is used.
    """
    version = table.next_version() if version is None else version
    current = table.read(version - 1)
    merged = reduce(batch if current is None else current.unionByName(batch))
    table.write(merged, version)
    return table.read(version)
