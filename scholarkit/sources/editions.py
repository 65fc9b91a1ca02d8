"""Output folders whose content is replaced by every run.

Each run fills a new folder inside the output folder and records it when it is
done.  Readers take the newest recorded one, so they never meet half an output or
one mixed from two runs, and nothing has to be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

_RECORD = "folder string, finished_at timestamp"


def replace(spark: SparkSession, out: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder in ``out`` and make it the current one; returns its path."""
    folder = f"{out.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    write(folder)
    record = spark.createDataFrame([(folder, datetime.now(UTC))], _RECORD)
    record.coalesce(1).write.mode("append").parquet(f"{out}/_finished")
    return folder


def current(spark: SparkSession, out: str) -> str:
    """The folder in ``out`` that the last finished run filled."""
    return spark.read.schema(_RECORD).parquet(f"{out}/_finished").orderBy("finished_at", ascending=False).first().folder
