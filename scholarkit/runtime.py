"""Session-level helpers: shared work folders and size-checked broadcasts.

Nothing here changes session settings.  Folders that outlive a task (checkpoints,
staged tables, streaming state) must be on storage every executor shares, so they
are derived from ``spark.checkpoint.dir``.  Only a local-mode session without that
setting falls back to a fresh private temporary folder.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_local_root: dict[str, str] = {}
# Scratch folders made by this process and not yet removed, with a session that reaches them.
_scratch: dict[str, SparkSession] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Root folder on shared storage for this application's work files."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; iterative and staged jobs need a folder "
            "on storage that every executor shares"
        )
    app = spark.sparkContext.applicationId
    if app not in _local_root:
        _local_root[app] = tempfile.mkdtemp(prefix="scholarkit-")
    return _local_root[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared root and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark) + "/checkpoints"
    sc.setCheckpointDir(root)  # makes a folder of its own in there, removed when the process ends
    _scratch[sc.getCheckpointDir()] = spark
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh shared folder and read it back.

    Later readers see the same rows however often they scan them, lost executors
    included, and read only the columns they need.  The folder goes when
    :func:`release` is called on the result, or when the process ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _scratch[path] = spark
    df.write.parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    staged.scratch_path = path
    return staged


def release(*staged: DataFrame) -> None:
    """Remove the folders behind staged frames that nothing will read again."""
    for df in staged:
        _remove_scratch(df.scratch_path)


def _remove_scratch(path: str) -> None:
    """Remove one scratch folder that this process made."""
    spark = _scratch.pop(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@atexit.register
def _remove_all_scratch() -> None:
    for path in list(_scratch):
        if _scratch[path].sparkContext._jsc is None:  # stopped: its storage can no longer be reached
            _scratch.pop(path)
        else:
            _remove_scratch(path)


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after proving the side is small; else leave it to the planner."""
    return F.broadcast(df) if fits(df, max_rows) else df


def by_key(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that deals both sides out by key, however small it is.

    Loops over large graphs use it: a broadcast in every round would pass the
    whole graph through the driver bit by bit.
    """
    return df.hint("merge")


def laid_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` cached by ``keys``, so that joins on them in many rounds move only their other side."""
    spread = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartition(spread, *keys).sortWithinPartitions(*keys).persist()
    df.count()  # the planner knows the layout only once it is there
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder, truncating its plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
