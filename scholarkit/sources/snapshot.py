"""Open a snapshot: one table per name under a root folder, as Parquet or as tab-separated text.

Tables are read lazily by name and checked against their declared schema: a
missing table or column fails the job, declared columns come back in declared
order and type, and extra stored columns are ignored.  Reads stay plain
``spark.read.parquet`` so filters and column pruning reach the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..functions.lists import append_list_arrays
from .delimited import read_text_table


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    return f"{root.rstrip('/')}/{name}{suffix}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` from ``df``, cast to declared types."""
    missing = [c for c in catalog.column_names(name) if c not in df.columns]
    if missing:
        raise ValueError(f"table {name!r} lacks declared column(s) {missing}")
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for col in catalog.columns(name):
        c = F.col(col.name)
        if fields[col.name] != col.data_type:
            c = c.cast(col.data_type)
        cols.append(c.alias(col.name))
    return df.select(*cols)


def read_table(
    spark: SparkSession, root: str, name: str, suffix: str = ".parquet", declared: bool = True
) -> DataFrame:
    """Stored table ``name`` under ``root``: its declared columns in declared types,
    or, with ``declared=False``, as stored (e.g. a converted snapshot with BIGINT keys)."""
    catalog.columns(name)  # unknown names fail before any file access
    df = spark.read.parquet(table_path(root, name, suffix))
    return conform(df, name) if declared else df


class Snapshot:
    """Lazy name -> DataFrame access to one snapshot root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        with_arrays: bool = False,
        suffix: str = ".parquet",
        declared: bool = True,
        text: bool = False,
        multi_line: bool = True,
    ):
        """``text`` opens ``<table>.tsv`` files or folders of tab-separated text with a
        header line (``multi_line`` as in :func:`read_text_table`).  ``suffix`` is the table folder or file suffix (``""`` for a converted
        snapshot written by :mod:`scholarkit.sources.columnar`); ``declared=False``
        keeps stored columns and types as they are."""
        self.spark = spark
        self.root = root
        self.with_arrays = with_arrays
        self.suffix = ".tsv" if text and suffix == ".parquet" else suffix
        self.text = text
        self.multi_line = multi_line
        self.declared = declared
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.text:
                catalog.columns(name)  # unknown names fail before any file access
                df = read_text_table(self.spark, self.path(name), name, self.multi_line)
            else:
                df = read_table(self.spark, self.root, name, self.suffix, self.declared)
            if self.with_arrays and self.declared:
                df = append_list_arrays(df, name)
            self._cache[name] = df
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.root, name, self.suffix)

    def tables(self, names=catalog.CORE_TABLES) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}

    def register_views(self, names=catalog.CORE_TABLES) -> None:
        """Expose the tables as session temporary views for ``spark.sql`` queries."""
        for name in names:
            self[name].createOrReplaceTempView(name)


def open_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every core table, read by declared schema with list arrays appended.

    Each count is one aggregation over its own scan; the union is a single job
    whose twelve scans run side by side.
    """
    snap = Snapshot(spark, root, with_arrays=True)
    counts = [
        snap[name].agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in catalog.CORE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)
