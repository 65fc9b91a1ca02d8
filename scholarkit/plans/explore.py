"""Exploration jobs: title search, one work's citations and MeSH count, previews.

These are the snapshot's everyday lookups.  Each is one lazy plan: the filter
reaches the Parquet scan as a pushed predicate, only the needed columns are
read, and limits stop the scan early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.snapshot import Snapshot

DEFAULT_PATTERN = "covid"


def search_titles(works: DataFrame, pattern: str, ignore_case: bool = False) -> DataFrame:
    """Works whose display_name contains ``pattern`` as a plain substring (no wildcards)."""
    if ignore_case:
        # Lower case of the dotted capital I would otherwise be two characters.
        return works.where(F.lower(F.translate("display_name", "İ", "i")).contains(pattern.replace("İ", "i").lower()))
    return works.where(F.col("display_name").contains(pattern))


def filter_like(df: DataFrame, column: str, pattern: str, ignore_case: bool = False) -> DataFrame:
    """Rows whose column matches a SQL LIKE pattern (``%`` and ``_`` wildcards)."""
    c = F.col(column)
    return df.where(c.ilike(pattern) if ignore_case else c.like(pattern))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value`` (pushed to the scan as an equality filter)."""
    return df.where(F.col(column) == F.lit(value))


def title_search(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN, n: int = 10) -> DataFrame:
    """Up to ``n`` full works rows whose display_name contains ``pattern``, case-sensitively."""
    works = Snapshot(spark, root)["works"]
    return search_titles(works, pattern).limit(n)


def title_search_ci(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Every work whose display_name contains ``pattern`` ignoring case: id, display_name."""
    works = Snapshot(spark, root)["works"].select("id", "display_name")
    return search_titles(works, pattern, ignore_case=True)


def join_work_references(works: DataFrame, refs: DataFrame, work_id: int | None = None) -> DataFrame:
    """Works rows joined to their outgoing citation edges (citing metadata only).

    With ``work_id`` the same constant filter is put on both sides, so both scans
    prune to one key before the join.
    """
    if work_id is not None:
        works = works.where(F.col("id") == work_id)
        refs = refs.where(F.col("work_id") == work_id)
    return works.join(refs, works["id"] == refs["work_id"], "inner")


def most_citing_work(spark: SparkSession, root: str) -> int | None:
    """The works id with the most citation edge rows, ties to the smallest id."""
    snap = Snapshot(spark, root)
    counts = (
        snap["works_referenced_works"].groupBy("work_id").count()
        .join(snap["works"].select(F.col("id").alias("work_id")), "work_id", "left_semi")
    )
    top = counts.orderBy(F.desc("count"), "work_id").select("work_id").first()
    return None if top is None else top[0]


def work_citations(spark: SparkSession, root: str, work_id: int | None = None, n: int = 10) -> DataFrame:
    """Up to ``n`` outgoing citations of one work, each beside the work's own metadata.

    Without ``work_id`` the work with the most citation edges is used.
    """
    snap = Snapshot(spark, root)
    if work_id is None:
        work_id = most_citing_work(spark, root)
    if work_id is None:
        return join_work_references(snap["works"], snap["works_referenced_works"]).limit(0)
    return join_work_references(snap["works"], snap["works_referenced_works"], work_id).limit(n)


def citation_join_all(spark: SparkSession, root: str) -> DataFrame:
    """Every works row joined to all of its outgoing citation edges."""
    snap = Snapshot(spark, root)
    return join_work_references(snap["works"], snap["works_referenced_works"])


def distinct_mesh_counts(mesh: DataFrame, work_id: int | None = None) -> DataFrame:
    """Per work, the exact number of distinct non-NULL MeSH descriptors (``Mesh_D_Count``)."""
    if work_id is not None:
        mesh = mesh.where(F.col("work_id") == work_id)
    return mesh.groupBy("work_id").agg(F.count_distinct("descriptor_ui").alias("Mesh_D_Count"))


def mesh_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct MeSH descriptors of every work that has MeSH rows."""
    return distinct_mesh_counts(Snapshot(spark, root)["works_mesh"])


def most_mesh_work(spark: SparkSession, root: str) -> int | None:
    """The work_id with the most works_mesh rows, ties to the smallest."""
    top = (
        Snapshot(spark, root)["works_mesh"].groupBy("work_id").count()
        .orderBy(F.desc("count"), "work_id").select("work_id").first()
    )
    return None if top is None else top[0]


def work_mesh_count(spark: SparkSession, root: str, work_id: int | None = None) -> DataFrame:
    """Distinct MeSH descriptors of one work (default: the work with the most MeSH rows)."""
    if work_id is None:
        work_id = most_mesh_work(spark, root)
    mesh = Snapshot(spark, root)["works_mesh"]
    if work_id is None:
        return distinct_mesh_counts(mesh).limit(0)
    return distinct_mesh_counts(mesh, work_id)


def project_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns)


def limit_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the same rows on every run."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def id_doi_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Ten (id, doi) pairs; the scan reads only those two columns."""
    return limit_rows(project_columns(Snapshot(spark, root)["works"], "id", "doi"), n)


MESH_DISTINCT_COUNTS_SQL = """
SELECT work_id, count(DISTINCT descriptor_ui) AS "Mesh_D_Count"
FROM works_mesh GROUP BY work_id
"""

TITLE_SEARCH_CI_SQL = """
SELECT id, display_name FROM works
WHERE contains(lower(display_name), 'covid')
"""

CITATION_JOIN_ALL_SQL = """
SELECT w.*, r.work_id, r.referenced_work_id
FROM works w JOIN works_referenced_works r ON w.id = r.work_id
"""

WORK_MESH_COUNT_SQL = """
WITH top AS (
  SELECT work_id FROM works_mesh GROUP BY work_id
  ORDER BY count(*) DESC, work_id LIMIT 1
)
SELECT work_id, count(DISTINCT descriptor_ui) AS "Mesh_D_Count"
FROM works_mesh WHERE work_id IN (SELECT work_id FROM top) GROUP BY work_id
"""


def collect_pandas(df: DataFrame, n: int):
    """At most ``n`` rows as a pandas DataFrame on the driver; the bound is required.

    Integer columns holding NULL arrive as float64, exact only up to 2^53.
    """
    if n is None or n < 0:
        raise ValueError("collect_pandas needs a non-negative row bound")
    return df.limit(n).toPandas()
