"""Streaming versions of the incremental jobs.

Each job reads a table as a stream of appended Parquet files, keeps its running
state in Spark's checkpointed state store, and merges every micro-batch into an
exactly-once table sink.  Restarting from the same checkpoint folder resumes
after the last committed batch, so nothing is counted twice; the final table
equals the batch result over all rows, however they were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..functions.checks import parse_date
from ..operators.latest import latest_by_key
from ..operators.tables import VersionedTable
from ..runtime import scratch_path
from ..sources.snapshot import Snapshot, table_path
from .runner import keyed_update_sink, read_stream, run_to_end, table_sink


def incoming_citations_stream(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running ``n_rows`` and ``n_citing`` per cited work over a stream of citation edges.

    Two stateful queries share the source: a count of rows, and a count after
    streaming de-duplication of (citing, cited) pairs.  Their sinks are joined
    on the cited id for the final table.
    """
    schema = catalog.schema("works_referenced_works")
    rows_table = VersionedTable(spark, f"{out}/n_rows")
    citing_table = VersionedTable(spark, f"{out}/n_citing")
    edges = read_stream(spark, source, schema, max_files_per_trigger)
    n_rows = edges.groupBy("referenced_work_id").agg(F.count(F.lit(1)).alias("n_rows"))
    n_citing = (
        edges.dropDuplicates(["work_id", "referenced_work_id"])
        .groupBy("referenced_work_id")
        .agg(F.count(F.lit(1)).alias("n_citing"))
    )
    for agg, table, name in ((n_rows, rows_table, "n_rows"), (n_citing, citing_table, "n_citing")):
        run_to_end(
            agg.writeStream.outputMode("update")
            .option("checkpointLocation", f"{out}/_checkpoints/{name}")
            .foreachBatch(keyed_update_sink(table, ["referenced_work_id"]))
        )
    return rows_table.read().join(citing_table.read(), "referenced_work_id")


def stream_incoming_citations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return incoming_citations_stream(
        spark, table_path(root, "works_referenced_works"), out or scratch_path(spark, "incoming_stream")
    )


def author_upserts_stream(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current author table kept by upserting each micro-batch of the author feed.

    Every batch merges with newest-updated_date-wins, which ignores arrival
    order, so late rows never overwrite newer ones.
    """
    table = VersionedTable(spark, f"{out}/authors")
    feed = read_stream(spark, source, catalog.schema("authors"), max_files_per_trigger)
    run_to_end(
        feed.writeStream.option("checkpointLocation", f"{out}/_checkpoints/authors").foreachBatch(
            table_sink(table, lambda rows: latest_by_key(rows, "id", "updated_date"))
        )
    )
    return table.read()


def stream_author_upserts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return author_upserts_stream(spark, table_path(root, "authors"), out or scratch_path(spark, "author_stream"))


def works_per_month_stream(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of works per publication month.

    No watermark is set: back-filled and late works still update their month,
    and the state is one row per month.
    """
    table = VersionedTable(spark, f"{out}/months")
    works = read_stream(spark, source, catalog.schema("works"), max_files_per_trigger)
    months = (
        works.select(parse_date("publication_date").alias("_d"))
        .where(F.col("_d").isNotNull())
        .groupBy(F.trunc("_d", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_works"))
    )
    run_to_end(
        months.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoints/months")
        .foreachBatch(keyed_update_sink(table, ["month"]))
    )
    return table.read()


def stream_works_per_month(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return works_per_month_stream(spark, table_path(root, "works"), out or scratch_path(spark, "month_stream"))


def concept_trends_stream(
    spark: SparkSession, source: str, works: DataFrame, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running distinct tagged works per concept and publication year.

    Tags are matched to the static works table (stream-static join), repeated
    tags are dropped by streaming de-duplication, and counts update per batch.
    """
    table = VersionedTable(spark, f"{out}/trends")
    tags = read_stream(spark, source, catalog.schema("works_concepts"), max_files_per_trigger)
    years = works.where(F.col("publication_year").isNotNull()).select(
        F.col("id").alias("work_id"), F.col("publication_year").alias("year")
    )
    counts = (
        tags.select("work_id", "concept_id")
        .join(years, "work_id")
        .dropDuplicates(["concept_id", "work_id"])
        .groupBy("concept_id", "year")
        .agg(F.count(F.lit(1)).alias("n_works"))
    )
    run_to_end(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoints/trends")
        .foreachBatch(keyed_update_sink(table, ["concept_id", "year"]))
    )
    return table.read()


def stream_concept_trends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    works = Snapshot(spark, root)["works"]
    return concept_trends_stream(
        spark, table_path(root, "works_concepts"), works, out or scratch_path(spark, "concept_stream")
    )


CONCEPT_TRENDS_SQL = """
SELECT wc.concept_id, w.publication_year AS year, count(DISTINCT wc.work_id) AS n_works
FROM works_concepts wc JOIN works w ON w.id = wc.work_id
WHERE w.publication_year IS NOT NULL GROUP BY 1, 2
"""

WORKS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS n_works
FROM (
  SELECT try_strptime(publication_date, '%Y-%m-%d') AS d FROM works
  WHERE regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND substr(publication_date, 1, 4) <> '0000'
)
WHERE d IS NOT NULL GROUP BY 1
"""
