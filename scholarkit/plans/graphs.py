"""Graph jobs over the citation and coauthorship graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import bfs_levels, label_propagation, min_label_components, pagerank
from ..runtime import cut_lineage
from ..sources.snapshot import Snapshot
from .base import author_works, distinct_edges


def citation_graph(works: DataFrame, refs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (works ids) and distinct non-self edges with both ends among the nodes."""
    nodes = works.select("id").distinct()
    edges = (
        distinct_edges(refs)
        .where(F.col("work_id") != F.col("referenced_work_id"))
        .join(nodes.withColumnRenamed("id", "work_id"), "work_id", "left_semi")
        .join(nodes.withColumnRenamed("id", "referenced_work_id"), "referenced_work_id", "left_semi")
        .select(F.col("work_id").alias("src"), F.col("referenced_work_id").alias("dst"))
    )
    return nodes, edges


def citation_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every work over in-snapshot citations (damping 0.85)."""
    snap = Snapshot(spark, root)
    nodes, edges = citation_graph(snap["works"], snap["works_referenced_works"])
    return pagerank(nodes, edges).select(F.col("id").alias("work_id"), "rank")


def coauthor_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected component (smallest author key) of every author in the coauthorship graph."""
    links = author_works(Snapshot(spark, root)["works_authorships"])
    return min_label_components(links, "author_id", "work_id")


def most_prolific_author(links: DataFrame) -> DataFrame:
    """One-row DataFrame: the author linked to the most distinct works, ties to the smallest key."""
    counts = links.groupBy("author_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), "author_id").limit(1).select("author_id")


def coauthor_distances(links: DataFrame, source: DataFrame, max_rounds: int = 100_000) -> DataFrame:
    """``author_id, distance``: fewest coauthor links from the source author.

    Breadth-first over the author-work graph: each round expands the newest
    authors to their works not yet expanded, then to authors not yet reached,
    so no author pairs are generated.
    """
    links = cut_lineage(links.select("author_id", "work_id"))
    frontier = cut_lineage(source.select("author_id"))
    seen = frontier.withColumn("distance", F.lit(0))
    seen_works = None
    for distance in range(1, max_rounds + 1):
        works = frontier.join(links, "author_id").select("work_id").distinct()
        if seen_works is not None:
            works = works.join(seen_works, "work_id", "left_anti")
        works = cut_lineage(works)
        seen_works = works if seen_works is None else cut_lineage(seen_works.unionByName(works))
        fresh = cut_lineage(
            works.join(links, "work_id").select("author_id").distinct().join(seen, "author_id", "left_anti")
        )
        if fresh.limit(1).count() == 0:
            break
        seen = cut_lineage(seen.unionByName(fresh.withColumn("distance", F.lit(distance))))
        frontier = fresh
    return seen.select("author_id", F.col("distance").cast("int"))


def collaboration_distance(spark: SparkSession, root: str) -> DataFrame:
    """Coauthorship distance of every reachable author from the most prolific author."""
    links = author_works(Snapshot(spark, root)["works_authorships"])
    return coauthor_distances(links, most_prolific_author(links))


def most_cited_work(refs: DataFrame) -> DataFrame:
    counts = refs.groupBy("referenced_work_id").agg(F.count_distinct("work_id").alias("n"))
    return counts.orderBy(F.desc("n"), "referenced_work_id").limit(1).select("referenced_work_id")


def citation_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Every work citing the most cited work directly or through a chain, with its hop count."""
    refs = Snapshot(spark, root)["works_referenced_works"]
    seed = most_cited_work(refs)
    levels = bfs_levels(distinct_edges(refs), seed, "referenced_work_id", "work_id")
    return levels.where(F.col("level") > 0).select(F.col("node").alias("work_id"), F.col("level").cast("int").alias("hops"))


def citation_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of densely citing works by label propagation on the undirected citation graph."""
    snap = Snapshot(spark, root)
    nodes, edges = citation_graph(snap["works"], snap["works_referenced_works"])
    labels = label_propagation(edges, nodes)
    return labels.select(F.col("id").alias("work_id"), F.col("label").alias("community_id"))
