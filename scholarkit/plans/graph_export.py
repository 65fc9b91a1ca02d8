"""The snapshot as nodes and relationships, in CSV files that graph databases load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import numeric_key
from ..runtime import broadcast_if_small, scratch_path
from ..sources.delimited import read_csv_lossless, write_csv_lossless
from ..sources.editions import replace
from ..sources.snapshot import Snapshot
from .base import DIMENSION_ROWS
from .identifiers import join_original_ids

# Labels with the table of their entities and, where the snapshot has one, that of their original ids.
NODES = {
    "Work": ("works", "works_ids", "work_id"),
    "Author": ("authors", None, None),
    "Concept": ("concepts", "concepts_ids", "concept_id"),
    "Institution": ("institutions", None, None),
    "Venue": ("venues", None, None),
}
# Types with their table, and column and label of both ends.
RELATIONSHIPS = {
    "CITES": ("works_referenced_works", "work_id", "Work", "referenced_work_id", "Work"),
    "RELATED_TO": ("works_related_works", "work_id", "Work", "related_work_id", "Work"),
    "HAS_CONCEPT": ("works_concepts", "work_id", "Work", "concept_id", "Concept"),
    "HAS_AUTHOR": ("works_authorships", "work_id", "Work", "author_id", "Author"),
    "HAS_INSTITUTION": ("works_authorships", "work_id", "Work", "institution_id", "Institution"),
    "HOSTED_BY": ("works_host_venues", "work_id", "Work", "venue_id", "Venue"),
    "HAS_ANCESTOR": ("concepts_ancestors", "concept_id", "Concept", "ancestor_id", "Concept"),
}


def node_id(label: str, column: str) -> F.Column:
    """The label's first letter and the id, such as ``W123``."""
    return F.concat(F.lit(label[0]), F.col(column).cast("string"))


def nodes(snap: Snapshot, label: str) -> DataFrame:
    """``node_id, label, original_id`` of every entity with this label, each once."""
    table, ids, key = NODES[label]
    found = snap[table].select("id").distinct()
    found = join_original_ids(found, snap[ids], key, "original_id") if ids else found.withColumn("original_id", F.lit(None).cast("string"))
    return found.select(node_id(label, "id").alias("node_id"), F.lit(label).alias("label"), "original_id")


def relationships(snap: Snapshot, kind: str) -> DataFrame:
    """``start_id, end_id, type``: each pair of ends once, without pairs that lack a node."""
    table, start, start_label, end, end_label = RELATIONSHIPS[kind]
    pairs = snap[table].select(numeric_key(start).alias("start"), numeric_key(end).alias("end")).distinct()
    for column, label in (("start", start_label), ("end", end_label)):
        known = snap[NODES[label][0]].select(F.col("id").alias(column))
        pairs = pairs.join(broadcast_if_small(known, DIMENSION_ROWS), column, "left_semi")
    return pairs.select(node_id(start_label, "start").alias("start_id"), node_id(end_label, "end").alias("end_id"), F.lit(kind).alias("type"))


def export_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write nodes by label and relationships by type as CSV, and count each node's relationships.

    The files lie in ``nodes/<label>`` and ``relationships/<type>`` of a new folder in
    ``out``, which takes the place of an earlier run's; each starts with a header line.
    """
    snap = Snapshot(spark, root)
    node_rows = {label: nodes(snap, label) for label in NODES}
    pairs = {kind: relationships(snap, kind) for kind in RELATIONSHIPS}

    def write(folder: str) -> None:
        for label, rows in node_rows.items():
            write_csv_lossless(rows, f"{folder}/nodes/{label}")
        for kind, rows in pairs.items():
            write_csv_lossless(rows, f"{folder}/relationships/{kind}")

    folder = replace(spark, out or scratch_path(spark, "graph"), write)

    def written(part: str, frames: dict[str, DataFrame]) -> DataFrame:
        read = [read_csv_lossless(spark, f"{folder}/{part}/{name}", df.schema) for name, df in frames.items()]
        return reduce(DataFrame.unionByName, read)

    ends = written("relationships", pairs).select(
        F.explode(F.array(
            F.struct(F.col("start_id").alias("node_id"), F.lit(1).alias("n_out"), F.lit(0).alias("n_in")),
            F.struct(F.col("end_id").alias("node_id"), F.lit(0).alias("n_out"), F.lit(1).alias("n_in")),
        )).alias("end")
    ).select("end.*")
    counts = ends.groupBy("node_id").agg(F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in"))
    return written("nodes", node_rows).join(counts, "node_id", "left").select(
        "node_id", "label", "original_id", F.coalesce("n_out", F.lit(0)).alias("n_out"), F.coalesce("n_in", F.lit(0)).alias("n_in")
    )


EXPORT_GRAPH_SQL = r"""
WITH nodes AS (
  SELECT 'W' || id AS node_id, 'Work' AS label, min(original_id) AS original_id
  FROM works LEFT JOIN works_ids ON work_id = id GROUP BY id
  UNION ALL SELECT 'C' || id, 'Concept', min(original_id) FROM concepts LEFT JOIN concepts_ids ON concept_id = id GROUP BY id
  UNION ALL SELECT DISTINCT 'A' || id, 'Author', NULL FROM authors
  UNION ALL SELECT DISTINCT 'I' || id, 'Institution', NULL FROM institutions
  UNION ALL SELECT DISTINCT 'V' || id, 'Venue', NULL FROM venues
), pairs AS (
  SELECT 'CITES' AS type, 'W' || work_id AS src, 'W' || referenced_work_id AS dst FROM works_referenced_works
  UNION SELECT 'RELATED_TO', 'W' || work_id, 'W' || related_work_id FROM works_related_works
  UNION SELECT 'HAS_CONCEPT', 'W' || work_id, 'C' || concept_id FROM works_concepts
  UNION SELECT 'HAS_AUTHOR', 'W' || work_id,
    'A' || TRY_CAST(NULLIF(regexp_extract(author_id, '(?:^|/)[WACIV]?([0-9]+)$', 1), '') AS BIGINT) FROM works_authorships
  UNION SELECT 'HAS_INSTITUTION', 'W' || work_id,
    'I' || TRY_CAST(NULLIF(regexp_extract(institution_id, '(?:^|/)[WACIV]?([0-9]+)$', 1), '') AS BIGINT) FROM works_authorships
  UNION SELECT 'HOSTED_BY', 'W' || work_id, 'V' || venue_id FROM works_host_venues
  UNION SELECT 'HAS_ANCESTOR', 'C' || concept_id,
    'C' || TRY_CAST(NULLIF(regexp_extract(ancestor_id, '(?:^|/)[WACIV]?([0-9]+)$', 1), '') AS BIGINT) FROM concepts_ancestors
), kept AS (
  SELECT * FROM pairs WHERE src IN (SELECT node_id FROM nodes) AND dst IN (SELECT node_id FROM nodes)
), starts AS (SELECT src AS node_id, count(*) AS n FROM kept GROUP BY src
), ends AS (SELECT dst AS node_id, count(*) AS n FROM kept GROUP BY dst)
SELECT node_id, label, original_id, coalesce(starts.n, 0) AS n_out, coalesce(ends.n, 0) AS n_in
FROM nodes LEFT JOIN starts USING (node_id) LEFT JOIN ends USING (node_id)
"""
