"""MeSH heading analytics over ``works_mesh``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.pairs import pair_counts
from ..sources.snapshot import Snapshot


def mesh_descriptor_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Distinct works, rows and the most frequent name of every descriptor."""
    mesh = Snapshot(spark, root)["works_mesh"].where(F.col("descriptor_ui").isNotNull())
    counts = mesh.groupBy("descriptor_ui").agg(
        F.count_distinct("work_id").alias("n_works"), F.count(F.lit(1)).alias("n_rows")
    )
    names = (
        mesh.where(F.col("descriptor_name").isNotNull())
        .groupBy("descriptor_ui", "descriptor_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("descriptor_ui")
        # Most rows first, then the smallest name in binary order.
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("descriptor_name"))).alias("best"))
        .select("descriptor_ui", F.col("best.descriptor_name").alias("descriptor_name"))
    )
    return counts.join(names, "descriptor_ui", "left")


def mesh_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of descriptors sharing at least two works."""
    mesh = Snapshot(spark, root)["works_mesh"]
    return pair_counts(mesh, "work_id", "descriptor_ui", 2, ("descriptor_a", "descriptor_b", "n_works"))


MESH_DESCRIPTOR_FREQUENCY_SQL = """
WITH c AS (
  SELECT descriptor_ui, count(DISTINCT work_id) AS n_works, count(*) AS n_rows
  FROM works_mesh WHERE descriptor_ui IS NOT NULL GROUP BY 1
), n AS (
  SELECT descriptor_ui, descriptor_name, count(*) AS k FROM works_mesh
  WHERE descriptor_ui IS NOT NULL AND descriptor_name IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT descriptor_ui, arg_min(descriptor_name, (-k, descriptor_name)) AS descriptor_name FROM n GROUP BY 1
)
SELECT c.descriptor_ui, c.n_works, c.n_rows, b.descriptor_name FROM c LEFT JOIN b USING (descriptor_ui)
"""

MESH_COOCCURRENCE_SQL = """
WITH t AS (SELECT DISTINCT work_id, descriptor_ui FROM works_mesh WHERE descriptor_ui IS NOT NULL)
SELECT a.descriptor_ui AS descriptor_a, b.descriptor_ui AS descriptor_b, count(*) AS n_works
FROM t a JOIN t b ON a.work_id = b.work_id AND a.descriptor_ui < b.descriptor_ui
GROUP BY 1, 2 HAVING count(*) >= 2
"""
