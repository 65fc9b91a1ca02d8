"""Approximate aggregates and sampling.

Sketch-based aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna
quantiles) merge partial states map-side, so a hot group costs a fixed-size
sketch per task rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.snapshot import Snapshot
from .base import author_works, root_concepts, with_citing, work_years

# HyperLogLog sketch size (2^14 buckets: about 0.8% relative standard error).
SKETCH_LG_K = 14
# Quantile sketch accuracy: rank error at most n_works / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_authors_per_concept(spark: SparkSession, root: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct authors on the works tagged with each concept.

    Each work's authors are folded into one HyperLogLog sketch first, and the
    concept tags carry those sketches, so the shuffle holds one small sketch per
    tag instead of one row per tag and author; the per-concept union of sketches
    merges partially on every task.
    """
    snap = Snapshot(spark, root)
    tags = snap["works_concepts"].select("work_id", "concept_id").distinct()
    per_work = author_works(snap["works_authorships"]).groupBy("work_id").agg(
        F.hll_sketch_agg("author_id", lg_k).alias("_sketch")
    )
    merged = tags.join(per_work, "work_id").groupBy("concept_id").agg(F.hll_union_agg("_sketch").alias("_sketch"))
    return merged.select("concept_id", F.hll_sketch_estimate("_sketch").alias("est_authors"))


def approx_citation_quantiles(spark: SparkSession, root: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile of in-snapshot citations per root concept and year."""
    snap = Snapshot(spark, root)
    tagged = (
        snap["works_concepts"].join(root_concepts(snap["concepts"]), "concept_id", "left_semi")
        .select("concept_id", "work_id").distinct()
        .join(work_years(snap["works"]), "work_id")
    )
    scored = with_citing(tagged, snap["works_referenced_works"])
    q = F.percentile_approx("n_citing", [0.5, 0.9], accuracy)
    agg = scored.groupBy("concept_id", "year").agg(F.count(F.lit(1)).alias("n_works"), q.alias("_q"))
    return agg.select(
        "concept_id", "year", "n_works", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def approx_heavy_cited_works(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Cited works taking at least ``share`` of all citation rows, with their row counts.

    Counts are exact partial-aggregated sums (a strict refinement of the allowed
    estimate); the row total is a single scalar computed first.
    """
    refs = Snapshot(spark, root)["works_referenced_works"]
    total = refs.count()
    per_target = refs.groupBy("referenced_work_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return per_target.where(F.col("est_rows") >= F.lit(share * total))


def stratified_work_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each works row kept independently with probability ``fraction`` (so every type stratum
    is sampled at that rate)."""
    return Snapshot(spark, root)["works"].sample(withReplacement=False, fraction=fraction, seed=seed)
