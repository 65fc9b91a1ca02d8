"""Identifier jobs: numeric keys for text ids and recovery of original URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.snapshot import Snapshot
from .base import authorship_keys


def normalize_entity_ids(spark: SparkSession, root: str) -> DataFrame:
    """Authorship rows with author and institution keys rewritten as BIGINT."""
    return authorship_keys(Snapshot(spark, root)["works_authorships"])


def join_original_ids(entity: DataFrame, entity_ids: DataFrame, key: str, original: str) -> DataFrame:
    """``id, <original>`` for every entity row; entities without an id row keep NULL.

    ``entity_ids`` rows sharing a key are copies, so one row per key is kept
    before the join.
    """
    ids = entity_ids.select(F.col(key).alias("id"), original).dropDuplicates(["id"])
    return entity.select("id").join(ids, "id", "left")


def recover_original_ids(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot(spark, root)
    return join_original_ids(snap["works"], snap["works_ids"], "work_id", "original_id")


NORMALIZE_ENTITY_IDS_SQL = r"""
SELECT work_id, author_position,
       TRY_CAST(NULLIF(regexp_extract(author_id, '(?:^|/)[WACIV]?([0-9]+)$', 1), '') AS BIGINT) AS author_id,
       TRY_CAST(NULLIF(regexp_extract(institution_id, '(?:^|/)[WACIV]?([0-9]+)$', 1), '') AS BIGINT) AS institution_id
FROM works_authorships
"""

RECOVER_ORIGINAL_IDS_SQL = """
SELECT w.id, i.original_id
FROM works w LEFT JOIN (SELECT DISTINCT work_id, original_id FROM works_ids) i ON i.work_id = w.id
"""
