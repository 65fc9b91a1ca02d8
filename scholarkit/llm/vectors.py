"""Embedding vectors as whole numbers, and sums over them in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_numbers(vector: str, scale: int, limit: int, shift: int = 0) -> Column:
    """floor(scale * entry) + shift for every entry, as longs; null for unusable vectors.

    A vector is unusable when it is null or holds a null, NaN or infinite entry.
    Scaled entries beyond ``limit`` count as ``limit``, with their sign.
    """
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf"))))

    def whole(entry: Column) -> Column:
        scaled = F.floor(entry.cast("double") * F.lit(float(scale)))
        return F.greatest(F.lit(-limit), F.least(F.lit(limit), scaled)) + F.lit(shift)

    return F.when(usable, F.transform(vector, whole))


def matrix(column: pa.Array) -> np.ndarray:
    """One row for each vector of an Arrow list column whose vectors are equally long."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(frame: DataFrame, measure: Callable[..., np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``measure(*columns)`` over all rows, or None without rows.

    ``measure`` gets the columns of a batch (vectors as a matrix) and returns an
    array of the same size for every batch.  Each task adds up its own batches,
    and Spark adds up the tasks' cells, so the driver receives one such array.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                columns = [matrix(c) if pa.types.is_list(c.type) else c.to_numpy(zero_copy_only=False) for c in batch.columns]
                part = measure(*columns).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = frame.mapInArrow(task, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = sorted(cells.collect())
    return np.array([c.value for c in found]) if found else None
