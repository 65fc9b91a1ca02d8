"""Whitening of embedding vectors: uncorrelated components of unit variance.

Vectors are rounded down to whole numbers, and equal ones are grouped before
anything is computed, each weighted by how often it occurs (or by one).  The
covariance is a weighted product of the centred distinct vectors, added up in
tasks.  Its eigenvectors, a matrix as large as the vectors are long, go to all
tasks; each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import stage
from .vectors import matrix, summed, whole_numbers

COMPONENTS = 32
SCALE = 64
SHIFT = 1_000_000
# Scaled entries count up to this size, so that their sums stay exact.
LIMIT = 1 << 30
# Components with a smaller share of the largest variance than this are rounding errors.
LEAST_VARIANCE = 1e-11

_SCHEMA = pa.schema(
    [
        ("x", pa.list_(pa.int64())),
        ("copies", pa.int64()),
        ("deviation", pa.decimal128(38, 0)),
        ("whitened", pa.list_(pa.float64())),
    ]
)
_DDL = "x array<long>, copies long, deviation decimal(38,0), whitened array<double>"


def covariance(vectors: DataFrame, total: int, origin: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Covariance of weighted vectors (vector, weight) whose mean is ``origin + mean``.

    Taking off a whole origin first keeps all digits of large whole numbers.
    """

    def product(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        centred = (x - origin) - mean
        return (centred * weight[:, None]).T @ centred

    return summed(vectors, product, "double").reshape(len(mean), -1) / total


def deviations(gaps: np.ndarray, n: int, rest: np.ndarray) -> list[int]:
    """The exact sum over dimensions of (n * gap - rest)^2, for each row of ``gaps``."""
    largest = n * (int(np.abs(gaps).max(initial=0)) + 1)
    if largest * largest * len(rest) >= 1 << 63:
        gaps, rest = gaps.astype(object), rest.astype(object)
    return ((n * gaps - rest) ** 2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = True) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` of every usable vector.

    ``vectors`` holds ``vec_id`` and ``embedding``; other columns are not read.
    Vectors that are null or empty or hold a null or non-finite entry are left
    out, and so are those of another length than most.  Each entry c becomes
    x = floor(64 c) + 1000000.  ``n`` is the number of vectors that the
    covariance is taken over: all of them, or with ``weigh_copies=False`` the
    distinct ones.  ``deviation`` is the sum over dimensions of (n x - sum)^2, a
    decimal, null beyond 38 digits.  ``whitened`` and ``explained`` hold a value
    for each component by falling variance: the vector's coordinate, and the
    component's share of all variance.  Directions in which the vectors do not
    vary have no component, so equal vectors alone give empty lists.
    ``identity_error`` is the largest difference between the covariance of
    ``whitened`` and the identity.  Repeated rows are whitened each for itself,
    and an empty table gives no rows.
    """
    whole = whole_numbers("embedding", SCALE, LIMIT, SHIFT)
    rows = vectors.select("vec_id", whole.alias("x")).where(F.size("x") > 0)
    distinct = stage(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("rows"))
    usual = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if usual is None:
        ddl = f"vec_id {kind}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
        return vectors.sparkSession.createDataFrame([], ddl)
    distinct = distinct.where(F.size("x") == usual.length)
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long").alias("copies")

    sums = summed(distinct.select("x", weight), lambda x, w: np.append(w @ x, w.sum()), "long")
    n, sums = int(sums[-1]), sums[:-1]
    base, rest = sums // n, sums % n
    spread = covariance(distinct.select("x", weight), n, base, rest / n)
    variances, directions = np.linalg.eigh(spread)
    variances, directions = variances[::-1], directions[:, ::-1]
    kept = min(components, int((variances > LEAST_VARIANCE * max(variances[0], 0)).sum()))
    explained = (variances[:kept] / variances.sum()).tolist() if kept else []
    onto = directions[:, :kept] / np.sqrt(variances[:kept])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps = matrix(batch.column("x")) - base
            exact = [Decimal(d) if d < 10**38 else None for d in deviations(gaps, n, rest)]
            found = (gaps - rest / n) @ onto
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(exact, pa.decimal128(38, 0)), pa.array(list(found), pa.list_(pa.float64()))],
                schema=_SCHEMA,
            )

    whitened = stage(distinct.select("x", "copies").mapInArrow(task, _DDL), "whitened")
    error = 0.0
    if kept:
        coordinates = whitened.select("whitened", weight)
        mean = summed(coordinates, lambda z, w: w @ z, "double") / n
        error = float(np.abs(covariance(coordinates, n, np.zeros(kept), mean) - np.eye(kept)).max())
    # Sorting by a hash first is much faster than by whole vectors.
    key = F.xxhash64("x").alias("_hash")
    joined = rows.select("*", key).join(whitened.select("*", key), ["_hash", "x"])
    return joined.select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding vector's first 32 whitened components, one row for each."""
    found = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    each = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation AS long)").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )
