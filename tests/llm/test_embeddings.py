"""Whitening and clustering of small vectors made up for the tests, against direct computations."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from scholarkit.llm import clusters, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, cluster string, x int"
_rng = np.random.default_rng(11)
PLAIN = _rng.normal(0, 0.4, (300, 6)).astype("float32")
PLAIN[:80] = PLAIN[0]
UNUSABLE = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [0.5] * 4]


@pytest.fixture(scope="module")
def rows(spark):
    made = [(i, v.tolist(), "clash", 1) for i, v in enumerate(PLAIN)]
    made += [(1000 + i, v, None, None) for i, v in enumerate(UNUSABLE)]
    made += [made[5], (None, PLAIN[7].tolist(), None, None)]
    return spark.createDataFrame(made, SCHEMA).repartition(4).cache()


def usable() -> tuple[list, np.ndarray]:
    ids = [*range(len(PLAIN)), 5, None]
    whole = np.floor(64 * np.vstack([PLAIN, PLAIN[5], PLAIN[7]]).astype("float64")).astype(int)
    return ids, whole


def test_whitening_equals_a_direct_computation(rows):
    ids, x = usable()
    x = x + whitening.SHIFT
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    spread = centred.T @ centred / n
    variances, directions = np.linalg.eigh(spread)
    expected = (centred @ directions / np.sqrt(variances))[:, ::-1]
    exact = ((n * x - sums) ** 2).sum(axis=1)
    found = whitening.whiten(rows).collect()
    assert len(found) == n
    signs = None
    for r in found:
        i = ids.index(r.vec_id)
        assert (r.n, int(r.deviation)) == (n, exact[i]) and r.identity_error < 1e-9
        if signs is None:
            signs = np.sign(np.array(r.whitened) * expected[i])
        assert np.allclose(np.array(r.whitened) * signs, expected[i], atol=1e-8)
        assert np.allclose(r.explained, variances[::-1] / variances.sum())


def test_each_distinct_vector_may_count_once(rows):
    distinct = np.unique(usable()[1], axis=0)
    found = whitening.whiten(rows, components=2, weigh_copies=False).first()
    assert found.n == len(distinct) and len(found.whitened) == len(found.explained) == 2 and found.identity_error < 1e-9


def test_whitening_of_vectors_that_hardly_vary(spark):
    same = spark.createDataFrame([(i, [0.5, 2.0], None, None) for i in range(3)], SCHEMA)
    assert [(r.whitened, r.explained, int(r.deviation)) for r in whitening.whiten(same).collect()] == [([], [], 0)] * 3
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], None, None) for i in range(3)], SCHEMA)
    found = sorted(whitening.whiten(line).collect())
    assert [len(r.whitened) for r in found] == [1] * 3 and abs(abs(found[0].whitened[0]) - math.sqrt(1.5)) < 1e-9
    assert whitening.whiten(same.limit(0)).count() == 0


def test_deviations_beyond_64_bits_stay_exact():
    gaps, rest = np.array([[3, -(1 << 30)]]), np.array([5, 7])
    n = 10**9
    assert whitening.deviations(gaps, n, rest) == [(3 * n - 5) ** 2 + (n * (1 << 30) + 7) ** 2]


def by_distance(x: np.ndarray, ids: list, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clusters with every distance computed."""
    order = sorted(range(len(x)), key=lambda i: (ids[i] is None, sha256(f"1:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:k]]
    for left in range(rounds, -1, -1):
        distances = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if left:
            means = [x[nearest == c].sum(axis=0) // max((nearest == c).sum(), 1) for c in range(len(centroids))]
            centroids = np.array([m if (nearest == c).any() else centroids[c] for c, m in enumerate(means)])
    return nearest, distances.min(axis=1), centroids


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_clusters_equal_all_distances(rows, k):
    ids, x = usable()
    nearest, distances, centroids = by_distance(x, ids, k, 3)
    found = clusters.cluster(rows, clusters=k, dimensions=6).collect()
    assert len(found) == len(x)
    for r in found:
        i = ids.index(r.vec_id)
        assert (r.cluster, r.distance, r.centroid) == (nearest[i], distances[i], centroids[nearest[i]].tolist())
        assert (r.cluster_inertia, r.inertia) == (distances[nearest == r.cluster].sum(), distances.sum())


def test_ties_favour_the_smaller_number():
    planes = clusters.Bisectors(np.array([[2, 0], [0, 0], [2, 0], [1, 1]]))
    assert planes.nearest(np.array([[1, 0], [2, 0], [0, 0], [1, 5]])).tolist() == [0, 0, 1, 3]


def test_no_usable_vectors(spark):
    unusable = spark.createDataFrame([(i, v, None, None) for i, v in enumerate(UNUSABLE[:5])], SCHEMA)
    assert clusters.cluster(unusable).count() == 0
    assert whitening.whiten(unusable).count() == 0
    huge = spark.createDataFrame([(1, [3e38, -3e38], "", 1)], SCHEMA).select(vectors.whole_numbers("embedding", 64, 100).alias("v"))
    assert huge.first().v == [100, -100]
