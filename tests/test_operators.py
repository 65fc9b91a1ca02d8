"""Distributed building blocks against brute-force Python on small built inputs."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict, deque

import numpy as np

from scholarkit.operators import graph
from scholarkit.operators.graph import bfs_levels, min_label_components, pagerank


def brute_pairs(rows, min_count):
    groups = defaultdict(set)
    for g, i in rows:
        if g is not None and i is not None:
            groups[g].add(i)
    counts = Counter()
    for items in groups.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    return {k: v for k, v in counts.items() if v >= min_count}


def numpy_pagerank(nodes, edges, d=0.85):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    r = np.full(n, 1.0 / n)
    src = np.array([idx[a] for a, _ in edges], dtype=int)
    dst = np.array([idx[b] for _, b in edges], dtype=int)
    deg = np.bincount(src, minlength=n)
    for _ in range(2000):
        dangling = r[deg == 0].sum()
        contrib = np.bincount(dst, weights=r[src] / deg[src], minlength=n)
        new = (1 - d) / n + d * (contrib + dangling / n)
        if np.abs(new - r).sum() < 1e-15:
            break
        r = new
    return {v: r[i] for v, i in idx.items()}


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(11)
    nodes = list(range(40))
    # Citation-like: newer works cite older ones, plus one back-filled cycle.
    pairs = {(rng.randrange(40), rng.randrange(40)) for _ in range(90)}
    edges = sorted({(max(a, b), min(a, b)) for a, b in pairs if a != b} | {(3, 30)})
    ndf = spark.createDataFrame([(v,) for v in nodes], "id long")
    edf = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.rank for r in pagerank(ndf, edf).collect()}
    want = numpy_pagerank(nodes, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - want[v]) < 1e-9


def test_pagerank_of_nodes_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_AT_ONCE", 12)  # several blocks
    edges = [(v, u) for v in range(1, 30) for u in {v // 2, v // 3, 0}]
    nodes = list(range(32))
    made = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.rank for r in pagerank(spark.createDataFrame([(v,) for v in nodes], "id long"), made).collect()}
    want = numpy_pagerank(nodes, edges)
    assert got.keys() == want.keys() and all(abs(got[v] - want[v]) < 1e-9 for v in nodes)


def test_components_match_union_find(spark):
    links = [(1, 100), (2, 100), (3, 101), (4, 101), (2, 102), (4, 102), (5, 103), (6, 104), (7, 104), (7, 105)]
    df = spark.createDataFrame(links, "author long, work long")
    got = {r.author: r.component_id for r in min_label_components(df, "author", "work").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 6}


def test_bfs_levels(spark):
    edges = [(1, 2), (2, 3), (3, 1), (1, 4), (4, 5), (6, 7)]
    df = spark.createDataFrame(edges, "s long, d long")
    src = spark.createDataFrame([(1,)], "n long")
    got = {r.node: r.level for r in bfs_levels(df, src, "s", "d").collect()}
    adj = defaultdict(list)
    for a, b in edges:
        adj[a].append(b)
    want, queue = {1: 0}, deque([1])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in want:
                want[v] = want[u] + 1
                queue.append(v)
    assert got == want
