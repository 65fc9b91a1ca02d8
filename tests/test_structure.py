"""Fronts, circles, reach, main paths, bursts, periods and combinations, against SQL or brute force."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, product
from pathlib import Path

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from scholarkit.plans import trends


def rows_of(root: str, sql: str) -> list[tuple]:
    return duckdb.sql(re.sub(r"\{(\w+)\}", rf"'{root}/\1.parquet'", sql)).fetchall()


def links_of(pairs: list[tuple]) -> dict[int, set[int]]:
    found: dict[int, set[int]] = defaultdict(set)
    for a, b in pairs:
        if a != b:
            found[a].add(b)
            found[b].add(a)
    return found


def peeled(links: dict[int, set[int]]) -> dict[int, int]:
    """Core numbers by taking away works with too few links, for every k."""
    found, k, alive = {}, 1, set(links)
    while alive:
        while weak := {n for n in alive if len(links[n] & alive) < k}:
            found |= dict.fromkeys(weak, k - 1)
            alive -= weak
        k += 1
    return found


def written(spark) -> int:
    """Bytes that jobs have kept so far."""
    return sum(f.stat().st_size for f in Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))


counts = st.lists(st.integers(0, 9), min_size=1, max_size=9)


@settings(max_examples=300, deadline=None)
@given(counts)
def test_periods_equal_the_best_of_all_divisions(made):
    made = [made[0] + 1, *made[1:]]
    n = len(made)
    divisions = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            ends = [*cuts, n]
            cost = k * math.log(n)
            for a, b in zip([0, *cuts], ends):
                s = sum(made[a:b])
                cost -= s * math.log(s / (b - a)) if s else 0
            divisions.append((cost, len(ends), ends))
    least = min(divisions)[0]
    best = min(d[1:] for d in divisions if d[0] <= least + 1e-9)[1]
    assert [b + 1 for _, b in trends.periods(made)] == best


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 20)), min_size=1, max_size=8))
def test_bursts_equal_the_best_of_all_sequences(made):
    tagged = np.array([t for t, _ in made])
    works = tagged + np.array([r for _, r in made]) + 1
    share = tagged.sum() / works.sum()
    if share == 0 or 2 * share >= 1:
        assert trends.bursts(tagged, works) == []
        return
    price = [-(tagged * np.log(q) + (works - tagged) * np.log(1 - q)) for q in (share, 2 * share)]
    found = []
    for states in product((0, 1), repeat=len(made)):
        entered = sum(b > a for a, b in zip((0, *states), states))
        found.append((sum(price[s][i] for i, s in enumerate(states)) + entered * math.log(len(made)), sum(states), states))
    least = min(found)[0]
    fewest = min(f[1] for f in found if f[0] <= least + 1e-9)
    runs = trends.bursts(tagged, works)
    states = tuple(int(any(a <= i <= b for a, b, _ in runs)) for i in range(len(made)))
    assert any(f[1:] == (fewest, states) and f[0] <= least + 1e-8 for f in found)
    assert sum(r[2] for r in runs) == pytest.approx(sum((price[0] - price[1])[i] for i, s in enumerate(states) if s))


def test_bursts_and_periods_of_the_snapshot(spark, small_root):
    years = dict(rows_of(small_root, "SELECT publication_year, COUNT(*) FROM {works} WHERE publication_year IS NOT NULL GROUP BY 1"))
    names, works = sorted(years), np.array([years[y] for y in sorted(years)])
    tags = defaultdict(Counter)
    for concept, year in rows_of(small_root, "SELECT concept_id, publication_year FROM (SELECT DISTINCT work_id, concept_id FROM {works_concepts}) JOIN {works} ON id = work_id WHERE publication_year IS NOT NULL"):
        tags[concept][year] += 1
    expected = {(c, names[a], names[b]) for c, n in tags.items() for a, b, _ in trends.bursts(np.array([n[y] for y in names]), works)}
    assert {tuple(r)[:3] for r in trends.concept_bursts(spark, small_root).collect()} == expected
    covered = defaultdict(list)
    for r in trends.institution_output_periods(spark, small_root).collect():
        covered[r.institution_id].append((r.start_year, r.end_year))
        assert r.works_per_year == pytest.approx(r.n_works / (r.end_year - r.start_year + 1))
    assert covered and all(b + 1 == c for spans in covered.values() for (_, b), (c, _) in zip(sorted(spans), sorted(spans)[1:]))


def test_frequent_concept_sets(spark, small_root):
    items = defaultdict(set)
    for work, concept in rows_of(small_root, "SELECT work_id, concept_id FROM {works_concepts}"):
        items[work].add(concept)
    least = max(5, math.ceil(len(items) / 500))
    single = Counter(c for s in items.values() for c in s)
    found = Counter(c for s in items.values() for c in combinations(sorted(x for x in s if single[x] >= least), 3))
    expected = {c: n for c, n in found.items() if n >= least}
    rows = trends.frequent_concept_sets(spark, small_root).collect()
    assert {tuple(r.concept_ids): r.n_works for r in rows if r.n_concepts == 3} == expected
    for r in rows:
        assert r.n_works == sum(set(r.concept_ids) <= s for s in items.values()) and r.n_concepts == len(r.concept_ids)
        assert r.share == pytest.approx(r.n_works / len(items))
