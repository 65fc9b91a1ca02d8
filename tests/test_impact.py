"""Disruption, related works, research fronts and author circles, against SQL or brute force."""

from __future__ import annotations

import math
import random

import pytest
from scholarkit.plans import disruption
from scholarkit.sources.snapshot import Snapshot

from .conftest import assert_same_as_sql


@pytest.mark.parametrize("heavy_citers", [1, 8, 1000])
def test_disruption_does_not_depend_on_what_is_much_cited(spark, odd_root, heavy_citers):
    snap = Snapshot(spark, odd_root)
    found = disruption.disruption(snap["works"], snap["works_referenced_works"], heavy_citers)
    assert_same_as_sql(found, disruption.DISRUPTION_INDEX_SQL, odd_root)


def cosines(rows: list[tuple]) -> dict[int, dict[int, float]]:
    profiles: dict[int, dict[int, float]] = {}
    for item, feature, weight in rows:
        if None not in (item, feature, weight) and 0 < weight < math.inf:
            profile = profiles.setdefault(item, {})
            profile[feature] = max(weight, profile.get(feature, 0))
    lengths = {i: math.sqrt(sum(w * w for w in p.values())) for i, p in profiles.items()}
    return {
        i: {j: sum(w * q.get(f, 0) for f, w in p.items()) / lengths[i] / lengths[j] for j, q in profiles.items() if j != i}
        for i, p in profiles.items()
    }
