"""Bursts, periods and combinations in what is published."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import stage
from ..sources.snapshot import Snapshot
from .base import authorship_keys, work_years

# Costs that differ by no more than this are equal.
SAME_COST = 1e-9
# A combination is frequent if one work in so many carries it, and this many works at least.
ONE_WORK_IN, LEAST_WORKS = 500, 5
# Concepts that a combination has at least.
LEAST_CONCEPTS = 3


def bursts(tagged: np.ndarray, works: np.ndarray) -> list[tuple[int, int, float]]:
    """First and last year (as places) and strength of every burst of one concept.

    Each year is normal or bursting, and bursting years are expected to have twice
    the usual share of works.  The cheapest sequence of states is found year by
    year; entering a burst costs the logarithm of the number of years.
    """
    share = tagged.sum() / works.sum()
    if share == 0 or 2 * share >= 1:
        return []
    rest = works - tagged
    normal, bursting = (-(tagged * np.log(q) + rest * np.log(1 - q)) for q in (share, 2 * share))
    enter = np.log(len(works))

    def better(a: tuple[float, int], b: tuple[float, int]) -> bool:
        """Whether a cost with its number of bursting years is to be preferred."""
        return a[0] < b[0] - SAME_COST or (a[0] <= b[0] + SAME_COST and a[1] < b[1])

    best, came_from = [(0.0, 0), (np.inf, 0)], []
    for cost in zip(normal.tolist(), bursting.tolist(), strict=True):
        calm, burst = best
        entered = (calm[0] + enter, calm[1])
        leave, stay = better(burst, calm), not better(entered, burst)
        calm, burst = burst if leave else calm, burst if stay else entered
        came_from.append((int(leave), int(stay)))
        best = [(calm[0] + cost[0], calm[1]), (burst[0] + cost[1], burst[1] + 1)]
    state, states = int(better(best[1], best[0])), []
    for back in reversed(came_from):
        states.append(state)
        state = back[state]
    edges = np.flatnonzero(np.diff([0, *states[::-1], 0]))
    gain = normal - bursting
    return [(first, end - 1, float(gain[first:end].sum())) for first, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)]


def concept_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a concept is tagged on far more works than usual."""
    snap = Snapshot(spark, root)
    years = work_years(snap["works"])
    # One row for each year.
    totals = sorted(years.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect())
    first_works = np.array([r.n for r in totals])
    names = np.array([r.year for r in totals])
    tags = snap["works_concepts"].select("work_id", "concept_id").distinct()
    counts = tags.join(years, "work_id").groupBy("concept_id", "year").agg(F.count(F.lit(1)).alias("n"))
    concepts = counts.groupBy("concept_id").agg(F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("by_year"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                by_year = dict(row["by_year"])
                tagged = np.array([by_year.get(y, 0) for y in names.tolist()])
                found += [(row["concept_id"], names[a], names[b], gain) for a, b, gain in bursts(tagged, first_works)]
            columns = list(zip(*found, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["concept_id", "start_year", "end_year", "strength"]
            )

    return concepts.mapInArrow(find, "concept_id long, start_year int, end_year int, strength double")


def periods(counts: list[int]) -> list[tuple[int, int]]:
    """First and last place of each period in the cheapest division of yearly counts.

    A period costs what its years deviate from a steady rate, and every further
    period costs the logarithm of the number of years.  The best division of the
    years from each one on is found from the last year backwards.  A period that
    could not be the first of the best division even if it ended here for free is
    not tried with later ends: splitting a period never makes it cost more.
    """
    n = len(counts)
    upto = np.concatenate([[0], np.cumsum(counts)])
    further = np.log(n)
    best: list[tuple[float, int, int]] = [(0.0, 0, n)] * (n + 1)  # cost, periods, end of the first one
    ends: list[int] = []
    for start in range(n - 1, -1, -1):
        ends.insert(0, start + 1)
        after = np.array(ends)
        total = upto[after] - upto[start]
        rate = np.where(total > 0, total, 1) / (after - start)
        own = -total * np.log(rate)
        rest = np.array([best[e][0] + (further if e < n else 0.0) for e in ends])
        cost = own + rest
        least = cost.min()
        near = [(best[e][1] + 1, e) for e, c in zip(ends, cost.tolist(), strict=True) if c <= least + SAME_COST]
        number, end = min(near)
        best[start] = (float(cost[ends.index(end)]), number, end)
        ends = [e for e, c, r in zip(ends, cost.tolist(), rest.tolist(), strict=True) if e == n or c <= least + further + SAME_COST]
    found, start = [], 0
    while start < n:
        end = best[start][2]
        found.append((start, end - 1))
        start = end
    return found


def institution_output_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady yearly output of every institution."""
    snap = Snapshot(spark, root)
    links = authorship_keys(snap["works_authorships"]).where("institution_id is not null").select("institution_id", "work_id")
    counts = links.distinct().join(work_years(snap["works"]), "work_id").groupBy("institution_id", "year").agg(F.count(F.lit(1)).alias("n"))
    history = counts.groupBy("institution_id").agg(F.sort_array(F.collect_list(F.struct("year", "n"))).alias("years"))
    ddl = "institution_id long, start_year int, end_year int, n_works long, works_per_year double"

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                by_year = {y["year"]: y["n"] for y in row["years"]}
                first = row["years"][0]["year"]
                counts = [by_year.get(y, 0) for y in range(first, row["years"][-1]["year"] + 1)]
                for a, b in periods(counts):
                    works = sum(counts[a : b + 1])
                    found.append((row["institution_id"], first + a, first + b, works, works / (b - a + 1)))
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64())
            columns = list(zip(*found, strict=True)) or [[]] * 5
            names = [field.split()[0] for field in ddl.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return history.mapInArrow(divide, ddl)


def frequent_concept_sets(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of three or more concepts that at least one work in 500, and five at least, carry."""
    tags = Snapshot(spark, root)["works_concepts"]
    works = stage(tags.groupBy("work_id").agg(F.collect_set("concept_id").alias("items")), "concept-sets")
    total = works.count()
    least = max(LEAST_WORKS, -(-total // ONE_WORK_IN))
    # Half a work less, so that rounding never asks for one more.
    model = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(total, 1)), numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = model.fit(works).freqItemsets.where(F.size("items") >= LEAST_CONCEPTS).where(F.col("freq") >= least)
    return found.select(
        F.sort_array("items").alias("concept_ids"),
        F.size("items").alias("n_concepts"),
        F.col("freq").alias("n_works"),
        (F.col("freq") / F.lit(total)).alias("share"),
    )
