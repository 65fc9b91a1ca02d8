"""Cut-out fields, merged works, exported graphs and matched publication lists."""

from __future__ import annotations

import csv
import glob
from collections import Counter

import pytest

from scholarkit.plans import graph_export, matching, merging, subsets
from scholarkit.sources.editions import current
from scholarkit.sources.snapshot import Snapshot, table_path

from .conftest import assert_same_as_sql, data_dir

LIST = "line_id long, text string, year int"
WORKS = "id long, title string, publication_year int"


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_same_as_sql(spark, root):
    root = data_dir(root)
    assert_same_as_sql(merging.merge_duplicate_works(spark, root), merging.MERGE_DUPLICATE_WORKS_SQL, root)
    assert_same_as_sql(subsets.extract_field_snapshot(spark, root), subsets.EXTRACT_FIELD_SNAPSHOT_SQL, root)
    assert_same_as_sql(graph_export.export_graph(spark, root), graph_export.EXPORT_GRAPH_SQL, root)


def test_merging_again_changes_nothing(spark, odd_root, scratch):
    first = merging.merge_duplicate_works(spark, odd_root, f"{scratch}/a").collect()
    assert sum(r.n_records for r in first) == Snapshot(spark, odd_root)["works"].count()
    folder = current(spark, f"{scratch}/a")
    again = merging.merge_duplicate_works(spark, folder, f"{scratch}/b").collect()
    assert {(r.work_id, r.n_references, r.n_citing) for r in first} == {(r.work_id, r.n_references, r.n_citing) for r in again}
    assert all(r.n_records == 1 for r in again)
    once, twice = (Snapshot(spark, f, declared=False) for f in (folder, current(spark, f"{scratch}/b")))
    for table in ("works", *merging.LINK_TABLES):
        assert Counter(once[table].collect()) == Counter(twice[table].collect()), table


def test_works_connected_through_others(spark):
    works = spark.createDataFrame([(5, "10.1/A"), (4, "https://doi.example.org/10.1/a "), (3, None), (2, "none"), (9, "10.2/b")], "id long, doi string")
    ids = spark.createDataFrame([(4, "10.3/c"), (3, "10.3/C"), (1, "10.2/b"), (5, None)], "work_id long, doi string")
    assert {tuple(r) for r in merging.publications(works, ids).collect()} == {(5, 3), (4, 3)}
    merged = spark.createDataFrame([(5, 3), (4, 3)], "work_id long, kept_id long")
    links = spark.createDataFrame([(5, 4), (4, 9), (5, 9), (7, 5)], "work_id long, other long")
    assert sorted(map(tuple, merging.with_kept_ids(links, merged, "work_id", "other").collect())) == [(3, 3), (3, 9), (7, 3)]


def test_cutting_again_changes_nothing(spark, odd_root, scratch):
    concept = subsets.largest_subfield(Snapshot(spark, odd_root))
    first = subsets.extract_field_snapshot(spark, odd_root, f"{scratch}/a", concept).collect()
    folder = current(spark, f"{scratch}/a")
    assert first == subsets.extract_field_snapshot(spark, folder, f"{scratch}/b", concept).collect()
    for table in subsets.FIELD_TABLES:
        assert spark.read.parquet(table_path(folder, table)).schema == spark.read.parquet(table_path(odd_root, table)).schema
    nothing = subsets.extract_field_snapshot(spark, odd_root, f"{scratch}/a", -1).collect()
    assert {r.n_rows for r in nothing} == {0}


def test_graph_files(spark, small_root, odd_root, scratch):
    graph_export.export_graph(spark, odd_root, scratch)
    counted = graph_export.export_graph(spark, small_root, scratch).collect()
    folder = current(spark, scratch)

    def lines(part: str) -> list[dict]:
        return [row for path in glob.glob(f"{folder}/{part}/*.csv") for row in csv.DictReader(open(path, encoding="utf-8", newline=""))]

    ids = {row["node_id"] for label in graph_export.NODES for row in lines(f"nodes/{label}")}
    pairs = [(row["start_id"], row["end_id"]) for kind in graph_export.RELATIONSHIPS for row in lines(f"relationships/{kind}")]
    assert ids == {r.node_id for r in counted}
    assert {end for pair in pairs for end in pair} <= ids
    assert sum(r.n_out for r in counted) == sum(r.n_in for r in counted) == len(pairs) > 0


def test_publication_list(spark):
    # Titles and lines are made up for the test.
    works = [(1, "The  deep sea of Rhodes", 2000), (2, "Notes", 2001), (3, "Notes", 2001), (4, "Straße im Winter", 1999),
             (5, "Deep sea of Rhodes", 2000), (6, "Old maps", 1990), (7, "Old maps", 1991), (8, None, 1990), (9, "", 1990), (10, "No year", None)]
    lines = {
        ("DEEP SEA OF RHODES", 2000): 5, ("the deep\tsea RHODES", 2001): 1, ("the deep rhodes", 2000): None, ("NOTES", 2001): None,
        ("STRASSE WINTER", 1998): 4, ("Strasse Winter", 1996): None, ("OLD MAPS", 1991): 7, ("maps", 1990): 6, ("", 1990): None,
        (None, 1990): None, ("OLD MAPS", None): None, ("NO YEAR", 1990): None,
    }
    listed = [(i, *line) for i, line in enumerate(lines)]
    found = matching.match_publication_list(spark.createDataFrame(listed * 2, LIST), spark.createDataFrame(works, WORKS)).collect()
    assert Counter(map(tuple, found)) == Counter(dict.fromkeys(enumerate(lines.values()), 2))
    nothing = matching.match_publication_list(spark.createDataFrame(listed, LIST), spark.createDataFrame([], WORKS))
    assert {r.work_id for r in nothing.collect()} == {None} and nothing.count() == len(lines)
