"""Text snapshots, exports and loads that resume; graph and name rules on small made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from scholarkit import catalog, cli
from scholarkit.operators.graph import label_propagation, min_label_components
from scholarkit.plans import exchange, lists, loading
from scholarkit.sources import columnar
from scholarkit.sources.delimited import write_text_table
from scholarkit.sources.snapshot import Snapshot, read_table

CONCEPT_IDS = catalog.schema("concepts_ids")


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_text_tables_open_by_name_with_every_value(spark, odd_root, scratch):
    for name in ("authors", "concepts", "concepts_ancestors", "institutions", "venues", "works_concepts"):
        write_text_table(read_table(spark, odd_root, name), f"{scratch}/{name}.tsv")
        stored = read_table(spark, odd_root, name)
        text = [f.name for f in stored.schema.fields if f.dataType.simpleString() == "string"]
        want = stored.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in text})
        assert same_rows(Snapshot(spark, scratch, text=True)[name], want), name
    report = {r.column_name: r for r in loading.open_text_snapshot(spark, scratch, ("venues",)).collect()}
    venues = read_table(spark, odd_root, "venues")
    assert report["issn_array"].data_type == "array<string>" and report["id"].n_characters is None
    assert report["publisher"].n_characters == venues.agg(F.sum(F.length("publisher"))).first()[0]
    profile = {r.column_name: r.n_rows for r in loading.scan_venue_tables(spark, scratch, text=True).collect()}
    assert set(profile) == set(venues.columns) | {"issn_array"} and set(profile.values()) == {venues.count()}
    with pytest.raises(KeyError):
        Snapshot(spark, scratch, text=True)["no_such_table"]
    with pytest.raises(AnalysisException):
        Snapshot(spark, scratch, text=True)["works"]


def test_text_values_with_tabs_breaks_quotes_and_backslashes(spark, scratch):
    # Made-up values with every character that delimited text has a use for.
    odd = ['tab\there', 'line\nbreak', 'say "so"', 'back\\slash', '\\"', ' edge ', '"', None]
    df = spark.createDataFrame([(i, v, None, None, None, "x", None) for i, v in enumerate(odd)], CONCEPT_IDS)
    write_text_table(df, f"{scratch}/concepts_ids.tsv")
    assert same_rows(Snapshot(spark, scratch, text=True)["concepts_ids"], df)


def test_umls_arrays(spark, scratch):
    # Made-up ids.
    rows = [(1, None, None, None, '["A1", "A2"]', '["C1"]', None), (2, None, None, None, None, "", None)]
    spark.createDataFrame(rows, CONCEPT_IDS).write.parquet(f"{scratch}/concepts_ids.parquet")
    assert {r.concept_id: r.umls_aui_array for r in lists.concept_umls_aui(spark, scratch).collect()} == {1: ["A1", " A2"], 2: None}
    assert {r.concept_id: r.umls_cui_array for r in lists.concept_umls_cui(spark, scratch).collect()} == {1: ["C1"], 2: [""]}


def test_institution_name_arrays_follow_their_text(spark, odd_root):
    rows = lists.institution_name_alternatives(spark, odd_root).collect()
    assert len(rows) == read_table(spark, odd_root, "institutions").count()
    for r in rows:
        text = r.display_name_alternatives
        want = None if text is None else text.translate({ord(c): None for c in '"[]'}).split(",")
        assert r.display_name_alternatives_array == want


@pytest.mark.parametrize("dois", [["10.1000", "10.20"], ["", None, "10.1/a,b"], [None, None]])
def test_exported_dois_come_back_unchanged(spark, scratch, dois):
    works = [(i, d, *[None] * 10) for i, d in enumerate(dois)]
    spark.createDataFrame(works, catalog.schema("works")).write.parquet(f"{scratch}/works.parquet")
    got = sorted(tuple(r) for r in exchange.export_reload(spark, scratch).collect())
    assert got == list(enumerate(dois))


def test_load_resumes_in_its_own_folder_and_notices_new_input(spark, scratch, monkeypatch):
    # Made-up concepts; only this table is loaded here.
    monkeypatch.setattr(catalog, "CORE_TABLES", ("concepts_ancestors",))
    schema, path = catalog.schema("concepts_ancestors"), f"{scratch}/concepts_ancestors.parquet"
    written = []
    write = columnar.write_columnar_table
    monkeypatch.setattr(columnar, "write_columnar_table", lambda *a: (written.append(a[1]), write(*a)))
    spark.createDataFrame([(1, "C2")], schema).write.parquet(path)
    for _ in range(2):
        assert [tuple(r) for r in columnar.restartable_snapshot_load(spark, scratch).collect()] == [("concepts_ancestors", 1)]
    assert len(written) == 1
    spark.createDataFrame([(1, "C3"), (2, "C3")], schema).write.mode("append").parquet(path)
    assert [tuple(r) for r in columnar.restartable_snapshot_load(spark, scratch).collect()] == [("concepts_ancestors", 3)]
    assert len(written) == 2


def test_labels_settle_where_they_would_alternate(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "id long")
    # A single link swaps its labels for ever; a triangle holds together; 6 and 7 have no link.
    edges = [(2, 1), (3, 4), (4, 5), (3, 5)]
    got = {r.id: r.label for r in label_propagation(spark.createDataFrame(edges, "src long, dst long"), nodes).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7}


def test_components_of_a_long_chain(spark):
    links = spark.range(3000).selectExpr("id AS a", "id AS h").union(spark.range(2999).selectExpr("id + 1 AS a", "id AS h"))
    found = min_label_components(links, "a", "h")
    assert found.count() == 3000 and found.where("component_id != 0").isEmpty()


def test_command_line_refuses_folders_a_job_does_not_take():
    with pytest.raises(SystemExit):
        cli.main(["work_citations", "in", "result", "--target", "x"])


def test_load_checks_cover_every_delivered_table(spark, small_root):
    groups = {"authors": loading.scan_author_tables, "concepts": loading.scan_concept_tables, "works": loading.scan_work_tables}
    for prefix, scan in groups.items():
        delivered = {f.removesuffix(".parquet") for f in os.listdir(small_root) if f.startswith(prefix)}
        assert {r.table_name for r in scan(spark, small_root).select("table_name").distinct().collect()} == delivered
