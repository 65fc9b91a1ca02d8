"""Physical-plan properties: pushed filters, pruned scans, no Python in list jobs."""

from __future__ import annotations

import pytest

from scholarkit.plans import explore, lists
from scholarkit.sources.delimited import read_typed_tsv, write_tsv
from scholarkit.sources.snapshot import Snapshot


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_work_lookup_filters_both_sides(spark, small_root):
    snap = Snapshot(spark, small_root)
    df = explore.join_work_references(snap["works"], snap["works_referenced_works"], 42)
    text = plan_text(df)
    assert "EqualTo(id,42)" in text and "EqualTo(work_id,42)" in text


def test_projection_reaches_scan(spark, small_root):
    text = plan_text(explore.id_doi_preview(spark, small_root))
    assert "ReadSchema: struct<id:bigint,doi:string>" in text


def test_title_search_pushes_contains(spark, small_root):
    assert "StringContains(display_name,covid)" in plan_text(explore.title_search(spark, small_root))


def test_list_arrays_stay_in_the_jvm(spark, small_root):
    for job in (lists.author_name_alternatives, lists.venue_issns, lists.text_to_array):
        text = plan_text(job(spark, small_root))
        assert "Python" not in text and "ArrowEval" not in text


def test_strict_tsv_rejects_reordered_header(spark, scratch):
    df = spark.createDataFrame([(1, 2)], "referenced_work_id long, work_id long")
    write_tsv(df, f"{scratch}/edges")
    assert read_typed_tsv(spark, f"{scratch}/edges", "works_referenced_works").count() == 1
    with pytest.raises(Exception):
        read_typed_tsv(spark, f"{scratch}/edges", "works_referenced_works", strict=True).collect()


def test_collect_pandas_needs_a_bound(spark, small_root):
    works = Snapshot(spark, small_root)["works"]
    assert len(explore.collect_pandas(works, 5)) == 5
    with pytest.raises(ValueError):
        explore.collect_pandas(works, None)


def test_snapshot_views_answer_sql(spark, small_root):
    Snapshot(spark, small_root).register_views()
    n = spark.sql("SELECT count(*) FROM works w JOIN works_referenced_works r ON w.id = r.work_id").first()[0]
    assert n == explore.citation_join_all(spark, small_root).count()


def test_converted_snapshot_opens_as_stored(spark, small_root, scratch):
    from scholarkit.sources import columnar, editions

    columnar.snapshot_to_columnar(spark, small_root, f"{scratch}/conv").collect()
    converted = Snapshot(spark, editions.current(spark, f"{scratch}/conv"), suffix="", declared=False)
    ships = converted["works_authorships"]
    assert dict(ships.dtypes)["author_id"] == "bigint"
    assert "issn_array" in converted["venues"].columns


def test_csv_export_encodes_array_columns(spark, small_root, scratch):
    from scholarkit.sources.delimited import read_csv_lossless, write_csv_lossless
    from scholarkit.plans.lists import venue_issns
    from pyspark.sql import functions as F

    venues = venue_issns(spark, small_root)
    write_csv_lossless(venues, f"{scratch}/venues")
    schema = "id bigint, issn string, issn_array string"
    back = read_csv_lossless(spark, f"{scratch}/venues", schema).select(
        "id", "issn", F.from_json("issn_array", "array<string>").alias("issn_array")
    )
    assert sorted(back.collect()) == sorted(venues.collect())
