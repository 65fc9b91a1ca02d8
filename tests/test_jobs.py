"""Jobs without an SQL statement of their result, checked against brute force,
exact round trips or their stated error bounds."""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import Counter, defaultdict, deque

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scholarkit import catalog
from scholarkit.plans import approx, concepts, exchange, explore, graphs, lists, quality
from scholarkit.sources import columnar, editions
from scholarkit.sources.delimited import read_csv_lossless, write_csv_lossless
from scholarkit.sources.snapshot import open_snapshot, read_table
from scholarkit.streaming import jobs as streams

from .conftest import duck


def pdf(root, table):
    return duck(root).execute(f"SELECT * FROM {table}").df()


def key_of(text):
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return None
    m = re.search(r"(?:^|/)[WACIV]?([0-9]+)\Z", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if v < 2**63 else None


def valid_index(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for v in obj.values():
        if not isinstance(v, list) or not all(isinstance(x, int) and not isinstance(x, bool) and x >= 0 for x in v):
            return None
    return obj


def test_title_search_is_case_sensitive_and_limited(spark, odd_root):
    rows = explore.title_search(spark, odd_root, "covid").collect()
    works = pdf(odd_root, "works")
    matching = works[works.display_name.fillna("").str.contains("covid", regex=False)]
    assert len(rows) == min(10, len(matching))
    assert all("covid" in r.display_name for r in rows)
    assert len({r.id for r in rows}) == len(rows)


def test_work_citations_lists_edges_of_most_citing_work(spark, odd_root):
    df = explore.work_citations(spark, odd_root)
    rows = df.collect()
    assert df.columns == catalog.column_names("works") + ["work_id", "referenced_work_id"]
    refs = pdf(odd_root, "works_referenced_works")
    ids = set(pdf(odd_root, "works").id)
    counts = refs[refs.work_id.isin(ids)].groupby("work_id").size()
    top = counts[counts == counts.max()].index.min()
    assert {r.id for r in rows} == {top}
    assert len(rows) == min(10, counts[top])


def test_id_doi_preview_prunes_columns(spark, odd_root):
    df = explore.id_doi_preview(spark, odd_root)
    assert df.columns == ["id", "doi"] and df.count() == 10
    assert "ReadSchema: struct<id:bigint,doi:string>" in df._jdf.queryExecution().executedPlan().toString()


def test_open_snapshot_counts_every_table(spark, odd_root):
    got = {r.table_name: r.n_rows for r in open_snapshot(spark, odd_root).collect()}
    con = duck(odd_root)
    assert got == {t: con.execute(f"SELECT count(*) FROM {t}").fetchone()[0] for t in catalog.CORE_TABLES}


def test_open_snapshot_fails_on_missing_column(spark, scratch):
    spark.createDataFrame([(1, "x")], "id long, doi string").write.parquet(f"{scratch}/works.parquet")
    with pytest.raises(ValueError):
        read_table(spark, scratch, "works")


def test_scan_typed_tsv_round_trip(spark, odd_root, scratch):
    back = exchange.scan_typed_tsv(spark, odd_root, out=f"{scratch}/tsv")
    src = spark.read.parquet(f"{odd_root}/works.parquet")
    empty_to_null = src.select(
        [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in src.dtypes]
    )
    assert back.schema == catalog.schema("works")
    assert Counter(back.collect()) == Counter(empty_to_null.collect())


def test_export_reload_keeps_pairs(spark, odd_root, scratch):
    back = exchange.export_reload(spark, odd_root, out=f"{scratch}/id_doi")
    assert dict(back.dtypes) == {"id": "bigint", "doi": "string"}
    rows = back.collect()
    works = pdf(odd_root, "works").set_index("id")
    assert len(rows) == min(1000, len(works)) == len({r.id for r in rows})
    for r in rows:
        want = works.loc[r.id, "doi"]
        assert r.doi == (None if pd.isna(want) else want)


def test_exports_replace_earlier_output(spark, small_root, odd_root, scratch):
    for job, table in ((exchange.export_reload, 1000), (exchange.csv_lossless_roundtrip, None)):
        out = f"{scratch}/{job.__name__}"
        job(spark, odd_root, out=out)
        back = {r.id for r in job(spark, small_root, out=out).collect()}
        assert back == set(pdf(small_root, "works")["id"][:table])
    out = f"{scratch}/columnar"
    columnar.snapshot_to_columnar(spark, odd_root, out)
    columnar.snapshot_to_columnar(spark, small_root, out)
    assert spark.read.parquet(f"{editions.current(spark, out)}/authors").count() == len(pdf(small_root, "authors"))


def list_items(text: str | None) -> list[str] | None:
    """The items of a list stored as text: quotes and brackets go, commas part items."""
    return None if pd.isna(text) else re.sub(r'["\[\]]', "", text).split(",")


def test_arrays_of_list_columns(spark, odd_root):
    venues = pdf(odd_root, "venues")[["id", "issn"]].values.tolist()
    jobs = [
        (lists.venue_issns(spark, odd_root), "issn_array", venues),
        (
            lists.institution_acronyms(spark, odd_root),
            "display_name_acronyms_array",
            pdf(odd_root, "institutions")[["id", "display_name_acronyms"]].values.tolist(),
        ),
        (
            lists.venue_id_issns(spark.read.parquet(f"{odd_root}/venues.parquet").select(F.col("id"), "issn")),
            "issn_array",
            venues,
        ),
    ]
    for found, column, rows in jobs:
        got = Counter((r.id, None if r[column] is None else tuple(r[column])) for r in found.collect())
        assert any(items and len(items) > 1 for _, items in got)
        assert got == Counter((i, None if (items := list_items(t)) is None else tuple(items)) for i, t in rows)


def test_lossless_csv_keeps_awkward_text(spark, scratch):
    # Made-up strings chosen to break naive CSV handling.
    values = [None, "", " ", "  lead", "trail  ", 'a "quoted" word', "comma, inside", "back\\slash\\",
              'end quote"', "line\nbreak", "crlf\r\nline", "\\N", "tab\there", "ünïcödé ✓ 漢字", '""', "NULL"]
    df = spark.createDataFrame(list(enumerate(values)), "id long, s string")
    write_csv_lossless(df, f"{scratch}/csv")
    back = read_csv_lossless(spark, f"{scratch}/csv", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_lossless_roundtrip_job(spark, odd_root, scratch):
    back = exchange.csv_lossless_roundtrip(spark, odd_root, out=f"{scratch}/works_text")
    src = spark.read.parquet(f"{odd_root}/works.parquet").select(*exchange.LOSSLESS_COLUMNS)
    assert Counter(back.collect()) == Counter(src.collect())


def test_array_appends(spark, odd_root):
    df = lists.author_name_alternatives(spark, odd_root)
    assert df.columns == ["id", "updated_date", "display_name_alternatives", "display_name_alternatives_array"]
    for r in df.collect():
        text = r.display_name_alternatives
        if text is None:
            assert r.display_name_alternatives_array is None
        else:
            stripped = text.replace('"', "").replace("[", "").replace("]", "")
            assert r.display_name_alternatives_array == stripped.split(",")
    assert lists.institution_acronyms(spark, odd_root).count() == len(pdf(odd_root, "institutions"))
    assert lists.venue_issns(spark, odd_root).columns == ["id", "issn", "issn_array"]


def test_schema_audit_matches_row_rules(spark, odd_root):
    got = {(r.table_name, r.column_name): (r.n_rows, r.n_missing_required, r.n_unparseable)
           for r in quality.schema_audit(spark, odd_root).collect()}
    for table in catalog.CORE_TABLES:
        frame = pdf(odd_root, table)
        required = set(catalog.required_columns(table))
        for col in catalog.column_names(table):
            vals = [None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v for v in frame[col]]
            missing = sum(v is None for v in vals) if col in required else 0
            if col in catalog.TEXT_KEY_COLUMNS.get(table, ()):
                bad = sum(v is not None and key_of(v) is None for v in vals)
            elif col == "abstract_inverted_index":
                bad = sum(v is not None and valid_index(v) is None for v in vals)
            else:
                continue
            assert got[(table, col)] == (len(frame), missing, bad), (table, col)


def test_quarantine_splits_every_row_once(spark, odd_root, scratch):
    out = f"{scratch}/checked"
    quarantined = quality.quarantine_bad_works(spark, odd_root, out=out)
    clean = spark.read.parquet(f"{out}/clean")
    works = spark.read.parquet(f"{odd_root}/works.parquet")
    q_ids = [r.id for r in quarantined.collect()]
    assert clean.count() + len(q_ids) == works.count()
    assert clean.join(quarantined, "id").count() == 0
    frame = pdf(odd_root, "works").set_index("id")
    from datetime import date

    for r in quarantined.collect():
        row = frame.loc[r.id]
        d = row.publication_date
        try:
            parsed = date.fromisoformat(d) if isinstance(d, str) and len(d) == 10 else None
        except ValueError:
            parsed = None
        if r.reason == "bad_date":
            assert isinstance(d, str) and parsed is None
        elif r.reason == "year_mismatch":
            assert parsed is not None and parsed.year != row.publication_year
        else:
            assert r.reason == "bad_abstract" and valid_index(row.abstract_inverted_index) is None


def test_approx_aggregates_within_bounds(spark, small_root):
    con = duck(small_root)
    exact = dict(con.execute(
        r"""SELECT wc.concept_id, count(DISTINCT TRY_CAST(NULLIF(regexp_extract(a.author_id,
        '(?:^|/)[WACIV]?([0-9]+)$', 1), '') AS BIGINT)) FROM works_concepts wc
        JOIN works_authorships a ON a.work_id = wc.work_id GROUP BY 1"""
    ).fetchall())
    est = {r.concept_id: r.est_authors for r in approx.approx_distinct_authors_per_concept(spark, small_root).collect()}
    exact = {k: v for k, v in exact.items() if v > 0}
    assert set(est) == set(exact)
    close = sum(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    heavy = {r.referenced_work_id: r.est_rows for r in approx.approx_heavy_cited_works(spark, small_root).collect()}
    n = con.execute("SELECT count(*) FROM works_referenced_works").fetchone()[0]
    counts = dict(con.execute("SELECT referenced_work_id, count(*) FROM works_referenced_works GROUP BY 1").fetchall())
    assert {k for k, v in counts.items() if v >= 0.001 * n} <= set(heavy)
    assert all(counts[k] >= 0.0005 * n and abs(counts[k] - v) <= 0.0005 * n for k, v in heavy.items())


def test_citation_quantiles_rank_error(spark, small_root):
    got = approx.approx_citation_quantiles(spark, small_root).collect()
    con = duck(small_root)
    pops = defaultdict(list)
    for c, y, n in con.execute(
        """WITH n AS (SELECT referenced_work_id id, count(DISTINCT work_id) n FROM works_referenced_works GROUP BY 1),
        t AS (SELECT DISTINCT wc.concept_id, wc.work_id FROM works_concepts wc JOIN concepts c ON c.id = wc.concept_id
              WHERE c.level = 0)
        SELECT t.concept_id, w.publication_year, coalesce(n.n, 0) FROM t JOIN works w ON w.id = t.work_id
        LEFT JOIN n ON n.id = t.work_id WHERE w.publication_year IS NOT NULL"""
    ).fetchall():
        pops[(c, y)].append(n)
    assert {(r.concept_id, r.year) for r in got} == set(pops)
    for r in got:
        vals = sorted(pops[(r.concept_id, r.year)])
        assert r.n_works == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(v < est for v in vals)
            hi = sum(v <= est for v in vals)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_stratified_sample_rows_are_works(spark, small_root):
    sample = approx.stratified_work_sample(spark, small_root, fraction=0.3, seed=1)
    works = spark.read.parquet(f"{small_root}/works.parquet")
    assert sample.count() == sample.select("id").distinct().count()
    assert sample.exceptAll(works).count() == 0
    n = works.count()
    k = sample.count()
    assert abs(k - 0.3 * n) <= 4 * math.sqrt(0.3 * n) + 1


def author_links(root):
    frame = pdf(root, "works_authorships")
    links = set()
    for w, a in zip(frame.work_id, frame.author_id):
        k = key_of(a) if isinstance(a, str) else None
        if k is not None:
            links.add((k, w))
    return links


def test_coauthor_components_and_distance(spark, odd_root):
    links = author_links(odd_root)
    by_work, by_author = defaultdict(set), defaultdict(set)
    for a, w in links:
        by_work[w].add(a)
        by_author[a].add(w)
    comp = {}
    for start in sorted(by_author):
        if start in comp:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            u = queue.popleft()
            for w in by_author[u]:
                for v in by_work[w]:
                    if v not in seen:
                        seen.add(v)
                        queue.append(v)
        for v in seen:
            comp[v] = min(seen)
    got = {r.author_id: r.component_id for r in graphs.coauthor_components(spark, odd_root).collect()}
    assert got == comp
    source = min(by_author, key=lambda a: (-len(by_author[a]), a))
    dist, queue = {source: 0}, deque([source])
    while queue:
        u = queue.popleft()
        for w in by_author[u]:
            for v in by_work[w]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
    got = {r.author_id: r.distance for r in graphs.collaboration_distance(spark, odd_root).collect()}
    assert got == dist


def test_citation_cascade(spark, odd_root):
    frame = pdf(odd_root, "works_referenced_works")
    edges = set(zip(frame.work_id, frame.referenced_work_id))
    citers = defaultdict(set)
    for a, b in edges:
        citers[b].add(a)
    seed = min(citers, key=lambda b: (-len(citers[b]), b))
    hops, queue = {seed: 0}, deque([seed])
    while queue:
        u = queue.popleft()
        for v in citers[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    del hops[seed]
    got = {r.work_id: r.hops for r in graphs.citation_cascade(spark, odd_root).collect()}
    assert got == hops


def test_concept_depth_check(spark, odd_root):
    frame = pdf(odd_root, "concepts_ancestors")
    anc = defaultdict(set)
    for c, a in zip(frame.concept_id, frame.ancestor_id):
        k = key_of(a)
        if k is not None:
            anc[c].add(k)
    ids = set(pdf(odd_root, "concepts").id)
    parents = {c: {a for a in s if not any(a in anc.get(b, ()) for b in s if b != a)} for c, s in anc.items()}
    memo = {}

    def depth(c):
        if c not in ids:
            return 0
        if c not in memo:
            ps = parents.get(c, set())
            memo[c] = 0 if not ps else 1 + max(depth(p) for p in ps)
        return memo[c]

    got = {r.concept_id: r.depth for r in concepts.concept_depth_check(spark, odd_root).collect()}
    assert got == {c: depth(c) for c in ids}


def test_columnar_conversion_and_restart(spark, odd_root, scratch):
    full = {r.table_name: r.n_rows for r in columnar.snapshot_to_columnar(spark, odd_root, f"{scratch}/one").collect()}
    out = f"{scratch}/resumed"
    with pytest.raises(InterruptedError):
        columnar.restartable_load(spark, odd_root, out, stop_after=5)
    resumed = {r.table_name: r.n_rows for r in columnar.restartable_load(spark, odd_root, out).collect()}
    assert resumed == full
    loaded = columnar.loaded_tables(spark, out)
    whole = editions.current(spark, f"{scratch}/one")
    for t in catalog.CORE_TABLES:
        a = spark.read.parquet(f"{whole}/{t}")
        b = loaded[t]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert dict(loaded["works_authorships"].dtypes)["author_id"] == "bigint"


def test_streams_survive_restart(spark, small_root, scratch):
    src = f"{scratch}/edges"
    edges = spark.read.parquet(f"{small_root}/works_referenced_works.parquet")
    first, second = edges.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(src)
    out = f"{scratch}/incoming"
    streams.incoming_citations_stream(spark, src, out, max_files_per_trigger=1)
    second.repartition(2).write.mode("append").parquet(src)
    got = streams.incoming_citations_stream(spark, src, out, max_files_per_trigger=1)
    con = duck(small_root)
    want = con.execute(
        "SELECT referenced_work_id, count(*), count(DISTINCT work_id) FROM works_referenced_works GROUP BY 1"
    ).fetchall()
    assert Counter(tuple(r) for r in got.select("referenced_work_id", "n_rows", "n_citing").collect()) == Counter(want)


def test_month_and_trend_streams_resume_without_double_counting(spark, small_root, scratch):
    works = spark.read.parquet(f"{small_root}/works.parquet")
    early, late = works.randomSplit([0.6, 0.4], seed=11)
    src = f"{scratch}/works"
    early.repartition(2).write.parquet(src)
    out = f"{scratch}/months"
    streams.works_per_month_stream(spark, src, out, max_files_per_trigger=1)
    late.repartition(2).write.mode("append").parquet(src)
    months = streams.works_per_month_stream(spark, src, out, max_files_per_trigger=1)
    want = duck(small_root).execute(streams.WORKS_PER_MONTH_SQL).fetchall()
    assert Counter(tuple(r) for r in months.collect()) == Counter(want)

    tags = spark.read.parquet(f"{small_root}/works_concepts.parquet")
    first, second = tags.randomSplit([0.5, 0.5], seed=4)
    tag_src = f"{scratch}/tags"
    first.repartition(2).write.parquet(tag_src)
    trend_out = f"{scratch}/trends"
    streams.concept_trends_stream(spark, tag_src, works, trend_out, max_files_per_trigger=1)
    second.union(first.limit(50)).repartition(2).write.mode("append").parquet(tag_src)  # repeats arrive late
    trends = streams.concept_trends_stream(spark, tag_src, works, trend_out, max_files_per_trigger=1)
    want = duck(small_root).execute(streams.CONCEPT_TRENDS_SQL).fetchall()
    assert Counter(tuple(r) for r in trends.collect()) == Counter(want)
