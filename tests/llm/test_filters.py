"""URL rules, benchmark windows and the filtering stages against plain versions of the same rules."""

from __future__ import annotations

import random
import re

import corpus_pipeline
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scholarkit.llm import contamination, urls

DOCS = "doc_id long, text string, source string"
ITEMS = "item_id string, text string"


def as_pattern(glob: str) -> re.Pattern:
    parts = {"**": ".*", "*": "[^/]*"}
    return re.compile("".join(parts.get(p) or re.escape(p) for p in re.findall(r"\*\*|.", glob)).encode(), re.DOTALL)


GLOBS = st.lists(st.sampled_from(["a", "b", "/", ".", "*", "**"]), min_size=1, max_size=90).map("".join).filter(
    lambda g: "***" not in g and g.strip("*")
)


@settings(max_examples=150, deadline=None)
@given(st.lists(GLOBS, min_size=1, max_size=6), st.lists(st.text("ab/.é", max_size=12), min_size=1, max_size=8))
def test_automaton_equals_regular_expressions(globs, texts):
    texts = [t.encode() for t in texts + [g.replace("*", "a") for g in globs]]
    found = urls.Automaton(globs).match(texts)
    assert np.array_equal(found, [[bool(as_pattern(g).fullmatch(t)) for g in globs] for t in texts])


def test_urls_of_no_and_repeated_rows(spark):
    # Addresses are made up for the test.
    pages = spark.createDataFrame([(1, "http://a.net/x", "kept")] * 2 + [(2, None, "kept")], "page_id long, url string, verdict string")
    assert [tuple(r) for r in urls.judge(pages).orderBy("page_id").select("page_id", "rule", "verdict").collect()] == [
        (1, "net/", "block"), (1, "net/", "block"), (2, None, "allow")
    ]
    assert urls.judge(pages.limit(0)).count() == 0


def found_by_trying_all(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    def words(t: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    doc, hit, names = words(text), set(), set()
    for item, passage in items:
        passage = words(passage)
        size = min(13, len(passage))
        for start in range(len(passage) - size + 1 if size else 0):
            for place in range(len(doc) - size + 1):
                if doc[place : place + size] == passage[start : start + size]:
                    hit |= set(range(place, place + size))
                    names.add(item)
    return len(doc), len(hit), sorted(names)


def test_contamination_equals_trying_all(spark):
    # Words are drawn at random for the test, from so few that windows overlap and repeat.
    draw = random.Random(5)

    def some(n: int) -> str:
        return " ".join(draw.choice(["a", "B", "é7"]) for _ in range(n))

    items = [(f"i{i}", some(n)) for i, n in enumerate([1, 3, 12, 13, 14, 20, 40, 0])] + [("null", None), ("i3", "Q")]
    texts = [None, "", "?!", "q", *(some(n) for n in (1, 5, 12, 13, 60))]
    texts += [f"{some(3)} x, {items[k][1].upper()} - y {some(4)}" for k in range(7)] * 2
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    found = contamination.contamination(docs, spark.createDataFrame(items, ITEMS)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {
        i: found_by_trying_all(t, items) for i, t in enumerate(texts)
    }


def test_stage_drops_contaminated_documents_only(spark, tmp_path):
    # Texts are made up for the test.
    passage = " ".join(f"w{i}" for i in range(15))
    spark.createDataFrame([("a", passage)], ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    long = " ".join(f"v{i}" for i in range(400))
    rows = [(1, passage, "s"), (1, "other", "s"), (None, f"x {passage}", None), (2, f"{long} {passage}", "s"), (3, None, "s"), (4, "", "s")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("key", F.lit("kept"))
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(left.collect(), key=str) == sorted((r for r in docs.collect() if r.text not in (passage, f"x {passage}")), key=str)
    assert corpus_pipeline.drop_contaminated(spark, docs.limit(0), str(tmp_path)).count() == 0
