"""Corpus operators on small rows made up for the tests, against brute force or a round trip."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256
from math import comb
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scholarkit.llm import (
    contamination,
    exact_copies,
    languages,
    near_copies,
    packing,
    pages,
    repeats,
    token_store,
    tokens,
    toxicity,
    urls,
)

SCHEMA = "doc_id long, text string, score string, _row int"
_rng = np.random.default_rng(5)
WORDS = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "en", "ir", "ou")]


def prose(n: int) -> str:
    return " ".join(_rng.choice(WORDS, n)) + "."


BASE = prose(120)
TEXTS = [
    BASE,
    BASE.replace(" ", "  ", 3),
    BASE.replace(WORDS[3], WORDS[7], 1) + " and more",
    BASE,
    None,
    "",
    " \n ",
    "one two",
    "One  two",
    "été 漢字 <|endoftext|> it's 3rd!",
    prose(6000),
    prose(30) + " " + BASE,
    "x" * 3000,
]
ROWS = [(i, t, "clash", i) for i, t in enumerate(TEXTS)] + [(0, BASE, "clash", 0), (None, BASE, None, None), (None, "alone", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(text: str | None) -> list[int]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]


def test_packing_lays_every_id_into_one_place(docs, none):
    pieces = packing.pack(docs, length=64, block_tokens=500).collect()
    assert sum(p.length for p in pieces) == sum(len(ids_of(r[1])) for r in ROWS)
    texts = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert len(p.ids) == 4 * p.length
        texts[p.doc_id] += p.length
    assert texts[10] == len(ids_of(TEXTS[10]))
    whole = sorted((p for p in pieces if p.doc_id == 10), key=lambda p: p.start)
    assert np.frombuffer(b"".join(p.ids for p in whole), "<u4").tolist() == ids_of(TEXTS[10])
    by_sequence = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence[p.sequence_id]
        by_sequence[p.sequence_id] += p.length
    assert max(by_sequence.values()) <= 64
    assert packing.pack(none).count() == 0


def test_word_table_gives_the_tokenizers_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE), encoding="utf-8") as f:
        encoder = tokens.Encoder(f.read(), max_words=50)
    last = [*map(chr, range(1, 0x180)), "\u0301", "\u03a3", "\u201d", "\u2014", "\u212a", "\u4e00", "\U0001f600"]
    for text in (f"{c}{more} Wort{c}{more}" for c in last for more in ("", ".", "'s", ",)", "e\u0301")):
        assert encoder.encode(text) == encoder.words.from_library(text), text


def test_cheapest_cuts_match_trying_all():
    ends, penalties, length = [3, 5, 9, 10, 14, 17, 20], [8, 0, 2, 8, 1, 8, 0], 8

    def least(start: int, i: int) -> int:
        if start == ends[-1]:
            return 0
        return min(length - (e - start) + penalties[j] + least(e, j + 1) for j, e in enumerate(ends) if start < e <= start + length)

    cuts = packing.cheapest_cuts(ends, penalties, length)
    cost = sum(length - (b - a) + penalties[ends.index(b)] for a, b in zip([0, *cuts], cuts, strict=False))
    assert cost == least(0, 0)


def test_token_store_round_trip(spark, docs, none, scratch):
    token_store.write_store(docs, f"{scratch}/store")
    rows = sorted(token_store.read_store(spark, f"{scratch}/store").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r[0] for r in ROWS), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == Counter(
        (r[0], tuple(ids_of(r[1]))) for r in ROWS
    )
    token_store.write_store(none, f"{scratch}/empty")
    assert token_store.read_store(spark, f"{scratch}/empty").count() == 0


def test_rank_code_holds_every_width():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], dtype=np.uint32)
    assert token_store.decode_ranks(*token_store.encode_ranks(values), len(values)).tolist() == values.tolist()


@pytest.mark.parametrize("colliding", [False, True])
def test_exact_copies(docs, none, colliding):
    from pyspark.sql import functions as F

    digest = {"digest": lambda text: F.length(text).cast("string").cast("binary")} if colliding else {}
    rows = exact_copies.copies(docs, **digest).collect()
    groups: dict[str, list] = {}
    for i, text, *_ in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_copies.copies(none).count() == 0


def test_near_copies(docs, none):
    found = {r.doc_id: r for r in near_copies.near_copies(docs).where("doc_id is not null").collect()}
    assert [found[i].component_id for i in range(len(TEXTS))] == [0, 0, 0, 0, 4, 5, 6, 7, 7, 9, 10, 0, 12]
    assert found[4].n_shingles == 0 and found[7].n_shingles == 1
    assert near_copies.near_copies(none).count() == 0


def test_near_copies_among_texts_with_a_common_template(spark):
    # Invented words: a long template, in some texts cut short, and an ending that some neighbours share in part.
    rng = np.random.default_rng(11)

    def words(n: int) -> list[str]:
        return [f"w{x}" for x in rng.integers(0, 10**7, n)]

    template, texts = words(89), []
    for i in range(0, 2400, 2):
        own = words(15)
        first = template[: 89 - i % 3]
        texts += [first + own, first + own[:3] + words(12)]
    texts += [template + words(n) for n in (5, 9, 13, 14)] + [template[4:] + words(n) for n in (2, 14)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}

    sets = [{" ".join(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    places = {shingle: i for i, shingle in enumerate(sorted(set().union(*sets)))}
    has = np.zeros((len(sets), len(places)), dtype=np.float32)
    for i, found_in in enumerate(sets):
        has[i, [places[shingle] for shingle in found_in]] = 1
    common, sizes = has @ has.T, has.sum(axis=1)
    near = 4 * common >= 3 * (sizes[:, None] + sizes - common)
    expected = {i: tree[0][0] for tree in near_copies.groups(near) for i, _ in tree}
    assert found == expected


@pytest.mark.parametrize("doc_id", [7, None])
def test_one_near_copy_stays_if_ids_are_equal(spark, doc_id):
    docs = spark.createDataFrame([(doc_id, f"{BASE} {end}") for end in ("one", "two", "three")], "doc_id long, text string")
    assert corpus_pipeline.drop_near_copies(spark, docs, "").count() == 1


def test_signatures_rarely_hide_a_near_copy():
    # Agreeing slots of a pair at the limit are binomial.
    n, p = near_copies.SLOTS, near_copies.MIN_PERCENT / 100
    assert sum(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(near_copies.BUNDLE_SLOTS)) < 1e-6


def test_contamination(spark, docs, none):
    items = [(7, " ".join(BASE.split()[20:40])), (8, "two"), (9, None), (10, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination.contamination(docs, benchmark).where("doc_id is not null").collect()}
    assert (found[0].n_hit, found[0].items) == (20, ["7"])
    assert (found[7].n_hit, found[7].n_words, found[7].items) == (1, 2, ["8"])
    assert (found[4].n_hit, found[4].n_words, found[4].items) == (0, 0, [])
    assert contamination.contamination(none, benchmark).count() == 0
    assert contamination.contamination(docs, benchmark.where("item_id < 0")).where("n_hit > 0").count() == 0


def test_repeated_strings(docs, none):
    length = 20
    raws = [(t or "").encode() for _, t, *_ in ROWS]
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    expected = Counter()
    for (doc_id, *_), raw in zip(ROWS, raws, strict=True):
        gone = np.zeros(len(raw), dtype=bool)
        for i in range(len(raw) - length + 1):
            if seen[raw[i : i + length]] > 1:
                gone[i : i + length] = True
        expected[doc_id, len(raw), int(gone.sum()), bytes(b for b, g in zip(raw, gone, strict=True) if not g)] += 1
    found = repeats.without_repeats(docs, length).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == expected
    assert repeats.without_repeats(none).count() == 0


def test_repeated_strings_keep_little_on_disk(spark):
    # Made-up texts that share a passage between different neighbours.
    shared = prose(400)
    texts = [f"{prose(40)} {shared[i:]} {prose(40)}" for i in range(200)]
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    before = {f for f in folder.rglob("*.parquet") if f.is_file()}
    found = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = sum(f.stat().st_size for f in folder.rglob("*.parquet") if f.is_file() and f not in before)
    assert kept < 0.25 * sum(map(len, texts))
    assert all(r.n_removed >= len(shared) - r.doc_id - 1 for r in found.collect())


def test_languages_of_held_out_texts(spark, none):
    # Two invented languages with different endings.
    rows = [(i, " ".join(w + ("ish" if i % 2 else "ow") for w in _rng.choice(WORDS, 30)), f"l{i % 2}") for i in range(40)]
    docs = spark.createDataFrame([*rows, (40, None, "l0"), (41, "12 34", None)], "doc_id long, text string, lang string")
    learned = languages.profiles(docs.where("doc_id < 20"))
    found = languages.label_languages(docs, learned).where("doc_id >= 20").collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 40 else r.lang) and 0 <= r.score <= 1 for r in found)
    assert languages.label_languages(none, learned).count() == 0


def test_toxicity_of_held_out_texts(spark, none):
    # "zonk" stands for an insult.
    rows = [(i, prose(30) + (" you zonk" if i % 4 == 0 else "")) for i in range(400)] + [(400, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1, None)], "doc_id long, toxic int")
    found = toxicity.scored(docs, labels).collect()
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(found) == 401 and sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
    assert toxicity.scored(none.select("doc_id", "text"), labels).count() == 0


def test_url_rules(spark):
    cases = {
        "https://A.Example.net/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.org/x.net/fr/": ("a.org", "/x.net/fr/", None, "allow"),
        "http://spam-site.org/": ("spam-site.org", "/", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://a.com/" + "y" * 5000 + ".zip#z": ("a.com", "/" + "y" * 5000 + ".zip", None, "block"),
    }
    rows = urls.judge(spark.createDataFrame([(u, "clash") for u in cases], "url string, rule string")).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == cases


def test_main_text(spark):
    # Pages made up for this test: one host with a notice on every page, and one page with a marked article.
    notice = "<div>Please accept all of our terms and conditions before you read on.</div>"
    plain = [(i, f"http://a.org/{i}", f"{notice}<p>{' '.join(WORDS[i : i + 20])}<br>end &amp;\n stop</p><nav>menu</nav>") for i in range(6)]
    marked = (9, "http://b.org/", "<header>Top</header><article><h1>Title</h1><p>A <b>b</b>old word<p>Next<div class='comments'>No!</div></article>Bye")
    docs = spark.createDataFrame([*plain, marked, (10, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.main_text(docs).collect()}
    assert found[9] == "Title A bold word Next" and found[10] == ""
    assert all(found[i].endswith("end & stop") and "terms" not in found[i] and "menu" not in found[i] for i in range(6))


def test_copies_of_a_page_keep_their_article(spark):
    # Made-up hosts: three copies of a page among six, and ten pages that show the same marked article.
    article = " ".join(WORDS[:30])
    notice = "<div>Please accept all of our terms and conditions before you read on.</div>"
    others = [(i, f"http://a.org/{i}", f"{notice}<p>{' '.join(f'{w}{i}' for w in WORDS[:20])}</p>") for i in range(5)]
    copies = [(i, f"http://a.org/{i}", f"{notice}<p>{article}</p>") for i in range(5, 8)]
    marked = [(i, f"http://b.org/{i}", f"<article><p>{article}</p></article>{i}") for i in range(10, 20)]
    docs = spark.createDataFrame([*others, *copies, *marked], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.main_text(docs).collect()}
    assert all(found[i] == article for i in [5, 6, 7, *range(10, 20)])
    assert not any("terms" in text for text in found.values())


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div class='content-sidebar-wrap'><main>The story</main></div>", "The story"),
        ("<div class='has-sidebar'><article>The story</article><div class='sidebar'>More</div></div>", "The story"),
        ("<div class='has-sidebar'><p>The story</p></div>", "The story"),
        ("<form id=page><nav>Menu</nav><article>The story<aside>More</aside></article></form>Bye", "The story"),
        ("<div class=sidebar><main>The story</main></div><p>A long line of other words", "The story"),
        ("<p>The long story itself</p><div id='comments'><article>Nice!</article></div>", "The long story itself"),
        ("<article>The story</article><aside><article>Another story to read</article></aside>", "The story"),
    ],
)
def test_article_inside_page_layout(html, text):
    assert " ".join(w for block in pages.blocks(html)[0] for w in block) == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article><p>Start <svg class=i /> middle</p><p>end</p></article>", "Start middle end"),
        ("<article>Logo <svg><text>no</text></svg> here</article>", "Logo here"),
        ("<head><meta charset=utf-8><title>T</title><body><p>Plain story</p>", "Plain story"),
        ("<head><meta charset=utf-8><p>No body tag</p>", "No body tag"),
        ("<article>See <a title='a hidden gem'>this town</a> now</article>", "See this town now"),
        ("<article>See <a title='class=ad' data-class=menu>it</a> <b hidden>not</b> <i style='display: none'>nor</i> now</article>", "See it now"),
        ("<article>Formula <math><mi>x</mi></math> ok</article>", "Formula x ok"),
    ],
)
def test_markup_of_ordinary_pages(html, text):
    assert " ".join(w for block in pages.blocks(html)[0] for w in block) == text


def test_shared_runs_equal_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(60):
        made = [rng.choice(list("abc"), rng.integers(0, 14)).tolist() for _ in range(4)]
        widest, page_of = pages.shared_runs(made, 3)
        at = 0
        for page in made:
            for i in range(len(page)):
                runs = [page[s : s + 3] for s in range(max(0, i - 2), i + 1) if s + 3 <= len(page)]
                holders = [sum(any(p[j : j + 3] == run for j in range(len(p) - 2)) for p in made) for run in runs]
                assert widest[at + i] == max(holders, default=1)
            at += len(page) + 1


def test_languages_without_letters_or_spaces():
    labeller = languages.Labeller({"a": languages.ngrams("the cat"), "z": languages.ngrams("漢字文章")}, size=20)
    assert labeller.label("½ ² 12 _") == (languages.UNDETERMINED, 0.0)
    assert labeller.label("漢字文章" * 300)[0] == "z" and not labeller.words
    for text in ("the cat sat on the mat", "漢字", "cat 漢字 cat"):
        lang, score = labeller.label(text)
        assert labeller._label_directly(languages.words_of(text)) == (lang, pytest.approx(score))
