"""Best-fit packing and byte-level token ids, against item-by-item packing and the tokenizer itself."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scholarkit.llm import best_fit, byte_level

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_level.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as _f:
    ENCODER = byte_level.ByteLevelEncoder(_f.read(), max_words=200)


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def test_words_are_looked_up():
    assert ENCODER.by_word


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "word", "Été", "ł", "漢", "9", "it's", "'", ".", ",&", "½", " ", " ", "<|endoftext|>", "é", "\r"])).map("".join) | st.text())
def test_ids_equal_the_tokenizer(text):
    import array

    assert array.array("I", ENCODER.encode(text)).tolist() == ids_of(text)


def fullest_first(sizes: list[int], capacity: int) -> int:
    """Sequences that best-fit decreasing opens, item by item."""
    rooms: list[int] = []
    for size in sorted(sizes, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= size]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= size
        else:
            rooms.append(capacity - size)
    return len(rooms)


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 40), st.lists(st.integers(1, 40), max_size=120))
def test_plan_equals_packing_item_by_item(capacity, sizes):
    sizes = [min(s, capacity) for s in sizes]
    counts, filled = Counter(sizes), defaultdict(list)
    steps = sorted(best_fit.plan(counts, capacity).tolist())
    for i, (size, rank, first, each, offset) in enumerate(steps):
        following = steps[i + 1][1] if i + 1 < len(steps) and steps[i + 1][0] == size else counts[size]
        for k in range(following - rank):
            filled[first + k // each].append((offset + k % each * size, size))
    assert sum(map(len, filled.values())) == len(sizes)
    assert len(filled) == fullest_first(sizes, capacity)
    for items in filled.values():
        end = 0
        for offset, size in sorted(items):
            assert offset == end
            end += size
        assert end <= capacity


def test_documents_are_whole_and_sequences_full(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["one", "deux", "drei.", "cuatro\n"], k=rng.choice([3, 9, 30, 200]))) for _ in range(150)]
    texts += [texts[0]] * 40 + [None, "", " \n", "x" * 700]
    made = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash"), (None, "no id", None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, length string").repartition(5)
    pieces = best_fit.best_fit(best_fit.token_pieces(docs, length=64), 64).cache()
    found = defaultdict(list)
    for p in pieces.collect():
        assert len(p.ids) == 4 * p.length and 0 < p.length <= 64 and (p.piece == 0 or p.length == 64)
        found[p.doc_id].append((p.piece, p.start, p.ids))
    for i, text in enumerate(texts[1:], 1):
        parts = sorted(found[i])
        assert [p[1] for p in parts] == [sum(len(q[2]) // 4 for q in parts[:k]) for k in range(len(parts))]
        assert b"".join(p[2] for p in parts) == b"".join(x.to_bytes(4, "little") for x in [*ids_of(text), 2])
    assert len(found[0]) == 2 * len({p[0] for p in found[0]})
    sizes = [len(p[2]) // 4 for parts in found.values() for p in parts]
    whole = best_fit.sequences(pieces).collect()
    assert len(whole) == fullest_first(sizes, 64)
    assert sum(len(s.ids) // 4 for s in whole) == sum(sizes) and max(len(s.ids) for s in whole) <= 256


def test_sizes_that_fit_nowhere(spark):
    items = spark.createDataFrame([(None, "a"), (0, "b"), (9, "c"), (-1, "d")], "length int, item string")
    assert best_fit.best_fit(items, 8).where("sequence_id IS NULL AND offset IS NULL").count() == 4
    more = items.unionByName(spark.createDataFrame([(8, "e"), (3, "f")], items.schema))
    placed = {r.item: (r.sequence_id, r.offset) for r in best_fit.best_fit(more, 8).collect()}
    assert placed["c"] == (None, None) and placed["e"] != placed["f"] and placed["f"][1] == 0


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_empty_inputs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert best_fit.best_fit(best_fit.token_pieces(docs)).count() == len(rows)
