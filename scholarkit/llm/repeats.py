"""Long byte strings that occur more than once, found by naming substrings of doubling length.

As in prefix doubling, the name of a string of 2n bytes is made from the names of
its two halves, so a task names all strings of 64 and of 400 bytes of its texts in
a few vectorised steps.  Comparing every position of a corpus would be too much to
sort.  So each 400-byte string is represented by the 64-byte string in it with
the smallest name: equal strings agree on it, and neighbouring strings share it,
in stretches of about 170 starts.  Spark then groups ever longer strings, and
only what is not yet settled goes on:

1. the 64-byte representatives; one that occurs once settles its stretch as unique;
2. whole stretches; one that occurs again settles all its starts as repeated;
3. cells of 16 neighbouring starts, where stretches share a representative but
   differ: a cell may occur again as a whole, or the bytes that all of its strings
   have in common may occur once;
4. single 400-byte strings, in the few cells that are left.

Names have 64 bits, and equal names count as equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import broadcast_if_small, release, stage
from .batches import arrow_batch, rows

LENGTH = 400
# Starts named at a time; the position must fit into 21 bits.
CHUNK_STARTS = 1 << 20
# Neighbouring starts that are settled together where possible.
CELL = 16
# Names or keys sent to every executor (at most 16 bytes each); beyond this they are joined by shuffle.
MAX_BROADCAST_KEYS = 2_000_000

_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)
_PLACE = np.uint64((1 << 21) - 1)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Names of pairs of names."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def names(raw: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each of the lengths, in ascending order, the names of all strings of so many bytes."""
    named, size, found = _BYTES[raw], 1, []
    for length in lengths:
        while size * 2 <= length:
            named = _pair(named[:-size], named[size:])
            size *= 2
        rest = length - size
        found.append(_pair(named[: len(named) - rest], named[rest:]))
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima to both sides of block borders."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def stretches(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """First and last start of every stretch, the place and name of its representative, and the whole stretch's name."""
    short = 1 << max(0, (length // 4).bit_length() - 1)
    raw, found = np.frombuffer(text, np.uint8), []
    for begin in range(0, len(raw) - length + 1, CHUNK_STARTS):
        shorts, longs = names(raw[begin : begin + CHUNK_STARTS + length - 1], short, length)
        # The place in the low bits makes the last of equal strings the smallest.
        ranked = shorts | _PLACE
        ranked -= np.arange(len(shorts), dtype=np.uint64)
        places = _PLACE - (_least(ranked, length - short + 1) & _PLACE)
        cuts = np.flatnonzero(places[1:] != places[:-1])
        first, last = np.append(0, cuts + 1), np.append(cuts, len(places) - 1)
        whole = _pair(_pair(longs[first], longs[last]), (last - first).astype(np.uint64))
        place = places[first].astype(np.int64)
        found.append((first + begin, last + begin, place + begin, shorts[place], whole))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 5


def text_key() -> Column:
    """A 128-bit hash of the text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _stretches(texts: DataFrame, length: int) -> DataFrame:
    """``key, first, last, place, short, whole`` of every stretch of every text."""
    places, named = pa.list_(pa.int32()), pa.list_(pa.int64())
    schema = pa.schema(
        [("key", pa.binary()), ("first", places), ("last", places), ("place", places), ("short", named), ("whole", named)]
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text in rows(batch, "key", "text"):
                *where, short, whole = stretches(text.encode(), length)
                out.append((key, *(w.astype(np.int32) for w in where), short.view(np.int64), whole.view(np.int64)))
            if out:
                yield arrow_batch(schema, list(zip(*out, strict=True)))

    found = texts.mapInArrow(
        task, "key binary, first array<int>, last array<int>, place array<int>, short array<long>, whole array<long>"
    )
    return found.select("key", F.explode(F.arrays_zip("first", "last", "place", "short", "whole")).alias("s")).select("key", "s.*")


def cells(raw: np.ndarray, first: int, last: int, place: int, length: int) -> list[tuple]:
    """First and last start of each cell of a stretch, the name of its common bytes, and the bytes before and after them.

    Cells are counted from the representative, so equal strings lie in cells with equal common bytes.
    """
    (common,) = names(raw[first : last + length], length - CELL + 1)
    found, begin = [], first
    while begin <= last:
        cell = place + (begin - place) // CELL * CELL
        end = min(cell + CELL - 1, last)
        shared = cell + CELL - 1
        edges = raw[begin:shared].tobytes(), raw[cell + length : end + length].tobytes()
        found.append((begin, end, common[shared - first], *edges))
        begin = end + 1
    return found


def _repeated_parts(unsettled: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``key, first, last``: starts of strings that occur in two different stretches, or in one that is itself repeated."""
    schema = pa.schema(
        [("key", pa.binary()), ("first", pa.int32()), ("last", pa.int32()), ("common", pa.int64()), ("before", pa.binary()),
         ("after", pa.binary()), ("whole", pa.int64()), ("again", pa.bool_())]
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, parts in rows(batch, "key", "text", "parts"):
                raw, out = np.frombuffer(text.encode(), np.uint8), []
                for p in parts:
                    for first, last, common, *edges in cells(raw, p["first"], p["last"], p["place"], length):
                        out.append((key, first, last, common.astype(np.int64), *edges, p["whole"], p["again"]))
                yield arrow_batch(schema, list(zip(*out, strict=True)))

    parts = unsettled.groupBy("key").agg(F.collect_list(F.struct("first", "last", "place", "whole", "again")).alias("parts"))
    staged = stage(
        texts.join(parts, "key").select("key", "text", "parts").mapInArrow(
            task,
            "key binary, first int, last int, common long, before binary, after binary, whole long, again boolean",
        ),
        "cells",
    )
    found = staged.withColumn("cell", F.xxhash64("common", "before", "after"))

    def repeated(rows: DataFrame, name: str) -> DataFrame:
        """Names found in two different stretches or in a repeated one, and whether their cells differ."""
        counted = rows.groupBy(name).agg(
            F.min("whole").alias("_a"), F.max("whole").alias("_b"), F.max("again").alias("_again"),
            (F.min("cell") < F.max("cell")).alias("differ"),
        )
        return counted.where("_again or _a < _b").select(name, "differ")

    whole_cells = found.where("not again").select("key", "first", "last", "cell").join(repeated(found, "cell").select("cell"), "cell")
    open_cells = stage(repeated(found, "common").where("differ").select("common"), "open-cells")
    # A string is the common bytes with some of those before and after them, CELL - 1 in all.
    strings = (
        found.join(broadcast_if_small(open_cells, MAX_BROADCAST_KEYS), "common", "left_semi")
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("first"))))
        .withColumn("left", F.expr("substring(before, i + 1)"))
        .withColumn("right", F.expr(f"substring(after, 1, {CELL - 1} - octet_length(left))"))
        .select("key", (F.col("first") + F.col("i")).alias("first"), "cell", "whole", "again", F.xxhash64("common", "left", "right").alias("string"))
    )
    strings = stage(strings, "strings")
    single = strings.where("not again").join(repeated(strings, "string").select("string"), "string")
    parts = whole_cells.select("key", "first", "last").unionByName(single.select("key", "first", F.col("first").alias("last")))
    parts = stage(parts.distinct(), "repeated-parts")
    release(staged, open_cells, strings)
    return parts


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each text without the bytes of any ``length``-byte string that also starts elsewhere.

    One row per row of ``docs``: ``doc_id``, ``n_bytes`` of the text in UTF-8,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the bytes left, which
    may end inside a character).  Both of two equal strings go, also within one
    text, where they may overlap.  Null counts as empty; repeated rows are copies.
    """
    texts = docs.select("doc_id", text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    copied = stage(texts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "copied-texts")
    long_texts = texts.where(F.octet_length("text") >= length).select("key", "text")
    found = stage(_stretches(long_texts, length), "stretches")

    variants = found.groupBy("short", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "last", "place")).alias("one")
    )
    variants = stage(variants, "stretch-counts")
    differing = variants.groupBy("short").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("short")
    unsettled = variants.join(differing, "short", "left_semi").select("one.*", "whole", (F.col("n") > 1).alias("again"))
    parts = _repeated_parts(unsettled, long_texts, length)

    # Copied texts are removed whole, so the places of their strings are of no more use.
    copied_keys = broadcast_if_small(copied, MAX_BROADCAST_KEYS)
    whole = found.join(variants.where("n > 1").select("short", "whole"), ["short", "whole"], "left_semi")
    spans = (
        whole.select("key", "first", "last")
        .unionByName(parts)
        .join(copied_keys, "key", "left_anti")
        .groupBy("key")
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in rows(batch, "doc_id", "text", "spans"):
                raw = np.frombuffer(text.encode(), np.uint8)
                depth = np.zeros(len(raw) + 1, dtype=np.int64)
                np.add.at(depth, [s["first"] for s in spans], 1)
                np.add.at(depth, [s["last"] + length for s in spans], -1)
                gone = np.cumsum(depth[:-1]) > 0
                n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((doc_id, len(raw), int(gone.sum()), n_spans, raw[~gone].tobytes()))
            if out:
                yield arrow_batch(schema, list(zip(*out, strict=True)))

    spans = stage(spans, "repeated-spans")
    release(found, variants, parts)
    changed_keys = broadcast_if_small(spans.select("key"), MAX_BROADCAST_KEYS)
    changed = (
        texts.join(changed_keys, "key", "left_semi")  # so that only these texts are moved
        .join(spans, "key")
        .select(F.col("doc_id").cast("long"), "text", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
    size = F.octet_length("text").cast("long")
    is_copy = F.col("copied") & (size >= length)
    rest = (
        texts.join(changed_keys, "key", "left_anti")
        .join(broadcast_if_small(copied.withColumn("copied", F.lit(True)), MAX_BROADCAST_KEYS), "key", "left")
        .withColumn("copied", F.coalesce("copied", F.lit(False)))
        .select(
            F.col("doc_id").cast("long").alias("doc_id"),
            size.alias("n_bytes"),
            F.when(is_copy, size).otherwise(0).alias("n_removed"),
            is_copy.cast("long").alias("n_spans"),
            F.when(is_copy, F.lit(b"")).otherwise(F.col("text").cast("binary")).alias("kept"),
        )
    )
    return changed.unionByName(rest)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what is left."""
    left = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
