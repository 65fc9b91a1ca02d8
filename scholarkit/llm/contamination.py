"""Benchmark passages inside training documents, found by winnowing.

Of every run of 6 neighbouring 8-word hashes, the smallest is a fingerprint.  Two
texts that share 13 words share such a run, and so a fingerprint.  Fingerprints
of documents that also occur in the benchmark are widened to the 13-word windows
around them, and these windows are joined with those of the benchmark word by
word.  Benchmark items of fewer than 13 words are windows of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import stage
from .batches import arrow_batch, rows
from .workers import kept

WINDOW_WORDS = 13
GRAM_WORDS = 8
# Slots of the table that tells which fingerprints the benchmark may hold: 16 MB on every executor, whatever its size.
FILTER_SLOTS = 1 << 24
MAX_KNOWN_WORDS = 300_000

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts words.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in (ord(chr(b).lower()) if b < 0x80 else b for b in range(256))
)
_ODD = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters (in lower case), digits and characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Hashes:
    """64-bit hashes of runs of words, remembering the hashes of words."""

    def __init__(self) -> None:
        self.words: dict[bytes, int] = {}

    def of(self, words: list[bytes]) -> np.ndarray:
        known = self.words
        if len(known) > MAX_KNOWN_WORDS:
            known.clear()
        try:
            return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        except KeyError:
            known.update((w, crc32(w) << 32 | crc32(w, 1)) for w in set(words))
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(_ODD) + words[i : i + n]
        total ^= total >> np.uint64(29)
    return total


def fingerprints(grams: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest hash of every ``width`` neighbours, the last one of equals."""
    if len(grams) < width:
        return np.zeros(0, dtype=np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)[:, ::-1]
    return np.unique(np.arange(len(windows)) + width - 1 - windows.argmin(axis=1))


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``window, item_id, length, slots``: all windows, with the filter slots of the item's fingerprints."""
    schema = pa.schema([("window", pa.string()), ("item_id", pa.string()), ("length", pa.int32()), ("slots", pa.list_(pa.int64()))])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = kept("hashes", Hashes)
        for batch in batches:
            for item_id, text in rows(batch, "item_id", "text"):
                words = words_of(text)
                length = min(WINDOW_WORDS, len(words))
                if not length:
                    continue
                hashed = hashes.of(words)
                if length == WINDOW_WORDS:
                    grams = runs(hashed, GRAM_WORDS)
                    marks = grams[fingerprints(grams, WINDOW_WORDS - GRAM_WORDS + 1)]
                else:
                    marks = runs(hashed, length)
                windows = {b" ".join(words[i : i + length]).decode() for i in range(len(words) - length + 1)}
                slots = [(marks % np.uint64(FILTER_SLOTS)).tolist()] + [[]] * (len(windows) - 1)
                yield arrow_batch(schema, [sorted(windows), [item_id] * len(windows), [length] * len(windows), slots])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return items.mapInArrow(task, "window string, item_id string, length int, slots array<long>")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is taken from the benchmark.

    One row per row of ``docs``: ``doc_id``, ``text_md5``, ``n_words``, ``n_hit``
    (words inside a benchmark window), ``items`` (ids of the items whose windows
    occur, as sorted strings).  Null and empty texts have no words, items without
    words are never found, an item without an id goes by the empty string, rows of
    one item_id are one item, and an empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    windows = stage(_benchmark_windows(benchmark), "benchmark-windows")
    slots = windows.select(F.explode("slots").alias("slot")).distinct().toPandas()  # FILTER_SLOTS numbers at most
    maybe = np.zeros(FILTER_SLOTS, dtype=bool)
    maybe[slots.slot.to_numpy(np.int64)] = True
    short = sorted(r.length for r in windows.select("length").distinct().collect() if r.length < WINDOW_WORDS)
    shared = spark.sparkContext.broadcast(maybe)
    reach = WINDOW_WORDS - GRAM_WORDS

    def suspects(words: list[bytes], hashed: np.ndarray, maybe: np.ndarray) -> Iterator[tuple[int, int]]:
        """Start and length of the windows that may occur in the benchmark."""
        if len(words) >= WINDOW_WORDS:
            grams = runs(hashed, GRAM_WORDS)
            places = fingerprints(grams, reach + 1)
            places = places[maybe[grams[places] % np.uint64(FILTER_SLOTS)]]
            starts = np.unique(places[:, None] - np.arange(reach + 1))
            yield from ((s, WINDOW_WORDS) for s in starts.tolist() if 0 <= s <= len(words) - WINDOW_WORDS)
        for length in short:
            places = np.flatnonzero(maybe[runs(hashed, length) % np.uint64(FILTER_SLOTS)])
            yield from ((s, length) for s in places.tolist())

    window = pa.struct([("window", pa.string()), ("length", pa.int32()), ("starts", pa.list_(pa.int32()))])
    schema = pa.schema([("doc_id", pa.int64()), ("text_md5", pa.string()), ("n_words", pa.int64()), ("windows", pa.list_(window))])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = kept("hashes", Hashes)
        for batch in batches:
            out = []
            for doc_id, md5, text in rows(batch, "doc_id", "text_md5", "text"):
                words = words_of(text)
                found: dict[tuple[bytes, int], list[int]] = {}
                for start, length in suspects(words, hashes.of(words), shared.value):
                    found.setdefault((b" ".join(words[start : start + length]), length), []).append(start)
                windows = [{"window": w.decode(), "length": n, "starts": s} for (w, n), s in found.items()]
                out.append((doc_id, md5, len(words), windows))
            if out:
                yield arrow_batch(schema, list(zip(*out, strict=True)))

    read = docs.select(F.col("doc_id").cast("long"), F.md5("text").alias("text_md5"), "text").mapInArrow(
        task,
        "doc_id long, text_md5 string, n_words long, "
        "windows array<struct<window: string, length: int, starts: array<int>>>",
    )
    # Written once: the row numbers must stay the same for both readers.
    read = stage(read.withColumn("_row", F.monotonically_increasing_id()), "document-windows")
    items = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    covered = F.flatten(F.transform("w.starts", lambda s: F.sequence(s, s + F.col("w.length") - 1)))
    hits = (
        read.select("_row", F.explode("windows").alias("w"))
        .select("_row", F.col("w.window").alias("window"), covered.alias("places"))
        .join(items, "window")
        .groupBy("_row")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    )
    return read.join(hits, "_row", "left").select(
        "doc_id",
        "text_md5",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated() -> Column:
    """Whether at least a twentieth of a document's words, and one at least, stands in the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items found in every document, and whether it counts as contaminated."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
