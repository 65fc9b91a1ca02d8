"""Packing token pieces into as few sequences as best-fit decreasing needs.

Best-fit decreasing takes the pieces from long to short and puts each into the
fullest sequence that still has room for it.  Pieces of one length are
interchangeable, and so are sequences with the same room left, so the whole
packing follows from how many pieces there are of each length: a table no longer
than a sequence, however many documents it counts.  A segment tree over the room
left finds the fullest fitting sequences in logarithmic time, and a run of equal
pieces goes into a run of equal sequences in one step.

Spark counts the lengths, numbers the pieces of each length, and looks up every
piece's place in the plan.  Rows move once, without their token ids if the caller
leaves those out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..runtime import stage
from .batches import arrow_batch, rows
from .byte_level import TOKENIZER_FILE, byte_level_encoder
from .tokens import tokenizer_json

SEQUENCE_TOKENS = 1024
END_ID = 2
# Bytes of token ids gathered before they are given out.
BATCH_BYTES = 1 << 22

_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
)
_PIECES_DDL = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: whole documents, cut only where longer than ``length``.

    ``ids`` are little-endian unsigned 32-bit, and every document ends with
    ``end_id``; a null or empty text is that id alone.  The first piece of a cut
    document may be shorter, the others have the full length.  Rows keep a null
    ``doc_id``, repeated rows are cut each for itself, and other columns are not
    read.
    """
    content = tokenizer_json(docs.sparkSession, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(content.value).encode
        close = np.array([end_id], dtype="<u4").tobytes()
        found, held = [], 0
        for batch in batches:
            for doc_id, text in rows(batch, "doc_id", "text"):
                ids = encode(text) + close
                count = len(ids) // 4
                ends = range((count - 1) % length + 1, count + 1, length)
                start = 0
                for piece, end in enumerate(ends):
                    found.append((doc_id, piece, start, end - start, ids[4 * start : 4 * end]))
                    start = end
                held += len(ids)
                if held >= BATCH_BYTES:
                    yield arrow_batch(_PIECES, list(zip(*found, strict=True)))
                    found, held = [], 0
        if found:
            yield arrow_batch(_PIECES, list(zip(*found, strict=True)))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, _PIECES_DDL)


class OpenSequences:
    """Runs of sequences by the room left in them, and a segment tree that tells which rooms there are."""

    def __init__(self, capacity: int):
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.any[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        """``count`` sequences from number ``first`` on have this room left."""
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, size: int) -> int | None:
        """The least room of at least ``size`` that any sequence has left."""
        node = size + self.leaves
        while not self.any[node]:
            while node % 2:  # a right child: what follows lies beside a parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.leaves


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where best-fit decreasing puts ``counts[size]`` items of each size.

    Each row says that the items of one ``size`` from number ``rank`` on go into
    the sequences from ``first`` on, ``each`` in a row, at ``offset`` onwards.
    There are at most a few rows for each pair of a size and a room left.
    """
    bins, made, found = OpenSequences(capacity), 0, []
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            room = bins.tightest(size)
            if room is None:
                room, first = capacity, made
                count = -(-left // (capacity // size))
                made += count
            else:
                first, count = bins.take(room)
            each = room // size
            full = min(count, left // each)
            found.append((size, rank, first, each, capacity - room))
            bins.put(room - each * size, first, full)
            rank, left, first, count = rank + full * each, left - full * each, first + full, count - full
            if count and left:
                # Fewer items are left than the next sequence has room for.
                bins.put(room - left * size, first, 1)
                first, count, left = first + 1, count - 1, 0
            bins.put(room, first, count)
    return np.array(found, dtype=np.int64).reshape(-1, 5)


def best_fit(items: DataFrame, capacity: int = SEQUENCE_TOKENS, size: str = "length") -> DataFrame:
    """``items`` with the ``sequence_id`` and ``offset`` that best-fit decreasing gives them.

    ``size`` names the column of whole-number sizes.  Rows whose size is null,
    below 1 or above ``capacity`` fit nowhere and get null for both.  All other
    columns are kept as they are, and so are repeated rows; ``items`` must not
    have columns called ``sequence_id`` or ``offset``.  Offsets of a sequence's
    items follow each other without a gap from 0 on.
    """
    spark = items.sparkSession
    wrapped = items.select(F.struct("*").alias("item"), F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers the items of each size within this task."""
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            sizes = np.where((sizes > 0) & (sizes <= capacity), sizes, 0)
            order = np.argsort(sizes, kind="stable")
            ordered = sizes[order]
            ranks = np.empty(len(sizes), dtype=np.int64)
            ranks[order] = np.arange(len(sizes)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(sizes, minlength=capacity + 1)
            found = [batch.column("item"), pa.array(sizes), pa.array(np.full(len(sizes), part)), pa.array(ranks)]
            yield pa.RecordBatch.from_arrays(found, ["item", "size", "part", "rank"])

    item, length = wrapped.schema.fields
    schema = StructType([item, length, StructField("part", LongType()), StructField("rank", LongType())])
    numbered = stage(wrapped.mapInArrow(number, schema), "items")
    counts = stage(numbered.groupBy("part", "size").agg(F.count(F.lit(1)).alias("count")), "sizes")
    totals = {r.size: r.total for r in counts.where("size > 0").groupBy("size").agg(F.sum("count").alias("total")).collect()}
    steps = plan(totals, capacity)
    # The first row stands for items that fit nowhere.
    steps = np.vstack([[0, 0, 0, 1, 0], steps[np.lexsort((steps[:, 1], steps[:, 0]))]])
    # Sizes take the upper bits, so one search finds the step of an item.
    steps = spark.sparkContext.broadcast((steps[:, 0] << 40 | steps[:, 1], steps))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "size", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found = steps.value
        for batch in batches:
            sizes, ranks = batch.column("size").to_numpy(), batch.column("rank").to_numpy()
            _, rank, first, each, offset = found[np.searchsorted(keys, sizes << 40 | ranks, "right") - 1].T
            nowhere = sizes == 0
            sequence = pa.array(first + (ranks - rank) // each, mask=nowhere)
            offset = pa.array(offset + (ranks - rank) % each * sizes, mask=nowhere)
            yield pa.RecordBatch.from_arrays([batch.column("item"), sequence, offset], ["item", "sequence_id", "offset"])

    schema = StructType([item, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    ranked = numbered.join(starts, ["part", "size"]).select("item", "size", (F.col("start") + F.col("rank")).alias("rank"))
    return ranked.mapInArrow(place, schema).select("item.*", "sequence_id", "offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of every sequence, from pieces with their ids and places."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"))


def fitted_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each piece with a CRC-32 of its ids."""
    pieces = token_pieces(spark.read.parquet(f"{root}/documents.parquet"))
    return best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
