"""Packing documents into fixed-length training sequences without reordering them.

Each partition is one stream of tokens, its documents in their order.  Cuts may
fall at document ends, at sentence ends, and, inside sentences too long for
that, at a fixed spacing.  A sequence costs its padding, and a cut inside a
document costs a penalty; the cheapest cuts come from

    cost[j] = penalty[j] + length - end[j] + min(cost[i] + end[i])   over end[j] - end[i] <= length

whose minimum runs over a sliding window, so a monotone queue gives it in
constant time per boundary.  There is no shuffle: every task packs the documents
it reads.  Only the last sequence of a partition is padded for want of text.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import arrow_batch, rows
from .tokens import encoder, tokenizer_json

SEQUENCE_TOKENS = 4096
END_ID = 2
# Padding tokens that a cut at a sentence end, or inside a sentence, is worth avoiding.
SENTENCE_PENALTY = 8
INSIDE_PENALTY = 64
# Sentences longer than this may also be cut at this spacing.
INSIDE_SPACING = 256
# Tokens gathered before cuts are settled; the last, open sequence is carried on.
BLOCK_TOKENS = 1 << 18

_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_DDL = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def sentence_end_ids(content: str) -> np.ndarray:
    """Which ids of a tokenizer end a sentence: a flag per id."""
    vocab = json.loads(content)["model"]["vocab"]
    flags = np.zeros(1 << 20, dtype=bool)  # beyond any vocabulary, so added ids fall inside too
    for piece, i in vocab.items():
        if piece.removesuffix("</w>").endswith((".", "!", "?")):
            flags[i] = True
    return flags


def boundaries(
    ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray, spacing: int = INSIDE_SPACING
) -> tuple[np.ndarray, np.ndarray]:
    """Where a run of documents may be cut (tokens before the cut) and each cut's penalty.

    ``doc_ends`` ascend up to the number of ids.
    """
    penalty = np.where(sentence_end[ids], SENTENCE_PENALTY, -1)
    penalty[doc_ends - 1] = 0
    ends = np.flatnonzero(penalty >= 0) + 1
    gaps = np.diff(ends, prepend=0)
    for end, gap in zip(ends[gaps > spacing].tolist(), gaps[gaps > spacing].tolist(), strict=True):
        penalty[end - gap + spacing - 1 : end - 1 : spacing] = INSIDE_PENALTY
    ends = np.flatnonzero(penalty >= 0)
    return ends + 1, penalty[ends]


def cheapest_cuts(ends: list[int], penalties: list[int], length: int) -> list[int]:
    """Ends of the sequences with the least padding plus penalties; the last of ``ends`` is always one.

    ``ends`` ascends, and neighbours lie at most ``length`` apart.
    """
    cost_at_end = [0]  # cost[i] + end[i], from the start of the stream
    places, came_from = [0, *ends], [0]
    queue = deque([0])
    for j, (end, penalty) in enumerate(zip(ends, penalties, strict=True), 1):
        while end - places[queue[0]] > length:
            queue.popleft()
        best = queue[0]
        value = cost_at_end[best] + length + penalty
        came_from.append(best)
        cost_at_end.append(value)
        while queue and cost_at_end[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(ends)
    while j:
        cuts.append(places[j])
        j = came_from[j]
    return cuts[::-1]


class _Stream:
    """The documents of one partition that are not yet given out whole."""

    def __init__(self, length: int, first_sequence: int, sentence_end: np.ndarray):
        self.length, self.sequence, self.sentence_end = length, first_sequence, sentence_end
        self.docs: list[tuple] = []  # doc_id, ids as bytes, where it starts in the stream
        self.begin = self.end = 0  # of the text not yet given out

    def add(self, doc_id: int | None, packed: bytes) -> None:
        self.docs.append((doc_id, packed, self.end))
        self.end += len(packed) // 4

    def settle(self, last: bool) -> list[tuple]:
        """Pieces of all sequences but the open one, which is given out only when ``last``."""
        ids = np.frombuffer(b"".join(packed for _, packed, _ in self.docs), "<u4")[self.begin - self.docs[0][2] :]
        doc_ends = np.array([start + len(packed) // 4 for _, packed, start in self.docs]) - self.begin
        spacing = min(INSIDE_SPACING, self.length)
        ends, penalties = boundaries(ids, doc_ends, self.sentence_end, spacing)
        cuts = [c + self.begin for c in cheapest_cuts(ends.tolist(), penalties.tolist(), self.length)]
        if not last:
            cuts.pop()
        pieces, kept, at = [], [], self.begin
        cut = iter(cuts)
        upto = next(cut, at)
        sequence_start = at
        for doc_id, packed, doc_start in self.docs:
            doc_end = doc_start + len(packed) // 4
            while at < min(doc_end, cuts[-1] if cuts else at):
                end = min(upto, doc_end)
                piece = packed[4 * (at - doc_start) : 4 * (end - doc_start)]
                pieces.append(
                    (doc_id, at - doc_start, end - at, doc_end - doc_start, self.sequence, at - sequence_start, piece)
                )
                at = end
                if at == upto:
                    sequence_start, self.sequence = at, self.sequence + 1
                    upto = next(cut, at)
            if doc_end > at:
                kept.append((doc_id, packed, doc_start))
        self.begin, self.docs = at, kept
        return pieces


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Pieces of documents laid into sequences of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` and ``length`` within its document,
    ``doc_tokens`` of the whole document, ``sequence_id``, ``offset`` within the
    sequence, and ``ids`` (little-endian unsigned 32-bit).  Every document ends
    with ``end_id``; a null or empty text is that id alone.  Rows keep a null
    ``doc_id``, repeated rows are packed each for itself, other columns are not
    read, and an empty table gives no rows.
    """
    content = tokenizer_json(docs.sparkSession, tokenizer)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content.value).encode
        close = np.array([end_id], dtype="<u4").tobytes()
        stream = _Stream(length, TaskContext.get().partitionId() << 33, sentence_end_ids(content.value))
        for batch in batches:
            for doc_id, text in rows(batch, "doc_id", "text"):
                stream.add(doc_id, encode(text) + close)
                if stream.end - stream.begin >= block_tokens:
                    yield arrow_batch(_SCHEMA, list(zip(*stream.settle(last=False), strict=True)))
        if stream.end > stream.begin:
            yield arrow_batch(_SCHEMA, list(zip(*stream.settle(last=True), strict=True)))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, _DDL)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each piece with a CRC-32 of its ids."""
    pieces = pack(spark.read.parquet(f"{root}/documents.parquet"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
