"""Token ids on disk in a compact byte-aligned code.

Ids are replaced by their rank in the corpus, most frequent first, so common
tokens take one byte.  Each rank is written with as many bytes as it needs (1 to
4); its byte count goes into a separate stream of control bytes, two bits per
id.  Decoding looks all byte counts up in one table and gathers the values with
numpy, without a loop over ids.

A store is a folder with two Parquet tables: ``ranks`` (the id of every rank) and
``blocks``, whose rows hold consecutive documents: their ids and token counts and
the ``control`` and ``data`` bytes of all their tokens.  Shards ascend by doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import release, scratch_path, stage
from .batches import arrow_batch, rows
from .tokens import encoder, tokenizer_json

END_ID = 2
# Tokens after which a block is closed.
BLOCK_TOKENS = 1 << 18

# Byte counts of the four values that each control byte describes.
BYTE_COUNTS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], dtype=np.uint8)

_BLOCKS = pa.schema(
    [
        ("shard", pa.int32()),
        ("first_token", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("control", pa.binary()),
        ("data", pa.binary()),
    ]
)
_BLOCKS_DDL = "shard int, first_token long, doc_ids array<long>, n_tokens array<long>, control binary, data binary"


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    ranks = np.ascontiguousarray(ranks, dtype="<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    padded[: len(ranks)] = extra
    quads = padded.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values behind control and data bytes."""
    sizes = BYTE_COUNTS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    used = np.arange(4, dtype=np.uint8) < sizes[:, None]
    values = np.zeros((count, 4), dtype=np.uint8)
    values[used] = np.frombuffer(data, np.uint8)
    return values.reshape(-1).view("<u4")


def _token_ids(docs: DataFrame, tokenizer: str | None, end_id: int) -> DataFrame:
    """``doc_id, ids``: each document's ids as 16-bit numbers if all fit, else as 32-bit ones."""
    content = tokenizer_json(docs.sparkSession, tokenizer)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("wide", pa.bool_())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content.value).encode
        close = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            found, size = [], 0
            for doc_id, text in rows(batch, "doc_id", "text"):
                ids = np.frombuffer(encode(text) + close, "<u4")
                wide = bool(ids.max() > 0xFFFF)
                found.append((doc_id, ids.astype("<u4" if wide else "<u2").tobytes(), wide))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield arrow_batch(schema, list(zip(*found, strict=True)))
                    found, size = [], 0
            if found:
                yield arrow_batch(schema, list(zip(*found, strict=True)))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "doc_id long, ids binary, wide boolean")


def _unpacked(ids: bytes, wide: bool) -> np.ndarray:
    return np.frombuffer(ids, "<u4" if wide else "<u2")


def _id_counts(tokens: DataFrame) -> DataFrame:
    """``id, n``: how often each id occurs."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        gathered, size = [], 0

        def added() -> np.ndarray:
            counts = np.bincount(np.concatenate(gathered), minlength=len(total))
            counts[: len(total)] += total
            return counts

        for batch in batches:
            for ids, wide in rows(batch, "ids", "wide"):
                gathered.append(_unpacked(ids, wide))
                size += len(gathered[-1])
                if size >= BLOCK_TOKENS:
                    total, gathered, size = added(), [], 0
        if gathered:
            total = added()
        seen = np.flatnonzero(total)
        yield arrow_batch(schema, [seen.tolist(), total[seen].tolist()])

    return tokens.select("ids", "wide").mapInArrow(task, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode the whole text of every document, ``end_id`` appended, and write a store in ascending doc_id order.

    Null texts count as empty; rows with a null doc_id come first; rows that
    repeat a doc_id stand in the order of their ids.  Other columns are not read.
    """
    spark = docs.sparkSession
    tokens = stage(_token_ids(docs, tokenizer, end_id), "token-ids")
    # One row per id of the vocabulary, whatever the size of the corpus.
    by_rank = [r.id for r in _id_counts(tokens).orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame(list(enumerate(by_rank)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(by_rank, default=0) + 1, dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = spark.sparkContext.broadcast(rank_of)

    def block(shard: int, first: int, docs: list[tuple]) -> pa.RecordBatch:
        ids, counts, values = zip(*docs, strict=True)
        return arrow_batch(_BLOCKS, [[shard], [first], [ids], [counts], *([x] for x in encode_ranks(np.concatenate(values)))])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, size, gathered = TaskContext.get().partitionId(), 0, 0, []
        for batch in batches:
            for doc_id, ids, wide in rows(batch, "doc_id", "ids", "wide"):
                values = ranks.value[_unpacked(ids, wide)]
                gathered.append((doc_id, len(values), values))
                size += len(values)
                if size >= BLOCK_TOKENS:
                    yield block(shard, first, gathered)
                    first, size, gathered = first + size, 0, []
        if gathered:
            yield block(shard, first, gathered)

    # The digest splits a doc_id that many rows repeat over several shards.
    order = ["doc_id", F.xxhash64("ids")]
    tokens.repartitionByRange(*order).sortWithinPartitions("doc_id", F.xxhash64("ids"), "ids").mapInArrow(
        task, _BLOCKS_DDL
    ).write.parquet(f"{path}/blocks")
    release(tokens)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a store.

    ``start`` counts the tokens of all documents before it; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    by_rank = spark.sparkContext.broadcast(
        np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], dtype="<u4")
    )
    schema = pa.schema(
        [("doc_id", pa.int64()), ("shard", pa.int32()), ("within", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                counts = np.array(row["n_tokens"])
                ids = by_rank.value[decode_ranks(row["control"], row["data"], int(counts.sum()))]
                ends = np.cumsum(counts)
                starts = ends - counts
                yield arrow_batch(
                    schema,
                    [
                        row["doc_ids"],
                        [row["shard"]] * len(counts),
                        (starts + row["first_token"]).tolist(),
                        counts.tolist(),
                        [ids[s:e].tobytes() for s, e in zip(starts, ends, strict=True)],
                    ],
                )

    blocks = spark.read.parquet(f"{path}/blocks")
    n_tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    # One row per shard: how many tokens the shards before it hold.
    totals = blocks.groupBy("shard").agg(F.sum(n_tokens).alias("total"))
    earlier = [(r.shard, r.total) for r in totals.orderBy("shard").collect()]
    starts, so_far = [], 0
    for shard, total in earlier:
        starts.append((shard, so_far))
        so_far += total
    shards = spark.createDataFrame(starts, "shard int, before long")
    return (
        blocks.mapInArrow(task, "doc_id long, shard int, within long, n_tokens long, ids binary")
        .join(F.broadcast(shards), "shard")
        .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids")
    )


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to a token store and read back, with a CRC-32 of each one's ids."""
    path = scratch_path(spark, "token-store")
    write_store(spark.read.parquet(f"{root}/documents.parquet"), path)
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
