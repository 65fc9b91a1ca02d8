"""Near copies: documents that share at least three quarters of their five-word shingles.

Candidates come from an LSH forest.  Each text has a signature of min-hashes, and
each tree sorts all signatures by another order of its slots.  In a sorted tree,
texts with a common prefix are neighbours; a region too crowded for comparing all
of its members is divided by longer prefixes.  Ranges of the sorted order, not
prefixes, are dealt to tasks, so a large group of copies is spread over many.

Members of a region whose signatures agree often enough, directly or through
others, form a bundle.  A bundle's full shingle sets are brought together, all of
its pairs are compared exactly, and it returns links that tie together whatever is
similar enough.  Groups are the components of these links.

Dividing a crowded region parts some texts from their near copies, for example
where thousands of documents share a long template.  So the texts of crowded
regions are compared once more, without sampling or probability.  Two similar texts
share either a rare shingle, and meet in the list of texts that hold it, or
only frequent ones.  Then their frequent shingles and the number of the others
decide, and texts with the same frequent shingles need one comparison for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..runtime import broadcast_if_small, stage
from .batches import SLICE_ROWS, arrow_batch, rows
from .contamination import Hashes, runs
from .workers import kept

SHINGLE_WORDS = 5
# Links have 100 * intersection >= MIN_PERCENT * union.
MIN_PERCENT = 75
SLOTS = 64
TREES = 12
# Slots that a tree sorts by, and how many of them neighbours must share at least.
TREE_SLOTS, MIN_PREFIX = 8, 2
# Members of a region that are compared with each other; a larger region is divided by its next slot.
REGION = 500
# Shingles that more texts of crowded regions hold are frequent.
RARE_TEXTS = 100
# Sets of frequent shingles that are compared with as many others at a time.
BLOCK_SETS = 1000
# Slots out of SLOTS in which members of a bundle agree at least; 48 are expected at 75 percent, with a deviation of 3.5.
BUNDLE_SLOTS = 30
# Shingles counted at a time when a bundle's sets are compared.
COUNTED_SHINGLES = 4096
# Text keys, regions or shingles sent to every executor (16 bytes each at most); beyond this they are joined by shuffle.
MAX_BROADCAST_KEYS = 2_000_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 32, SLOTS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, SLOTS, dtype=np.uint64).astype(np.uint32)


def shingles(text: str | None, hashes: Hashes) -> np.ndarray:
    """Distinct hashes of a text's five-word runs, ascending; of the whole text if it has fewer words."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    return np.unique(runs(hashes.of(words), min(SHINGLE_WORDS, len(words))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest hash under each of SLOTS hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SLOTS, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(short), 2048):
        part = short[start : start + 2048]
        np.minimum(least, (np.multiply.outer(_FACTORS, part) + _OFFSETS[:, None]).min(axis=1), out=least)
    return (least ^ (least >> np.uint32(16))).astype("<u2")


def _signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, key, n_shingles, slots`` of every row; equal texts have equal keys."""
    schema = pa.schema([("doc_id", pa.int64()), ("key", pa.binary()), ("n_shingles", pa.int64()), ("slots", pa.binary())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = kept("hashes", Hashes)
        for batch in batches:
            out = []
            for doc_id, key, text in rows(batch, "doc_id", "key", "text"):
                found = shingles(text, hashes)
                out.append((doc_id, key, len(found), signature(found).tobytes() if len(found) else None))
            if out:
                yield arrow_batch(schema, list(zip(*out, strict=True)))

    return docs.select(F.col("doc_id").cast("long"), text_key().alias("key"), "text").mapInArrow(
        task, "doc_id long, key binary, n_shingles long, slots binary"
    )


def text_key() -> Column:
    """A 128-bit hash of the text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def groups(near: np.ndarray) -> list[list[tuple[int, int]]]:
    """Components of a symmetric matrix of links, each as a tree: its members, each with the one that led to it."""
    unseen, found = np.ones(len(near), dtype=bool), []
    for first in range(len(near)):
        if unseen[first]:
            unseen[first] = False
            tree = [(first, first)]
            for member, _ in tree:  # grows while it is read
                new = np.flatnonzero(near[member] & unseen)
                unseen[new] = False
                tree.extend((n, member) for n in new.tolist())
            found.append(tree)
    return found


def in_common(sets: list[np.ndarray]) -> np.ndarray:
    """For every two sets of distinct hashes, how many they share; 0 for a set with itself if it shares none."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    kept = shared[column]
    owner, column = owner[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(shared.sum()), COUNTED_SHINGLES):
        first, last = np.searchsorted(column, [start, start + COUNTED_SHINGLES])
        has = np.zeros((len(sets), COUNTED_SHINGLES), dtype=np.float32)
        has[owner[first:last], column[first:last] - start] = 1
        common += has @ has.T
    return common


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """For every two sets of distinct hashes, whether they are similar enough."""
    common = in_common(sets)
    sizes = np.array([len(s) for s in sets])
    return 100 * common >= MIN_PERCENT * (sizes[:, None] + sizes - common)


def _regions(orders: np.ndarray, begin: int, end: int, depth: int) -> Iterator[tuple[int, int]]:
    """Ranges of sorted rows that share ``depth`` slots, or more where that leaves too many rows."""
    if end - begin < 2:
        return
    prefix = orders[begin:end, :depth]
    cuts = np.flatnonzero((prefix[1:] != prefix[:-1]).any(axis=1)) + 1 + begin
    for first, last in zip([begin, *cuts], [*cuts, end], strict=True):
        if last - first <= REGION:
            if last - first > 1:
                yield first, last
        elif depth < orders.shape[1]:
            yield from _regions(orders, first, last, depth + 1)
        else:  # all sorted slots are equal; neighbouring ranges share a row that ties them together
            for start in range(first, last - 1, REGION - 1):
                yield start, min(start + REGION, last)


def _trees(texts: DataFrame) -> DataFrame:
    """``key, slots, tree, order``: every text once for each tree, with the slots that the tree sorts by."""

    def order_of(tree: int) -> Column:
        start = tree * (SLOTS // TREES)
        places = [(start + i) % SLOTS for i in range(TREE_SLOTS)]
        return F.struct(F.lit(tree).alias("tree"), F.concat(*(F.substring("slots", 2 * p + 1, 2) for p in places)).alias("order"))

    trees = texts.select("key", "slots", F.explode(F.array(*(order_of(t) for t in range(TREES)))).alias("_o"))
    return trees.select("key", "slots", "_o.tree", "_o.order")


def _bundles(texts: DataFrame) -> DataFrame:
    """``bundle, key``: texts to be compared with each other; equal bundles of several trees count once."""
    schema = pa.schema([("bundle", pa.binary()), ("key", pa.binary())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))  # one range of one sorted order: much the same size in every task
        if not len(table):
            return
        keys = table.column("key").to_pylist()
        slots = np.frombuffer(b"".join(table.column("slots").to_pylist()), "<u2").reshape(-1, SLOTS)
        orders = np.frombuffer(b"".join(table.column("order").to_pylist()), "<u2").reshape(-1, TREE_SLOTS)
        orders = np.column_stack([table.column("tree").to_numpy().astype("<u2"), orders])
        for first, last in _regions(orders, 0, len(orders), 1 + MIN_PREFIX):
            region = slots[first:last]
            near = np.stack([(region == row).sum(axis=1) >= BUNDLE_SLOTS for row in region])
            for tree in groups(near):
                if len(tree) > 1:
                    members = sorted(keys[first + i] for i, _ in tree)
                    yield arrow_batch(schema, [[md5(b"".join(members)).digest()] * len(members), members])

    return (
        _trees(texts)
        .repartitionByRange("tree", "order", "key")
        .sortWithinPartitions("tree", "order", "key")
        .mapInArrow(task, "bundle binary, key binary")
        .distinct()
    )


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key, shingles``: the full shingle set of every text whose key is in ``wanted``."""
    schema = pa.schema([("key", pa.binary()), ("shingles", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = kept("hashes", Hashes)
        for batch in batches:
            out = [(key, shingles(text, hashes).tobytes()) for key, text in rows(batch, "key", "text")]
            if out:
                yield arrow_batch(schema, list(zip(*out, strict=True)))

    return (
        docs.select(text_key().alias("key"), "text")
        .join(broadcast_if_small(wanted, MAX_BROADCAST_KEYS), "key", "left_semi")
        .dropDuplicates(["key"])
        .mapInArrow(read, "key binary, shingles binary")
    )


def _links(bundles: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b``: keys of similar texts, enough of them to connect all similar texts of a bundle."""
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (row for batch in batches for row in rows(batch, "bundle", "key", "shingles"))
        for _, bundle in groupby(members, key=lambda row: row[0]):
            _, keys, sets = zip(*bundle, strict=True)
            trees = groups(similar([np.frombuffer(s, np.uint64) for s in sets]))
            links = [(keys[i], keys[j]) for tree in trees for i, j in tree[1:]]
            if links:
                yield arrow_batch(schema, list(zip(*links, strict=True)))

    together = bundles.join(sets, "key").select("bundle", "key", "shingles")
    return together.repartition("bundle").sortWithinPartitions("bundle").mapInArrow(compare, "a binary, b binary")


def _crowds(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """``key, crowd, root``: texts of crowded regions that are not all linked yet; regions with common texts are one crowd."""
    trees = _trees(texts).select("key", "tree", F.substring("order", 1, 2 * MIN_PREFIX).alias("prefix"))
    crowded = trees.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("first")).where(F.col("n") > REGION)
    crowded = stage(crowded.drop("n"), "crowded-regions")
    links = trees.join(broadcast_if_small(crowded, MAX_BROADCAST_KEYS), ["tree", "prefix"]).select("first", "key")
    crowds = connected_components(links).select(F.col("node").alias("key"), F.col("root").alias("crowd"))
    members = stage(crowds.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")), "crowds")
    parted = members.groupBy("crowd").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b")
    return members.join(broadcast_if_small(parted.select("crowd"), MAX_BROADCAST_KEYS), "crowd", "left_semi").select("key", "crowd", "root")


def _split_sets(sets: DataFrame) -> DataFrame:
    """``key, rare, frequent``: the shingles of each set, ascending, by how many of the sets hold them."""

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                found = [np.frombuffer(s, np.int64) for s in part.column("shingles").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found, pa.list_(pa.int64()))], ["key", "shingles"])

    held = sets.mapInArrow(numbers, "key binary, shingles array<long>").select("key", F.explode("shingles").alias("shingle"))
    frequent = held.groupBy("shingle").count().where(F.col("count") > RARE_TEXTS).select("shingle", F.lit(True).alias("is_frequent"))
    frequent = stage(frequent, "frequent-shingles")
    return (
        held.join(broadcast_if_small(frequent, MAX_BROADCAST_KEYS), "shingle", "left")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("is_frequent").isNull(), F.col("shingle")))).alias("rare"),
            F.sort_array(F.collect_list(F.when(F.col("is_frequent"), F.col("shingle")))).alias("frequent"),
        )
    )


def _rare_bundles(split: DataFrame) -> DataFrame:
    """``bundle, key``: texts that hold the same rare shingle and are not all linked yet.

    With all shingles in one order, rare ones first, the first one that two similar
    texts share is among the first quarter of each.
    """
    size = F.size("rare") + F.size("frequent")
    first = F.slice("rare", 1, (size - F.ceil(size * MIN_PERCENT / 100) + 1).cast("int"))
    lists = (
        split.select("key", "root", F.explode(first).alias("shingle"))
        .groupBy("shingle")
        .agg(F.sort_array(F.collect_list("key")).alias("keys"), F.min("root").alias("a"), F.max("root").alias("b"))
        .where("a != b")
    )
    keys = lists.select("keys").distinct()
    return keys.select(F.unhex(F.md5(F.array_join(F.transform("keys", F.hex), "").cast("binary"))).alias("bundle"), F.explode("keys").alias("key"))


def room(sets: list[np.ndarray], others: np.ndarray) -> np.ndarray:
    """How many other shingles a text with set i may hold to be similar to one with set j and ``others[j]`` more, none shared."""
    common = in_common(sets).astype(np.int64)
    sizes = np.array([len(s) for s in sets])
    np.fill_diagonal(common, sizes)
    return 100 * common // MIN_PERCENT - (sizes[:, None] + sizes - common) - others


def _frequent_links(split: DataFrame) -> DataFrame:
    """``a, b``: links that connect all similar texts of a crowd that share frequent shingles only.

    Of the texts with one set of frequent shingles, the one with the fewest others
    stands for all: whatever is similar to any of them is similar to it.  Each
    of the rest is linked to the text that leaves it the most room.
    """
    schema = pa.schema([("set", pa.binary()), ("a", pa.binary()), ("b", pa.binary()), ("room", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (row for batch in batches for row in rows(batch, "crowd", "x", "y", "set", "key", "others", "shingles"))
        for _, block in groupby(members, key=lambda row: row[:3]):
            *_, names, keys, others, sets = zip(*block, strict=True)
            others = np.array(others)
            left = room([np.array(s, np.int64) for s in sets], others)
            best = left.argmax(axis=1)
            out = [(names[i], None, keys[j], int(left[i, j])) for i, j in enumerate(best.tolist())]
            out += [(None, keys[i], keys[j], None) for tree in groups(left >= others[:, None]) for i, j in tree[1:]]
            yield arrow_batch(schema, list(zip(*out, strict=True)))

    mostly = split.where(100 * F.size("frequent") >= MIN_PERCENT * (F.size("rare") + F.size("frequent")))
    name = F.unhex(F.md5(F.concat_ws(",", F.hex("crowd"), F.col("frequent").cast("array<string>")).cast("binary")))
    mostly = stage(mostly.select("key", "crowd", F.size("rare").alias("others"), "frequent", name.alias("set")), "frequent-sets")
    least = mostly.groupBy("set").agg(F.min(F.struct("others", "key")).alias("_l"))
    sets = least.select("set", "_l.key", "_l.others").join(mostly.select("key", "crowd", F.col("frequent").alias("shingles")), "key")
    sets = stage(sets, "distinct-sets")
    blocks = sets.groupBy("crowd").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("n"))
    dealt = (
        sets.join(broadcast_if_small(blocks, MAX_BROADCAST_KEYS), "crowd")
        .withColumn("_own", F.pmod(F.xxhash64("set"), F.col("n")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select("crowd", F.least("_own", "_other").alias("x"), F.greatest("_own", "_other").alias("y"), "set", "key", "others", "shingles")
    )
    found = dealt.repartition("crowd", "x", "y").sortWithinPartitions("crowd", "x", "y")
    found = stage(found.mapInArrow(compare, "set binary, a binary, b binary, room long"), "frequent-links")
    widest = found.where("set is not null").groupBy("set").agg(F.max(F.struct("room", "b")).alias("_w"))
    rest = mostly.select("set", "key", "others").join(widest, "set").where(F.col("others") <= F.col("_w.room"))
    return found.where("set is null").select("a", "b").unionByName(rest.select(F.col("key").alias("a"), F.col("_w.b").alias("b")))


def _crowd_links(texts: DataFrame, docs: DataFrame, roots: DataFrame) -> DataFrame | None:
    """``a, b``: links that connect all similar texts of crowded regions beyond ``roots``; None if there is nothing to compare."""
    crowds = stage(_crowds(texts, roots), "parted-crowds")
    if crowds.isEmpty():
        return None
    sets = stage(_sets(docs, crowds.select("key")), "crowd-sets")
    split = stage(_split_sets(sets).join(crowds, "key"), "split-sets")
    return _links(stage(_rare_bundles(split), "rare-bundles"), sets).unionByName(_frequent_links(split))


def near_copies(docs: DataFrame) -> DataFrame:
    """The group of near copies that each document belongs to.

    One row per row of ``docs``: ``doc_id``, ``key`` (of its text), ``n_shingles``,
    ``component_id`` (the smallest doc_id of all documents linked to it, directly
    or through others) and ``kept`` (whether it stays for the group: the text with the
    smallest doc_id, then the smallest key).  Words are parted
    by ASCII white space, with A-Z in lower case.  A text of fewer than five words
    is one shingle.  Null and blank texts have none and are linked with nothing,
    equal texts always are.  Rows that repeat both doc_id and text of a kept one are all kept.
    """
    read = stage(_signatures(docs), "signatures")
    texts = read.where("n_shingles > 0").select("key", "slots").dropDuplicates(["key"])
    bundles = stage(_bundles(texts), "bundles")
    links = stage(_links(bundles, _sets(docs, bundles.select("key").distinct())), "links")
    roots = connected_components(links).withColumnRenamed("node", "key")
    more = _crowd_links(texts, docs, roots)
    if more is not None:
        roots = connected_components(links.unionByName(more)).withColumnRenamed("node", "key")
    members = read.select("doc_id", "key", "n_shingles").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = members.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("_first"))
    blank = F.col("n_shingles") == 0
    component = F.when(blank, F.col("doc_id")).otherwise(F.col("_first.doc_id"))
    kept = blank | (F.col("doc_id").eqNullSafe(F.col("_first.doc_id")) & (F.col("key") == F.col("_first.key")))
    return members.join(smallest, "root").select(
        "doc_id", "key", "n_shingles", component.alias("component_id"), kept.alias("kept")
    )


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its group of near copies and whether it stays for the group."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet")).drop("key")
