"""Iterative graph algorithms as DataFrame loops.

Every round is a join and an aggregation.  Round results are written to the
reliable checkpoint folder (``spark.checkpoint.dir``), every round or, for
PageRank, every few rounds with the rounds in between cached, so the plan does
not grow with the number of rounds and a lost executor recomputes at most a few
rounds.  Convergence tests are single aggregated scalars returned to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import by_key, cut_lineage, laid_out, release, stage

# Edges whose source lies in one block of nodes, on average.
EDGES_AT_ONCE = 1 << 18


def _lay_out(key: tuple, nodes: pa.Table, edges: pa.Table) -> pa.Table:
    """A block's nodes and edges, and the nodes that it will send values to in each block (``to``)."""
    ids = np.sort(nodes.column("id").to_numpy())
    to, dst = (edges.column(c).to_numpy() for c in ("to", "dst"))
    order = np.lexsort((dst, to))
    to, dst = to[order], dst[order]
    new = np.ones(len(to), bool)
    new[1:] = (to[1:] != to[:-1]) | (dst[1:] != dst[:-1])
    src = np.searchsorted(ids, edges.column("src").to_numpy()[order]).astype("int32")
    place = (np.cumsum(new) - 1).astype("int32")
    blocks, starts = np.unique(to[new], return_index=True)
    own = key[0].as_py()
    rows = [(own, -1, ids.tobytes(), src.tobytes(), place.tobytes(), blocks.tobytes(), starts.tobytes())]
    rows += [(int(t), own, part.tobytes(), b"", b"", b"", b"") for t, part in zip(blocks, np.split(dst[new], starts[1:]))]
    return pa.table(dict(zip(("block", "sender", "ids", "src", "place", "blocks", "starts"), map(list, zip(*rows)))))


def _received(rows: pa.Table, column: str, kind: str) -> np.ndarray:
    """What all blocks sent, in the order of their numbers."""
    rows = rows.filter(pc.greater_equal(rows.column("sender"), 0)).sort_by("sender")
    return np.frombuffer(b"".join(rows.column(column).to_pylist()), kind)


def _find_slots(rows: pa.Table) -> pa.Table:
    """The block's own row with ``slots``: which of its nodes each value it receives is for."""
    own = rows.filter(pc.equal(rows.column("sender"), -1))
    ids = np.frombuffer(own.column("ids")[0].as_py(), "int64")
    slots = np.searchsorted(ids, _received(rows, "ids", "int64")).astype("int32")
    return own.drop_columns(["sender"]).append_column("slots", pa.array([slots.tobytes()], pa.binary()))


def _pass_on(damping: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One round of a block: its new values from those it received, and the shares of these for other blocks."""

    def step(links: pa.Table, sent: pa.Table) -> pa.Table:
        block = links.column("block")[0].as_py()
        size = len(links.column("ids")[0].as_py()) // 8
        src, place, slots = (np.frombuffer(links.column(c)[0].as_py(), "int32") for c in ("src", "place", "slots"))
        blocks, starts = (np.frombuffer(links.column(c)[0].as_py(), "int64") for c in ("blocks", "starts"))
        before, y = np.zeros(size), np.ones(size)
        if len(sent):
            before = np.frombuffer(sent.filter(pc.equal(sent.column("sender"), -1)).column("shares")[0].as_py())
            y += damping * np.bincount(slots, _received(sent, "shares", "float64"), size)
        shares = np.bincount(place, (y / np.maximum(np.bincount(src, minlength=size), 1))[src])
        parts = np.split(shares, starts[1:]) if len(starts) else []
        n = len(parts)
        return pa.table({
            "block": pa.array([block, *blocks.tolist()], pa.int64()),
            "sender": pa.array([-1] + [block] * n, pa.int64()),
            "shares": pa.array([y.tobytes()] + [part.tobytes() for part in parts], pa.binary()),
            "change": pa.array([np.abs(y - before).sum()] + [0.0] * n),
            "total": pa.array([y.sum()] + [0.0] * n),
        })

    return step


def _values(links: pa.Table, sent: pa.Table) -> pa.Table:
    """``id, y`` of a block's nodes."""
    own = sent.filter(pc.equal(sent.column("sender"), -1))
    return pa.table({"id": np.frombuffer(links.column("ids")[0].as_py(), "int64"), "y": np.frombuffer(own.column("shares")[0].as_py())})


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 1000,
    checkpoint_every: int = 8,
    check_every: int = 2,
) -> DataFrame:
    """``id, rank``: PageRank with dangling mass spread evenly over all nodes.

    ``nodes`` holds distinct ``id``; ``edges`` distinct ``src, dst`` between nodes.
    The fixed point of rank = (1 - d)/N + d (M rank + D/N), with M the column-
    stochastic link matrix and D the rank of nodes without out-links, adds the
    same scalar to every node, so rank = y / sum(y) with y = 1 + d M y.  That
    iteration needs no per-round global scalar and, on an acyclic citation
    graph, stops changing after as many rounds as the longest citation chain.
    Iterates until the L1 change of y over one round, relative to its sum, is
    below ``tol``; the change is tested every ``check_every`` rounds, so rounds
    in between run in the same Spark job as the test.

    Nodes are dealt into blocks that keep their out-links as arrays.  In a round
    each block sends every other one array of shares, whose order was agreed on
    before, so neither links nor ids move again.
    """
    edges = stage(edges.select(F.col("src").cast("long"), F.col("dst").cast("long")), "links")
    nodes = nodes.select(F.col("id").cast("long"))
    n_blocks = edges.count() // EDGES_AT_ONCE + 1

    def block(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n_blocks))

    by_block = nodes.withColumn("block", block("id")).groupBy("block")
    leaving = edges.select(block("src").alias("block"), "src", block("dst").alias("to"), "dst").groupBy("block")
    binaries = "src binary, place binary, blocks binary, starts binary"
    asked = by_block.cogroup(leaving).applyInArrow(_lay_out, f"block long, sender long, ids binary, {binaries}")
    links = asked.groupBy("block").applyInArrow(_find_slots, f"block long, ids binary, {binaries}, slots binary")
    links = laid_out(links, "block")
    step, schema = _pass_on(damping), "block long, sender long, shares binary, change double, total double"
    sent = edges.sparkSession.createDataFrame([], schema)
    # Cached rounds, released once a later one has been tested.
    held: list[DataFrame] = []
    for round_no in range(1, max_rounds + 1):
        sent = links.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(step, schema)
        sent = cut_lineage(sent) if round_no % checkpoint_every == 0 else sent.persist()
        held.append(sent)
        if round_no % check_every and round_no < max_rounds:
            continue
        change, total = sent.agg(F.sum("change"), F.sum("total")).first()
        for frame in held[:-1]:
            frame.unpersist()
        held = [sent]
        if total is None or change <= tol * total:
            break
    else:
        raise RuntimeError("ranks did not settle within max_rounds")
    found = links.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(_values, "id long, y double")
    found = stage(found.select("id", (F.col("y") / F.lit(total or 1.0)).alias("rank")), "ranks")
    links.unpersist()
    sent.unpersist()
    release(edges)
    return found


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node of each component, for every node with a link.

    ``links`` holds pairs of nodes in its first two columns; links to oneself and
    nulls are ignored.  Every round points each node's larger neighbours to its
    smallest one, then each node and its smaller neighbours to theirs (large star
    and small star), which shortens long chains by a factor each time.  It ends
    when a round changes nothing: all nodes then point straight to their root.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges = stage(edges, "components")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())

    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = stage(large.distinct(), "components")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        smaller = large.join(least, "node").where(F.col("root") != F.col("least"))
        small = least.select("node", F.col("least").alias("root")).unionByName(
            smaller.select(F.col("root").alias("node"), F.col("least").alias("root"))
        )
        small = stage(small.distinct(), "components")
        release(edges, large)
        edges, after = small, state(small)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)


def min_label_components(links: DataFrame, node: str, hub: str) -> DataFrame:
    """``node, component_id``: the smallest node key connected through shared hubs.

    Nodes are linked when they share a hub (authors sharing a work).  Linking
    every node of a hub to the hub's smallest one connects the same nodes, so no
    node pairs are generated.
    """
    links = stage(links.select(F.col(node).alias("_n"), F.col(hub).alias("_h")).distinct(), "hubs")
    least = links.groupBy("_h").agg(F.min("_n").alias("_least"))
    roots = connected_components(links.join(least, "_h").select("_n", "_least"))
    nodes = links.select("_n").distinct()
    return nodes.join(roots, F.col("_n") == F.col("node"), "left").select(
        F.col("_n").alias(node), F.coalesce("root", "_n").alias("component_id")
    )


def bfs_levels(edges: DataFrame, sources: DataFrame, src: str, dst: str, max_rounds: int = 100_000) -> DataFrame:
    """``node, level``: fewest edge hops from any source node (sources have level 0).

    ``edges`` are followed from ``src`` to ``dst``; each round expands only the
    newest frontier and drops nodes already reached.
    """
    edges = laid_out(edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).distinct(), "_s")
    frontier = cut_lineage(sources.select(F.col(sources.columns[0]).alias("node")).distinct())
    seen = frontier.withColumn("level", F.lit(0))
    level = 0
    while level < max_rounds:
        level += 1
        reached = edges.join(by_key(frontier), F.col("node") == F.col("_s")).select(F.col("_d").alias("node")).distinct()
        fresh = cut_lineage(reached.join(by_key(seen), "node", "left_anti"))
        if fresh.isEmpty():
            edges.unpersist()
            return seen
        seen = cut_lineage(seen.unionByName(fresh.withColumn("level", F.lit(level))))
        frontier = fresh
    raise RuntimeError("the search did not end within max_rounds")


def label_propagation(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id, label``: community labels by synchronous label propagation.

    Every node takes the label most frequent among its neighbours (ties to the
    smallest label), starting from its own id, until labels settle.  On an
    undirected graph this always ends in labels that stay or in two that
    alternate; a node that alternates gets the smaller of its two.
    """
    undirected = stage(
        edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst")).distinct(),
        "links",
    )

    def state(df: DataFrame) -> int | None:
        return df.agg(F.sum(F.xxhash64("id", "label").cast("decimal(38,0)"))).first()[0]

    before = stage(nodes.select("id", F.col("id").alias("label")), "labels")
    labels, states = before, [None, state(before)]
    while True:
        votes = (
            undirected.join(labels.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"), "label")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        best = votes.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("label"))).alias("b"))
        new = labels.join(best.select("id", F.col("b.label").alias("nl")), "id", "left").select(
            "id", F.coalesce("nl", "label").alias("label")
        )
        new = stage(new, "labels")
        states.append(state(new))
        if states[-1] in states[-3:-1]:
            release(undirected)
            return new.join(labels.withColumnRenamed("label", "_old"), "id").select(
                "id", F.least("label", "_old").alias("label")
            )
        if before is not labels:
            release(before)
        before, labels = labels, new
