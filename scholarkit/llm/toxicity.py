"""Toxicity scores by logistic regression over hashed word n-grams.

A text's features are its words, its word pairs and its pairs with one word
between them, each hashed to 32 bits and either present or not.  The weights are
learned online by FTRL-proximal: every feature has a learning rate of its own,
and the L1 term keeps at zero each weight without enough evidence.  What is left
is a short table that goes to every executor.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import arrow_batch, rows
from .workers import kept

# Labelled documents that a model is fitted on at most; they are chosen by a hash of the id.
TRAINING_DOCS = 10_000
EPOCHS = 5
# Learning rate numerator and offset, L1 and L2 strengths.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 1.0
# How much more a toxic example counts than another one, as there are far fewer of them.
TOXIC_WEIGHT = 5.0
# Word hashes that a worker remembers.
MAX_KNOWN_WORDS = 300_000

_WORD = re.compile(r"\w+")
_PAIR, _SKIP = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)


class Features:
    """Hashed features of texts, remembering the hashes of words."""

    def __init__(self) -> None:
        self.words: dict[str, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of all words, adjacent pairs and pairs one word apart, repeats included."""
        words = _WORD.findall((text or "").lower())
        known = self.words
        try:
            h = np.fromiter(map(known.__getitem__, words), np.uint32, len(words))
        except KeyError:
            if len(known) > MAX_KNOWN_WORDS:
                known.clear()
            known.update((w, crc32(w.encode("utf-8", "surrogatepass"))) for w in set(words))
            h = np.fromiter(map(known.__getitem__, words), np.uint32, len(words))
        return np.concatenate([h, _mixed(h[:-1], h[1:], _PAIR), _mixed(h[:-2], h[2:], _SKIP)])


def _mixed(first: np.ndarray, second: np.ndarray, factor: np.uint32) -> np.ndarray:
    x = (first ^ (first >> np.uint32(15))) * factor + second
    return (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE3D)


def _numbered(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, and each feature's place among them, from 1 on.

    There are millions, so each is sorted together with where it stood, in one array.
    """
    keyed = features.astype(np.uint64) << np.uint64(32)
    keyed |= np.arange(len(features), dtype=np.uint32)
    keyed.sort()
    stood = keyed.astype(np.uint32)
    keyed >>= np.uint64(32)
    new = np.append(True, keyed[1:] != keyed[:-1])
    names = keyed[new].astype(np.uint32)
    del keyed
    places = np.empty(len(features), dtype=np.int32)
    places[stood] = np.cumsum(new, dtype=np.int32)
    return names, places


def fit_ftrl(
    examples: list[np.ndarray],
    labels: list[int],
    epochs: int = EPOCHS,
    alpha: float = ALPHA,
    beta: float = BETA,
    l1: float = L1,
    l2: float = L2,
    toxic_weight: float = TOXIC_WEIGHT,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature hashes in ascending order, their non-zero weights, and the intercept.

    ``examples`` hold distinct hashes.  The intercept is learned as one more
    feature, present everywhere and free of the L1 term.
    """
    if not examples:
        return np.zeros(0, np.uint32), np.zeros(0), 0.0
    names, places = _numbered(np.concatenate(examples))
    places = np.split(places, np.cumsum([len(e) for e in examples])[:-1])
    z, n = np.zeros(len(names) + 1), np.zeros(len(names) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at > 0, l1, 0.0)
        pull = np.sign(z[at]) * penalty - z[at]
        return np.where(np.abs(z[at]) > penalty, pull / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(places)):
            at = np.append(places[i], 0)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            gradient *= toxic_weight if labels[i] else 1.0
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient**2
    found = np.flatnonzero((z[1:] > l1) | (z[1:] < -l1))
    return names[found], weights(found + 1), float(weights(np.zeros(1, dtype=np.int64))[0])


def learn(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> DataFrame:
    """``feature, weight`` learned from labelled documents; the intercept has a null feature.

    ``labels`` has ``doc_id`` and ``toxic``; null labels do not count, and a
    doc_id with several labels takes the one that most of its rows give (a tie
    counts as toxic).  At most ``max_docs`` documents are used, chosen by a hash
    of the id.  No labelled document gives an intercept of 0 and no weights.
    """
    schema = pa.schema([("feature", pa.int64()), ("weight", pa.float64())])
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg((F.avg("toxic") >= 0.5).cast("int").alias("_toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = kept("features", Features)
        for batch in batches:
            out = [(i, t, np.unique(hashed.of(x)).tobytes()) for i, t, x in rows(batch, "doc_id", "_toxic", "text")]
            yield arrow_batch(hashes, list(zip(*out, strict=True)) or [[], [], []])

    hashes = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32()), ("features", pa.binary())])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [row for batch in batches for row in rows(batch, "doc_id", "toxic", "features")]
        examples.sort()  # the same model whatever order the rows arrive in
        names, weights, intercept = fit_ftrl([np.frombuffer(e[2], np.uint32) for e in examples], [e[1] for e in examples])
        yield arrow_batch(schema, [[None, *names.tolist()], [intercept, *weights.tolist()]])

    return (
        texts.select(F.col("doc_id").cast("long"), "_toxic", "text")
        .mapInArrow(features, "doc_id long, toxic int, features binary")
        .repartition(1)  # at most max_docs rows
        .mapInArrow(train, "feature long, weight double")
    )


def score(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``docs`` with ``score``: the probability that each whole text is toxic.

    Null and empty texts get the probability of a text without features.  A
    column of ``docs`` named score is replaced.
    """
    # The L1 term leaves a few thousand features at most in a model of max_docs documents.
    learned = model.toPandas()
    intercept = float(learned.weight[learned.feature.isna()].sum())
    learned = learned.dropna().sort_values("feature")
    names, weights = learned.feature.to_numpy(np.uint32), learned.weight.to_numpy(np.float64)
    # Most features have no weight; a look at 16 of their bits rules out nearly all of them.
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[names & np.uint32(0xFFFF)] = True
    shared = docs.sparkSession.sparkContext.broadcast((names, weights, maybe))

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names, weights, maybe = shared.value
        hashed = kept("features", Features)

        def total(text: str | None) -> float:
            found = hashed.of(text)
            found = np.unique(found[maybe[found & np.uint32(0xFFFF)]])
            return float(weights[np.isin(names, found, assume_unique=True)].sum())

        for texts in batches:
            logits = np.array([total(t) for t in texts], dtype=float) + intercept
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -35, 35))))

    others = docs.drop("score")
    return others.withColumn("score", probability("text"))


def held_out(doc_id: Column) -> Column:
    """Documents kept for testing: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted``, learned from the labels of the documents not held out."""
    docs = docs.withColumn("held_out", held_out(F.col("doc_id")))
    model = learn(docs.where("not held_out"), labels)
    return score(docs, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return scored(docs, spark.read.parquet(f"{root}/labels.parquet")).select("doc_id", "held_out", "score", "predicted")
