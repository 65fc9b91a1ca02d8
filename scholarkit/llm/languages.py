"""Language identification by rank-order profiles.

A language's profile lists its most frequent letter n-grams (one to three
characters, words padded with blanks) in order.  A document is given the language
whose profile its own most frequent n-grams are least out of place in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .batches import arrow_batch, rows

PROFILE_SIZE = 400
# Distinct words a task counts before it passes their n-grams on.
MAX_COUNTED_WORDS = 200_000
# Distinct words whose n-grams a worker remembers while it labels documents.
MAX_KNOWN_WORDS = 300_000
# Letters in a row from which on a text's n-grams are counted without remembering its words,
# as in scripts that put no space between words.
LONG_WORD = 50
# Characters a task counts before it passes their n-grams on.
MAX_COUNTED_CHARS = 1 << 23
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> Counter:
    """How often each word occurs, in lower case; signs like fractions are no letters and make no word."""
    found = Counter(_WORD.findall((text or "").lower()))
    for word in [w for w in found if not w.isalpha() and not any(map(str.isalpha, w))]:
        del found[word]
    return found


def ngrams(word: str) -> list[str]:
    """The one- to three-character pieces of a word with a blank at either end, the lone blank left out."""
    padded = f" {word} "
    return [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1) if n > 1 or padded[i] != " "]


def profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``lang, rank, ngram``: the most frequent n-grams of every language, from all given documents.

    Rows whose text or lang is null are left out; ties go to the smaller n-gram.
    """
    schema = pa.schema([("lang", pa.string()), ("ngram", pa.string()), ("n", pa.int64())])

    def counted(words: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in words.items():
            grams: Counter = Counter()
            for word, n in counts.items():
                for gram in ngrams(word):
                    grams[gram] += n
            yield arrow_batch(schema, [[lang] * len(grams), list(grams), list(grams.values())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        chars = 0
        for batch in batches:
            for lang, text in rows(batch, "lang", "text"):
                words.setdefault(lang, Counter()).update(words_of(text))
                chars += len(text)
                if len(words[lang]) > MAX_COUNTED_WORDS or chars > MAX_COUNTED_CHARS:
                    yield from counted(words)
                    words, chars = {}, 0
        yield from counted(words)

    known = docs.select("lang", "text").where("lang is not null and text is not null")
    counts = known.mapInArrow(task, "lang string, ngram string, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    return counts.select("lang", place.alias("rank"), "ngram").where(F.col("rank") <= size)


class Labeller:
    """Assigns the nearest of a few language profiles, each an ordered list of n-grams."""

    def __init__(self, langs: dict[str, list[str]], size: int = PROFILE_SIZE):
        self.langs, self.size = sorted(langs), size
        self.places = [{g: i for i, g in enumerate(langs[lang])} for lang in self.langs]
        self.grams: dict[str, int] = {}  # n-gram -> its column in ``ranks``
        self.names: list[str] = []
        self.ranks = np.zeros((len(self.langs), 0), dtype=np.int64)
        self.ties = np.zeros(0, dtype=np.int64)  # orders n-grams of equal counts alike in every worker
        self.words: dict[str, np.ndarray] = {}

    def _columns(self, word: str) -> np.ndarray:
        found = []
        for gram in ngrams(word):
            if gram not in self.grams:
                self.grams[gram] = len(self.names)
                self.names.append(gram)
            found.append(self.grams[gram])
        return np.array(found)

    def label(self, text: str | None) -> tuple[str, float]:
        """The language and a score in 0..1: how little of the greatest distance is used up."""
        words = words_of(text)
        if not words or not self.langs:
            return UNDETERMINED, 0.0
        if max(map(len, words)) > LONG_WORD:
            return self._label_directly(words)
        if len(self.words) > MAX_KNOWN_WORDS:
            self.words, self.grams, self.names = {}, {}, []
            self.ranks, self.ties = np.zeros((len(self.langs), 0), dtype=np.int64), np.zeros(0, dtype=np.int64)
        for word in words:
            if word not in self.words:
                self.words[word] = self._columns(word)
        columns = [self.words[w] for w in words]
        weights = np.repeat(np.fromiter(words.values(), np.int64), [len(c) for c in columns])
        counts = np.bincount(np.concatenate(columns), weights=weights, minlength=len(self.names))
        new = self.names[self.ranks.shape[1] :]
        if new:
            self.ranks = np.hstack([self.ranks, np.array([[places.get(g, -1) for g in new] for places in self.places])])
            self.ties = np.append(self.ties, [crc32(g.encode()) for g in new])
        present = np.flatnonzero(counts)
        top = present[np.lexsort((self.ties[present], -counts[present]))[: self.size]]
        ranks = self.ranks[:, top]
        distances = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(distances.argmin())
        return self.langs[best], float(1 - distances[best] / (self.size * len(top)))

    def _label_directly(self, words: Counter) -> tuple[str, float]:
        """What :meth:`label` returns, without adding anything to the tables."""
        counts: Counter = Counter()
        for word, n in words.items():
            for gram in ngrams(word):
                counts[gram] += n
        top = sorted(counts, key=lambda g: (-counts[g], crc32(g.encode())))[: self.size]
        distances = [sum(abs(places[g] - i) if g in places else self.size for i, g in enumerate(top)) for places in self.places]
        best = distances.index(min(distances))
        return self.langs[best], 1 - distances[best] / (self.size * len(top))


def label_languages(docs: DataFrame, learned: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, by profiles as :func:`profiles` returns them.

    Null texts, texts without a letter, and all texts when no profile is known
    get ``und`` and 0.  Equal distances go to the language first in the alphabet.
    Columns of ``docs`` named like the two results are replaced.
    """
    spark = docs.sparkSession
    # A few hundred rows per language.
    langs: dict[str, list[str]] = {}
    for row in learned.orderBy("lang", "rank").collect():
        langs.setdefault(row.lang, []).append(row.ngram)
    shared = spark.sparkContext.broadcast(langs)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(shared.value, size)
        for texts in batches:
            yield pd.DataFrame([labeller.label(t) for t in texts], columns=["lang_pred", "score"])

    others = docs.drop("lang_pred", "score")
    return others.withColumn("_nearest", nearest("text")).select(*others.columns, "_nearest.*")


def held_out(doc_id: Column) -> Column:
    """Documents kept for testing: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by profiles learned from the documents not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    docs = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text", "lang")
    learned = profiles(docs.where("not held_out"))
    return label_languages(docs.select("doc_id", "held_out", "text"), learned).drop("text")
