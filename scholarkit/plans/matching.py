"""Works that an outside publication list describes by title and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _word_hashes(title: str) -> Column:
    """A hash of each word of ``title``, whatever its case and the white space around it."""
    words = F.filter(F.split(title, r"(?U)\s+", -1), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(F.upper(w)))


def _all_words(hashes: str) -> Column:
    """One hash of all words, in any order.  Taking a word's hash out again is the same operation."""
    return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda total, h: total.bitwiseXOR(h))


def match_publication_list(lines: DataFrame, works: DataFrame) -> DataFrame:
    """``line_id, work_id``: the work that each line of a publication list describes, or NULL.

    ``lines`` has line_id, text and year; ``works`` has id, title and publication_year.
    A line may give all words of the title or all but one, in any case and spacing,
    and a year that is one off.  A complete title counts before one that lacks a
    word, then the nearer year.  A line that fits several works equally well gets none.

    Every work is found by the hash of its title and of the title without each word,
    so lines and works meet by equal keys only.  Works with equal keys and years are
    counted before that, and equal lines are looked up once, so titles that
    thousands of works share pair up no more rows than others.
    """
    titles = works.where("publication_year IS NOT NULL").select("id", "publication_year", _word_hashes("title").alias("_h"))
    titles = titles.where(F.size("_h") > 0).withColumn("_all", _all_words("_h"))
    shorter = F.transform(F.array_distinct("_h"), lambda h: F.struct(F.col("_all").bitwiseXOR(h).alias("key"), (F.size("_h") - 1).alias("n_words"), F.lit(1).alias("missing")))
    whole = F.array(F.struct(F.col("_all").alias("key"), F.size("_h").alias("n_words"), F.lit(0).alias("missing")))
    keyed = titles.select("id", "publication_year", F.explode(F.concat(whole, shorter)).alias("_k")).where("_k.n_words > 0")
    known = keyed.groupBy("_k.key", "_k.n_words", "_k.missing", "publication_year").agg(
        F.min("id").alias("work_id"), F.count("*").alias("n_works")
    )

    read = lines.select("line_id", "year", _word_hashes("text").alias("_h"))
    read = read.select("line_id", "year", _all_words("_h").alias("key"), F.size("_h").alias("n_words"))
    asked = read.where("year IS NOT NULL AND n_words > 0").select("key", "n_words", "year").distinct()
    asked = asked.withColumn("publication_year", F.explode(F.array(F.col("year"), F.col("year") - 1, F.col("year") + 1)))
    rank = F.struct("missing", F.abs(F.col("year") - F.col("publication_year")).alias("years_off"))
    met = asked.join(known, ["key", "n_words", "publication_year"]).withColumn("_rank", rank)
    by_rank = met.groupBy("key", "n_words", "year", "_rank").agg(F.sum("n_works").alias("n_works"), F.min("work_id").alias("work_id"))
    best = by_rank.groupBy("key", "n_words", "year").agg(F.min(F.struct("_rank", "n_works", "work_id")).alias("_best"))
    single = best.where("_best.n_works = 1").select("key", "n_words", "year", "_best.work_id")
    return read.join(single, ["key", "n_words", "year"], "left").select("line_id", "work_id")
