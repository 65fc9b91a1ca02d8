"""Monitoring of countries, institutions and stored figures.

Each job reduces links to distinct work, author or institution keys first and
aggregates with partial sums, so no task gathers all works of a hot country,
institution or author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..runtime import broadcast_if_small
from ..sources.snapshot import Snapshot, read_table
from .base import DIMENSION_ROWS, author_works, authorship_keys, distinct_edges, with_citing, work_fields, work_years


def institution_countries(institutions: DataFrame) -> DataFrame:
    """``institution_id, country_code`` of institutions with a country, broadcast after a size check."""
    found = institutions.where(F.col("country_code").isNotNull() & F.col("id").isNotNull())
    return broadcast_if_small(found.select(F.col("id").alias("institution_id"), "country_code").distinct(), DIMENSION_ROWS)


def author_country_moves(spark: SparkSession, root: str) -> DataFrame:
    """Researchers who left one country for another, by the year in which the new one first shows.

    An author's countries of a year are compared with those of the active year
    before it; a country kept in both years is neither left nor entered.
    """
    snap = Snapshot(spark, root)
    keys = authorship_keys(snap["works_authorships"]).where(F.col("author_id").isNotNull())
    places = keys.join(institution_countries(snap["institutions"]), "institution_id").join(
        work_years(snap["works"]), "work_id"
    )
    # An author has at most as many countries a year as the world has.
    active = places.groupBy("author_id", "year").agg(F.collect_set("country_code").alias("now"))
    before = F.lag("now").over(Window.partitionBy("author_id").orderBy("year"))
    moves = (
        active.withColumn("before", before)
        .select("author_id", "year", "now", "before", F.explode(F.array_except("before", "now")).alias("from_country"))
        .select("author_id", "year", "from_country", F.explode(F.array_except("now", "before")).alias("to_country"))
    )
    counts = moves.groupBy("from_country", "to_country", "year").agg(F.count(F.lit(1)).alias("n_authors"))
    return counts.select("from_country", "to_country", "year", "n_authors")


def open_access_by_country(spark: SparkSession, root: str) -> DataFrame:
    """How each country's yearly works divide into open-access statuses; a joint work counts in each country."""
    snap = Snapshot(spark, root)
    keys = authorship_keys(snap["works_authorships"]).select("work_id", "institution_id")
    countries = keys.join(institution_countries(snap["institutions"]), "institution_id").select("work_id", "country_code")
    status = read_table(spark, root, "works_open_access").select("work_id", "oa_status").distinct()
    works = countries.distinct().join(work_years(snap["works"]).distinct(), "work_id").join(status, "work_id", "left")
    counts = works.groupBy("country_code", "year", "oa_status").agg(F.count(F.lit(1)).alias("n_works"))
    total = F.sum("n_works").over(Window.partitionBy("country_code", "year"))
    return counts.withColumn("share", F.col("n_works") / total)


def institution_top_cited_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each institution's works among the tenth most cited of their field and year.

    A joint work is divided evenly between its institutions.  Ranks come from a
    histogram of citation counts per field and year, not from sorting its works.
    """
    snap = Snapshot(spark, root)
    works = work_years(snap["works"]).distinct().join(work_fields(snap["works_concepts"], snap["concepts"]), "work_id")
    works = with_citing(works, snap["works_referenced_works"])
    same = Window.partitionBy("field_id", "year")
    higher = F.sum("n").over(same.orderBy(F.desc("n_citing")).rowsBetween(Window.unboundedPreceding, -1))
    histogram = (
        works.groupBy("field_id", "year", "n_citing").agg(F.count(F.lit(1)).alias("n"))
        .withColumns({"higher": F.coalesce(higher, F.lit(0)), "total": F.sum("n").over(same)})
        .where((F.col("n_citing") > 0) & (F.col("higher") * 10 < F.col("total")))
        .select("field_id", "year", "n_citing", F.lit(True).alias("top"))
    )
    owners = authorship_keys(snap["works_authorships"]).where(F.col("institution_id").isNotNull())
    owners = owners.select("work_id", "institution_id").distinct()
    parts = owners.groupBy("work_id").agg((F.lit(1.0) / F.count(F.lit(1))).alias("part"))
    scored = works.join(histogram, ["field_id", "year", "n_citing"], "left").join(parts, "work_id").join(owners, "work_id")
    return (
        scored.groupBy("institution_id")
        .agg(
            F.count(F.lit(1)).alias("n_works"),
            F.sum("part").alias("works_fraction"),
            F.sum(F.when(F.col("top"), F.col("part")).otherwise(0.0)).alias("top_fraction"),
        )
        .withColumn("top_share", F.col("top_fraction") / F.col("works_fraction"))
    )


def yearly_counts_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored yearly works and citations of every author beside figures recomputed from the links.

    Citations are counted per cited work and year before they meet its authors.
    """
    snap = Snapshot(spark, root)
    links = author_works(snap["works_authorships"])
    years = work_years(snap["works"]).distinct()
    cited = (
        distinct_edges(snap["works_referenced_works"]).join(years, "work_id")
        .groupBy(F.col("referenced_work_id").alias("work_id"), "year").agg(F.count(F.lit(1)).alias("n"))
    )
    none, zero = F.lit(None).cast("int"), F.lit(0).cast("bigint")

    def figures(df: DataFrame, works_stored=none, works_found=zero, citations_stored=none, citations_found=zero) -> DataFrame:
        return df.select(
            "author_id", "year", works_stored.alias("works_stored"), works_found.alias("works_found"),
            citations_stored.alias("citations_stored"), citations_found.alias("citations_found"),
        )

    stored = read_table(spark, root, "authors_counts_by_year")
    rows = (
        figures(stored, works_stored=F.col("works_count"), citations_stored=F.col("cited_by_count"))
        .unionByName(figures(links.join(years, "work_id"), works_found=F.lit(1).cast("bigint")))
        .unionByName(figures(links.join(cited, "work_id"), citations_found=F.col("n")))
    )
    return rows.groupBy("author_id", "year").agg(
        F.max("works_stored").alias("works_stored"), F.sum("works_found").alias("works_found"),
        F.max("citations_stored").alias("citations_stored"), F.sum("citations_found").alias("citations_found"),
    )


_KEY = r"TRY_CAST(NULLIF(regexp_extract({c}, '(?:^|/)[WACIV]?([0-9]+)$', 1), '') AS BIGINT)"
_AUTHOR, _INSTITUTION = _KEY.format(c="author_id"), _KEY.format(c="institution_id")

AUTHOR_COUNTRY_MOVES_SQL = f"""
WITH k AS (SELECT work_id, {_AUTHOR} AS a, {_INSTITUTION} AS i FROM works_authorships),
c AS (
  SELECT DISTINCT k.a, w.publication_year AS y, n.country_code AS c
  FROM k JOIN institutions n ON n.id = k.i JOIN works w ON w.id = k.work_id
  WHERE k.a IS NOT NULL AND n.country_code IS NOT NULL AND w.publication_year IS NOT NULL
),
p AS (SELECT a, y, lag(y) OVER (PARTITION BY a ORDER BY y) AS q FROM (SELECT DISTINCT a, y FROM c))
SELECT o.c AS from_country, n.c AS to_country, p.y AS year, count(DISTINCT p.a) AS n_authors
FROM p JOIN c o ON o.a = p.a AND o.y = p.q JOIN c n ON n.a = p.a AND n.y = p.y
WHERE NOT EXISTS (SELECT 1 FROM c x WHERE x.a = p.a AND x.y = p.y AND x.c = o.c)
  AND NOT EXISTS (SELECT 1 FROM c x WHERE x.a = p.a AND x.y = p.q AND x.c = n.c)
GROUP BY ALL
"""

OPEN_ACCESS_BY_COUNTRY_SQL = f"""
WITH c AS (
  SELECT DISTINCT k.work_id, n.country_code, w.publication_year AS year
  FROM (SELECT work_id, {_INSTITUTION} AS i FROM works_authorships) k
  JOIN institutions n ON n.id = k.i JOIN works w ON w.id = k.work_id
  WHERE n.country_code IS NOT NULL AND w.publication_year IS NOT NULL
),
s AS (
  SELECT country_code, year, oa_status, count(DISTINCT c.work_id) AS n_works
  FROM c LEFT JOIN works_open_access o ON o.work_id = c.work_id GROUP BY ALL
)
SELECT *, n_works / sum(n_works) OVER (PARTITION BY country_code, year) AS share FROM s
"""

INSTITUTION_TOP_CITED_SHARE_SQL = f"""
WITH f AS (
  SELECT DISTINCT ON (t.work_id) t.work_id, t.concept_id
  FROM works_concepts t JOIN concepts c ON c.id = t.concept_id AND c.level = 0
  WHERE t.score IS NOT NULL ORDER BY t.work_id, t.score DESC, t.concept_id
),
n AS (SELECT referenced_work_id AS id, count(DISTINCT work_id) AS n FROM works_referenced_works GROUP BY 1),
w AS (
  SELECT u.id, f.concept_id, u.publication_year AS y, coalesce(n.n, 0) AS n
  FROM (SELECT DISTINCT id, publication_year FROM works WHERE publication_year IS NOT NULL) u
  JOIN f ON f.work_id = u.id LEFT JOIN n ON n.id = u.id
),
r AS (
  SELECT id, n > 0 AND 10 * (rank() OVER (PARTITION BY concept_id, y ORDER BY n DESC) - 1)
         < count(*) OVER (PARTITION BY concept_id, y) AS top FROM w
),
i AS (SELECT DISTINCT work_id, {_INSTITUTION} AS i FROM works_authorships WHERE {_INSTITUTION} IS NOT NULL),
p AS (SELECT work_id, i, 1.0::DOUBLE / count(*) OVER (PARTITION BY work_id) AS part FROM i)
SELECT p.i AS institution_id, count(*) AS n_works, sum(part) AS works_fraction,
       sum(CASE WHEN top THEN part ELSE 0 END) AS top_fraction,
       sum(CASE WHEN top THEN part ELSE 0 END) / sum(part) AS top_share
FROM p JOIN r ON r.id = p.work_id GROUP BY 1
"""

YEARLY_COUNTS_AUDIT_SQL = f"""
WITH l AS (SELECT DISTINCT {_AUTHOR} AS a, work_id AS w FROM works_authorships WHERE {_AUTHOR} IS NOT NULL),
y AS (SELECT DISTINCT id, publication_year AS y FROM works WHERE publication_year IS NOT NULL),
e AS (SELECT DISTINCT work_id, referenced_work_id FROM works_referenced_works),
u AS (
  SELECT author_id, year, works_count AS ws, 0 AS wf, cited_by_count AS cs, 0 AS cf FROM authors_counts_by_year
  UNION ALL SELECT a, y, NULL, 1, NULL, 0 FROM l JOIN y ON y.id = l.w
  UNION ALL SELECT a, y, NULL, 0, NULL, 1 FROM l JOIN e ON e.referenced_work_id = l.w JOIN y ON y.id = e.work_id
)
SELECT author_id, year, max(ws) AS works_stored, sum(wf)::BIGINT AS works_found,
       max(cs) AS citations_stored, sum(cf)::BIGINT AS citations_found
FROM u GROUP BY 1, 2
"""
