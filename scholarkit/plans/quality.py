"""Load checks and data-quality reports over the twelve core tables.

Every report is one aggregation per table (or per link column), unioned into a
single job: the scans of all tables run side by side and each produces a few
rows, which are unpivoted with ``stack``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..functions.checks import doi_key, is_valid_date, is_valid_inverted_index, parse_date, parse_inverted_index
from ..functions.ids import numeric_key
from ..functions.lists import is_json_string_array
from ..runtime import scratch_path
from ..sources.snapshot import Snapshot

# Columns with a checked form beyond their type.
LIST_TEXT_COLUMNS = {
    ("authors", "display_name_alternatives"),
    ("institutions", "display_name_acronyms"),
    ("institutions", "display_name_alternatives"),
    ("venues", "issn"),
}


def _unparseable(table: str, column: str) -> Column | None:
    c = F.col(column)
    if column in catalog.TEXT_KEY_COLUMNS.get(table, ()):
        return numeric_key(c).isNull()
    if column == "publication_date":
        return ~is_valid_date(c)
    if (table, column) in LIST_TEXT_COLUMNS:
        return ~is_json_string_array(c)
    if column == "abstract_inverted_index":
        return ~is_valid_inverted_index(c)
    return None


def _unpivot(agg: DataFrame, table: str, names: list[str], fields: list[str]) -> DataFrame:
    """Turn one wide row of ``<field>_<i>`` values into one row per column."""
    args = ", ".join(
        f"'{name}', " + ", ".join(f"`{f}_{i}`" for f in fields) for i, name in enumerate(names)
    )
    out = agg.selectExpr(f"stack({len(names)}, {args}) AS (column_name, {', '.join(fields)})")
    return out.select(F.lit(table).alias("table_name"), "column_name", *fields)


def audit_table(df: DataFrame, table: str) -> DataFrame:
    """``table_name, column_name, n_rows, n_missing_required, n_unparseable`` for one table."""
    required = set(catalog.required_columns(table))
    names = catalog.column_names(table)
    exprs = []
    for i, name in enumerate(names):
        c = F.col(name)
        exprs.append(F.count(F.lit(1)).alias(f"n_rows_{i}"))
        missing = F.count_if(c.isNull()) if name in required else F.lit(0).cast("bigint")
        exprs.append(missing.alias(f"n_missing_required_{i}"))
        bad = _unparseable(table, name)
        bad_count = F.count_if(c.isNotNull() & bad) if bad is not None else F.lit(0).cast("bigint")
        exprs.append(bad_count.alias(f"n_unparseable_{i}"))
    agg = df.agg(*exprs)
    return _unpivot(agg, table, names, ["n_rows", "n_missing_required", "n_unparseable"])


def schema_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing required values and unparseable values for every declared column."""
    snap = Snapshot(spark, root)
    return reduce(DataFrame.unionByName, [audit_table(snap[t], t) for t in catalog.CORE_TABLES])


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """``n_rows, n_non_null, n_distinct`` of every column of one table."""
    names = df.columns
    exprs = []
    for i, name in enumerate(names):
        exprs += [
            F.count(F.lit(1)).alias(f"n_rows_{i}"),
            F.count(name).alias(f"n_non_null_{i}"),
            F.count_distinct(name).alias(f"n_distinct_{i}"),
        ]
    return _unpivot(df.agg(*exprs), table, names, ["n_rows", "n_non_null", "n_distinct"])


def profile_snapshot_columns(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot(spark, root)
    return reduce(DataFrame.unionByName, [profile_table(snap[t], t) for t in catalog.CORE_TABLES])


def duplicate_counts(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and repeats of one table."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    agg = groups.agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
    return agg.select(
        F.lit(table).alias("table_name"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "n_distinct_rows",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct_rows")).cast("bigint").alias("n_repeated"),
    )


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    snap = Snapshot(spark, root)
    return reduce(DataFrame.unionByName, [duplicate_counts(snap[t], t) for t in catalog.CORE_TABLES])


# (table, column, target table, target key) for every link column.
LINKS = [
    ("works_ids", "work_id", "works", "id"),
    ("works_referenced_works", "work_id", "works", "id"),
    ("works_referenced_works", "referenced_work_id", "works", "id"),
    ("works_concepts", "work_id", "works", "id"),
    ("works_concepts", "concept_id", "concepts", "id"),
    ("works_authorships", "work_id", "works", "id"),
    ("works_authorships", "author_id", "authors", "id"),
    ("works_authorships", "institution_id", "institutions", "id"),
    ("works_mesh", "work_id", "works", "id"),
    ("works_host_venues", "work_id", "works", "id"),
    ("works_host_venues", "venue_id", "venues", "id"),
    ("concepts_ancestors", "concept_id", "concepts", "id"),
    ("concepts_ancestors", "ancestor_id", "concepts", "id"),
    ("authors", "last_known_institution", "institutions", "id"),
]


def link_keys(source: DataFrame, table: str, links) -> DataFrame:
    """``column_name, target, _k, _n``: per-key row counts of every link column of one table.

    All of a table's link columns come out of a single scan (one row per column
    and source row, then counted per distinct key), so a hot key reaches the
    target join as one row.
    """
    keyed = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(target).alias("target"),
            (numeric_key(column) if column in catalog.TEXT_KEY_COLUMNS.get(table, ()) else F.col(column)).alias("_k"),
        )
        for column, target, _ in links
    ]
    rows = source.select(F.explode(F.array(*keyed)).alias("_l")).select("_l.*")
    return rows.groupBy("column_name", "target", "_k").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "table_name", F.lit(table)
    )


def orphan_link_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULL-or-unconvertible keys and keys matching no entity row, per link column."""
    snap = Snapshot(spark, root)
    by_table: dict[str, list] = {}
    for table, column, target, target_key in LINKS:
        by_table.setdefault(table, []).append((column, target, target_key))
    keys = reduce(DataFrame.unionByName, [link_keys(snap[t], t, links) for t, links in by_table.items()])
    targets = reduce(
        DataFrame.unionByName,
        [
            snap[t].select(F.lit(t).alias("target"), F.col(k).alias("_k")).distinct()
            for t, k in sorted({(target, key) for _, _, target, key in LINKS})
        ],
    ).withColumn("_hit", F.lit(True))
    joined = keys.join(targets, ["target", "_k"], "left")
    agg = joined.groupBy("table_name", "column_name").agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col("_k").isNull(), F.col("_n")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.col("_k").isNotNull() & F.col("_hit").isNull(), F.col("_n")).otherwise(0)).alias("n_orphan"),
    )
    return agg.select("table_name", "column_name", *[F.col(c).cast("bigint").alias(c) for c in ("n_rows", "n_null", "n_orphan")])


def works_sharing_doi(spark: SparkSession, root: str) -> DataFrame:
    """DOI keys (case and URL prefix ignored) carried by two or more works."""
    works = Snapshot(spark, root)["works"]
    keyed = works.select(doi_key("doi").alias("doi_key"), "id").where(F.col("doi_key").isNotNull()).distinct()
    groups = keyed.groupBy("doi_key").agg(
        F.count(F.lit(1)).alias("n_works"), F.sort_array(F.collect_list("id")).alias("work_ids")
    )
    return groups.where(F.col("n_works") >= 2)


def quarantine_reason(works: DataFrame) -> Column:
    """First failing rule of a works row, or NULL when the row is clean."""
    date = F.col("publication_date")
    parsed = parse_date(date)
    return (
        F.when(date.isNotNull() & parsed.isNull(), F.lit("bad_date"))
        .when(
            F.col("publication_year").isNotNull() & parsed.isNotNull()
            & (F.year(parsed) != F.col("publication_year")),
            F.lit("year_mismatch"),
        )
        .when(
            F.col("abstract_inverted_index").isNotNull()
            & parse_inverted_index("abstract_inverted_index").isNull(),
            F.lit("bad_abstract"),
        )
    )


def split_works(works: DataFrame, out: str) -> tuple[str, str]:
    """Write the clean works, their columns unchanged, and the failing ones with a ``reason``; return both paths."""
    checked = works.withColumn("reason", quarantine_reason(works))
    clean, quarantine = f"{out}/clean", f"{out}/quarantine"
    checked.where("reason IS NULL").drop("reason").write.parquet(clean)
    checked.where("reason IS NOT NULL").write.parquet(quarantine)
    return clean, quarantine


def quarantine_bad_works(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split works into a clean table and a quarantine with reasons; return ``id, reason``."""
    out = out or scratch_path(spark, "works_checked")
    _, quarantined = split_works(Snapshot(spark, root)["works"], out)
    return spark.read.parquet(quarantined).select("id", "reason")


ORPHAN_KEY_SQL = r"TRY_CAST(NULLIF(regexp_extract({c}, '(?:^|/)[WACIV]?([0-9]+)$', 1), '') AS BIGINT)"


def _orphan_sql() -> str:
    parts = []
    for t, c, tt, tk in LINKS:
        key = ORPHAN_KEY_SQL.format(c=c) if c in catalog.TEXT_KEY_COLUMNS.get(t, ()) else c
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE k IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT {tk} FROM {tt})) AS n_orphan "
            f"FROM (SELECT {key} AS k FROM {t})"
        )
    return "\nUNION ALL\n".join(parts)


ORPHAN_LINK_COUNTS_SQL = _orphan_sql()


def _duplicate_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeated"
        for t in catalog.CORE_TABLES
    )


DUPLICATE_ROWS_REPORT_SQL = _duplicate_sql()


def _profile_sql() -> str:
    parts = []
    for t in catalog.CORE_TABLES:
        for c in catalog.column_names(t):
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                f"count({c}) AS n_non_null, count(DISTINCT {c}) AS n_distinct FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


PROFILE_SNAPSHOT_COLUMNS_SQL = _profile_sql()

WORKS_SHARING_DOI_SQL = """
WITH k AS (
  SELECT DISTINCT lower(trim(substr(doi, strpos(doi, '10.')))) AS doi_key, id
  FROM works WHERE strpos(doi, '10.') > 0
)
SELECT doi_key, count(*) AS n_works, list_sort(list(id)) AS work_ids
FROM k GROUP BY doi_key HAVING count(*) >= 2
"""
