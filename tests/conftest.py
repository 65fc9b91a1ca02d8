"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

CORE = [
    "works", "works_ids", "works_referenced_works", "works_concepts", "works_authorships",
    "works_mesh", "works_host_venues", "authors", "concepts", "concepts_ancestors",
    "institutions", "venues", "concepts_ids", "authors_counts_by_year", "works_open_access",
    "works_related_works",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="scholarkit-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("scholarkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="scholarkit-case-")


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return data_dir("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in CORE:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_as_sql(df, sql: str, root: str):
    res = duck(root).execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    expected = multiset(res.fetchall())
    got = multiset(df.collect())
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
