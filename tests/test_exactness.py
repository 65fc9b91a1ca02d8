"""Results that must not depend on session settings or on odd input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scholarkit.functions.checks import is_valid_inverted_index
from scholarkit.functions.lists import is_json_string_array
from scholarkit.operators.graph import connected_components
from scholarkit.plans.explore import search_titles
from scholarkit.plans.quality import split_works


def test_text_after_a_json_value_makes_it_invalid(spark):
    # Deliberately broken JSON, made up for this test.
    texts = ['{"a":[0]}', '{"a":[0]} junk', '{"a":[0]}}', "{'a':[0]}", '["a"]', '["a"] junk']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(is_valid_inverted_index("t").alias("i"), is_json_string_array("t").alias("l")).collect()
    assert [r.i for r in rows] == [True, False, False, False, False, False]
    assert [r.l for r in rows] == [False, False, False, False, True, False]


def test_dotted_capital_i_is_found_ignoring_case(spark):
    works = spark.createDataFrame([("COVİD-19",), ("Covid",), ("other",)], "display_name string")
    assert search_titles(works, "covid", ignore_case=True).count() == 2


def test_clean_works_keep_their_columns_and_quarantine_may_be_empty(spark, scratch):
    works = spark.createDataFrame(
        [(1, "2020-01-02", 2020, '{"a":[0]}')],
        "id long, publication_date string, publication_year int, abstract_inverted_index string",
    )
    clean, quarantine = split_works(works, f"{scratch}/works")
    assert spark.read.parquet(clean).columns == works.columns
    assert spark.read.parquet(quarantine).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1001, 1100).select(F.lit(1000).cast("long").alias("a"), F.col("id").alias("b"))
    found = connected_components(chain.unionByName(star)).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(301)} | {(i, 1000) for i in range(1000, 1100)}
