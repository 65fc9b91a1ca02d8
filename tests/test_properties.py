"""Property tests over generated values (each example is a small batch of rows)."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scholarkit.functions.ids import numeric_key
from scholarkit.functions.lists import text_to_array
from scholarkit.sources.delimited import read_csv_lossless, write_csv_lossless

# Arbitrary text, including control characters, quotes, separators and
# non-BMP characters; surrogates cannot travel through UTF-8 and are excluded.
texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=40))
def test_lossless_csv_round_trip(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id long, s string")
    out = tempfile.mkdtemp(prefix="csv-prop-") + "/t"
    write_csv_lossless(df, out)
    assert sorted(read_csv_lossless(spark, out, df.schema).collect()) == sorted(df.collect())


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["", "A", "I", "W", "https://x.org/A", "x/"]),
                          st.integers(min_value=0, max_value=2**70)), min_size=1, max_size=40))
def test_numeric_key_idempotent(spark, parts):
    df = spark.createDataFrame([(p + str(n),) for p, n in parts], "v string")
    keyed = df.select(numeric_key("v").alias("k"))
    again = keyed.select("k", numeric_key(F.col("k").cast("string")).alias("k2"))
    for r in again.collect():
        assert r.k == r.k2


@SLOW
@given(st.lists(st.lists(texts, min_size=1, max_size=5), min_size=1, max_size=20))
def test_json_mode_inverts_to_json(spark, lists_):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lists_)], "id long, a array<string>")
    back = df.select("id", "a", text_to_array(F.to_json("a"), mode="json").alias("b"))
    for r in back.collect():
        assert r.a == r.b


@SLOW
@given(st.lists(st.lists(st.text(alphabet=st.characters(blacklist_characters='"[],', blacklist_categories=("Cs",)),
                                 max_size=8), min_size=1, max_size=5), min_size=1, max_size=20))
def test_split_rule_joins_back(spark, lists_):
    rows = [(i, '["' + '", "'.join(l) + '"]') for i, l in enumerate(lists_)]
    df = spark.createDataFrame(rows, "id long, t string")
    for r in df.select("t", text_to_array("t").alias("a")).collect():
        assert ",".join(r.a) == r.t.replace('"', "").replace("[", "").replace("]", "")
