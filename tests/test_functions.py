"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

import json
import unicodedata

from pyspark.sql import functions as F

from scholarkit.functions.checks import (
    doi_key,
    is_valid_date,
    is_valid_inverted_index,
    issn_is_valid,
    orcid_status,
)
from scholarkit.functions.ids import numeric_key
from scholarkit.functions.lists import is_json_string_array, text_to_array


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_numeric_key_forms(spark):
    cases = {
        "123": 123,
        "A123": 123,
        "https://scholar.example.org/A123": 123,
        "https://scholar.example.org/I0042": 42,
        "W9": 9,
        "": None,
        "abc": None,
        "A12x": None,
        "X123": None,
        "12 3": None,
        "99999999999999999999": None,
        None: None,
        "123\n": None,
    }
    df = one_col(spark, list(cases)).select("v", numeric_key("v").alias("k"))
    assert {r.v: r.k for r in df.collect()} == cases


def test_numeric_key_is_idempotent(spark):
    df = one_col(spark, ["https://x.org/A77", "I5", "31"]).select(numeric_key("v").alias("k"))
    again = df.select(numeric_key(F.col("k").cast("string")).alias("k2"), "k")
    assert all(r.k == r.k2 for r in again.collect())


def test_text_to_array_rule(spark):
    cases = {
        "[]": [""],
        "": [""],
        '["a", "b"]': ["a", " b"],
        '["a","b"]': ["a", "b"],
        '["Doe, J."]': ["Doe", " J."],
        '["caf\\u00e9"]': ["caf\\u00e9"],
        None: None,
    }
    df = one_col(spark, list(cases)).select("v", text_to_array("v").alias("a"))
    assert {r.v: r.a for r in df.collect()} == cases


def test_json_string_array_validity(spark):
    cases = {'["a", "b"]': True, "[]": True, '["a", 1]': False, "[null]": False, '"a"': False,
             "[": False, '{"a": "b"}': False}
    df = one_col(spark, list(cases)).select("v", is_json_string_array("v").alias("ok"))
    assert {r.v: r.ok for r in df.collect()} == cases


def test_date_validity(spark):
    cases = {"2020-02-28": True, "2020-02-30": False, "2020-2-3": False, "": False,
             " 2020-01-01": False, "2020-13-01": False, "0000-01-01": False, "1999-12-31": True}
    df = one_col(spark, list(cases)).select("v", is_valid_date("v").alias("ok"))
    assert {r.v: r.ok for r in df.collect()} == cases


def _valid_index(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return False
    return isinstance(obj, dict) and all(
        isinstance(v, list) and all(isinstance(x, int) and not isinstance(x, bool) and x >= 0 for x in v)
        for v in obj.values()
    )


def test_inverted_index_validity_matches_json_rule(spark):
    texts = ['{"a": [0, 2], "b": [1]}', "{}", '{"a": [-1]}', '{"a": [1.5]}', '{"a": ["1"]}',
             '{"a": [1, null]}', '{"a": 1}', "[]", '{"a": [1], "b": ', '{"x": []}']
    df = one_col(spark, texts).select("v", is_valid_inverted_index("v").alias("ok"))
    assert {r.v: r.ok for r in df.collect()} == {t: _valid_index(t) for t in texts}


def _orcid(text):
    ident = text.rsplit("/", 1)[-1]
    parts = ident.split("-")
    shaped = (len(ident) == 19 and len(parts) == 4 and all(len(p) == 4 for p in parts)
              and ident.replace("-", "")[:15].isdigit() and (ident[-1].isdigit() or ident[-1] == "X")
              and all(c.isascii() for c in ident))
    if not shaped:
        return "malformed"
    total = 0
    for ch in ident.replace("-", "")[:15]:
        total = (total + int(ch)) * 2
    check = (12 - total % 11) % 11
    return "ok" if ident[-1] == ("X" if check == 10 else str(check)) else "bad_check"


def test_orcid_status(spark):
    values = ["https://orcid.example.org/0000-0002-1825-0097", "0000-0002-1825-0098",
              "0000-0001-5109-3700", "0000-0002-1694-233X", "0000-0002-1694-2339",
              "0000-0002-1825-009", "abcd-0002-1825-0097", "https://orcid.example.org/"]
    df = one_col(spark, values).select("v", orcid_status("v").alias("s"))
    assert {r.v: r.s for r in df.collect()} == {v: _orcid(v) for v in values}


def _issn(text):
    if len(text) != 9 or text[4] != "-" or not (text[:4] + text[5:8]).isdigit() or not (
        text[8].isdigit() or text[8] == "X"
    ):
        return False
    digits = text[:4] + text[5:8]
    s = sum(int(d) * w for d, w in zip(digits, range(8, 1, -1)))
    check = (11 - s % 11) % 11
    return text[8] == ("X" if check == 10 else str(check))


def test_issn_validity(spark):
    values = ["0378-5955", "0378-5954", "2049-3630", "0000-006X", "0317-8471", "1234-567", "12345678", "0378-595x"]
    df = one_col(spark, values).select("v", issn_is_valid("v").alias("ok"))
    assert {r.v: r.ok for r in df.collect()} == {v: _issn(v) for v in values}


def test_doi_key(spark):
    cases = {"https://doi.example.org/10.5/AB": "10.5/ab", "10.5/ab": "10.5/ab",
             "HTTP://DOI.EXAMPLE.ORG/10.5/Ab ": "10.5/ab", "no-doi": None, None: None}
    df = one_col(spark, list(cases)).select("v", doi_key("v").alias("k"))
    assert {r.v: r.k for r in df.collect()} == cases
