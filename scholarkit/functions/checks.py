"""Column validators used by the audit, quarantine and identifier checks.

All are built-in Spark expressions (regular expressions, JSON parsing and
higher-order functions), so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INDEX_TYPE = "map<string,array<bigint>>"
# ORCID: four dash-joined groups of four, fifteen digits then a digit or X.
ORCID_PATTERN = r"^[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{3}[0-9X]\z"
# ISSN: four digits, a dash, three digits and a check digit or X.
ISSN_PATTERN = r"^[0-9]{4}-[0-9]{3}[0-9X]\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str) -> Column:
    """DATE of text written exactly YYYY-MM-DD that names a real calendar day, else NULL."""
    c = _c(col)
    shaped = c.rlike(DATE_PATTERN) & (F.substring(c, 1, 4) != "0000")
    return F.when(shaped, F.try_to_date(c, "yyyy-MM-dd"))


def is_valid_date(col: Column | str) -> Column:
    return F.coalesce(parse_date(col).isNotNull(), F.lit(False))


def parse_inverted_index(col: Column | str) -> Column:
    """word -> positions map of a valid inverted index, else NULL.

    Valid means a JSON object whose values are arrays of non-negative integers;
    ``{}`` is valid and gives an empty map.
    """
    # Set between two others, the text must be one whole JSON value: nothing may follow it.
    whole = F.from_json(
        F.concat(F.lit('{"v":'), _c(col), F.lit(',"end":1}')), f"v {INDEX_TYPE}, end int", {"allowSingleQuotes": "false"}
    )
    m = F.when(whole["end"] == 1, whole["v"])
    ok = F.forall(
        F.map_values(m),
        lambda a: a.isNotNull() & F.forall(a, lambda x: x.isNotNull() & (x >= 0)),
    )
    return F.when(ok, m)


def is_valid_inverted_index(col: Column | str) -> Column:
    return F.coalesce(parse_inverted_index(col).isNotNull(), F.lit(False))


def orcid_status(col: Column | str) -> Column:
    """'malformed', 'ok' or 'bad_check' for an ORCID URL or bare identifier.

    The identifier is the text after the last '/'; its check character is the
    ISO 7064 MOD 11-2 check of its fifteen digits, 10 written as 'X'.
    """
    ident = F.substring_index(_c(col), "/", -1)
    digits = F.regexp_replace(ident, "-", "")
    total = F.aggregate(
        F.sequence(F.lit(1), F.lit(15)),
        F.lit(0).cast("long"),
        lambda acc, i: ((acc + F.substring(digits, i, 1).try_cast("long")) * 2) % 11,
    )
    check = (F.lit(12) - total) % 11
    expected = F.when(check == 10, F.lit("X")).otherwise(check.cast("string"))
    return (
        F.when(~F.coalesce(ident.rlike(ORCID_PATTERN), F.lit(False)), F.lit("malformed"))
        .when(F.substring(digits, 16, 1) == expected, F.lit("ok"))
        .otherwise(F.lit("bad_check"))
    )


def issn_is_valid(col: Column | str) -> Column:
    """True when the text is an ISSN whose check character matches its seven digits."""
    c = _c(col)
    digits = F.regexp_replace(c, "-", "")
    weighted = F.aggregate(
        F.sequence(F.lit(1), F.lit(7)),
        F.lit(0).cast("long"),
        lambda acc, i: acc + F.substring(digits, i, 1).try_cast("long") * (F.lit(9) - i),
    )
    check = (F.lit(11) - weighted % 11) % 11
    expected = F.when(check == 10, F.lit("X")).otherwise(check.cast("string"))
    shaped = F.coalesce(c.rlike(ISSN_PATTERN), F.lit(False))
    return shaped & F.coalesce(F.substring(digits, 8, 1) == expected, F.lit(False))


def doi_key(col: Column | str) -> Column:
    """Lower-cased DOI from the first '10.' onward, trimmed; NULL when there is none."""
    c = _c(col)
    at = F.instr(c, "10.")
    return F.when(at > 0, F.lower(F.trim(F.substring(c, at, 1 << 30))))
