"""List-valued text columns.

The snapshot stores lists as text such as ``["a", "b"]``.  Its own rule turns
them into arrays by deleting every double quote and square bracket and then
splitting on commas, keeping empty pieces and spaces.  That is character
stripping, not JSON parsing: ``["Doe, J."]`` becomes two elements.  ``json``
mode parses the text as a JSON array of strings instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import catalog

# Characters the stripping rule deletes before splitting.
STRIPPED_CHARS = '"[]'


def text_to_array(col: Column | str, mode: str = "split") -> Column:
    """ARRAY<STRING> of a list stored as text; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if mode == "split":
        return F.split(F.translate(c, STRIPPED_CHARS, ""), ",", -1)
    if mode == "json":
        return F.from_json(c, "array<string>")
    raise ValueError(f"unknown mode {mode!r}; use 'split' or 'json'")


def append_list_arrays(df: DataFrame, table: str, mode: str = "split") -> DataFrame:
    """Append ``<column>_array`` for each list column the table declares, as last columns."""
    cols = catalog.LIST_COLUMNS.get(table, ())
    return df.withColumns({f"{c}_array": text_to_array(c, mode) for c in cols})


def is_json_string_array(col: Column | str) -> Column:
    """True when the text is a JSON array whose elements are all strings."""
    c = F.col(col) if isinstance(col, str) else col
    kind = F.schema_of_variant(F.try_parse_json(c))
    parsed = F.from_json(c, "array<string>")
    # Set between two others, the text must be one whole JSON value: nothing may follow it.
    whole = F.from_json(
        F.concat(F.lit('{"v":'), c, F.lit(',"end":1}')), "v array<string>, end int", {"allowSingleQuotes": "false"}
    )
    return F.coalesce(
        kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(parsed, lambda x: x.isNotNull()) & (whole["end"] == 1),
        F.lit(False),
    )


def explode_list(df: DataFrame, key: str, text: str, mode: str = "split") -> DataFrame:
    """One row per list element: ``key, position, value``; a NULL list gives one NULL row."""
    return df.select(
        F.col(key),
        F.posexplode_outer(text_to_array(text, mode)).alias("position", "value"),
    )
