"""Entity identifiers: URL, prefixed and bare forms reduced to 64-bit keys.

Entity ids are published as URLs ending in a one-letter prefix and digits
(``.../W123`` for works, ``A`` authors, ``C`` concepts, ``I`` institutions,
``V`` venues).  Joins and groupings run on the digits as BIGINT.  The
conversion accepts a URL, a prefixed id or bare digits, so it is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits at the end of the text, after the start or a '/', behind an optional
# entity letter.  ``\z`` anchors at the very end of the text.
KEY_PATTERN = r"(?:^|/)[WACIV]?([0-9]+)\z"


def numeric_key(col: Column | str) -> Column:
    """BIGINT key of a text id; NULL for no match, empty text or overflow."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, KEY_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def normalize_id_columns(df, *id_columns: str):
    """Rewrite the named text id columns of ``df`` as BIGINT keys, in place."""
    return df.withColumns({c: numeric_key(c) for c in id_columns})
