"""Delimited text: the snapshot's tab-separated files and CSV exports.

* Typed TSV scan: one header line, columns bound by position to the declared
  schema, cells that do not parse become NULL.  ``strict=True`` checks the header
  names and fails on any malformed line instead.
* Inferred CSV: a folder of part files with header lines, read back with
  inferred types.
* Lossless CSV: options under which every string, including NULL versus empty,
  quotes, commas, backslashes, line breaks and edge spaces, reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import catalog

# Reader-side NULL marker for lossless CSV.  The writer leaves NULL as an empty
# unquoted field and empty text as "", and the reader maps an unquoted empty
# field to this marker and then to NULL.  Only a value equal to the marker
# itself (three Unicode noncharacters) would not survive.
_NULL_MARK = "\ufdd0\ufffe\uffff"

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_LOSSLESS = {
    "header": "true", "escape": '"', "multiLine": "true", "nullValue": _NULL_MARK, "emptyValue": "", **_KEEP_SPACES,
}


def encode_nested(df: DataFrame) -> DataFrame:
    """Nested columns (arrays, maps, structs) as JSON text, which CSV can hold."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    return df.select(
        *[F.to_json(f.name).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name) for f in df.schema.fields]
    )


def write_tsv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as tab-separated text with one header line per part file.

    NULL and empty text become empty cells and values are never quoted, as in
    the snapshot's own files; values must not hold tabs or line breaks.
    """
    (
        encode_nested(df).write.mode(mode)
        .options(sep="\t", header="true", quote="", nullValue="", emptyValue="", **_KEEP_SPACES)
        .csv(path)
    )


def read_typed_tsv(
    spark: SparkSession,
    path: str,
    table: str | T.StructType,
    strict: bool = False,
    **options,
) -> DataFrame:
    """Read tab-separated text with a header by a declared schema.

    ``table`` is a catalog table name or an explicit schema.  By default columns
    bind by position and unparseable cells become NULL; ``strict`` checks header
    names against the schema and fails on the first malformed line.
    """
    schema = catalog.schema(table) if isinstance(table, str) else table
    opts = {"sep": "\t", "header": "true", "quote": "", **_KEEP_SPACES}
    if strict:
        opts.update(enforceSchema="false", mode="FAILFAST")
    opts.update(options)
    return spark.read.schema(schema).options(**opts).csv(path)


def write_text_table(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as tab-separated text in which tabs, line breaks, quotes and backslashes survive.

    NULL and empty text both become empty cells.
    """
    (
        encode_nested(df).write.mode(mode)
        .options(sep="\t", header="true", escape='"', nullValue="", emptyValue="",
                 timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", **_KEEP_SPACES)
        .csv(path)
    )


def read_text_table(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """Read a snapshot table from quoted tab-separated text by its declared schema.

    Values may span lines, so one task reads each file; with ``multi_line=False``
    large files are split between tasks and line breaks end a row.
    """
    return read_typed_tsv(spark, path, table, quote='"', escape='"', multiLine=str(multi_line).lower())


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Comma-separated part files, each with a header line; nested columns as JSON text."""
    encode_nested(df).write.mode(mode).options(header="true", **_KEEP_SPACES).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, text: tuple[str, ...] = ()) -> DataFrame:
    """Read a CSV folder with header lines, naming columns from the header and inferring types.

    With ``text``, the folder is one written by :func:`write_csv_lossless`, and the
    named columns stay text even where all their values look like numbers or dates.
    """
    if not text:
        return spark.read.options(header="true", inferSchema="true", **_KEEP_SPACES).csv(path)
    found = spark.read.options(inferSchema="true", **_LOSSLESS).csv(path).schema
    kept = [T.StructField(f.name, T.StringType()) if f.name in text else f for f in found.fields]
    return read_csv_lossless(spark, path, T.StructType(kept))


def write_csv_lossless(df: DataFrame, path: str, mode: str = "error") -> None:
    """CSV that :func:`read_csv_lossless` reads back value for value."""
    (
        encode_nested(df).write.mode(mode)
        .options(header="true", escape='"', nullValue="", emptyValue='""', **_KEEP_SPACES)
        .csv(path)
    )


def read_csv_lossless(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv_lossless` with an explicit schema."""
    return spark.read.schema(schema).options(**_LOSSLESS).csv(path)
