"""Nested work records against records put together in plain Python."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from scholarkit.plans import exchange

from .conftest import data_dir


def _ordered(value):
    """Sort key: NULL first, NaN last, text by its bytes."""
    if isinstance(value, tuple):
        return tuple(map(_ordered, value))
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (1, value.encode() if isinstance(value, str) else value)


def _plain(value):
    """Rows as tuples, and NaN as a value equal to itself."""
    if isinstance(value, (list, tuple)):
        return type(value)(map(_plain, value)) if isinstance(value, list) else tuple(map(_plain, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _rows(folder: str, table: str) -> list[tuple]:
    columns = pq.read_table(f"{folder}/{table}.parquet").to_pydict().values()
    return list(zip(*columns, strict=True))


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_nested_work_records(spark, size):
    folder = data_dir(size)
    expected = {row[0]: list(row) for row in _rows(folder, "works")}
    for part in (*exchange.RECORD_PARTS, *exchange.RECORD_LISTS):
        found: dict[int, dict] = {}
        for work_id, *rest in _rows(folder, f"works_{part}"):
            value = rest[0] if len(rest) == 1 else tuple(rest)
            found.setdefault(work_id, {})[_ordered(value)] = value
        for work_id, record in expected.items():
            values = [v for _, v in sorted(found.get(work_id, {}).items())]
            record.append(values if part in exchange.RECORD_LISTS else values[0] if values else None)
    records = exchange.nested_work_records(spark, folder).collect()
    assert len(records) == len(expected)
    for record in records:
        assert _plain(list(record)) == _plain(expected[record.id])
