"""Reading Arrow batches of documents inside tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Rows turned into Python objects at a time.
SLICE_ROWS = 256


def rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Python tuples of the named columns, converted a few hundred rows at a time."""
    # Workers live on between tasks; what earlier batches took goes back to the system.
    pa.default_memory_pool().release_unused()
    for start in range(0, batch.num_rows, SLICE_ROWS):
        part = batch.slice(start, SLICE_ROWS)
        yield from zip(*(part.column(c).to_pylist() for c in columns), strict=True)


def arrow_batch(schema: pa.Schema, columns: list[list]) -> pa.RecordBatch:
    """A record batch from one list per field of ``schema``."""
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(columns, schema, strict=True)], schema=schema
    )
