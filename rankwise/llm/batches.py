"""Rows from Python to Arrow in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

BATCH_SIZE = 4 << 20


def record_batches(rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int], limit: int = BATCH_SIZE) -> Iterator[pa.RecordBatch]:
    """Rows as batches that end once their rows' sizes reach ``limit``; a larger row is a batch of its own at most."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= limit:
            yield _record_batch(held, schema)
            held, total = [], 0
    yield _record_batch(held, schema)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
