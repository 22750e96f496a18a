"""Rows in and out of Arrow batches, a few at a time.

Spark sends thousands of rows to a Python task at once.  Turning all their texts
into Python strings together would take several times their size in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

ROWS = 256


def rows_of(batches) -> Iterator[tuple]:
    """Rows of Arrow record batches as tuples, converted ``ROWS`` at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(first, ROWS).columns), strict=True)


def batches_of(rows: Iterator[tuple], schema: list[tuple[str, str]], size: int = 2000):
    """Rows as Arrow record batches of at most ``size`` rows; ``schema`` has names and Arrow types."""
    import pyarrow as pa

    def batch():
        columns = list(zip(*held, strict=True)) if held else [[]] * len(schema)
        return pa.record_batch([pa.array(c, t) for c, (_, t) in zip(columns, schema, strict=True)],
                               names=[name for name, _ in schema])

    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    yield batch()
