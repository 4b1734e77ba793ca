"""Small parts of Arrow batches, which bound the memory of Python workers when texts are long."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 500
#: Bytes in a part, unless a single row has more.
BYTES = 1 << 22


def slices(batches: Iterator, rows: int = ROWS) -> Iterator:
    """Every array, record batch or tuple of arrays in parts of at most ``rows`` rows and about BYTES bytes."""
    for batch in batches:
        one = isinstance(batch, (pa.Array, pa.RecordBatch))
        columns = (batch,) if one else batch
        at = 0
        while at < len(columns[0]):
            part = tuple(x.slice(at, rows) for x in columns)
            while len(part[0]) > 1 and sum(x.nbytes for x in part) > BYTES:
                part = tuple(x.slice(0, len(x) // 2) for x in part)
            at += len(part[0])
            yield part[0] if one else part
