"""Arrow batches inside Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Rows that a task works on at once; texts can be long, and a batch holds thousands.
SLICE_ROWS = 500


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """All batches in smaller pieces.

    Workers live on between tasks, so memory that Arrow holds back is returned at the end."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()
