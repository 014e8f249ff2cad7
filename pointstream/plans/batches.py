"""Rebatching of the Arrow batches passed to the NumPy helpers."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

import pandas as pd
import pyarrow as pa

Batch = TypeVar("Batch", pd.DataFrame, pa.RecordBatch)

# Spark checks the batch byte limit after every row. For narrow numeric rows, the check takes as
# long as the rest of the job, so sessions that run only such jobs should lift the limit.
NARROW_ROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


def iter_chunks(batches: Iterable[Batch], rows: int) -> Iterator[Batch]:
    """Concatenate consecutive batches into chunks of about ``rows`` rows.

    Any remainder is appended to the last chunk.
    """
    completed, buffer, buffered_rows = [], [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            if completed:
                yield _concat_batches(completed)
            completed, buffer, buffered_rows = buffer, [], 0
    if completed or buffer:
        yield _concat_batches(completed + buffer)


def _concat_batches(batches: list[Batch]) -> Batch:
    if isinstance(batches[0], pa.RecordBatch):
        return pa.concat_batches(batches)
    return pd.concat(batches, ignore_index=True)
