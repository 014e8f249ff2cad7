"""Data-skipping predicates that prune stored rows a batch cannot affect."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_RANGES = 16


def build_range_filter(df: DataFrame, column: str) -> str:
    """Build a SQL predicate of up to ``MAX_RANGES`` ranges covering an integer column of ``df``.

    Range predicates are pushed down to Parquet file and page statistics. Each task reduces its own
    values to that many ranges, so this needs no shuffle and works for a batch of any size.
    """
    max_ranges = MAX_RANGES

    def compute_partition_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        low = high = np.empty(0, np.int64)
        for batch in batches:
            values = batch[column].to_numpy()
            low, high = _merged(
                np.append(low, values), np.append(high, values), max_ranges
            )
        yield pa.record_batch({"low": low, "high": high})

    bounds = (
        df.select(column)
        .mapInArrow(compute_partition_ranges, "low bigint, high bigint")
        .toArrow()
    )
    ranges = zip(
        *_merged(bounds["low"].to_numpy(), bounds["high"].to_numpy(), max_ranges)
    )
    predicates = [f"{column} >= {low}L AND {column} <= {high}L" for low, high in ranges]
    return " OR ".join(predicates) or "false"


def _merged(
    low: np.ndarray, high: np.ndarray, max_ranges: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ranges until at most ``max_ranges`` remain, preserving only the widest gaps."""
    if not len(low):
        return low, high
    order = np.argsort(low)
    low = low[order]
    high = np.maximum.accumulate(high[order])
    gap_sizes = (low[1:] - high[:-1]).view(np.uint64).astype(float)
    gap_indices = np.flatnonzero(low[1:] - 1 > high[:-1])
    splits = np.sort(gap_indices[np.argsort(-gap_sizes[gap_indices])[: max_ranges - 1]])
    return low[np.append(0, splits + 1)], high[np.append(splits, -1)]
