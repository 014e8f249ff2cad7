"""Find and collapse periodic runs (tandem repeats), such as those produced by looping generators.

A run is a maximal periodic span of words: no adjacent word extends it. Every run ends in one
branching square, two copies of its period that the next word does not continue. The suffixes
starting at its two halves have exactly the period as their longest common prefix (LCP), so they lie
in different children of the LCP interval of that depth (Stoye and Gusfield, 2002; Abouelhoda, Kurtz
and Ohlebusch, 2004).

Each child interval is therefore compared with its preceding siblings: for each suffix i on the
smaller side, check whether the rank of i + depth or i - depth falls on the other side. This takes
O(n log n) lookups and needs no suffix tree. Rotating a square left as far as possible gives its run.

Each task processes a batch of texts at once. Runs never span texts, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, arrow_udf, coalesce, col, expr, sha2

from pointstream.arguments import require_at_least
from pointstream.llm.arrays import iter_text_slices
from pointstream.llm.documents import (
    whitespace_words,
    unique_column_name,
    expand_struct,
)
from pointstream.llm.suffix_arrays import SuffixArray, longest_common_extensions

MIN_LENGTH = 24
MIN_EXPONENT = 3

# Sized so that the working arrays for one slice fit in the CPU cache.
_SLICE_BYTES = 256 << 10
_LOOKUPS_AT_ONCE = 1 << 18
_WORD_PATTERN = re.compile(rb"\s*+\S*+")
_RESULT_SCHEMA = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,"
    " n_dropped bigint, collapsed binary"
)


def collapse_periodic_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """Collapse periodic runs, adding ``n_words``, ``runs``, ``collapsed`` and ``n_dropped``.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. ``runs`` lists the
    ``start, length, period`` of every run of at least ``min_length`` words and ``min_exponent``
    times its smallest period, sorted by start and then period. Runs may overlap or be nested.
    ``collapsed`` is the text with every word after a run's first period removed, along with the
    whitespace before it; everything else is unchanged. ``n_dropped`` counts the removed words.

    Null and blank texts have no words and are left unchanged. Each row is processed independently
    and in full, regardless of id or length, so duplicate rows get identical results and empty input
    yields empty output.
    """
    require_at_least(2, min_length=min_length, min_exponent=min_exponent)

    @arrow_udf(_RESULT_SCHEMA)
    def collapse(texts: pa.Array) -> pa.Array:
        batches = [
            texts[text_slice] for text_slice in iter_text_slices(texts, _SLICE_BYTES)
        ] or [texts]
        return pa.concat_arrays(
            [_collapse_batch(batch, min_length, min_exponent) for batch in batches]
        )

    temp_col = unique_column_name(docs, "_found")
    collapsed = coalesce(col(temp_col)["collapsed"].cast("string"), "text")
    result = col(temp_col).withField("collapsed", collapsed)
    return expand_struct(docs.withColumn(temp_col, collapse("text")), result, temp_col)


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Summarize each row of `collapse_periodic_runs` output, omitting the text columns.

    Besides ``doc_id`` and ``n_runs``, each row has the ``start, length, period, exponent_milli`` of
    its first run with the highest exponent (null if there are no runs) and two digests:
    ``runs_sha256`` of one line per run, and ``collapsed_sha256`` of the remaining words joined by
    single spaces.
    """
    has_higher_exponent = "run.length * best.period > best.length * run.period"
    max_exponent_run = f"aggregate(runs, get(runs, 0), (best, run) -> if({has_higher_exponent}, run, best))"
    run_lines = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    return collapsed.select(
        "doc_id",
        expr("bigint(size(runs)) AS n_runs"),
        expr(f"{max_exponent_run} AS steepest"),
        expr(f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256"),
        sha2(array_join(whitespace_words(col("collapsed")), " "), 256).alias(
            "collapsed_sha256"
        ),
        "n_words",
        "n_dropped",
    ).selectExpr(
        "doc_id",
        "n_runs",
        "steepest.*",
        "1000 * steepest.length DIV steepest.period AS exponent_milli",
        "* EXCEPT (doc_id, n_runs, steepest)",
    )


def find_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``start, length, period`` of runs of two or more periods, sorted by start, period."""
    end, period = _merge_to_primitive_runs(
        *_find_branching_squares(SuffixArray.of(symbols))
    )
    before_square = end - 2 * period - 1
    length = 2 * period + longest_common_extensions(
        symbols, before_square, before_square + period, -1
    )
    sort_order = np.lexsort((period, end - length))
    return (end - length)[sort_order], length[sort_order], period[sort_order]


def _find_branching_squares(index: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``end, period`` of every square that the next symbol does not continue."""
    parent_start, start, end = index.child_intervals()
    is_smaller = end - start <= start - parent_start
    small_start, small_size = np.where(
        is_smaller, [start, end - start], [parent_start, start - parent_start]
    )
    large_start, large_end = np.where(is_smaller, [parent_start, start], [start, end])

    squares = [np.empty((2, 0), np.int64)]
    for child, offset in _iter_group_offsets(small_size):
        suffix = index.order[small_start[child] + offset]
        depth = index.lcp[start[child]]
        low, high = large_start[child], large_end[child]
        for candidate in (suffix - depth, suffix + depth):
            rank = index.rank.take(candidate, mode="clip")
            matches = np.flatnonzero((low <= rank) & (rank < high))
            squares.append(
                [
                    np.maximum(suffix[matches], candidate[matches]) + depth[matches],
                    depth[matches],
                ]
            )
    return tuple(np.concatenate(squares, axis=1))


def _iter_group_offsets(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``group, offset`` for every group member, in batches of a bounded number of groups."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _LOOKUPS_AT_ONCE)) + 1
    for groups, counts in zip(
        np.split(np.arange(len(sizes)), split_points), np.split(sizes, split_points)
    ):
        yield groups.repeat(counts), np.arange(counts.sum()) - (
            np.cumsum(counts) - counts
        ).repeat(counts)


def _merge_to_primitive_runs(
    end: np.ndarray, period: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the squares of each run, keeping the one with the smallest period.

    A run of period q also ends in squares of period 2q, 3q and so on, with no others in between. By
    the periodicity lemma, these are exactly the squares whose period is a multiple of its
    difference from the next smaller period with the same end.
    """
    sort_order = np.lexsort((period, end))
    end, period = end[sort_order], period[sort_order]
    same_end = np.flatnonzero(end[1:] == end[:-1]) + 1
    multiples = same_end[
        period[same_end] % (period[same_end] - period[same_end - 1]) == 0
    ]
    return np.delete(end, multiples), np.delete(period, multiples)


def _collapse_batch(
    texts: pa.Array, min_length: int, min_exponent: int
) -> pa.StructArray:
    symbols, separators = _encode_as_symbols(texts)
    start, length, period = find_runs(symbols)
    is_long = length >= np.maximum(min_length, min_exponent * period)
    start, length, period = start[is_long], length[is_long], period[is_long]

    drop_starts, drop_ends = (
        np.bincount(start + n, minlength=len(symbols)) for n in (period, length)
    )
    is_kept = np.cumsum(drop_starts - drop_ends) == 0
    run_offsets = np.searchsorted(start, separators)
    collapsed = [None] * len(texts)
    for row in np.flatnonzero(np.diff(run_offsets)):
        tokens = _WORD_PATTERN.findall(texts[row].as_buffer().to_pybytes())
        # The separator after the text represents its trailing whitespace.
        keep_mask = is_kept[separators[row] + 1 : separators[row + 1] + 1]
        collapsed[row] = b"".join(compress(tokens, keep_mask.tolist()))

    start -= np.repeat(separators[:-1] + 1, np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [start, length, period], ["start", "length", "period"]
    )
    columns = {
        "n_words": np.diff(separators) - 1,
        "runs": pa.ListArray.from_arrays(run_offsets, runs),
        "n_dropped": np.diff(np.cumsum(~is_kept)[separators]),
        "collapsed": pa.array(collapsed, pa.binary()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _encode_as_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode all words as integer symbols, with no symbol shared between texts.

    Returns the symbols and the positions of the unique separators that delimit the texts.
    """
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    codes = words.dictionary_encode().indices.to_numpy()[is_word]
    parent_rows = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    rows = np.arange(len(texts) + 1)
    word_offsets = np.searchsorted(parent_rows, rows)
    return (
        np.insert(parent_rows * len(words) + codes, word_offsets, -1 - rows),
        word_offsets + rows,
    )
