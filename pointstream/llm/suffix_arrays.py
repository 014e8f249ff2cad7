"""An enhanced suffix array over integer symbols, built with vectorised operations within a task.

The input must begin and end with a sentinel that occurs nowhere else. Memory use is linear in the
input length, and no step takes more than O(n log^2 n) time, however repetitive the input is.
"""

from dataclasses import dataclass

import numpy as np

from pointstream.llm.arrays import runs

_COMPARISON_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SuffixArray:
    """The suffix ``order``, its inverse ``rank``, and ``lcp[r]`` between ranks r - 1 and r."""

    order: np.ndarray
    rank: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "SuffixArray":
        order, rank = _build_suffix_array(symbols)
        return cls(order, rank, _longest_common_prefixes(symbols, order))

    def child_intervals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``parent_start, start, end`` for all but the first child of each LCP interval.

        The parent interval begins at rank ``parent_start`` and has depth ``lcp[start]``. The child
        covers ranks ``[start, end)``, and its preceding siblings cover ``[parent_start, start)``.
        """
        start = np.flatnonzero(self.lcp)
        depth = self.lcp[start]
        last_rank = len(self.lcp) - 1
        parent_start = last_rank - _find_first_below(
            self.lcp[::-1], last_rank - start + 1, depth
        )
        return parent_start, start, _find_first_below(self.lcp, start + 1, depth + 1)


def longest_common_extensions(
    symbols: np.ndarray, a: np.ndarray, b: np.ndarray, direction: int
) -> np.ndarray:
    """Return the match length from each pair of distinct positions, forward (1) or backward (-1)."""
    lengths, active, width = np.zeros(len(a), np.int64), np.arange(len(a)), 1
    while len(active):
        offsets = direction * (lengths[active[0]] + np.arange(width))[:, None]
        symbols_a, symbols_b = (
            symbols.take(positions[active] + offsets, mode="clip")
            for positions in (a, b)
        )
        n_matched = np.logical_and.accumulate(symbols_a == symbols_b).sum(axis=0)
        lengths[active] += n_matched
        active = active[n_matched == width]
        width = min(2 * width, _COMPARISON_BATCH_SIZE // max(len(active), 1) + 1)
    return lengths


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    n = len(symbols)
    order, rank = np.arange(n), np.empty(n, np.int64)
    tied = np.arange(n)
    keys = symbols
    prefix_length = 1
    while len(tied):
        sort_indices = np.argsort(keys)
        suffixes = order[tied] = order[tied][sort_indices]
        starts, sizes = runs(keys[sort_indices])
        rank[suffixes] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = rank[order[tied]] * n + rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order, rank


def _longest_common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Compute the LCP array from its irreducible values (Kärkkäinen et al., 2009).

    Only adjacent suffixes with different preceding symbols are compared. Any other match ends at
    the same position as the match of the suffix that is one symbol longer.
    """
    preceding_symbols = symbols[order - 1]
    irreducible = np.flatnonzero(preceding_symbols[1:] != preceding_symbols[:-1])
    lower = order[irreducible]
    upper = order[irreducible + 1]
    match_ends = np.arange(len(symbols))
    match_ends[upper] += longest_common_extensions(symbols, lower, upper, 1)
    return np.maximum.accumulate(match_ends)[order] - order


def _find_first_below(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the first index from each start with a value below its limit, or else the length.

    Limits must be positive. Searches unresolved after two steps recurse on the pairwise minima,
    which halves the array at each level.
    """
    values = np.append(values, np.zeros(2 + len(values) % 2, values.dtype))
    indices = starts + (values[starts] >= limits)
    unresolved = np.flatnonzero(values[indices] >= limits)
    if len(unresolved):
        minima = np.minimum(values[:-2:2], values[1:-2:2])
        limits = limits[unresolved]
        pair_starts = 2 * _find_first_below(
            minima, (indices[unresolved] + 1) // 2, limits
        )
        indices[unresolved] = pair_starts + (values[pair_starts] >= limits)
    return indices
