"""Select anchor n-grams for each line, such that near-duplicate lines share at least one.

Most lines share no anchor with another line, so no variants need to be generated for them. All
lines in a slice of text are processed together as one flat array of words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pointstream.llm.arrays import hash_words

# Base of the polynomial hash over an n-gram's words. Any odd number works.
_HASH_BASE = 0x9E3779B97F4A7C15
_NO_RANK = np.uint32(2**32 - 1)
_SELECTION_PASSES = 3


class LineAnchors:
    """Compute anchor n-grams, as line indices and hashes, for ``lines`` given as lists of words."""

    def __init__(self, lines: pa.ListArray):
        encoded = lines.flatten().dictionary_encode()
        vocab_hashes = hash_words(
            encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        self._sizes = lines.value_lengths().to_numpy().astype(np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        bases = (
            np.full(len(encoded), pow(_HASH_BASE, sign, 2**64), np.uint64)
            for sign in (1, -1)
        )
        powers, self._inverse_powers = map(np.cumprod, bases)
        self._sums = np.zeros(len(encoded) + 1, np.uint64)
        np.cumsum(vocab_hashes[encoded.indices.to_numpy()] * powers, out=self._sums[1:])

    def of_short_lines(
        self, min_words: int, max_words_exclusive: int, max_edits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield anchors for matching short lines within an edit distance of ``max_edits``.

        Both lines of a pair use the n-gram width of the shorter one, rounded down to a power of two
        to limit the number of candidate widths. The first n-gram is the line's prefix, the last is
        its suffix, and the inner ones are taken at every shift that edits can cause.
        """
        short_ids = np.flatnonzero(
            (min_words <= self._sizes) & (self._sizes < max_words_exclusive)
        )
        shifts = range(-max_edits, max_edits + 1)
        prev_widths = 0
        for n_deleted in range(max_edits + 1):
            part_sizes = np.maximum(self._sizes[short_ids] - n_deleted, min_words) // (
                max_edits + 1
            )
            widths = 1 << np.log2(part_sizes).astype(np.int64)
            line_ids, width, prev_widths = (
                short_ids[widths != prev_widths],
                widths[widths != prev_widths],
                widths,
            )
            last_offset = self._sizes[line_ids] - width
            inner_parts = [
                (part, part * width + shift)
                for part in range(1, max_edits)
                for shift in shifts
            ]
            for part, offset in [(0, 0), *inner_parts, (max_edits, last_offset)]:
                start = self._starts[line_ids] + np.clip(offset, 0, last_offset)
                window_sums = self._sums[start + width] - self._sums[start]
                yield line_ids, window_sums * self._inverse_powers[start] + np.uint64(
                    part
                )

    def of_long_lines(
        self, min_words: int, words_per_edit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return anchors for matching long lines within one edit per ``words_per_edit`` words.

        Uses prefix filtering: n-grams are selected in hash order until the allowed edits cannot
        affect them all. Of two near-duplicate lines, the one with the lower cutoff therefore has an
        anchor that the other also selects.
        """
        width = (words_per_edit - 1) // 2
        max_edits = self._sizes // (words_per_edit - 1)
        window_sums = self._sums[width:] - self._sums[:-width]
        hashes = window_sums * self._inverse_powers[: len(window_sums)]
        positions = np.arange(len(window_sums))
        line_ids = np.repeat(np.arange(len(max_edits)), self._sizes)[: len(window_sums)]
        last_starts = np.where(
            self._sizes >= min_words, self._starts + self._sizes - width, -1
        )
        in_bounds = positions <= last_starts[line_ids]
        # Encode the position in the low bits of the rank so that overlapping n-grams never tie.
        position_mask = np.uint32((4 << width.bit_length()) - 1)
        ranks = (hashes >> np.uint64(33)).astype(np.uint32) & ~position_mask
        tiebroken_ranks = np.where(
            in_bounds, ranks | (positions.astype(np.uint32) & position_mask), _NO_RANK
        )

        disjoint = _select_disjoint_anchors(tiebroken_ranks, width)
        sorted_keys = np.append(np.sort(line_ids[disjoint] << 32 | ranks[disjoint]), 0)
        n_disjoint = np.bincount(line_ids[disjoint], minlength=len(max_edits))
        cutoff_keys = sorted_keys.take(
            np.cumsum(n_disjoint) - n_disjoint + max_edits, mode="clip"
        )
        max_ranks = np.where(
            n_disjoint > max_edits, cutoff_keys.astype(np.uint32), _NO_RANK
        )
        selected = np.flatnonzero(in_bounds & (ranks <= max_ranks[line_ids]))
        return line_ids[selected], hashes[selected]


def _select_disjoint_anchors(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return low-rank positions at least ``width`` apart, selecting local minima in each pass."""
    radius, selected = width - 1, []
    padded = np.pad(ranks, radius, constant_values=_NO_RANK)
    candidates = padded[radius : radius + len(ranks)]
    for _ in range(_SELECTION_PASSES):
        window_min, window_size = padded, 1
        while step := min(window_size, 2 * radius + 1 - window_size):
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        selected.append(
            np.flatnonzero((candidates == window_min) & (candidates != _NO_RANK))
        )
        padded[selected[-1][:, None] + np.arange(2 * radius + 1)] = _NO_RANK
    return np.concatenate(selected)
