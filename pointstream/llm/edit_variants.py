"""Hashed deletion neighbourhoods of word sequences, and exact edit distance verification."""

from collections.abc import Iterator, Sequence

import numpy as np

from pointstream.llm.arrays import splitmix64_mix, hash_words

# Makes a word's hash depend on its position. Any odd constant works.
_POSITION_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)


class SegmentVariants:
    """Generate the single-word deletion variants of a long line's ``width``-word segments.

    With k // 2 + 1 segments, k edits leave at least one segment with at most one edit, and that
    segment shares a variant with the corresponding words of the other line. Segments are taken
    from both ends inwards. The first such segment on its side, at index i, is shifted by at most
    2 * i words, so only those shifts are generated. Variants are tagged with their segment index
    up to the point where the shift ranges of two segments meet.
    """

    def __init__(self, width: int):
        self.width, self._windows = width, {}
        weights = splitmix64_mix(np.arange(1, width, dtype=np.uint64)) | np.uint64(1)
        self._deletions = np.array(
            [np.insert(weights, deleted_pos, 0) for deleted_pos in range(width)]
        ).T

    def of(
        self, words: Sequence[bytes], max_edits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the line's unshifted and shifted variants.

        Together they include at least one unshifted variant of any line within ``max_edits``.
        """
        n_segments = max_edits // 2 + 1
        if n_segments not in self._windows:
            self._windows[n_segments] = self._lay_out(n_segments)
        starts, from_end_flags, tags = self._windows[n_segments]
        positions = (starts + np.arange(self.width)).clip(max=len(words) - 1)
        windows = hash_words(words)[np.where(from_end_flags, ~positions, positions)]
        variants = windows @ self._deletions + tags
        return variants[:n_segments].ravel(), variants[n_segments:].ravel()

    def _lay_out(self, n_segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start, from-end flag and tag, with unshifted windows first."""
        max_tag_index = -(-self.width // 4)
        unshifted, shifted = [], set()
        for segment_index, from_end in (
            divmod(index, 2) for index in range(n_segments)
        ):
            start, tag = (
                segment_index * self.width,
                2 * min(segment_index, max_tag_index) + from_end,
            )
            unshifted.append((start, from_end, tag))
            # Past max_tag_index, the previous segment already covers all but the last few shifts.
            min_shift = (
                -2 * segment_index
                if segment_index <= max_tag_index
                else 2 * segment_index - self.width - 2
            )
            shifted_starts = range(
                max(start + min_shift, 0), start + 2 * segment_index + 1
            )
            shifted.update((position, from_end, tag) for position in shifted_starts)
        starts, from_end_flags, tags = np.array(
            unshifted + sorted(shifted - set(unshifted))
        ).T[:, :, None]
        return starts, from_end_flags, splitmix64_mix(tags.astype(np.uint64))


def variant_hashes(words: Sequence[bytes], n_wildcards: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all variants of a line, in constant time per variant.

    A hash is the variant's length plus one position-dependent term per word. A wildcard either
    replaces a word or is inserted between words. An insertion shifts all later words by one, so
    prefix sums for each possible shift are enough to compute the hash of any variant.
    """
    word_hashes, n = hash_words(words), len(words)
    position_salts = np.arange(n + n_wildcards, dtype=np.uint64) * _POSITION_HASH_STEP
    prefix_sums = np.zeros((n_wildcards + 1, n + 1), np.uint64)
    for shift in range(n_wildcards + 1):
        np.cumsum(
            splitmix64_mix(word_hashes + position_salts[shift : shift + n]),
            out=prefix_sums[shift, 1:],
        )

    def generate_hashes(
        prefix_hash: np.ndarray, start: int, shift: int, remaining: int
    ) -> Iterator[np.ndarray]:
        """Extend ``prefix_hash`` from word ``start`` onwards, placing ``remaining`` wildcards."""
        sums = prefix_sums[shift, start:]
        shifted_sums = prefix_sums[shift + 1, start:]
        partial_hashes = prefix_hash + (sums - sums[:1])
        if remaining == 1:
            yield partial_hashes[:-1] + (sums[-1:] - sums[1:]) + np.uint64(n + shift)
            yield partial_hashes + (shifted_sums[-1:] - shifted_sums) + np.uint64(
                n + shift + 1
            )
            return
        for i in range(len(sums)):
            yield from generate_hashes(
                partial_hashes[i : i + 1], start + i, shift + 1, remaining - 1
            )
            if start + i < n:
                yield from generate_hashes(
                    partial_hashes[i : i + 1], start + i + 1, shift, remaining - 1
                )

    return generate_hashes(np.zeros(1, np.uint64), 0, 0, n_wildcards)


def is_within_edit_distance(a: Sequence[str], b: Sequence[str], max_edits: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    # Maps each diagonal (index in ``b`` minus index in ``a``) to the furthest index in ``a`` that
    # is reachable with the edits used so far.
    furthest, target_diag = {0: -1}, len(b) - len(a)
    for n_edits in range(max_edits + 1):
        previous = furthest
        furthest = {}
        remaining = max_edits - n_edits
        for diag in range(
            max(-n_edits, target_diag - remaining, -len(a)),
            min(n_edits, target_diag + remaining, len(b)) + 1,
        ):
            substituted = previous.get(diag, -2) + 1
            deleted = previous.get(diag + 1, -2) + 1
            end = min(len(a), len(b) - diag)
            position = min(max(substituted, deleted, previous.get(diag - 1, -1)), end)
            while position < end and a[position] == b[position + diag]:
                position += 1
            furthest[diag] = position
        if furthest.get(target_diag) == len(a):
            return True
    return False
