"""Small NumPy and Arrow helpers used inside executor tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working memory is about 20x the input text, so batches are processed in slices of this size.
SLICE_BYTES = 4 << 20

# For ``bytes.translate``: lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def iter_text_slices(texts: pa.Array, n_bytes: int | None = None) -> Iterator[slice]:
    """Split a batch into slices of whole texts, about ``n_bytes`` (or ``SLICE_BYTES``) each."""
    n_bytes = n_bytes or SLICE_BYTES
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // n_bytes)) + 1).tolist(),
        len(texts),
    ]
    return (slice(start, end) for start, end in zip(bounds, bounds[1:]) if start < end)


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Decode texts lazily. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    raw = texts.fill_null("").cast(pa.large_binary())
    return (text.as_py().decode(errors="replace") for text in raw)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(sorted_values))
