"""Deterministic per-row random values that are stable across retries and repartitioning.

Each value is the top 53 bits of a chained XXH64 hash that starts from seed 42 and hashes the
caller's seed, purpose and keys. Any system can reproduce it, so samples can be audited without Spark.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The five primes from the XXH64 specification, and the initial seed of Spark's xxhash64.
XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_XXH64_SEED = 42


def uniform(seed: int, purpose: str, *keys: str) -> Column:
    """Return a uniform value in [0, 1) per ``keys`` value, independent across seeds and purposes."""
    hash_expr = f"xxhash64({int(seed)}L, '{purpose}', {', '.join(keys)})"
    return expr(f"shiftrightunsigned({hash_expr}, 11) / {2**53}D")


def python_uniform(seed: int, purpose: str, *keys: int) -> float:
    """Compute `uniform` in pure Python for a single row of bigint ``keys``."""
    return (hash_keys(seed, purpose, *keys) >> 11) / 2**53


def hash_keys(seed: int, purpose: str, *keys: int) -> int:
    """Return the chained hash of all arguments, encoding integers as 8 little-endian bytes."""
    seed_bytes, *key_bytes = (
        int(value).to_bytes(8, "little", signed=True) for value in (seed, *keys)
    )
    hash_value = _XXH64_SEED
    for data in (seed_bytes, purpose.encode(), *key_bytes):
        hash_value = _short_xxh64(data, hash_value)
    return hash_value


def _short_xxh64(data: bytes, seed: int) -> int:
    if len(data) >= 32:
        raise ValueError(f"a purpose must be shorter than 32 bytes, got {data!r}")
    p1, p2, p3, p4, p5 = XXH64_PRIMES

    def rotate_left(value: int, n_bits: int) -> int:
        return sum(divmod(value % 2**64 << n_bits, 2**64))

    acc = seed + p5 + len(data)
    while data:
        lane_size = 8 if len(data) >= 8 else 4 if len(data) >= 4 else 1
        lane = int.from_bytes(data[:lane_size], "little")
        data = data[lane_size:]
        if lane_size == 8:
            acc = rotate_left(acc ^ rotate_left(lane * p2, 31) * p1, 27) * p1 + p4
        elif lane_size == 4:
            acc = rotate_left(acc ^ lane * p1, 23) * p2 + p3
        else:
            acc = rotate_left(acc ^ lane * p5, 11) * p1
    for shift, factor in ((33, p2), (29, p3), (32, 1)):
        acc %= 2**64
        acc = (acc ^ acc >> shift) * factor
    return acc
