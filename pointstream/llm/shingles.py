"""Represent documents as sets of word shingles, keeping only shingles shared with another set.

A shingle unique to one set can never be in an intersection, so only the count of such shingles is
needed. Most documents share too few shingles to be similar to any other and are pruned here.
Shingles are compared by hash, and whole sets by a 128-bit fingerprint.
"""

import math
import struct
from collections.abc import Iterator, Set
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    inline,
    lit,
    shiftright,
    spark_partition_id,
)

from pointstream.llm.arrays import runs, splitmix64_mix, iter_text_slices, hash_words
from pointstream.plans.joins import shuffle_partitions

# A task keeps one bucket in memory at a time, and processes several if buckets outnumber tasks.
SHINGLES_PER_BUCKET = 1_500_000
MAX_TASKS = 100_000
# With more buckets than this, a text slice has too few shingles per bucket to pack efficiently.
MAX_DIRECT_BUCKETS = 16_384

# Shingles are pre-counted in each text slice where at least this many sets contain them. The most
# frequent by that count are hot keys, and are partitioned by set instead of by hash to avoid skew.
MIN_REPEATS_PER_SLICE = 3
MIN_HOT_SETS = 1_000
MAX_HOT_SHINGLES = 500_000

# A token is a shingle hash whose top byte is replaced by its frequency class, round(2 * log2(n)).
_HASH_BITS = 56
_PACKED_BUCKET_SCHEMA = "bucket int, shingles binary, nodes binary"


class HotShingles:
    """A lookup from hot shingle hashes to the number of sets in which each was counted."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        self._index = pd.Index(hashes)
        self._counts = np.append(counts, 0)

    def counts_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count for each hash, or zero if the shingle is not hot."""
        return self._counts[self._index.get_indexer(hashes)]


def fingerprint_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc, n_shingles, high, low, repeats`` for each ``doc, text`` row.

    ``high, low`` is the set's fingerprint. ``repeats`` is the input to `collect_hot_shingles`; one
    row per slice holds the counts for the whole slice.
    """
    schema = (
        f"doc {texts.schema['doc'].dataType.simpleString()}, n_shingles bigint, high bigint,"
        " low bigint, repeats array<struct<shingle: bigint, n_sets: bigint>>"
    )
    return texts.mapInArrow(
        partial(_fingerprint_batches, width=width, repeats=MIN_REPEATS_PER_SLICE),
        schema,
    )


def collect_hot_shingles(fingerprints: DataFrame) -> HotShingles:
    repeats = fingerprints.select(inline("repeats")).groupBy("shingle")
    totals = repeats.agg(F.sum("n_sets").alias("n")).where(col("n") >= MIN_HOT_SETS)
    top_shingles = (
        totals.orderBy(desc("n"), "shingle").limit(MAX_HOT_SHINGLES).toArrow()
    )
    return HotShingles(
        top_shingles["shingle"].to_numpy().view(np.uint64), top_shingles["n"].to_numpy()
    )


def find_shared_tokens(
    docs: DataFrame, width: int, n_shingles: int, hot: HotShingles, ambiguous: Set[int]
) -> DataFrame:
    """Return ``node, token`` for each shingle that occurs in two or more distinct sets.

    A set's ``node`` is its ``high``, or its ``low`` if ``high`` is in ``ambiguous``. Tokens sort
    from rare to frequent. The ``n_shingles`` shingles of all texts are packed into arrays and
    shuffled into enough buckets to keep each one small. The texts themselves are never shuffled.

    Very large bucket counts use a two-stage shuffle to keep the packed rows large: first into
    sqrt(buckets) coarse buckets, each spread over many tasks, and then into the final buckets.
    """
    n_buckets = max(
        shuffle_partitions(docs), math.ceil(n_shingles / SHINGLES_PER_BUCKET)
    )
    n_tasks = min(n_buckets, MAX_TASKS)
    n_coarse_buckets = (
        n_buckets if n_buckets <= MAX_DIRECT_BUCKETS else math.isqrt(n_buckets - 1) + 1
    )
    partition_fn = partial(
        _partition_shingles,
        width=width,
        n_buckets=n_coarse_buckets,
        hot=hot,
        ambiguous=ambiguous,
    )
    packed = docs.select("text").mapInArrow(partition_fn, _PACKED_BUCKET_SCHEMA)
    if n_coarse_buckets < n_buckets:
        # Salt by partition id: a retried task may slice differently, but it reads the same texts.
        salt = spark_partition_id() % n_coarse_buckets
        salted = packed.withColumn("task", salt * n_coarse_buckets + col("bucket"))
        salted = salted.repartitionById(n_tasks, "task").sortWithinPartitions("bucket")
        packed = salted.mapInArrow(
            partial(_repartition_shingles, n_buckets=n_coarse_buckets**2, hot=hot),
            _PACKED_BUCKET_SCHEMA,
        )
    partitioned = packed.repartitionById(n_tasks, "bucket").sortWithinPartitions(
        "bucket"
    )
    return partitioned.mapInArrow(
        partial(_filter_shared_shingles, hot=hot), "node bigint, token bigint"
    )


def frequency_class(token: Column) -> Column:
    return shiftright(token, _HASH_BITS)


def approx_frequency(token: Column) -> Column:
    """Return the approximate number of sets that contain the token."""
    return F.pow(lit(2.0), frequency_class(token) / 2)


def build_bitmap(tokens: Column | str) -> Column:
    """Build a power-of-two-sized bitmap with at least two bits per token. Each token flips one."""

    def encode_bitmap(token_set: np.ndarray) -> bytes:
        n_bits = 16 << (len(token_set) // 8).bit_length()
        return np.packbits(
            np.bincount(token_set % n_bits, minlength=n_bits) % 2
        ).tobytes()

    @arrow_udf("binary")
    def encode_bitmaps(token_sets: pa.Array) -> pa.Array:
        return pa.array(
            [encode_bitmap(token_set.values.to_numpy()) for token_set in token_sets],
            pa.binary(),
        )

    return encode_bitmaps(tokens)


def bitmap_hamming_distance(first: Column, second: Column) -> Column:
    """Return a lower bound on two sets' symmetric difference, from bitmaps folded to equal size."""

    def compute_distance(a: bytes, b: bytes) -> int:
        min_bits, n_bits = sorted((8 * len(a), 8 * len(b)))
        diff_bits = int.from_bytes(a) ^ int.from_bytes(b)
        while (n_bits := n_bits // 2) >= min_bits:
            diff_bits = (diff_bits >> n_bits) ^ (diff_bits & ((1 << n_bits) - 1))
        return diff_bits.bit_count()

    @arrow_udf("bigint")
    def compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            list(map(compute_distance, left.to_pylist(), right.to_pylist())), pa.int64()
        )

    return compute_distances(first, second)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A non-empty text with fewer than ``width`` words forms a single shingle.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    vocab_hashes = hash_words(
        encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    is_word = pc.binary_length(words).to_numpy() > 0
    hashes = vocab_hashes[encoded.indices.to_numpy()[is_word]]
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()

    shingles = _window_hashes(hashes, width)
    shingle_sets = []
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= width:
            text_shingles = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(
                text_shingles[np.append(True, text_shingles[1:] != text_shingles[:-1])]
            )
        else:
            shingle_sets.append(_window_hashes(hashes[start:end], max(end - start, 1)))
    return shingle_sets


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        windows = splitmix64_mix(windows + hashes[offset : offset + len(windows)])
    return windows


def _fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    return struct.unpack(">qq", xxhash.xxh3_128_digest(shingles))


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], width: int, repeats: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            shingle_sets = compute_shingle_sets(batch["text"][text_slice], width)
            fingerprints = list(map(_fingerprint, shingle_sets))
            all_shingles = np.sort(
                np.concatenate(list(dict(zip(fingerprints, shingle_sets)).values()))
            )
            starts, counts = runs(all_shingles)
            is_frequent = counts >= repeats
            frequent_shingles = pa.StructArray.from_arrays(
                [all_shingles[starts[is_frequent]].view(np.int64), counts[is_frequent]],
                ["shingle", "n_sets"],
            )
            high, low = np.array(fingerprints, np.int64).T
            yield pa.record_batch(
                {
                    "doc": batch["doc"][text_slice],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "high": high,
                    "low": low,
                    "repeats": pa.ListArray.from_arrays(
                        [0] + [len(frequent_shingles)] * len(shingle_sets),
                        frequent_shingles,
                    ),
                }
            )


def _iter_distinct_sets(
    batches: Iterator[pa.RecordBatch], width: int, ambiguous: Set[int]
) -> Iterator[dict[int, np.ndarray]]:
    """Yield each slice's shingle sets keyed by node, deduplicated within the partition."""
    seen_nodes = set()
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            new_sets = {}
            for shingles in filter(
                len, compute_shingle_sets(batch["text"][text_slice], width)
            ):
                high, low = _fingerprint(shingles)
                if (node := low if high in ambiguous else high) not in seen_nodes:
                    new_sets[node] = shingles
            seen_nodes.update(new_sets)
            yield new_sets


def _partition_shingles(
    batches: Iterator[pa.RecordBatch],
    width: int,
    n_buckets: int,
    hot: HotShingles,
    ambiguous: Set[int],
) -> Iterator[pa.RecordBatch]:
    for sets_by_node in filter(None, _iter_distinct_sets(batches, width, ambiguous)):
        shingles = np.concatenate(list(sets_by_node.values()))
        nodes = np.repeat(list(sets_by_node), list(map(len, sets_by_node.values())))
        yield _pack_buckets(shingles, nodes, n_buckets, hot)


def _repartition_shingles(
    batches: Iterator[pa.RecordBatch], n_buckets: int, hot: HotShingles
) -> Iterator[pa.RecordBatch]:
    for shingles, nodes in _unpack_buckets(batches, at_once=SHINGLES_PER_BUCKET):
        yield _pack_buckets(shingles, nodes, n_buckets, hot)


def _pack_buckets(
    shingles: np.ndarray, nodes: np.ndarray, n_buckets: int, hot: HotShingles
) -> pa.RecordBatch:
    partition_keys = np.where(
        hot.counts_of(shingles) > 0, nodes.view(np.uint64), shingles
    )
    buckets = (partition_keys % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts, _ = runs(buckets[order])
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "shingles": _to_binary_chunks(shingles[order], starts),
            "nodes": _to_binary_chunks(nodes[order], starts),
        }
    )


def _to_binary_chunks(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split the bytes of ``values`` into binary chunks that begin at the indices in ``starts``."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_buckets(
    batches: Iterator[pa.RecordBatch], at_once: float = math.inf
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each bucket's shingles and nodes, in full or in chunks of about ``at_once``."""
    chunks = (
        batch.slice(start, size)
        for batch in batches
        for start, size in zip(*runs(batch["bucket"].to_numpy()))
    )
    for _, bucket_chunks in groupby(
        chunks, key=lambda chunk: chunk["bucket"][0].as_py()
    ):
        shingles, nodes = bytearray(), bytearray()
        for chunk in bucket_chunks:
            if len(shingles) >= 8 * at_once:
                yield np.frombuffer(shingles, np.uint64), np.frombuffer(nodes, np.int64)
                shingles, nodes = bytearray(), bytearray()
            shingles += b"".join(chunk["shingles"].to_pylist())
            nodes += b"".join(chunk["nodes"].to_pylist())
        yield np.frombuffer(shingles, np.uint64), np.frombuffer(nodes, np.int64)


def _filter_shared_shingles(
    batches: Iterator[pa.RecordBatch], hot: HotShingles
) -> Iterator[pa.RecordBatch]:
    for shingles, nodes in _unpack_buckets(batches):
        yield _find_shared_in_bucket(shingles, nodes, hot)


def _find_shared_in_bucket(
    shingles: np.ndarray, nodes: np.ndarray, hot: HotShingles
) -> pa.RecordBatch:
    order = np.argsort(shingles)
    _, counts = runs(shingles[order])
    candidate_indices = order[
        np.repeat(counts > 1, counts) | (hot.counts_of(shingles)[order] > 0)
    ]
    rows = pd.DataFrame(
        {"shingle": shingles[candidate_indices], "node": nodes[candidate_indices]}
    ).drop_duplicates()
    hot_counts = hot.counts_of(rows["shingle"].to_numpy())
    frequencies = np.where(
        hot_counts > 0, hot_counts, rows.groupby("shingle")["node"].transform("size")
    )

    rows = rows[frequencies > 1]
    frequency_classes = np.rint(2 * np.log2(frequencies[frequencies > 1])).astype(
        np.int64
    )
    truncated_hashes = (
        rows["shingle"].to_numpy() >> np.uint64(64 - _HASH_BITS)
    ).astype(np.int64)
    tokens = frequency_classes << _HASH_BITS | truncated_hashes
    return pa.record_batch({"node": rows["node"].to_numpy(), "token": tokens})
