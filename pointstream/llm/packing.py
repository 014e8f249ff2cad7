"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Pieces are processed longest first, and each goes into the open bin, of any length, that it fits
most tightly. If no bin has room, a new one is opened at the length with the lowest cost per token,
given the remaining pieces that would fill it. Each bin is then shrunk to the cheapest length that
holds its contents. If opening one length throughout is cheaper, that packing is used instead, so
allowing more lengths never increases the cost.

Pieces are sorted by length and distributed round-robin across fixed-size shards, which are packed
independently. Every shard therefore gets the same length distribution, regardless of source or id.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, greatest, lit, monotonically_increasing_id

from pointstream.arguments import require_at_least
from pointstream.plans.checkpoints import materialize
from pointstream.plans.ranking import with_positions

PIECES_PER_SHARD = 10_000

# (bin index per piece, offset within the bin per piece, load per bin)
_Packing = tuple[list[int], list[int], list[int]]


def sequence_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_scale: float = 32_768,
) -> dict[int, float]:
    """Return the cost, in tokens, of training on one sequence of each length.

    The cost is the sum of a fixed ``overhead``, the length, and a quadratic attention term that
    equals the length at ``attention_scale``.
    """
    return {
        length: overhead + length + length**2 / attention_scale for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    n_tokens: Column,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack all tokens of every row into bins. ``costs`` maps each allowed length to its bin cost.

    Returns one row per piece: ``doc_id, piece, token_start, n_tokens`` identify the document and
    token range, ``bin_id, bin_offset`` give its placement, and ``capacity, bin_tokens`` give the
    bin's length and load. A document is split only if it exceeds the maximum length, into pieces of
    that length plus a remainder.

    A row with a null or non-positive token count yields one piece with 0 tokens and null bin
    columns. Duplicate rows and null ids are packed like any others. Ties are broken by id, so the
    result does not depend on partitioning. Empty input yields no bins. Other columns are ignored.
    """
    costs = dict(sequence_costs() if costs is None else costs)
    require_at_least(1, pieces_per_shard=pieces_per_shard, length=min(costs, default=0))
    if not all(0 < cost < math.inf for cost in costs.values()):
        raise ValueError(f"costs must be positive and finite, got {costs}")

    max_length = max(costs)
    token_counts = materialize(
        docs.select(
            col("doc_id").cast("bigint"),
            greatest(n_tokens, lit(0)).cast("bigint").alias("total"),
        )
    )
    pieces = token_counts.selectExpr(
        "*", f"explode(sequence(0L, greatest(total - 1, 0) DIV {max_length})) AS piece"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length} AS token_start",
        f"least(total - piece * {max_length}, {max_length}) AS n_tokens",
    )
    ranked, stats = with_positions(
        pieces.filter("n_tokens > 0").withColumn("copy", monotonically_increasing_id()),
        [desc("n_tokens"), "doc_id", "piece", "copy"],
    )
    n_shards = max(math.ceil(stats["n_rows"] / pieces_per_shard), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("pos")
        bins, offsets, loads = find_min_cost_packing(
            shard["n_tokens"].to_pylist(), costs
        )
        _, first_indices = np.unique(bins, return_index=True)
        bin_columns = {
            "bin_id": shard["pos"].to_numpy()[first_indices][bins],
            "bin_offset": offsets,
            "capacity": np.array([min_cost_length(load, costs) for load in loads])[
                bins
            ],
            "bin_tokens": np.array(loads)[bins],
        }
        return pa.table({name: shard[name] for name in piece_columns} | bin_columns)

    piece_columns = pieces.columns
    output_columns = [*piece_columns, "bin_id", "bin_offset", "capacity", "bin_tokens"]
    packed = (
        ranked.selectExpr("* EXCEPT (copy)", f"pos % {n_shards} AS shard")
        .groupBy("shard")
        .applyInArrow(
            pack_shard, ", ".join(f"{name} bigint" for name in output_columns)
        )
    )
    return packed.unionByName(pieces.filter("n_tokens = 0"), allowMissingColumns=True)


def find_min_cost_packing(sizes: Sequence[int], costs: Mapping[int, float]) -> _Packing:
    """Return the cheapest `pack_best_fit` result for ``sizes``, given in descending order.

    Compares choosing each bin's length by lookahead with preferring each single length.
    """

    def choose_preferred_length(preferred: int, size: int) -> int:
        return min(length for length in costs if length >= max(preferred, size))

    def total_cost(packing: _Packing) -> float:
        return sum(costs[min_cost_length(load, costs)] for load in packing[2])

    lookahead = partial(_choose_bin_length, sorted(sizes), costs)
    strategies = [
        lookahead,
        *(partial(choose_preferred_length, length) for length in sorted(costs)),
    ]
    return min(
        (pack_best_fit(sizes, strategy) for strategy in strategies), key=total_cost
    )


def _choose_bin_length(
    unclaimed: list[int], costs: Mapping[int, float], size: int
) -> int:
    """Return the bin length with the lowest cost per token when filled greedily.

    Each length is tried with the largest ``unclaimed`` sizes that fit. The sizes used by the chosen
    length are removed from ``unclaimed`` in place.
    """
    del unclaimed[
        max(bisect_right(unclaimed, size) - 1, bisect_left(unclaimed, size)) :
    ]

    def simulate_fill(length: int) -> tuple[float, int, list[int]]:
        load, used_indices, end = size, [], len(unclaimed)
        while (end := bisect_right(unclaimed, length - load, hi=end) - 1) >= 0:
            load += unclaimed[end]
            used_indices.append(end)
        return costs[length] / load, length, used_indices

    _, length, used_indices = min(
        simulate_fill(length) for length in costs if length >= size
    )
    for index in used_indices:
        del unclaimed[index]
    return length


def pack_best_fit(
    sizes: Sequence[int], choose_length: Callable[[int], int]
) -> _Packing:
    """Assign each size to the tightest bin that fits it, opening a new bin if none does."""
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_index = open_bins.pop(best_index)
        else:
            free_space = choose_length(size)
            bin_index = len(loads)
            loads.append(0)
        bins.append(bin_index)
        offsets.append(loads[bin_index])
        loads[bin_index] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins, offsets, loads


def min_cost_length(load: int, costs: Mapping[int, float]) -> int:
    return min((cost, length) for length, cost in costs.items() if length >= load)[1]
