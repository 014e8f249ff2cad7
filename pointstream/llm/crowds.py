"""Generate candidate pairs for sets whose rarest tokens are all frequent, without a full self-join.

Texts assembled from a common pool of paragraphs nearly all share some token, but few pairs reach
the similarity threshold. Counting shared tokens would take a row per pair, so they are encoded in
the join key instead.

Tokens that occur in exactly the same sets are first merged into one weighted *passage*, and
passages are sorted by ascending frequency. A key represents the first few passages that two sets
share. A set emits a key if it can still reach the threshold after skipping all its other passages
up to that point. A hot key is extended by one more passage for as long as that is estimated to be
cheaper than pairing its rows. Every matching pair shares a key whichever keys are extended, so the
cost model affects only performance.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, arrow_udf, count, expr, struct

from pointstream.llm.thresholds import ceil_product_sql
from pointstream.plans.checkpoints import (
    materialize,
    materialize_counted,
    materialize_measured,
    materialize_table,
)
from pointstream.plans.joins import lookup_join, salted_join, union_all

MAX_KEY_PASSAGES = 16
# Cost of shuffling one row, relative to testing one pair inside a join.
ROW_COST = 16
# Extending a key can increase the pair count before reducing it. This caps the growth factor.
MAX_GROWTH = 3.0
# Rows with the same key are self-joined, so this many already produce a million pairs.
ROWS_PER_SALT = 1_000

_N_TALLY_BUCKETS = 16


def generate_skewed_candidates(
    sets: DataFrame, threshold: Fraction, extra_condition: str = "true"
) -> DataFrame:
    """Return ``a, b`` for each pair of ``node, component, n, tokens`` sets that could match.

    Sets in the same component are not paired. ``extra_condition`` is an additional SQL predicate
    on the other columns of a set and of its ``probe``.
    """
    summaries = materialize(_build_set_summaries(sets))
    rows = union_all(_iter_final_key_rows(summaries, threshold))
    attributes = summaries.drop("component", "n", "passages", "before")
    rows = materialize(rows.join(attributes.hint("merge"), "node"))
    probes = rows.filter("NOT is_main").select("key", struct("*").alias("probe"))
    l1_distance = " + ".join(
        f"abs(tallies[{i}] - probe.tallies[{i}])" for i in range(_N_TALLY_BUCKETS)
    )
    max_overlap = (
        f"least(reach, probe.reach, (total + probe.total - ({l1_distance})) DIV 2)"
    )
    join_condition = (
        f"(is_main OR component < probe.component) AND ({extra_condition})"
        f" AND {_min_overlap_sql('probe.n', threshold)} <= {max_overlap}"
    )
    pairs = salted_join(
        rows, probes, ["key"], condition=join_condition, rows_per_salt=ROWS_PER_SALT
    )
    return pairs.selectExpr(
        "least(node, probe.node) a", "greatest(node, probe.node) b"
    ).distinct()


def _min_overlap_sql(other_size: str, threshold: Fraction) -> str:
    """Return SQL for the minimum overlap needed to match a set of at least ``other_size``."""
    pair_bound = ceil_product_sql(f"n + {other_size}", threshold / (1 + threshold))
    return f"greatest({pair_bound}, {ceil_product_sql('n', threshold)})"


def _build_set_summaries(sets: DataFrame) -> DataFrame:
    """Compute each set's ``passages``, the token count ``before`` each, ``total`` and ``tallies``.

    Every set ends with an empty sentinel passage, which terminates the key of a pair with no more
    shared passages. Each passage adds its weight to one tally or subtracts it, so the L1 distance
    between two sets' tallies is a lower bound on the number of tokens they differ in, regardless
    of passage length.
    """
    node_tokens = sets.selectExpr("node", "explode(tokens) AS token")
    token_stats = node_tokens.groupBy("token").agg(
        count("*").alias("holders"), expr("bit_xor(xxhash64(node)) AS passage")
    )
    # A set with one token of a passage has all of them, so only the first token is looked up.
    passages = (
        token_stats.filter("holders > 1")
        .groupBy("holders", "passage")
        .agg(F.min("token").alias("token"), count("*").alias("weight"))
    )
    node_passages = lookup_join(node_tokens, passages, ["token"])
    bucket = f"pmod(passage, {_N_TALLY_BUCKETS})"
    signed_weight = "if(passage < 0, -weight, weight)"
    tallies = [
        expr(f"int(sum(if({bucket} = {i}, {signed_weight}, 0)))")
        for i in range(_N_TALLY_BUCKETS)
    ]
    grouped = node_passages.groupBy("node").agg(
        expr("sort_array(collect_list(struct(holders, passage, weight))) AS own"),
        F.sum("weight").alias("total"),
        F.array(*tallies).alias("tallies"),
    )
    passage_cols = {
        "passages": array_append("own.passage", 0),
        "before": _prefix_sums("own.weight"),
    }
    return (
        grouped.withColumns(passage_cols)
        .drop("own")
        .join(sets.drop("tokens").hint("merge"), "node")
    )


def _prefix_sums(weights: str) -> Column:
    """Return the exclusive prefix sums of an array, followed by its total."""

    @arrow_udf("array<bigint>")
    def cumulative_sums(arrays: pa.Array) -> pa.Array:
        sums = [np.append(0, array.values.to_numpy().cumsum()) for array in arrays]
        return pa.array(sums, pa.list_(pa.int64()))

    return cumulative_sums(weights)


def _iter_final_key_rows(
    summaries: DataFrame, threshold: Fraction
) -> Iterator[DataFrame]:
    """For each key length, yield the rows whose keys are not worth extending."""
    initial_rows = summaries.selectExpr(
        "node",
        "component",
        "n",
        "0L key",
        "0 place",
        "total reach",
        "0L smallest",
        "1D growth",
    )
    rows = materialize(_extend_keys(initial_rows, summaries, threshold))
    keys = _compute_key_stats(rows, threshold)
    for length in range(1, MAX_KEY_PASSAGES + 1):
        keys, metrics = materialize_measured(
            keys, size="count(*)", n_crowded="count_if(is_crowded)"
        )
        key_rows = rows.drop("parent", "growth")
        if length == MAX_KEY_PASSAGES or not metrics["n_crowded"]:
            yield _join_rows_to_keys(key_rows, keys, metrics["size"])
            return
        hot_rows = lookup_join(
            key_rows, keys.filter("is_crowded"), ["key"], rows=metrics["n_crowded"]
        )
        rows = materialize_table(_extend_keys(hot_rows, summaries, threshold))
        child_keys = materialize(_compute_key_stats(rows, threshold))
        parents, n_parents = materialize_counted(
            _select_keys_to_extend(keys, child_keys)
        )
        replaced_keys = parents.selectExpr("parent AS key")
        final_keys = lookup_join(
            keys, replaced_keys, ["key"], "left_anti", rows=n_parents
        )
        yield _join_rows_to_keys(key_rows, final_keys, metrics["size"])
        keys = lookup_join(
            child_keys.drop("growth"), parents, ["parent"], rows=n_parents
        )


def _join_rows_to_keys(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    joined = lookup_join(rows, keys.select("key", "main"), ["key"], rows=n_keys)
    return joined.selectExpr(
        "key", "node", "component", "n", "reach", "component = main AS is_main"
    )


def _extend_keys(
    rows: DataFrame, summaries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Extend each row's key with every passage that could be the next shared one, a row for each.

    ``reach`` is the maximum overlap a set can still achieve, and ``place`` is the number of its
    passages already matched or skipped. ``mean_weight`` is the mean over the remaining passages.
    """
    slack = f"reach - {_min_overlap_sql('smallest', threshold)}"
    next_indices = (
        f"sequence(place, int(least(place + greatest({slack}, 0), size(passages) - 1)))"
    )
    skipped_weight = "before[next] - before[place]"
    return (
        rows.join(
            summaries.select("node", "passages", "before", "total").hint("merge"),
            "node",
        )
        .selectExpr(
            "*",
            f"explode(filter({next_indices}, next -> {skipped_weight} <= {slack})) AS next",
        )
        .selectExpr(
            "xxhash64(key, passages[next]) AS key",
            "key AS parent",
            "growth",
            "node",
            "component",
            "n",
            "next + 1 AS place",
            f"reach - ({skipped_weight}) AS reach",
            "try_divide(total - get(before, next + 1), size(passages) - next - 1) AS mean_weight",
        )
    )


def _compute_key_stats(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Return keys that span several components, with the largest (``main``) and ``pairs`` to test.

    A key is hot (``is_crowded``) if testing its pairs costs more than the rows that extending it is
    expected to produce. A terminated key has no mean weight and is never hot.
    """
    component_stats = rows.groupBy("key", "parent", "growth", "component").agg(
        count("*").alias("size"),
        F.min("n").alias("smallest"),
        F.sum("mean_weight").alias("weight"),
        expr(f"sum(greatest(reach - {_min_overlap_sql('n', threshold)}, 0)) AS spare"),
    )
    fan_out = "1 + sum(spare) / (sum(weight) + 1)"
    non_main_count = "(sum(size) - max(size))"
    keys = component_stats.groupBy("key", "parent", "growth").agg(
        expr("max_by(component, size) AS main"),
        F.min("smallest").alias("smallest"),
        expr(f"double(sum(size)) * {non_main_count} AS pairs"),
        expr(
            f"coalesce({non_main_count} > {ROW_COST} * ({fan_out}), false) AS is_crowded"
        ),
    )
    return keys.filter("pairs > 0")


def _select_keys_to_extend(keys: DataFrame, child_keys: DataFrame) -> DataFrame:
    """Return the hot keys to extend, as ``parent``, with their cumulative pair count ``growth``."""
    hot_keys = keys.filter("is_crowded").selectExpr(
        "key AS parent", "growth / pairs AS per_pair"
    )
    return (
        union_all([hot_keys, child_keys.select("parent", "pairs")])
        .groupBy("parent")
        .agg(expr("max(per_pair) * coalesce(sum(pairs), 0) AS growth"))
        .filter(f"growth <= {MAX_GROWTH}")
    )
