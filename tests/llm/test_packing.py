import random
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pointstream.llm import queries
from pointstream.llm.packing import (
    pack_best_fit,
    find_min_cost_packing,
    pack_documents,
    sequence_costs,
)
from pointstream.llm.tables import read_table
from pointstream.llm.tokens import Tokenizer
from pointstream.plans.small_frames import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import rows

COSTS = {4: 6.0, 10: 11.0, 16: 20.0}


def pack(spark, records, *args, splits=3):
    docs_df = create_small_df(spark, records, "doc_id bigint, size int").repartition(
        splits
    )
    return pack_documents(with_conflicting_columns(docs_df), col("size"), *args)


@given(st.lists(st.integers(1, 16)))
def test_best_fit_uses_tightest_bin_or_opens_new_bin(sizes):
    free_space, expected = [], []
    for size in sizes:
        if not any(remaining >= size for remaining in free_space):
            free_space.append(10 if size <= 10 else 16)
        expected.append(
            min(
                (remaining, index)
                for index, remaining in enumerate(free_space)
                if remaining >= size
            )[1]
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, lambda size: 10 if size <= 10 else 16)[0] == expected


def compute_packing_cost(loads, costs):
    return sum(
        min(cost for length, cost in costs.items() if length >= load) for load in loads
    )


def enumerate_bin_loads(sizes, max_capacity):
    """Return the bin loads of every feasible packing of ``sizes``."""
    packings = {()}
    for size in sizes:
        packings = {
            tuple(sorted((*packing[:index], load + size, *packing[index + 1 :])))
            for packing in packings
            for index, load in enumerate((*packing, 0))
            if load + size <= max_capacity
        }
    return packings


def test_cost_is_near_brute_force_optimum_on_small_inputs():
    rng = random.Random(0)
    costs = sequence_costs()
    ratios = []
    for _ in range(300):
        sizes = sorted((int(2 ** rng.uniform(6, 13)) for _ in range(7)), reverse=True)
        optimal_cost = min(
            compute_packing_cost(loads, costs)
            for loads in enumerate_bin_loads(sizes, max(costs))
        )
        ratios.append(
            compute_packing_cost(find_min_cost_packing(sizes, costs)[2], costs)
            / optimal_cost
        )
    assert max(ratios) <= 1.25 and sum(ratios) <= 1.02 * len(ratios)


@pytest.mark.parametrize(
    "sizes", [[700], [1_100], [2_100], [4_200, 300], [2_500, 1_100, 90]]
)
def test_mixed_lengths_cost_no_more_than_best_single_length(sizes):
    sizes, costs = sorted(sizes * 700, reverse=True), sequence_costs()
    single_length_configs = [
        {length: cost} for length, cost in costs.items() if length >= sizes[0]
    ]
    mixed_cost, *single_costs = (
        compute_packing_cost(find_min_cost_packing(sizes, config)[2], config)
        for config in (costs, *single_length_configs)
    )
    assert mixed_cost <= min(single_costs)


def test_selects_bin_capacity_per_item_size():
    loads = find_min_cost_packing([2_048] * 8 + [1_100] * 14, sequence_costs())[2]
    assert loads == [2_048] * 8 + [7_700] * 2


def test_query_packs_every_token_of_every_document(spark, tables):
    packed_pdf = queries.packed_sequences(spark, tables).toPandas()
    n_tokens = Tokenizer.load(queries.TOKENIZER_FILE).count("text")
    expected = rows(read_table(spark, tables, "documents"), "doc_id", n_tokens)
    assert list(packed_pdf.groupby("doc_id")["n_tokens"].sum().items()) == expected
    assert (
        packed_pdf["n_tokens"].sum()
        > 0.97 * packed_pdf.drop_duplicates("bin_id")["capacity"].sum()
    )


def test_fills_mixed_capacity_bins_then_shrinks_to_fit(spark):
    packed_df = pack(spark, [(1, 12), (2, 7), (3, 4), (4, 3), (5, 3)], COSTS)
    assert rows(
        packed_df, "doc_id", "bin_id", "bin_offset", "capacity", "bin_tokens"
    ) == [
        (1, 1, 0, 16, 16),
        (2, 2, 0, 10, 10),
        (3, 1, 12, 16, 16),
        (4, 2, 7, 10, 10),
        (5, 5, 0, 4, 3),
    ]


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng, costs = random.Random(0), sequence_costs()
    records = [(doc_id, 1 + int(rng.lognormvariate(6, 1.3))) for doc_id in range(3_000)]
    packed_rows = rows(pack(spark, records, costs, 500))
    assert rows(pack(spark, records, costs, 500, splits=7)) == packed_rows

    by_document = defaultdict(list)
    by_bin = defaultdict(list)
    for doc_id, _, start, size, bin_id, offset, capacity, load in packed_rows:
        by_document[doc_id, records[doc_id][1]].append((start, size))
        by_bin[bin_id, capacity, load].append((offset, size))
    for (*_, total), spans in (by_document | by_bin).items():
        starts, sizes = zip(*sorted(spans))
        assert [*starts, total] == list(accumulate(sizes, initial=0))
    assert len(by_document) == len(records)
    assert len({bin_id for bin_id, *_ in by_bin}) == len(by_bin)
    assert all(
        capacity == min(c for c in costs if c >= load) for _, capacity, load in by_bin
    )
    assert sum(load for *_, load in by_bin) > 0.98 * sum(
        capacity for _, capacity, _ in by_bin
    )


def test_handles_edge_case_rows(spark):
    packed_df = pack(
        spark, [(None, 2), (1, None), (2, 0), (3, 33), (4, 5), (4, 5)], COSTS
    )
    assert rows(packed_df, "doc_id", "piece", "n_tokens", "capacity") == [
        (None, 0, 2, 4),
        (1, 0, 0, None),
        (2, 0, 0, None),
        (3, 0, 16, 16),
        (3, 1, 16, 16),
        (3, 2, 1, 4),
        *[(4, 0, 5, 10)] * 2,
    ]
    assert rows(pack(spark, [])) == []


@pytest.mark.parametrize("costs", [{}, {0: 1.0}, {4: 0.0}])
def test_rejects_invalid_costs(spark, costs):
    with pytest.raises(ValueError, match="must be"):
        pack(spark, [], costs)
