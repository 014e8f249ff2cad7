"""Test that the streaming samplers match the sequential algorithms and keep their state small."""

import math
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, count_if, explode

from pointstream.functions.draws import python_uniform, uniform
from pointstream.operators import reservoir, sticky
from pointstream.operators.sticky import StickySamplingParams
from pointstream.streaming import samplers
from tests import brute_force
from tests.streams import (
    FEED_BATCHES,
    OCCURRENCES,
    START_TIME,
    query_stored_table,
    read_state_store,
)
from tests.support import make_items_df, rows, make_table_df

STICKY_PARAMS = StickySamplingParams(0.1, 0.05, 0.1)
BOUNDARY_VALUES = [2**63 - 1, 2**63 - 2, -(2**63), 0, -1]


@pytest.mark.parametrize(
    ("seed", "purpose"), [(0, ""), (-7, "slot"), (2**62, "runs lowest run")]
)
def test_python_uniform_matches_spark_uniform(spark, seed, purpose):
    actual = rows(
        make_items_df(spark, BOUNDARY_VALUES),
        "seq",
        "item",
        uniform(seed, purpose, "seq", "item"),
    )
    assert actual == [
        (*keys, python_uniform(seed, purpose, *keys)) for *keys, _ in actual
    ]


def test_batch_samplers_match_python_reference(spark):
    feed_df = make_table_df(spark, "item_feed", OCCURRENCES)
    pairs = [row[::3] for row in OCCURRENCES]
    expected_sample = sorted(
        pairs, key=lambda pair: python_uniform(5, "reservoir", pair[0])
    )[:10]
    assert rows(reservoir.reservoir_sample(feed_df, 0.1, 5)) == sorted(expected_sample)
    expected_counts = brute_force.sticky_table(
        pairs, STICKY_PARAMS.probability(len(pairs)), 5
    )
    assert (
        rows(sticky.sticky_counts(feed_df, len(pairs), STICKY_PARAMS, 5))
        == expected_counts
    )


def test_reservoir_sample_matches_reference_after_each_batch(spark, rehearsal):
    seen = []
    batches = [FEED_BATCHES[0], *FEED_BATCHES[:0:-1]]
    make_job = partial(samplers.RunningSample, spark, phi=0.1, seed=1)
    for batch, job in zip(batches, rehearsal.run(make_job, "item_feed", batches)):
        seen += [row[::3] for row in batch if row[3] is not None]
        assert rows(job.result()) == brute_force.reservoir(seen, 10, 1)
        assert read_state_store(job.reservoir).count() == min(len(seen), 10)
    assert job.landing.log.read().count() < 2 * 10 * math.log(len(seen) / 10)
    latest_sql = "SELECT max_by(seq, pos), max_by(item, pos) FROM {} GROUP BY slot"
    assert query_stored_table(latest_sql, job.reservoir.slots.folder) == rows(
        job.result()
    )


def test_reservoir_samples_positions_and_pairs_uniformly_across_seeds(spark):
    n, m, n_seeds = 20, 5, 20_000
    records = [(pos, pos) for pos in range(1, n + 1)]
    samples = [
        [pos for pos, _ in brute_force.reservoir(records, m, seed)]
        for seed in range(n_seeds)
    ]
    is_sampled = np.array(
        [[pos in sample for pos, _ in records] for sample in samples], int
    )
    inclusion_probs = np.where(np.eye(n), m / n, m * (m - 1) / (n * (n - 1)))
    std_dev = np.sqrt(n_seeds * inclusion_probs * (1 - inclusion_probs))
    assert (
        np.abs(is_sampled.T @ is_sampled - n_seeds * inclusion_probs) < 4 * std_dev
    ).all()

    positions_df = spark.range(1, n + 1).toDF("pos")
    slots = np.array(
        rows(
            positions_df, "pos", *[reservoir.random_slot(m, seed) for seed in range(40)]
        )
    )
    for seed_slots, sample in zip(slots.T[1:], samples):
        assert sorted(slots[seed_slots == slot, 0].max() for slot in range(m)) == sample


def test_streaming_sticky_counts_match_batch_result(spark, rehearsal):
    n = len(OCCURRENCES)
    batches = [batch[::2] + batch[1::2] for batch in FEED_BATCHES]
    make_job = partial(
        samplers.RunningStickyTable, spark, n=n, goal=STICKY_PARAMS, seed=1
    )
    job = rehearsal.finish(make_job, "item_feed", batches)
    expected = rows(
        sticky.sticky_counts(
            make_table_df(spark, "item_feed", OCCURRENCES), n, STICKY_PARAMS, 1
        )
    )
    shard_counts_sql = (
        "SELECT item, admitted_seq, lane, max(lane_cnt) AS n FROM {} GROUP BY ALL"
    )
    totals_sql = (
        f"SELECT item, admitted_seq, sum(n) FROM ({shard_counts_sql}) GROUP BY ALL"
    )
    assert (
        rows(job.result())
        == query_stored_table(totals_sql, f"{job.folder}/counts")
        == expected
    )

    admitted_items = [item for item, *_ in expected]
    assert (
        rows(read_state_store(job), "value.groupState.items")
        == [(admitted_items,)] * job.n_partitions
    )
    assert len(admitted_items) < len({row[3] for row in OCCURRENCES}) / 2
    with pytest.raises(StreamingQueryException, match="seq 1 came out of order"):
        job.catch_up(rehearsal.deliver("item_feed", [(1, 1, START_TIME, 1)]))


def test_hot_key_is_distributed_evenly_across_original_shards(spark, rehearsal):
    samplers.RunningStickyTable(spark, rehearsal.folder, 30_000, STICKY_PARAMS, 1)
    spark.conf.set("spark.sql.shuffle.partitions", 5)
    job = samplers.RunningStickyTable(spark, rehearsal.folder, 30_000, STICKY_PARAMS, 1)
    sharded_df = job.in_lanes(spark.range(30_000).selectExpr("id AS seq", "7L AS item"))
    shard_sizes = rows(sharded_df.groupBy("lane").agg(count("*"), count_if("counts")))
    assert (
        len(shard_sizes) == 3 and max(n_rows for _, n_rows, _ in shard_sizes) < 10_500
    )
    assert sum(n_counted for *_, n_counted in shard_sizes) == 30_000


def test_single_batch_backlog_is_split_into_bounded_shards(
    spark, rehearsal, small_batches
):
    n = len(OCCURRENCES)
    pairs = [row[::3] for row in OCCURRENCES]
    job = samplers.RunningStickyTable(
        spark, rehearsal.folder, n, STICKY_PARAMS, 2, rows_per_lane=130
    )
    # Reverse the input so most rows reach their shard before the row that admits their item.
    job.catch_up(rehearsal.backlog("item_feed", [OCCURRENCES[::-1]]))
    assert rows(job.result()) == brute_force.sticky_table(
        pairs, STICKY_PARAMS.probability(n), 2
    )

    sharded_df = job.in_lanes(make_table_df(spark, "item_feed", OCCURRENCES))
    shard_sizes = dict(rows(sharded_df.filter("counts").groupBy("lane").count()))
    assert (
        len(shard_sizes) == read_state_store(job).count() == 7
        and max(shard_sizes.values()) < 1.25 * 130
    )


def test_int64_boundary_items_stay_distinct_in_state(spark, rehearsal):
    feed = [
        (2**63 - 10 + i, None, None, item) for i, item in enumerate(BOUNDARY_VALUES * 2)
    ]
    stream = rehearsal.backlog(
        "item_feed", [[(0, None, None, None)], feed[:5], feed[5:]]
    )
    for job in (
        samplers.RunningStickyTable(
            spark, f"{rehearsal.folder}/sticky", 10, STICKY_PARAMS, 1
        ),
        samplers.UnboundedFrequentItems(
            spark, f"{rehearsal.folder}/counters", 0.1, 0.05
        ),
    ):
        assert rows(job.result()) == []
        job.catch_up(stream)
        assert dict(rows(job.result(), "item", "est_cnt")) == dict.fromkeys(
            BOUNDARY_VALUES, 2
        )


def test_bounded_counters_detect_frequent_item_at_end_of_stream(spark, rehearsal):
    burst = [(10_000 + i, 1, START_TIME, -5) for i in range(110)]
    make_job = partial(samplers.UnboundedFrequentItems, spark, phi=0.1, epsilon=0.05)
    job = rehearsal.finish(make_job, "item_feed", [*FEED_BATCHES, burst])
    counts = Counter(row[3] for row in OCCURRENCES + burst)
    n, actual = counts.total(), rows(job.result())
    assert (
        {-5, 1}
        <= {item for item in counts if counts[item] / n > 0.1}
        <= {row[0] for row in actual}
    )
    for item, estimate, n_items in actual:
        assert (
            n_items == n
            and max(0.05 * n, counts[item] - 0.05 * n) <= estimate <= counts[item]
        )
    assert (
        read_state_store(job).select(explode("value.groupState.items")).count()
        <= 20
        < len(counts)
    )
