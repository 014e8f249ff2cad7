import math
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from pointstream.functions.draws import uniform
from pointstream.operators import evaluation, frequent, reservoir, sticky
from pointstream.operators.sticky import StickySamplingParams
from pointstream.queries import items as queries
from pointstream.sources.tables import read_items, read_table
from tests.support import make_items_df, rows, make_table_df

# Item 2 is exactly 25% of the first 20 items and exceeds 25% only with the last four.
STREAM = [1, 2, 1, 3, 1, 2, 4, 1, 2, 5, 1, 3, 2, 1, 6, 2, 1, 3, 7, 1, 2, 2, 2, 2]
BOUNDARY_VALUES = [2**63 - 1, 2**63 - 2, -(2**63), 0, 2**63 - 1]


@pytest.fixture
def feed(spark, any_tables):
    items_pdf = (
        read_items(spark, any_tables)
        .select("seq", "channel_id", "item")
        .toArrow()
        .to_pandas()
    )
    return items_pdf.sort_values("seq", ignore_index=True)


def reference_sticky_sampling(occurrences, p):
    """Run sticky sampling sequentially over ``(seq, item, draw)`` tuples in arrival order."""
    admitted, counts = {}, Counter()
    for seq, item, draw in sorted(occurrences):
        if draw < p:
            admitted.setdefault(item, seq)
        counts[item] += item in admitted
    return sorted((item, seq, counts[item]) for item, seq in admitted.items())


def collect_with_draws(items_df, seed):
    return rows(items_df.select("seq", "item", uniform(seed, "sticky", "seq")))


def test_item_at_exactly_phi_is_not_frequent(spark, either_size):
    prefix_df = frequent.first_n_items(make_items_df(spark, STREAM), 20)
    assert rows(frequent.true_frequent_items(prefix_df, 0.25)) == [(1, 8, 20)]


def test_first_n_items_raises_when_stream_is_too_short(spark):
    with pytest.raises(ValueError, match="after 24 of 25"):
        frequent.first_n_items(make_items_df(spark, STREAM), 25)


def test_top_items_distinguishes_int64_boundary_values(spark):
    assert rows(frequent.top_items(make_items_df(spark, BOUNDARY_VALUES), 3)) == [
        (1, 2**63 - 1, 2, 0.4),
        (2, -(2**63), 1, 0.6),
        (3, 0, 1, 0.8),
    ]


def test_frequent_items_by_length_with_fewer_items_than_parts(spark):
    result_df = frequent.frequent_items_by_length(
        make_items_df(spark, [5, 6, 6]), 0.5, parts=4
    )
    assert rows(result_df) == [(2, 5, 1, 1), (4, 6, 3, 2)]


def test_frequent_item_changes_skips_dates_without_data(spark, either_size):
    items_by_day = {1: [1, 1, 1, 2], 2: [1, 1, 2, 2], 9: [3]}
    events = [
        (datetime(2025, 3, day, 2, 30), item)
        for day, values in items_by_day.items()
        for item in values
    ]
    records = [(seq, None, *row) for seq, row in enumerate([*events, (None, 3)])]
    assert rows(
        frequent.frequent_item_changes(make_table_df(spark, "item_feed", records), 0.4)
    ) == [
        (date(2025, 3, 2), 2, "entered", 2, 1),
        (date(2025, 3, 9), 1, "left", 0, 2),
        (date(2025, 3, 9), 2, "left", 0, 2),
        (date(2025, 3, 9), 3, "entered", 1, 0),
    ]


def test_approx_distinct_items_is_within_tolerance(spark, any_tables, feed):
    actual = rows(queries.approx_distinct_items(spark, any_tables))
    assert len(actual) == feed["channel_id"].nunique(dropna=False) + 1
    for is_total, channel, n_items, estimate in actual:
        channel_mask = (
            feed["channel_id"].isna()
            if channel is None
            else feed["channel_id"] == channel
        )
        values = feed["item"] if is_total else feed["item"][channel_mask]
        assert n_items == len(values)
        assert abs(estimate - values.nunique()) <= max(2, 0.05 * values.nunique())


@pytest.mark.parametrize(
    "arguments",
    [
        (0, 0.1, 0.1),
        (1.5, 0.1, 0.1),
        (0.1, 0.1, 0.1),
        (0.2, 0.1, 1),
        (0.2, math.nan, 0.1),
    ],
)
def test_rejects_invalid_sticky_sampling_params(arguments):
    with pytest.raises(ValueError, match="must be above 0"):
        StickySamplingParams(*arguments)


def test_draws_are_uniform_and_uncorrelated_across_seeds_and_salts(spark):
    columns = [
        uniform(1, "a", "id"),
        uniform(2, "a", "id"),
        uniform(1, "b", "id"),
        uniform(1, "a", "id + 1"),
    ]
    draws = np.array(spark.range(20_000).select(*columns).collect())
    assert np.abs(np.sort(draws, axis=0).T - np.linspace(0, 1, len(draws))).max() < 0.02
    assert np.abs(np.corrcoef(draws.T) - np.eye(4)).max() < 0.03


def test_reservoir_sample_depends_on_seed_not_order_or_partitioning(spark):
    items_df = make_items_df(spark, STREAM)
    sample = rows(reservoir.reservoir_sample(items_df, 0.3, seed=1))
    assert len(set(sample)) == 4
    assert (
        rows(
            reservoir.reservoir_sample(
                items_df.orderBy("item").repartition(5), 0.3, seed=1
            )
        )
        == sample
    )
    assert rows(reservoir.reservoir_sample(items_df, 0.3, seed=2)) != sample
    assert rows(reservoir.reservoir_sample(items_df, 0.01, seed=1)) == rows(items_df)


def test_reservoir_sample_is_uniform_over_stream(spark, any_tables, feed):
    sample = rows(queries.reservoir_sample(spark, any_tables))
    assert len(set(sample) & set(zip(feed["seq"], feed["item"]))) == len(sample) == 1000
    decile_counts = np.bincount(
        feed["seq"].searchsorted([seq for seq, _ in sample]) * 10 // len(feed)
    )
    assert 60 <= decile_counts.min() and decile_counts.max() <= 140


def test_reservoir_frequent_items_includes_exact_counts(spark, any_tables, feed):
    counts = Counter(feed["item"])
    actual = rows(queries.reservoir_frequent_items(spark, any_tables))
    assert sum(row[1] for row in actual) == 500
    for item, n_sampled, cnt, is_frequent in actual:
        expected = 500 * cnt / len(feed)
        assert (cnt, is_frequent) == (counts[item], counts[item] / len(feed) > 0.002)
        assert abs(n_sampled - expected) <= 5 * math.sqrt(expected) + 5


def test_merged_reservoirs_match_global_reservoir(spark, either_size):
    channels = [1] * 300 + [None] * 40 + [2] * 3
    items_df = make_table_df(
        spark, "item_feed", [(i, c, None, i % 7) for i, c in enumerate(channels)]
    )
    merged_df = reservoir.merge_reservoirs(
        reservoir.channel_reservoirs(items_df, 20, seed=4), 20
    )
    actual = rows(merged_df)
    assert Counter((row[1], row[3]) for row in actual) == {
        (None, 40): 20,
        (1, 300): 20,
        (2, 3): 3,
    }
    merged_sample = [(seq, item) for seq, _, item, _, in_merged in actual if in_merged]
    assert merged_sample == rows(reservoir.reservoir_sample(items_df, 0.05, seed=4))


def test_merged_sample_is_proportional_to_channel_length(spark, any_tables, feed):
    result_pdf = (
        queries.merge_channel_reservoirs(spark, any_tables).toArrow().to_pandas()
    )
    assert result_pdf["in_merged"].sum() == 2000
    for (_, length), sample_pdf in result_pdf.groupby(
        ["channel_id", "channel_length"], dropna=False
    ):
        expected = 2000 * length / len(feed)
        assert len(sample_pdf) == min(2000, length)
        assert (
            abs(sample_pdf["in_merged"].sum() - expected) <= 5 * math.sqrt(expected) + 5
        )


def test_sticky_counts_match_sequential_reference(spark, any_tables, either_size):
    occurrences = collect_with_draws(read_items(spark, any_tables), queries.SEED)
    p = math.log(1 / (0.0001 * 0.02)) / (0.01 * len(occurrences))
    assert rows(queries.sticky_counts(spark, any_tables)) == reference_sticky_sampling(
        occurrences, p
    )


def test_sticky_counts_are_exact_when_sampling_probability_is_one(spark):
    counts_df = sticky.sticky_counts(
        make_items_df(spark, STREAM), len(STREAM), queries.STICKY_PARAMS, seed=1
    )
    assert dict(rows(counts_df, "item", "est_cnt")) == Counter(STREAM)


def test_sticky_threshold_uses_double_precision(spark):
    counts_df = spark.createDataFrame(
        [(1, 320), (2, 321)], "item bigint, est_cnt bigint"
    )
    assert rows(
        sticky.sticky_frequent_items(
            counts_df, 8000, StickySamplingParams(0.07, 0.03, 0.1)
        )
    ) == [(2, 321)]


def test_labels_and_summary_match_sticky_counts(spark, any_tables, feed):
    counts, n = Counter(feed["item"]), len(feed)
    estimates = rows(queries.sticky_counts(spark, any_tables))
    labels = [
        (item, counts[item] / n > 0.02)
        for item, _, est_cnt in estimates
        if est_cnt >= 0.01 * n
    ]
    assert rows(queries.label_estimates(spark, any_tables)) == labels
    exact_row, reservoir_row, sticky_row = rows(
        queries.frequent_items_summary(spark, any_tables)
    )
    assert exact_row == ("exact", len(counts), sum(label for _, label in labels))
    assert reservoir_row[:2] == ("reservoir", 50) and 1 <= reservoir_row[2] <= 50
    assert sticky_row == ("sticky", len(estimates), len(labels))


def test_sticky_sampling_uses_per_channel_params(spark, any_tables):
    items_df = read_items(spark, any_tables)
    occurrences = rows(
        items_df.select(
            "channel_id", "seq", "item", uniform(queries.SEED, "sticky", "seq")
        )
    )
    expected = []
    for channel, _, phi, epsilon, delta in rows(
        read_table(spark, any_tables, "item_channels").fillna(0)
    ):
        stream = [row[1:] for row in occurrences if row[0] == channel]
        if stream and 0 < epsilon < phi <= 1 and 0 < delta < 1:
            n, counts = len(stream), Counter(item for _, item, _ in stream)
            estimates = reference_sticky_sampling(
                stream, math.log(1 / (delta * phi)) / (epsilon * n)
            )
            reported = [row for row in estimates if row[2] >= (phi - epsilon) * n]
            expected += [(channel, *row, counts[row[0]] / n > phi) for row in reported]
    assert (
        rows(queries.sticky_frequent_items_per_channel(spark, any_tables)) == expected
    )


def test_epsilon_sweep_matches_separate_runs(spark, any_tables, feed):
    occurrences = collect_with_draws(read_items(spark, any_tables), queries.SEED)
    counts, n = Counter(feed["item"]), len(feed)
    true_frequent = {item for item, cnt in counts.items() if cnt / n > 0.02}
    expected = []
    for epsilon in (0.002, 0.005, 0.01, 0.015):
        p = math.log(1 / (0.0001 * 0.02)) / (epsilon * n)
        estimates = Counter(
            {item: cnt for item, _, cnt in reference_sticky_sampling(occurrences, p)}
        )
        reported = {
            item for item, cnt in estimates.items() if cnt >= (0.02 - epsilon) * n
        }
        errors = (
            max((counts - estimates).values()),
            len(true_frequent - reported),
            len(reported - true_frequent),
        )
        expected.append(
            (epsilon, len(counts), len(true_frequent), len(estimates), *errors)
        )
    assert rows(queries.sticky_epsilon_sweep(spark, any_tables)) == expected


def test_detection_rates_match_theoretical_probabilities(spark):
    counts = {1: 120, 2: 62, 3: 55, 4: 49, 5: 20, 6: 6}
    values = [item for item, cnt in counts.items() for _ in range(cnt)]
    values += range(100, 1100 - len(values))
    params = StickySamplingParams(0.1, 0.05, 0.5)
    n_runs = 2000
    actual = rows(
        evaluation.sampler_detection_rates(
            make_items_df(spark, values), params, 0.005, n_runs, seed=1
        )
    )
    assert [row[:3] for row in actual] == [
        (item, cnt, item == 1) for item, cnt in counts.items()
    ]
    for _, cnt, _, *hit_counts in actual:
        p_reservoir = 1 - math.comb(1000 - cnt, 10) / math.comb(1000, 10)
        p_sticky = 1 - (1 - params.probability(1000)) ** max(0, cnt - 50 + 1)
        for hits, prob in zip(hit_counts, (p_reservoir, p_sticky)):
            assert abs(hits - n_runs * prob) <= 4 * math.sqrt(
                n_runs * prob * (1 - prob)
            )


def test_detection_rates_query_matches_theoretical_probabilities(spark, tables):
    counts = Counter(read_items(spark, tables).toArrow()["item"].to_pylist())
    n = counts.total()
    actual = rows(queries.sampler_detection_rates(spark, tables))
    p = min(1, math.log(1 / (0.1 * 0.02)) / (0.01 * n))
    min_count = math.ceil(0.01 * n)
    assert [row[:3] for row in actual] == sorted(
        (item, cnt, cnt / n > 0.02) for item, cnt in counts.items() if cnt / n > 0.005
    )
    for _, cnt, _, *hit_counts in actual:
        p_reservoir = 1 - math.comb(n - cnt, 50) / math.comb(n, 50)
        p_sticky = 1 - (1 - p) ** max(cnt - min_count + 1, 0)
        for hits, prob in zip(hit_counts, (p_reservoir, p_sticky)):
            assert abs(hits - 100 * prob) <= 4 + 5 * math.sqrt(100 * prob * (1 - prob))
        assert cnt >= min_count or hit_counts[1] == 0
