import hashlib
import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointstream.llm import periodic_runs
from pointstream.llm.periodic_runs import (
    collapse_periodic_runs,
    find_runs,
    summarize_runs,
)
from pointstream.llm.suffix_arrays import SuffixArray
from tests.llm.support import (
    documents,
    sort_records,
    make_random_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=60)


def add_sentinels(symbols):
    return np.array([-1, *symbols, -2])


def reference_runs(words, min_length=24, min_exponent=3):
    """Return each run's ``(start, length, period)`` by trying every period at every position."""
    codes = np.unique(words, return_inverse=True)[1]
    min_periods = {}
    for period in range(len(words) // min_exponent, 0, -1):
        match_mask = np.concatenate([[0], codes[period:] == codes[:-period], [0]])
        bounds = np.flatnonzero(np.diff(match_mask)).reshape(-1, 2)
        lengths = bounds[:, 1] - bounds[:, 0] + period
        for row in np.flatnonzero(lengths >= max(min_length, min_exponent * period)):
            min_periods[int(bounds[row, 0]), int(lengths[row])] = period
    return sorted(
        ((*span, period) for span, period in min_periods.items()), key=lambda r: r[::2]
    )


def reference_report(doc_id, words, *thresholds):
    runs = reference_runs(words, *thresholds)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    max_exponent_run = min(
        runs, key=lambda run: (-Fraction(*run[1:]), run[::2]), default=None
    )
    hash_inputs = (
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        " ".join(word for i, word in enumerate(words) if i not in dropped_positions),
    )
    return (
        doc_id,
        len(runs),
        *(
            (*max_exponent_run, 1000 * max_exponent_run[1] // max_exponent_run[2])
            if max_exponent_run
            else [None] * 4
        ),
        *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        len(words),
        len(dropped_positions),
    )


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@given(SYMBOL_LISTS)
def test_suffix_array_matches_brute_force(symbols):
    text = add_sentinels(symbols).tolist()
    suffixes = sorted(text[start:] for start in range(len(text)))
    lcp = [0] + [
        [x == y for x, y in zip(*pair)].index(False) for pair in pairwise(suffixes)
    ]
    index = SuffixArray.of(np.array(text))
    assert [text[start:] for start in index.order] == suffixes
    assert (index.lcp.tolist(), index.rank[index.order].tolist()) == (
        lcp,
        list(range(len(text))),
    )
    for parent_start, start, end in zip(*index.child_intervals()):
        assert parent_start == max(
            rank for rank in range(start) if lcp[rank] < lcp[start]
        )
        assert end == min(
            r for r, n in enumerate([*lcp, 0]) if r > start and n <= lcp[start]
        )


@settings(max_examples=500)
@given(SYMBOL_LISTS)
def test_finds_each_run_once_with_smallest_period(symbols):
    start, length, period = find_runs(add_sentinels(symbols))
    assert list(zip(start - 1, length, period)) == reference_runs(symbols, 2, 2)


@pytest.mark.parametrize(
    ("symbols", "n_runs"),
    [
        ([0] * 300_000, 1),
        ([*[1] * 100_000, 0, *[1] * 100_000, 2], 2),
        # The n-th Fibonacci word has 2 F(n - 2) - 3 runs (Kolpakov and Kucherov, 1999).
        (fibonacci_word(196_418), 2 * 75_025 - 3),
    ],
    ids=["constant", "plateaus", "fibonacci"],
)
def test_highly_repetitive_texts_avoid_quadratic_time(symbols, n_runs):
    assert len(find_runs(add_sentinels(symbols))[0]) == n_runs


def test_nested_and_overlapping_runs_match_brute_force(
    spark, monkeypatch, small_batches
):
    monkeypatch.setattr(periodic_runs, "_SLICE_BYTES", 2_000)
    monkeypatch.setattr(periodic_runs, "_LOOKUPS_AT_ONCE", 100)
    rng = random.Random(0)

    def make_nested_runs(depth):
        if not depth:
            return rng.choices(["a", "A", "é", "b\xa0c"], k=rng.randrange(3))
        return [
            word
            for _ in range(2)
            for word in make_nested_runs(depth - 1) * rng.randrange(1, 5)
        ]

    texts = [
        "".join(
            word + rng.choice([" ", "\n", " \t", "\v\f\r"])
            for word in make_nested_runs(n % 4)
        )
        for n in range(150)
    ]
    texts.append(" ".join(map(str, fibonacci_word(900))))
    summary_df = summarize_runs(
        collapse_periodic_runs(documents(spark, texts).coalesce(2), 6, 3)
    )
    assert rows(summary_df) == [
        reference_report(*doc, 6, 3)
        for doc in enumerate(map(split_on_whitespace, texts))
    ]


def test_thresholds_are_inclusive_and_whitespace_is_preserved(spark):
    phrase = make_random_text(8, 1)
    expected_by_text = {
        f"  Start:\n{phrase}\n{phrase} {phrase}\n\nEnd. ": f"  Start:\n{phrase}\n\nEnd. ",
        "ha " * 24: "ha ",
        "ha " * 23: "ha " * 23,
        (incomplete_run := " ".join([make_random_text(9, 2)] * 3)[:-1]): incomplete_run,
    }
    result_df = collapse_periodic_runs(documents(spark, list(expected_by_text)))
    assert dict(rows(result_df, "text", "collapsed")) == expected_by_text


def test_handles_edge_case_rows(spark, capsys):
    long_text = make_random_text(50_000, 1)
    records = [
        (None, None),
        (1, ""),
        (2, " \n"),
        *[(3, "x y " * 6)] * 2,
        (4, f"{long_text} " * 3),
    ]
    result_df = collapse_periodic_runs(
        with_conflicting_columns(documents(spark, records)).coalesce(1)
    )
    assert "Exchange" not in get_physical_plan(result_df, capsys)
    assert rows(result_df, "doc_id", "n_words", "runs", "collapsed") == sort_records(
        [
            (None, 0, [], None),
            (1, 0, [], ""),
            (2, 0, [], " \n"),
            *[(3, 12, [], "x y " * 6)] * 2,
            (4, 150_000, [(0, 150_000, 50_000)], f"{long_text} "),
        ]
    )
    assert rows(summarize_runs(result_df))[0] == reference_report(None, [])
    assert rows(summarize_runs(collapse_periodic_runs(documents(spark, [])))) == []
