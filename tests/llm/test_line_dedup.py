import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pointstream.llm import line_dedup, queries
from pointstream.llm.edit_variants import (
    SegmentVariants,
    variant_hashes,
    is_within_edit_distance,
)
from pointstream.llm.line_dedup import remove_duplicate_lines
from pointstream.llm.line_stretches import LineAnchors
from pointstream.llm.tables import read_table
from tests.llm.support import (
    documents,
    make_random_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_exact", "n_near")
WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=7)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_deduplicate(texts, max_edits, min_words, words_per_edit=20):
    seen, results = [], []
    for doc_id, text in enumerate(texts):
        kept_lines, statuses = [], []
        for line in text.split("\n"):
            words = split_on_whitespace(line)
            is_near_duplicate = any(
                min(len(words), len(other)) >= min_words
                and distance(words, other)
                <= max(max_edits, max(len(words), len(other)) // words_per_edit)
                for other in seen
            )
            statuses += [
                "exact" if words in seen else "near" if is_near_duplicate else "first"
            ] * bool(words)
            kept_lines += [line] * (not words or statuses[-1] == "first")
            seen += [words] * bool(words)
        results.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(statuses),
                *map(statuses.count, ("exact", "near")),
            )
        )
    return results


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + n_deleted] = rng.choices("xyz", k=n_inserted)
    return words


@given(WORD_LISTS, WORD_LISTS, st.integers(1, 3))
def test_lines_share_variant_iff_within_edit_distance(a, b, max_edits):
    variants = [
        set(np.concatenate(list(variant_hashes(words, max_edits)))) for words in (a, b)
    ]
    assert (
        bool(variants[0] & variants[1])
        == is_within_edit_distance(a, b, max_edits)
        == (distance(a, b) <= max_edits)
    )


@pytest.mark.parametrize(
    ("max_edits", "size"), [(0, "small"), (1, "huge"), (2, "small")]
)
def test_keeps_same_first_occurrences_as_brute_force(spark, request, max_edits, size):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
    rng = random.Random(max_edits)

    def make_line():
        words = make_random_text(length := rng.randrange(1, 18), length).split()
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = rng.choices(
                "xyz", k=rng.randrange(2)
            )
        return rng.choice([" ", "  ", "\t"]).join(words) if rng.random() < 0.9 else " "

    texts = ["\n".join(make_line() for _ in range(5)) for _ in range(60)]
    result_df = remove_duplicate_lines(documents(spark, texts), max_edits, min_words=4)
    assert rows(result_df, *RESULT_COLUMNS) == reference_deduplicate(
        texts, max_edits, 4
    )


@given(WORD_LISTS, WORD_LISTS)
def test_edit_distance_check_is_exact_for_any_threshold(a, b):
    assert all(
        is_within_edit_distance(a, b, max_edits) == (distance(a, b) <= max_edits)
        for max_edits in range(10)
    )


def test_long_near_duplicate_lines_share_anchor():
    rng = random.Random(0)
    for _ in range(2_000):
        words = rng.choices(
            make_random_text(rng.choice([1, 3, 50]), 0).split(),
            k=rng.randrange(40, 200),
        )
        lines = words, apply_random_edits(words, len(words) // 20, rng)
        line_indices, hashes = LineAnchors(pa.array(lines)).of_long_lines(38, 20)
        assert set(hashes[line_indices == 0]) & set(hashes[line_indices == 1])


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_short_near_duplicate_lines_share_anchor(edits):
    rng = random.Random(0)
    for _ in range(1_000):
        words = make_random_text(rng.randrange(4 + edits, 40), 0).split()
        anchors = LineAnchors(pa.array([words, apply_random_edits(words, edits, rng)]))
        line_indices, hashes = map(
            np.concatenate, zip(*anchors.of_short_lines(4, 50, edits))
        )
        assert set(hashes[line_indices == 0]) & set(hashes[line_indices == 1])


@pytest.mark.parametrize("words_per_edit", [3, 8, 20])
def test_long_near_duplicate_lines_share_segment_variant(words_per_edit):
    rng = random.Random(0)
    segments = SegmentVariants(max(words_per_edit // 2, 2))
    for _ in range(2_000):
        n_edits = rng.randrange(2, 24)
        original = [b"%d" % position for position in range(n_edits * words_per_edit)]
        # Worst case: two words are deleted or replaced in each successive segment.
        edited_segments = [divmod(index, 2) for index in range(n_edits // 2 + 1)]
        removed_words = [
            original[~position if from_end else position]
            for segment_index, from_end in rng.sample(
                edited_segments, len(edited_segments)
            )
            for position in rng.sample(
                range(segments.width * (segment_index + 1))[-segments.width :], 2
            )
        ][:n_edits]
        replacement = rng.choice([[], [], [b"x"]])
        lines = original, [
            token
            for word in original
            for token in (replacement if word in removed_words else [word])
        ]
        a, b = (segments.of(line, n_edits) for line in lines)
        assert set(a[0]) & {*b[0], *b[1]} and set(b[0]) & {*a[0], *a[1]}


def test_near_duplicates_allow_one_edit_per_twenty_words(spark):
    def make_edited_text(n_words, seed, positions):
        words = make_random_text(n_words, seed).split()
        return " ".join(
            "x" if position in positions else word
            for position, word in enumerate(words)
        )

    cases = [
        (make_random_text(100, 1), make_edited_text(100, 1, (0, 99)), 1),
        (make_random_text(100, 2), make_edited_text(100, 2, range(5, 100, 20)), 1),
        (make_random_text(100, 3), make_edited_text(100, 3, range(5, 100, 16)), 0),
        (make_random_text(39, 4), make_edited_text(39, 4, (9, 29)), 0),
        (make_random_text(38, 5), f"x {make_random_text(38, 5)} x", 1),
        (f"x {make_random_text(38, 6)} x", make_random_text(38, 6), 1),
        (make_random_text(37, 7), f"x {make_random_text(37, 7)}", 1),
        (
            make_random_text(4_000, 8),
            make_edited_text(4_000, 8, range(0, 4_000, 20)),
            1,
        ),
        # The first line that shares blocks with the edited copy is not its near duplicate.
        (
            f"{make_random_text(60, 9)} {make_random_text(30, 10)}\n{make_random_text(60, 9)}",
            make_edited_text(60, 9, (5, 50)),
            1,
        ),
    ]
    result_df = remove_duplicate_lines(
        documents(spark, [f"{a}\n{b}" for a, b, _ in cases])
    )
    assert rows(result_df, "doc_id", "n_near", "text") == [
        (doc_id, n_removed, a if n_removed else f"{a}\n{b}")
        for doc_id, (a, b, n_removed) in enumerate(cases)
    ]


@pytest.mark.parametrize(("crowd_size", "size"), [(10**9, "small"), (4, "huge")])
def test_long_line_deduplication_matches_brute_force(
    spark, request, monkeypatch, crowd_size, size
):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(line_dedup, "CROWD_SIZE", crowd_size)
    rng = random.Random(1)
    sources = [
        make_random_text(n_words, 1).split() for n_words in (36, 38, 40, 58, 61, 80)
    ]
    sources.append(["la", "di"] * 25)
    texts = [
        " ".join(apply_random_edits(rng.choice(sources), rng.randrange(5), rng))
        for _ in range(90)
    ]
    result_df = remove_duplicate_lines(documents(spark, texts), min_words=4)
    assert rows(result_df, *RESULT_COLUMNS) == reference_deduplicate(texts, 1, 4)


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(30_000, 1)
    records = [(None, "shared\nown"), (1, None), (2, ""), (3, "shared"), (3, "shared")]
    records += [
        (4, long_text),
        (5, f"{long_text} more\n\nend"),
        (6, "la " * 30_000),
        (7, "la " * 29_999),
    ]
    result_df = remove_duplicate_lines(
        with_conflicting_columns(documents(spark, records))
    )
    assert rows(result_df, *RESULT_COLUMNS) == [
        (None, "own", 2, 1, 0),
        (1, None, 0, 0, 0),
        (2, "", 0, 0, 0),
        *[(3, "shared", 1, 0, 0)] * 2,
        (4, long_text, 1, 0, 0),
        (5, "\nend", 2, 0, 1),
        (6, "la " * 30_000, 1, 0, 0),
        (7, "", 1, 0, 1),
    ]


def test_keeps_one_instance_of_templated_line(spark):
    texts = [
        f"Posted by user{index} in the general forum of this site"
        for index in range(5_000)
    ]
    result_df = remove_duplicate_lines(documents(spark, texts))
    assert rows(result_df.filter("n_near = 0"), "doc_id", "text") == [(0, texts[0])]


def test_matches_short_templates_but_not_lines_below_min_words(spark):
    templates = [
        "Posted by {} on Monday",
        "Send {} a private message now",
        "{} is on page 3 of 9",
    ]
    texts = [
        template.format(name) for name in ("user1", "user2") for template in templates
    ]
    texts += ["Thank you", "See you"]
    result_df = remove_duplicate_lines(documents(spark, texts))
    assert rows(result_df.filter("n_near = 1"), "doc_id") == [(3,), (4,), (5,)]


def test_reordered_sentences_need_few_comparisons_per_line(spark, monkeypatch):
    rng = random.Random(0)
    pair_counts = []
    original_confirm = line_dedup._confirmed

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(line_dedup, "_confirmed", confirm_spy)
    sentences = [make_random_text(10, seed) for seed in range(12)]
    texts = [" ".join(rng.sample(sentences, 12)) for _ in range(2_000)]
    texts += [
        " ".join(apply_random_edits(text.split(), 5, rng)) for text in texts[-20:]
    ]
    result_df = remove_duplicate_lines(documents(spark, texts))
    assert rows(result_df.filter("n_near = 1"), "doc_id") == [
        (doc_id,) for doc_id in range(2_000, 2_020)
    ]
    assert sum(pair_counts) < 25 * len(texts)


def test_query_line_counts_match_inverted_index_reference(spark, tables):
    """A near duplicate lacks at most k of a line's words, so probing any k + 1 of them finds it."""
    inverted_index = defaultdict(list)
    seen = set()
    expected = []
    for doc_id, text in rows(read_table(spark, tables, "documents"), "doc_id", "text"):
        status_counts = Counter()
        for words in filter(
            None, (tuple(split_on_whitespace(line)) for line in text.split("\n"))
        ):
            k = max(len(words) // 19, 1)
            rarest_words = sorted(words, key=lambda word: len(inverted_index[word]))[
                : k + 1
            ]
            near_matches = (
                min(len(words), len(other)) >= 5
                and is_within_edit_distance(
                    words, other, max(1, max(len(words), len(other)) // 20)
                )
                for word in rarest_words
                for other in inverted_index[word]
            )
            status_counts[
                "exact" if words in seen else "near" if any(near_matches) else "first"
            ] += 1
            for word in set(words) if words not in seen else ():
                inverted_index[word].append(words)
            seen.add(words)
        expected.append(
            (
                doc_id,
                status_counts.total(),
                status_counts["exact"],
                status_counts["near"],
            )
        )
    assert rows(queries.deduplicated_lines(spark, tables).drop("text")) == expected


def test_handles_empty_input(spark):
    assert rows(remove_duplicate_lines(documents(spark, []))) == []
