import random

import pytest

from pointstream.llm import containment, decontamination
from pointstream.llm.decontamination import drop_contaminated, flag_contamination
from pointstream.llm.tables import SCHEMAS
from pointstream.plans.small_frames import create_small_df
from tests.llm.support import (
    documents,
    sort_records,
    split_normalized_words,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import rows

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return create_small_df(spark, items, SCHEMAS["benchmark"])


def reference_contamination(doc_id, text, items):
    words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = split_normalized_words(item)
        size = min(len(item_words), 13)
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1 if item_words else 0):
            if tuple(words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        0 < len(words) <= 20 * len(hit_positions),
    )


def contained(text, items, threshold=0.75):
    words = split_normalized_words(text)
    matches = set()
    for item_id, item_words in (
        (item_id, split_normalized_words(item)) for item_id, item in items
    ):
        width = min(len(item_words), 5)
        item_shingles, doc_shingles = (
            list(zip(*(tokens[i:] for i in range(width))))
            for tokens in (item_words, words)
        )
        item_set = set(item_shingles)
        if item_words and len(item_set.intersection(doc_shingles)) >= threshold * len(
            item_set
        ):
            windows = (
                doc_shingles[start : start + len(item_shingles)]
                for start in range(len(doc_shingles))
            )
            scores = [
                len(item_set.intersection(window)) / len(item_set) for window in windows
            ]
            matches.add((item_id, scores.index(max(scores)), max(scores)))
    return sort_records(match for match in matches if match[2] >= threshold)


def test_hits_match_brute_force_for_items_of_every_length(spark, either_size):
    rng = random.Random(0)

    def make_text(n):
        return "".join(
            rng.choice("abAÉé") + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n)
        )

    items = [(n, make_text(n)) for n in range(2, 30)]
    items += [
        (50, None),
        (51, "?!"),
        (52, "Rare"),
        (None, make_text(20)),
        items[9],
        (53, items[20][1]),
    ]
    overlapping_texts = [
        make_text(n) + item[: rng.randrange(20, 90)] + " " + make_text(n)
        for n, item in items[:28]
    ]
    records = [
        *enumerate(overlapping_texts),
        (None, items[-3][1]),
        (90, None),
        (91, ""),
        (92, "rare"),
    ]
    records += [
        (3, "other text"),
        records[20],
        (93, make_random_text(40_000, 1) + items[25][1]),
    ]
    flagged = flag_contamination(
        with_conflicting_columns(documents(spark, records)),
        with_conflicting_columns(benchmark(spark, items)),
    )
    assert rows(flagged, *RESULT_COLUMNS, "contained") == sort_records(
        (*reference_contamination(*record, items), contained(record[1], items))
        for record in records
    )


def test_containment_matches_edited_item_without_hits_but_not_scattered_item(spark):
    words = make_random_text(44, 1).split()
    edited = " ".join(
        "x" if index in (8, 17, 26, 35) else word for index, word in enumerate(words)
    )
    scattered = f" {make_random_text(50, 2)} ".join(
        " ".join(words[start : start + 12]) for start in range(0, 40, 8)
    )
    docs = documents(
        spark,
        [f"{make_random_text(7, 3)} {edited} {make_random_text(9, 4)}", scattered],
    )
    flagged = flag_contamination(
        docs, benchmark(spark, [(1, make_random_text(44, 1))]), min_containment=0.5
    )
    assert rows(flagged, "doc_id", "n_hit", "contained") == [
        (0, 0, [(1, 7, 0.5)]),
        (1, 0, []),
    ]


def test_prompt_shared_by_all_items_adds_no_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_best_windows = containment._best_windows

    def spy_best_windows(candidates):
        candidate_counts.append(candidates.select("doc", "item").distinct().count())
        return original_best_windows(candidates)

    monkeypatch.setattr(containment, "_best_windows", spy_best_windows)
    texts = [
        f"{make_random_text(30, 0)} {make_random_text(20, seed)}"
        for seed in range(1, 200)
    ]
    items = benchmark(spark, list(enumerate(texts[:40])))
    flagged = flag_contamination(documents(spark, texts), items)
    assert rows(flagged.filter("size(contained) > 0"), "doc_id", "contained") == [
        (index, [(index, 0, 1.0)]) for index in range(40)
    ]
    assert candidate_counts == [40]


def test_shared_prompt_produces_one_row_per_document_item_pair(spark, monkeypatch):
    pair_counts = []
    original_listed_items = decontamination._listed_items

    def spy_listed_items(pairs):
        pair_counts.append(pairs.count())
        return original_listed_items(pairs)

    monkeypatch.setattr(decontamination, "_listed_items", spy_listed_items)
    texts = [
        f"{make_random_text(60, 0)} {make_random_text(30, seed)}"
        for seed in range(1, 91)
    ]
    items = benchmark(spark, list(enumerate(texts[:40])))
    flagged = flag_contamination(documents(spark, texts[40:]), items)
    assert rows(flagged, "n_hit", "item_ids") == [(60, list(range(40)))] * 50
    assert pair_counts == [50 * 40]


def test_no_hit_when_all_shingles_match_but_full_window_does_not(spark):
    words = make_random_text(13, 1).split()
    split_text = " ".join([*words[:9], "between", *words[5:]])
    flagged = flag_contamination(
        documents(spark, [split_text]), benchmark(spark, [(1, make_random_text(13, 1))])
    )
    assert rows(flagged, "hits", "n_hit") == [([], 0)]


def test_exactly_five_percent_overlap_is_contaminated(spark):
    item = make_random_text(13, 1)
    docs = documents(
        spark,
        [
            f"{make_random_text(247, 2)} {item}",
            f"{make_random_text(248, 3)} {item}",
            None,
        ],
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert rows(clean_docs) == rows(docs)[1:]


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "a b")]), (["a b"], [])])
def test_empty_tables(spark, texts, items):
    flagged = flag_contamination(documents(spark, texts), benchmark(spark, items))
    assert rows(flagged, *RESULT_COLUMNS, "contained") == [
        (0, 2, 0, [], False, [])
    ] * len(texts)
