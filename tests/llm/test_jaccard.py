import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from pointstream.llm import crowds, jaccard, shingles
from tests.llm.support import (
    documents,
    sort_records,
    make_random_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import rows


def shingle_set(text, width):
    words = split_on_whitespace(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(records, threshold, width):
    shingle_sets = [shingle_set(text, width) for _, text in records]
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    }


def groups(records, threshold=0.75, width=5):
    components = [{index} for index in range(len(records))]
    for i, j in reference_similar_pairs(records, threshold, width):
        for index in (merged := components[i] | components[j]):
            components[index] = merged
    return sort_records(
        (
            doc_id,
            len(shingle_set(text, width)),
            min({records[index][0] for index in component} - {None}, default=None),
            len(component),
        )
        for (doc_id, text), component in zip(records, components)
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choices(
            ["the", "of", "x"], k=rng.randrange(3)
        )
    return " ".join(words)


def make_edge_case_corpus():
    """Build a corpus with a near-duplicate cluster, a chain, a shared passage and edge cases."""
    rng = random.Random(0)
    chain = make_random_text(200, 2).split()
    texts = [
        apply_random_edits(make_random_text(90, 1), rng.randrange(1, 6), rng)
        for _ in range(120)
    ]
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 140, 7)]
    texts += [
        f"{make_random_text(60, 3)} {make_random_text(n, 100 + n)}"
        for n in range(1, 40)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(60)]
    rng.shuffle(texts)
    long_text = make_random_text(50_000, 4)
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, "A\tB"),
        (None, "a  b "),
        (None, "alone"),
    ]
    edge_cases += [
        (-5, "É"),
        (-6, "é"),
        (5, "other"),
        (900, "x"),
        (900, "x"),
        (901, long_text),
        (902, long_text[9:]),
    ]
    return [*enumerate(texts), *edge_cases]


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.4, 2)])
def test_groups_and_link_counts_match_brute_force(spark, threshold, width):
    records = make_edge_case_corpus()
    docs_df = with_conflicting_columns(documents(spark, records))
    actual = rows(
        jaccard.near_duplicate_groups(docs_df, threshold, width, count_links=True)
    )
    assert [row[:-1] for row in actual] == groups(records, threshold, width)
    degrees = Counter(
        node
        for pair in reference_similar_pairs(records, threshold, width)
        for node in pair
    )
    expected = [(doc_id, degrees[index]) for index, (doc_id, _) in enumerate(records)]
    assert sort_records((row[0], row[-1]) for row in actual) == sort_records(expected)


def test_large_input_plans_produce_same_groups(spark, as_if_huge, monkeypatch):
    fingerprint = shingles._fingerprint
    monkeypatch.setattr(
        shingles, "_fingerprint", lambda x: (fingerprint(x)[0] % 500, fingerprint(x)[1])
    )
    monkeypatch.setattr(shingles, "MIN_HOT_SETS", 2)
    monkeypatch.setattr(shingles, "MAX_HOT_SHINGLES", 100)
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 400)
    monkeypatch.setattr(shingles, "MAX_TASKS", 3)
    monkeypatch.setattr(shingles, "MAX_DIRECT_BUCKETS", 8)
    monkeypatch.setattr(jaccard, "LINKS_PER_CHUNK", 40)
    records = make_edge_case_corpus()
    assert rows(jaccard.near_duplicate_groups(documents(spark, records))) == groups(
        records
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    records = list(enumerate(text for _, text in make_edge_case_corpus()[:-2]))
    pairs_df, membership_df = jaccard.find_similar_pairs(documents(spark, records))
    expected = reference_similar_pairs(records, 0.75, 5)
    canonical_ids = {index: index for index, _ in records}
    canonical_ids |= {
        j: i for (i, j), similarity in reversed(expected.items()) if similarity == 1
    }
    assert dict(rows(membership_df)) == canonical_ids
    assert rows(pairs_df) == [
        (i, j, similarity)
        for (i, j), similarity in expected.items()
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    ]


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = make_random_text(8, 1).split()
    records = [(4, " ".join(words)), (3, " ".join(words[:7])), (5, " ".join(words[3:]))]
    records += [(6, "twice"), (6, "twice"), (None, "twice"), (7, None), (8, None)]
    deduplicated_df = jaccard.drop_near_duplicates(
        with_conflicting_columns(documents(spark, records))
    )
    assert rows(deduplicated_df, "doc_id") == [(3,), (5,), (6,), (7,), (8,)]


def test_dense_clusters_need_few_verifications_above_or_below_threshold(
    spark, monkeypatch
):
    rng = random.Random(1)
    verification_stats = []
    original_verify = jaccard._SetJoin.verified

    def verify_spy(join, candidates):
        verification_stats.append(
            (candidates.count(), join.prefixes.select("matches").distinct().count())
        )
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard._SetJoin, "verified", verify_spy)
    texts = [
        f"{apply_random_edits(make_random_text(150, 1), rng.randrange(3), rng)} {index}"
        for index in range(1_500)
    ]
    for index in range(300):
        words = make_random_text(80, 2).split()
        words[rng.randrange(4, 38)] = words[rng.randrange(42, 76)] = f"w{index}"
        texts.append(" ".join(words))
    actual = rows(jaccard.near_duplicate_groups(documents(spark, texts)))
    assert {row[2:] for row in actual[:1_500]} == {(0, 1_500)}
    assert actual[1_500:] == groups(list(enumerate(texts))[1_500:])
    assert sum(count for count, _ in verification_stats) < 5 * len(texts)
    assert verification_stats[0][1] > 1


def test_long_texts_with_shared_paragraphs_avoid_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(2)
    candidate_counts = []
    original_verify = jaccard._SetJoin.verified

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard._SetJoin, "verified", verify_spy)
    paragraphs = [make_random_text(85, seed) for seed in range(30)]
    texts = ["\n".join(rng.sample(paragraphs, 12)) for _ in range(300)]
    # These two texts have bitmaps twice as wide as that of the text they match.
    texts += [
        f"{texts[0]} {paragraphs[29]} {make_random_text(20, 99)} {suffix}"
        for suffix in "ab"
    ]
    actual = rows(jaccard.near_duplicate_groups(documents(spark, texts)))
    assert actual == groups(list(enumerate(texts))) and actual[-1][2] == 0
    assert candidate_counts[-1] < len(texts)


def test_shared_paragraphs_generate_few_candidates_per_text(spark, monkeypatch):
    rng = random.Random(3)
    candidate_counts = []
    original_screen = jaccard._SetJoin.screened

    def screen_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_screen(join, candidates)

    monkeypatch.setattr(jaccard._SetJoin, "screened", screen_spy)
    paragraphs = [make_random_text(85, seed) for seed in range(30)]
    samples = [rng.sample(paragraphs, 12) for _ in range(1_000)]
    texts = ["\n".join(sample) for sample in (*samples, *map(reversed, samples[:20]))]
    actual = rows(jaccard.near_duplicate_groups(documents(spark, texts)))
    assert [row[2] for row in actual[1_000:]] == [row[2] for row in actual[:20]]
    assert sum(candidate_counts) < 10 * len(texts)


@pytest.mark.parametrize(("threshold", "growth"), [(0.75, 1e9), (0.5, 1.0)])
def test_longer_join_keys_find_all_similar_pairs(spark, monkeypatch, threshold, growth):
    monkeypatch.setattr(jaccard, "MAX_PROBES", 6)
    monkeypatch.setattr(crowds, "ROW_COST", 1)
    monkeypatch.setattr(crowds, "MAX_GROWTH", growth)
    monkeypatch.setattr(crowds, "MAX_KEY_PASSAGES", 4)
    rng = random.Random(4)
    passages = [
        " ".join(f"p{i}w{j}" for j in range(rng.choice([1, 2, 5, 30])))
        for i in range(14)
    ]
    samples = {frozenset(rng.sample(passages, rng.randrange(1, 8))) for _ in range(300)}
    texts = sorted(" ".join(sorted(sample)) for sample in samples)
    records = list(
        enumerate([*texts, *(f"{text} own{i}" for i, text in enumerate(texts[::3]))])
    )
    pairs_df, _ = jaccard.find_similar_pairs(
        documents(spark, records), threshold, width=1
    )
    expected = reference_similar_pairs(records, threshold, 1)
    assert rows(pairs_df) == [
        (*pair, similarity) for pair, similarity in expected.items()
    ]


def track_lookup_join_sizes(monkeypatch, module):
    """Patch ``module.lookup_join`` and return a list that records each call's output row count."""
    join_sizes, original_join = [], module.lookup_join

    def join_spy(*args, **kwargs):
        result_df = original_join(*args, **kwargs)
        join_sizes.append(result_df.count())
        return result_df

    monkeypatch.setattr(module, "lookup_join", join_spy)
    return join_sizes


def test_leader_selection_does_not_join_follower_rows(spark, monkeypatch, either_size):
    join_sizes = track_lookup_join_sizes(monkeypatch, jaccard)
    prefixes_df = spark.range(400).selectExpr(
        "id AS node", "double(id) AS typicality", "explode(array(7L, id % 2)) AS token"
    )
    join = jaccard._SetJoin(Fraction(3, 4), None, None, None, 400, prefixes_df)
    assert rows(join._crowd_leaders()) == [(399,)]
    assert max(join_sizes) == 4


def test_common_passage_is_looked_up_once_per_set(spark, monkeypatch):
    join_sizes = track_lookup_join_sizes(monkeypatch, crowds)
    tokens_expr = "concat(sequence(1L, 80L), array(100 + id % 2, 200 + id % 2, 1000 + id)) AS tokens"
    summaries_df = crowds._build_set_summaries(
        spark.range(200).selectExpr("id AS node", tokens_expr)
    )
    assert rows(summaries_df, "node", "total", "before") == [
        (i, 82, [0, 2, 82]) for i in range(200)
    ]
    assert join_sizes == [2 * 200]


def test_handles_empty_input(spark):
    assert rows(jaccard.near_duplicate_groups(documents(spark, []))) == []
