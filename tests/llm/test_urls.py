import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr

from pointstream.llm import url_model, urls
from pointstream.llm.queries import URL_RULES
from pointstream.plans.small_frames import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import rows

URL_CASES = {
    "HTTP://WWW.Example.NET/en/A?x=/y#z": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net?q=/en/": ("example.net", "", None, None),
    "http://example.net:80/": ("example.net:80", "/", None, None),
    "x://org/fr/\n://net/": ("org", "/fr/\n://net/", "org/fr/", "allow"),
    "http://É.planet/#a": ("É.planet", "/", None, None),
    "example.net/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_examples_df(spark, records):
    return create_small_df(spark, records, "url string, rejected boolean")


def make_synthetic_urls(n, seed):
    rng = random.Random(seed)
    benign_words = (
        "library museum science history garden archive school recipes".split()
    )
    spam_words = "casino jackpot pills bonus xxx poker loans winbig".split()
    records = []
    for rejected in rng.choices([False, True], k=n):
        first, second = rng.sample(spam_words if rejected else benign_words, 2)
        page = "".join(rng.choices("abcdefghijklmnop", k=6))
        records.append((f"https://{first}-{second}.example/{page}", rejected))
    return records


def log_likelihood(url, training_urls, order):
    """Return the reference per-character log-likelihood with interpolated Witten-Bell smoothing."""
    counts_by_context = defaultdict(Counter)
    for text in (
        "^" * (order - 1) + training_url + "$" for training_url in training_urls
    ):
        for pos in range(order - 1, len(text)):
            for context_len in range(order):
                counts_by_context[text[pos - context_len : pos]][text[pos]] += 1
    text, total = "^" * (order - 1) + url + "$", 0
    for pos in range(order - 1, len(text)):
        prob = 1 / len(url_model.ALPHABET)
        for counts in (
            counts_by_context[text[pos - context_len : pos]]
            for context_len in range(order)
        ):
            if counts.total() >= url_model.MIN_CONTEXT_COUNT:
                prob = (counts[text[pos]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total += math.log(prob)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    result_df = urls.apply_rules(
        make_examples_df(spark, [(url, None) for url in URL_CASES]), URL_RULES
    )
    assert {row[0]: row[2:] for row in rows(result_df)} == URL_CASES


@pytest.mark.parametrize("order", [1, 4])
def test_log_likelihood_ratios_match_reference(spark, order):
    labelled_df = make_examples_df(spark, make_synthetic_urls(60, 1))
    model = url_model.fit_url_model(labelled_df.union(labelled_df), order)
    training_rows = rows(
        labelled_df.filter(f"pmod(xxhash64(url), {url_model.HOLDOUT_MODULUS}) != 0")
    )
    accepted, rejected = (
        [url[8:] for url, label in training_rows if label == class_label]
        for class_label in (0, 1)
    )
    normalised_urls = {
        "https://Casino7.example/é": "casino0.example/*",
        "museum/x?y=z": "museum/x?y=z",
    }
    test_df = make_examples_df(spark, [(url, None) for url in normalised_urls])
    for url, ratio in rows(test_df, "url", model.log_ratio(col("url"))):
        likelihoods = [
            log_likelihood(normalised_urls[url], class_urls, order)
            for class_urls in (accepted, rejected)
        ]
        assert ratio == pytest.approx(likelihoods[1] - likelihoods[0], abs=1e-5)


def test_classifies_unseen_urls_accurately(spark):
    model = url_model.fit_url_model(
        make_examples_df(spark, make_synthetic_urls(1_000, 1))
    )
    scored_df = urls.filter_urls(
        make_examples_df(spark, make_synthetic_urls(500, 2)), [], model
    )
    assert scored_df.filter("(verdict = 'block') = rejected").count() >= 490


def test_risk_is_calibrated_under_label_noise(spark):
    rng = random.Random(5)
    noisy_records = [
        (url, label ^ (rng.random() < 0.1))
        for url, label in make_synthetic_urls(8_000, 1)
    ]
    model = url_model.fit_url_model(make_examples_df(spark, noisy_records[:4_000]))
    scored_df = urls.filter_urls(
        make_examples_df(spark, noisy_records[4_000:]), [], model
    )
    risk_bins_df = scored_df.groupBy(expr("floor(3 * risk)")).agg(
        expr("abs(avg(risk) - avg(int(rejected))) < 0.06 AS agrees")
    )
    assert rows(risk_bins_df, "agrees") == [(True,)] * 3


def test_seed_labels_apply_rules_before_spam_keywords(spark):
    expected_labels = {
        "a://casino.org/fr/": False,
        "a://my-casino.com": True,
        "a://roads.com/casino": False,
    }
    labelled_df = urls.seed_labels(
        make_examples_df(spark, [(url, None) for url in expected_labels]), URL_RULES
    )
    assert dict(rows(labelled_df)) == expected_labels


def test_edge_case_rows_with_no_valid_training_examples(spark):
    model = url_model.fit_url_model(
        make_examples_df(spark, [(None, True), ("x://y", None)])
    )
    records = [
        (None, None),
        ("", None),
        *[("a://b.net/", None)] * 2,
        ("a://" + "b" * 10**6, None),
    ]
    scored_df = urls.filter_urls(
        with_conflicting_columns(make_examples_df(spark, records)), URL_RULES, model
    )
    assert rows(scored_df, "risk", "verdict") == [
        *[(None, "allow")] * 2,
        (0.5, "allow"),
        *[(0.5, "block")] * 2,
    ]
    assert rows(urls.filter_urls(make_examples_df(spark, []), URL_RULES, model)) == []
