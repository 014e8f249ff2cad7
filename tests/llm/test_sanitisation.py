"""All addresses, numbers, names and tokens in this module are synthetic test data."""

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointstream.llm.personal_data import find_personal_data
from pointstream.llm.sanitisation import (
    RedactionPolicy,
    find_disclosing_terms,
    sanitise,
)
from tests.llm.support import documents, make_random_text, with_conflicting_columns
from tests.support import rows

FRAGMENTS = [
    *"@.+- ()aé",
    "x.org",
    "1.",
    "255",
    "256",
    "0",
    "4111111111111111",
    "+49 30 1234",
]


def reference_matches(text):
    """Return ``(kind, start, end)`` PII matches using a simple regex reference implementation."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(int(d) for i, v in enumerate(digits[::-1]) for d in str(v << i % 2))
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_detectors_match_reference_regexes(text):
    assert find_personal_data(text) == reference_matches(text)


def test_detectors_avoid_quadratic_time_on_long_runs():
    assert (
        find_personal_data("a" * 10**6 + " " + "7" * 10**6 + ".1.1.1 @" + "@a" * 10**5)
        == []
    )


def corpus():
    """Return texts in which Zyxwell and Springfield occur only near one email address.

    The term "garden" and the prefix "spr" are common across the corpus.
    """
    pii_texts = [
        f"Zyxwell of Springfield, garden: Ann@Example.org {make_random_text(60, n)}"
        for n in range(3)
    ]
    background_texts = [f"A spring garden number {n}" for n in range(60)]
    return [*pii_texts, *background_texts]


def test_disclosing_terms_are_generalised_when_safe_and_otherwise_redacted(
    spark, either_size
):
    texts = corpus() + ["of course"] * 19 + ["Zyxwell has diabetes"]
    sanitised_by_id = dict(
        rows(sanitise(documents(spark, texts)), "doc_id", "sanitised")
    )
    assert (
        sanitised_by_id[1]
        == f"[REDACTED] of spr*, garden: [EMAIL] {make_random_text(60, 1)}"
    )
    assert [sanitised_by_id[doc_id] for doc_id in range(3, len(texts))] == [
        *texts[3:-1],
        "[REDACTED] has diabetes",
    ]


def test_disclosure_is_fraction_of_information_content_revealed(spark):
    texts = [*corpus(), "of course"]
    terms_df = find_disclosing_terms(
        documents(spark, texts), RedactionPolicy(max_disclosure=0.45)
    )
    information_content = math.log2(len(texts) / 3)
    support_lower_bound = (math.sqrt(3) - 1.645 / 2) ** 2
    exclusive_score, shared_score = (
        1 + math.log2(support_lower_bound / n_texts) / information_content
        for n_texts in (3, 4)
    )
    assert dict(rows(terms_df, "term", "disclosure")) == pytest.approx(
        {
            "zyxwell": exclusive_score,
            "zyx*": exclusive_score,
            "springfield": exclusive_score,
            "of": shared_score,
            "of*": shared_score,
        }
    )


def test_duplicates_of_one_text_are_insufficient_support_unless_standard_errors_is_zero(
    spark,
):
    note = f"Ask Quillby at q@example.org {make_random_text(80, 1)}"
    texts = (
        [note] * 5 + [f"{note} {n}" for n in range(20)] + ["Ask at the desk"] * 2_000
    )
    docs_df = documents(spark, texts)
    assert rows(find_disclosing_terms(docs_df)) == []
    zero_margin_row = (
        sanitise(docs_df, RedactionPolicy(standard_errors=0))
        .filter("doc_id = 0")
        .first()
    )
    assert zero_margin_row.sanitised.startswith("Ask [REDACTED] at [EMAIL]")


def test_duplicates_of_one_text_do_not_dilute_support_from_other_texts(spark):
    texts = corpus() + corpus()[:1] * 50 + ["Nothing of note"] * 1_000
    assert ("zyxwell", 3) in rows(
        find_disclosing_terms(documents(spark, texts)), "term", "support"
    )


def test_injected_names_are_redacted_everywhere_with_few_false_positives(spark):
    rng, ranks = random.Random(0), range(1, 5_000)

    def make_words(*injected_words):
        words = [
            f"w{rank}"
            for rank in rng.choices(ranks, [1 / rank for rank in ranks], k=90)
        ]
        return [*words[:40], *injected_words, *words[40:]]

    docs = [make_words() for _ in range(1_000)]
    for person in range(40):
        docs += [
            make_words(f"name{person}", f"p{person}@example.org")
            for _ in range(2 + person % 3)
        ]
        docs += [make_words(f"name{person}") for _ in range(1 + person % 2)]
    doc_freq = Counter(word for words in docs for word in set(words))
    cooccurrences = Counter()
    for words in docs:
        if "@" in words[41]:
            cooccurrences.update(
                (words[41], term) for term in {*words[16:41], *words[42:67]}
            )
    disclosing_terms = {
        term
        for (entity, term), n in cooccurrences.items()
        if (math.sqrt(n) - 1.645 / 2) ** 2 / doc_freq[term]
        >= max(1 / 16, math.sqrt(doc_freq[entity] / len(docs)))
    }
    for row in sanitise(documents(spark, list(map(" ".join, docs)))).collect():
        redacted_terms = [
            row.text[span.start : span.end] for span in row.spans if span.kind == "term"
        ]
        assert redacted_terms == [
            word for word in docs[row.doc_id] if word in disclosing_terms
        ]
    names = {f"name{person}" for person in range(40)}
    assert names <= disclosing_terms and len(disclosing_terms - names) < 0.002 * len(
        doc_freq
    )


def test_applies_named_entities_and_taxonomy_at_disclosure_threshold(spark):
    texts = [f"Jo  Doe{n} takes insulin" for n in ",;:"] + ["Aspirin takes time"] * 20
    policy = RedactionPolicy(
        ("jo doe",), {"insulin": "drug", "aspirin": "drug"}, 1, standard_errors=0
    )
    row = sanitise(documents(spark, texts), policy).filter("doc_id = 0").first()
    assert row.sanitised == "[NAME], takes [drug]"
    assert row.spans == [("name", 0, 7, "[NAME]"), ("term", 15, 22, "[drug]")]


def test_edge_case_rows(spark):
    pii_text = (
        '𝒳 10.0.0.1@a.example, 4111-1111-1111-1111; +1 (555) 010-0199 token = "'
        + "ab12" * 8
    )
    redacted_text = '𝒳 [EMAIL], [CARD]; [PHONE] token = "[SECRET]'
    long_text = make_random_text(100_000, 1)
    records = [
        (None, None),
        (1, ""),
        *[(2, pii_text)] * 3,
        (3, f"{long_text} z@y.example"),
    ]
    sanitised_df = sanitise(with_conflicting_columns(documents(spark, records)))
    assert rows(sanitised_df, "doc_id", "sanitised") == [
        (None, None),
        (1, ""),
        *[(2, redacted_text)] * 3,
        (3, f"{long_text} [EMAIL]"),
    ]
    spans = sanitised_df.filter("doc_id = 2").first().spans
    assert [span[:3] for span in spans[:2]] == [("email", 2, 20), ("ip", 2, 10)]


def test_empty_input(spark):
    assert rows(sanitise(documents(spark, []))) == []
