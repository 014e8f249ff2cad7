import random
from collections import Counter

from pointstream.llm.quality import (
    QualityRules,
    clean_documents,
    filter_clean_documents,
)
from pointstream.llm.tables import read_table
from tests.llm.support import (
    documents,
    sort_records,
    make_random_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\t",
        "A\n",
        "\r\n",
        "<é>\x0b",
        "𝒳\x0c",
        "x\xa0y ",
        "\x1c",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments[: 4 + n % 8], k=n)) for n in range(120)]
    edge_cases = [
        (None, None),
        (7, " \n\t"),
        (7, " \n\t"),
        (-1, "a " * 9),
        (-2, make_random_text(60_000, 1) * 2),
    ]
    records = [*enumerate(texts), *edge_cases]
    cleaned_df = clean_documents(with_conflicting_columns(documents(spark, records)))
    assert rows(cleaned_df, *METRIC_COLUMNS) == sort_records(
        reference_metrics(*record) for record in records
    )


def test_failing_lines_are_removed_and_counted_by_rule(spark):
    first = make_random_text(100, 1)
    last = make_random_text(100, 2)
    valid_lines = ["", "Call me. 555 0100", "她说了。好的", 'He said "yes."']
    invalid_lines = [
        "Home | News | Sports | Contact",
        "Shop > Garden > Tools",
        "Back to top",
        "This site uses cookies.",
        "© 2024 Example Ltd. All Rights Reserved.",
        "a heading without a stop",
        "BUY!!! NOW!!! $$$ ###.",
    ]
    cleaned = clean_documents(
        documents(spark, ["\n".join([first, *invalid_lines, *valid_lines, last])])
    ).first()
    assert cleaned.clean_text == "\n".join([first, *valid_lines, last])
    assert (cleaned.n_navigation_lines, cleaned.n_boilerplate_lines) == (3, 2)
    assert (cleaned.n_punctuation_lines, cleaned.kept) == (2, True)


def test_line_rules_and_kept_flag_match_brute_force(spark):
    def get_violated_rule(line):
        n_separators, n_marks = line.count("|"), sum(map(line.count, "|!#"))
        n_boilerplate_chars = sum(
            len(phrase) * line.lower().count(phrase) for phrase in boilerplate_phrases
        )
        if n_separators >= 2 and len(line) <= 30 * (n_separators + 1):
            return "navigation"
        if line.strip(" |!#.") == "Home":
            return "navigation"
        if n_boilerplate_chars > 0.05 * len(line):
            return "boilerplate"
        has_excess_punctuation = n_marks >= 3 and 100 * n_marks > 15 * len(line)
        has_sentence_end = any(word[-1] in ".!" for word in line.split())
        return (
            "punctuation"
            if line.strip() and (has_excess_punctuation or not has_sentence_end)
            else None
        )

    rng = random.Random(0)
    boilerplate_phrases = ("uses cookies", "privacy policy")
    fragments = [
        "Home",
        "|",
        "|",
        "!",
        "##",
        "word",
        "中文",
        "uses cookies",
        "Privacy Policy",
    ]

    def make_random_line():
        parts = [
            *rng.choices(fragments, k=rng.randrange(5)),
            make_random_text(rng.randrange(90), rng.random()),
        ]
        return " ".join(rng.sample(parts, rng.randrange(len(parts) + 1)))

    doc_lines = [[make_random_line() for _ in range(5)] for _ in range(200)]
    for row in clean_documents(
        documents(spark, list(map("\n".join, doc_lines)))
    ).collect():
        lines, violations = doc_lines[row.doc_id], list(
            map(get_violated_rule, doc_lines[row.doc_id])
        )
        valid_lines = [
            line for line, violation in zip(lines, violations) if not violation
        ]
        assert row.clean_text == "\n".join(valid_lines)
        for rule in ("navigation", "boilerplate", "punctuation"):
            assert row[f"n_{rule}_lines"] == violations.count(rule)
        retains_enough_text = 100 * len("".join(valid_lines)) >= 70 * len(
            "".join(lines)
        )
        assert row.kept == (retains_enough_text and not row.base_failed)


def test_removes_long_boilerplate_but_keeps_prose_with_boilerplate_phrase(spark):
    banner = (
        f"This site uses cookies. {make_random_text(25, 1)} See our privacy policy. "
        * 5
    )
    essay = f"{make_random_text(80, 2)} They wrote a privacy policy."
    assert (
        clean_documents(documents(spark, [f"{banner}\n{essay}"])).first().clean_text
        == essay
    )


def test_metric_thresholds_are_inclusive(spark):
    body = make_random_text(35, 1)
    words = make_random_text(40, 2).split()
    expected_kept = {
        f"{body}\n{'x' * 90}": True,
        f"{body}\n{'x' * 91}": False,
        make_random_text(20, 3): True,
        make_random_text(19, 3): False,
        " ".join(["a"] * 12 + words[12:]): True,
        " ".join(["a"] * 13 + words[13:]): False,
        None: False,
        "": False,
    }
    cleaned_df = clean_documents(documents(spark, list(expected_kept)))
    assert dict(rows(cleaned_df, "text", "kept")) == expected_kept
    assert rows(cleaned_df.filter("n_words = 0"), "clean_text", "lost_share") == [
        (None, 0),
        ("", 0),
    ]
    assert (
        filter_clean_documents(
            cleaned_df, QualityRules(min_words=1, max_lost_percent=99)
        ).count()
        == 5
    )


def test_empty_input(spark):
    assert rows(clean_documents(documents(spark, []))) == []


def test_kept_flag_agrees_with_quality_labels(spark, tables, capsys):
    cleaned_df = clean_documents(read_table(spark, tables, "documents"))
    assert not any(
        node in get_physical_plan(cleaned_df, capsys) for node in ("Python", "Exchange")
    )
    labelled_df = cleaned_df.join(read_table(spark, tables, "labels"), "doc_id").filter(
        "NOT base_failed"
    )
    confusion_matrix = Counter(rows(labelled_df, "quality", "kept"))
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
