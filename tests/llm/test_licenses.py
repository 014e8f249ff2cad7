import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pointstream.llm.license_rules import RULES, Rule
from pointstream.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.support import (
    documents,
    split_normalized_words,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import rows

LICENSE_CASES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache\n * License, Version 2.0": ["apache-2"],
    "the GNU Lesser General Public License, version 3": ["lgpl-3"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation, either version 3"
    " of the License, or (at your option) any later version": ["gpl-3-or-later"],
    "GPLv2, or else the 3-clause BSD licence": ["bsd-3-clause", "gpl-2"],
    "This is not released under the GPL.": ["negated"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "Copyright (c) 2020. TOUS DROITS RÉSERVÉS": ["all-rights-reserved", "copyright"],
    "Er kommt mit Lizenzen; they permit license holders to fish.": [],
}


def test_detects_most_specific_license(spark):
    scanned_df = scan_licenses(documents(spark, list(LICENSE_CASES)))
    assert dict(rows(scanned_df, "text", "licenses")) == LICENSE_CASES


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_prefilter_has_no_false_negatives(data):
    assert len(RULES) > 200
    for rule in RULES:
        matching_text = data.draw(
            st.from_regex(rule.pattern.replace(r"\S+", "w"), fullmatch=True)
        )
        assert LicenseScanner([rule]).scan(matching_text.encode())[1], (
            rule,
            matching_text,
        )


def test_detections_match_brute_force_without_prefilter():
    rng = random.Random(0)
    scanner = LicenseScanner(RULES)
    for _ in range(10):
        text = " ".join(rng.choices(list(LICENSE_CASES), k=4))
        words = split_normalized_words(text)
        expected = [
            (rule.label, start, start + len(match[0].split()))
            for rule in RULES
            for start in range(len(words))
            if (
                match := re.match(f"(?:{rule.pattern})(?= |$)", " ".join(words[start:]))
            )
        ]
        n_words, detections = scanner.scan(text.encode())
        assert (n_words, sorted((d[0], d[2], d[3]) for d in detections)) == (
            len(words),
            sorted(expected),
        )


def test_resolves_overlaps_by_priority_then_containment_then_order():
    rules = [
        Rule("first", 5, "b", "b c d"),
        Rule("tied", 5, "b", "b c d"),
        Rule("inside", 5, "c", "c d"),
        Rule("lower", 4, "a", "a b"),
        Rule("beside", 5, "d", "d e"),
        Rule("adjacent", 1, "f", "f"),
        Rule("pinned", 1, "c", "c", pinned=True),
    ]
    _, detections = LicenseScanner(rules).scan(b"a b c d e f")
    assert {label for label, *_, suppressed in detections if suppressed} == {
        "tied",
        "inside",
        "lower",
    }


@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.text("abc", min_size=1, max_size=4)), max_size=6
    ),
    st.text("abc", max_size=20),
)
def test_suppression_matches_brute_force(rule_specs, letters):
    rules = [
        Rule(str(n), priority, pattern[0], " ".join(pattern))
        for n, (priority, pattern) in enumerate(rule_specs)
    ]
    matches = sorted(
        (
            -priority,
            -len(pattern),
            rule_index,
            start,
            set(range(start, start + len(pattern))),
        )
        for rule_index, (priority, pattern) in enumerate(rule_specs)
        for start in range(len(letters))
        if letters.startswith(pattern, start)
    )
    unsuppressed = []
    for match in matches:
        if not any(
            match[4] <= m[4] or m[0] < match[0] and m[4] & match[4]
            for m in unsuppressed
        ):
            unsuppressed.append(match)
    _, detections = LicenseScanner(rules).scan(" ".join(letters).encode())
    assert {(int(d[0]), d[2]) for d in detections if not d[-1]} == {
        match[2:4] for match in unsuppressed
    }


def test_handles_edge_case_rows(spark):
    long_text = f"{make_random_text(100_000, 1)} {'MIT License. ' * 5_000}"
    records = [(None, None), (1, ""), (2, "WTFPL"), (2, "WTFPL"), (3, long_text)]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, records)))
    assert rows(scanned_df, "doc_id", "n_words", "licenses", "score") == [
        (None, 0, [], 0),
        (1, 0, [], 0),
        *[(2, 1, ["wtfpl"], 0.6)] * 2,
        (3, 110_000, ["mit"], 0.6),
    ]
    assert rows(scan_licenses(documents(spark, ["WTFPL"]), []), "licenses") == [([],)]
    assert rows(scan_licenses(documents(spark, []))) == []
