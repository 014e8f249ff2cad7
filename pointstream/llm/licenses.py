"""Detect license statements using prioritized regex rules and a keyword prefilter.

Text is normalized to lowercase words so that case, punctuation and line breaks do not affect
matching. A single Aho-Corasick pass finds the keywords, and only the rules for those keywords are
evaluated. Rows are processed independently, so no shuffle is needed.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pointstream.llm.arrays import BYTE_NORMALIZATION_TABLE
from pointstream.llm.documents import let, expand_struct
from pointstream.llm.license_rules import MAX_PRIORITY, RULES, Rule

_SCAN_RESULT_SCHEMA = (
    "n_words bigint, detections array<struct<label: string, priority: int, start: bigint,"
    " end: bigint, words: string, pinned: boolean, suppressed: boolean>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan ``text`` for licenses and add ``n_words``, ``detections``, ``licenses`` and ``score``.

    Each detection has its rule's ``label, priority, pinned``, zero-based ``start, end`` word
    offsets, the matched ``words``, and a ``suppressed`` flag. Overlaps are resolved by descending
    priority, then descending length, then rule order. A detection is suppressed if it is contained
    in an accepted detection or overlaps an accepted one with a higher priority. For example, "not
    released under the GPL" and "GNU Lesser General Public License" do not report the GPL. Pinned
    detections are never suppressed.

    ``licenses`` holds the sorted, distinct labels of the accepted detections, and ``score`` is
    their highest priority scaled to [0, 1]. Null and empty texts have no words, no labels and a
    score of 0. Each row is scanned independently and in full, regardless of its id or length.
    Empty input produces empty output.
    """
    rules = tuple(rules)
    schema = StructType.fromDDL(_SCAN_RESULT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def find_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(rules)
        for texts in batches:
            text_bytes = texts.fill_null("").cast(pa.large_binary())
            yield pa.array(
                [scanner.scan(text.as_py()) for text in text_bytes], arrow_type
            )

    def summarize_scan(result: Column) -> Column:
        accepted = F.filter(
            result["detections"], lambda detection: ~detection["suppressed"]
        )
        return struct(
            result["n_words"].alias("n_words"),
            result["detections"].alias("detections"),
            sort_array(array_distinct(accepted["label"])).alias("licenses"),
            (coalesce(array_max(accepted["priority"]), lit(0)) / MAX_PRIORITY).alias(
                "score"
            ),
        )

    return expand_struct(docs, let(find_licenses("text"), summarize_scan))


class LicenseScanner:
    """Per-task rule matcher with a keyword automaton and lazily compiled patterns."""

    def __init__(self, rules: Sequence[Rule]):
        import ahocorasick

        self.rules = rules
        self._patterns: dict[int, re.Pattern] = {}
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            rule_ids_by_keyword[f" {rule.keyword}"].append(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, tuple(rule_ids))
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a UTF-8 text and its detections, ordered by position."""
        words = text.translate(BYTE_NORMALIZATION_TABLE).split()
        normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
        keyword_hits = (
            {rule_ids for _, rule_ids in self._keywords.iter(normalized)}
            if self.rules
            else ()
        )
        matches = [
            (*span, rule_id)
            for rule_ids in keyword_hits
            for rule_id in rule_ids
            for span in self._find(rule_id, normalized)
        ]
        if not matches:
            return len(words), []
        space_offsets = list(
            accumulate((len(word) + 1 for word in normalized[1:].split(" ")), initial=0)
        )
        return len(words), [
            (
                rule.label,
                rule.priority,
                bisect_left(space_offsets, start),
                bisect_left(space_offsets, end),
                normalized[start + 1 : end],
                rule.pinned,
                suppressed,
            )
            for start, end, rule, suppressed in self._settle(matches)
        ]

    def _find(self, rule_id: int, normalized: str) -> Iterator[tuple[int, int]]:
        """Yield the offsets of the spaces before and after each match of a rule."""
        if rule_id not in self._patterns:
            self._patterns[rule_id] = re.compile(
                f" (?:{self.rules[rule_id].pattern})(?= )"
            )
        start = 0
        while match := self._patterns[rule_id].search(normalized, start):
            yield match.span()
            start = match.start() + 1

    def _settle(
        self, matches: list[tuple[int, int, int]]
    ) -> list[tuple[int, int, Rule, bool]]:
        max_length = max(end - start for start, end, _ in matches)
        accepted: list[tuple[int, int, int]] = []
        detections = []
        matches.sort(
            key=lambda m: (-self.rules[m[2]].priority, m[0] - m[1], m[2], m[0])
        )
        for start, end, rule_id in matches:
            rule = self.rules[rule_id]
            nearby = accepted[
                bisect_left(accepted, (start - max_length,)) : bisect_left(
                    accepted, (end,)
                )
            ]
            suppressed = not rule.pinned and any(
                (other_start <= start and end <= other_end)
                or (priority > rule.priority and other_end > start)
                for other_start, other_end, priority in nearby
            )
            if not suppressed:
                accepted.insert(
                    bisect_right(accepted, (start,)), (start, end, rule.priority)
                )
            detections.append((start, end, rule, suppressed))
        return sorted(detections, key=lambda detection: detection[:2])
