"""Quality filtering: remove lines that fail a rule, then reject documents that lost too much text.

All logic uses per-row Spark expressions, so it needs no shuffle and no Python worker.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pointstream.llm.documents import (
    let,
    whitespace_words,
    window_starts,
    expand_struct,
    count_covered_words,
    slice_words,
)

REPEAT_WINDOW = 8

# Characters counted as symbols, and a broader class of special characters that are rare in prose.
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SPECIAL_CHAR_PATTERN = r"[#*$%&|<>!?=~^{}]"
# Terminal punctuation before whitespace or end of line, or a terminator that needs no space.
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？؟।]"""
# Separators between menu or breadcrumb entries.
_MENU_SEPARATORS = ("|", "›", "•", "·", " > ", " / ")
# Lines that consist only of a link or button label.
_NAVIGATION_LABEL_PATTERN = (
    r"^[^\p{L}\p{N}]*+(?i:home|menu|search|log ?in|log ?out|sign (?:in|up|out)|next(?: page)?"
    r"|prev(?:ious)?(?: page)?|read more|back to top|skip to (?:main )?content|share this"
    r"|page \d+ of \d+)[^\p{L}\p{N}]*+$"
)
# Phrases from boilerplate notices that sites repeat on every page.
_BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|privacy policy|cookie policy|terms of (?:use|service)"
    r"|uses? (?:of )?cookies|enable javascript|javascript is (?:disabled|required)"
    r"|lorem ipsum|subscribe to our|follow us on|alle rechte vorbehalten"
    r"|tous droits réservés|todos los derechos reservados"
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds. Ratios are integer percentages."""

    max_mark_percent: int = 15
    max_menu_entry_chars: int = 30
    max_notice_percent: int = 5
    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_percent: int = 30


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add each document's cleaned text, quality metrics and ``kept`` flag.

    A non-blank line is removed by the first of these rules that it fails, and is counted in
    ``n_navigation_lines``, ``n_boilerplate_lines`` or ``n_punctuation_lines``:

    - navigation: the line is a link label, or a menu of three or more short entries;
    - boilerplate: cookie, legal or subscription phrases make up too much of the line;
    - punctuation: the line has no sentence terminator, or too many special characters.

    ``clean_text`` holds the remaining lines, and ``lost_share`` is the fraction of characters
    removed. ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier one) and ``n_repeat_words`` (words in 8-word windows that occur at least
    twice) are computed on the original text. ``base_failed`` is true if that text is too short or
    too repetitive. ``kept`` is true if it passes those checks and did not lose too much text.

    Null and empty texts have no words, are left unchanged and are not kept. Each row is evaluated
    independently and in full, regardless of id or length. A metric equal to its threshold passes.
    Empty input yields empty output.
    """
    text = coalesce("text", lit(""))
    metrics = struct(
        let(whitespace_words(text), _compute_word_metrics).alias("words"),
        let(split(text, "\n"), lambda lines: _compute_line_metrics(lines, rules)).alias(
            "lines"
        ),
    )
    return expand_struct(
        docs, let(metrics, lambda m: _evaluate_document(text, m, rules))
    )


def filter_clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows kept by `clean_documents`, with ``text`` replaced by the cleaned text."""
    kept_docs = clean_documents(docs, rules).filter("kept")
    return kept_docs.withColumn("text", col("clean_text")).drop("clean_text")


def _evaluate_document(text: Column, metrics: Column, rules: QualityRules) -> Column:
    word_metrics = metrics["words"]
    line_metrics = metrics["lines"]
    base_failed = (word_metrics["n"] < rules.min_words) | (
        100 * word_metrics["repeated"] > rules.max_repeat_percent * word_metrics["n"]
    )
    exceeds_loss_limit = (
        100 * line_metrics["lost_chars"]
        > rules.max_lost_percent * line_metrics["chars"]
    )
    return struct(
        word_metrics["n"].alias("n_words"),
        word_metrics["chars"].alias("word_chars"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        line_metrics["repeated"].alias("n_dup_lines"),
        word_metrics["repeated"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_loss_limit).alias("kept"),
        line_metrics["navigation"].alias("n_navigation_lines"),
        line_metrics["boilerplate"].alias("n_boilerplate_lines"),
        line_metrics["punctuation"].alias("n_punctuation_lines"),
        (line_metrics["lost_chars"] / greatest(line_metrics["chars"], lit(1))).alias(
            "lost_share"
        ),
        when(isnotnull("text"), line_metrics["rest"]).alias("clean_text"),
    )


def _compute_line_metrics(lines: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column) -> Column:
        return let(
            length(line).cast("bigint"),
            lambda n_chars: struct(
                line.alias("text"),
                n_chars.alias("chars"),
                _first_failed_rule(line, n_chars, rules).alias("fault"),
            ),
        )

    def sum_chars(results: Column) -> Column:
        return aggregate(
            results, lit(0).cast("bigint"), lambda acc, line: acc + line["chars"]
        )

    def count_failures(results: Column, rule: str) -> Column:
        failed = F.filter(results, lambda line: line["fault"] == rule)
        return size(failed).cast("bigint").alias(rule)

    def summarize(results: Column) -> Column:
        passed = F.filter(results, lambda line: line["fault"].isNull())
        return struct(
            let(
                F.filter(lines, lambda line: line.rlike(r"\S")), _count_duplicates
            ).alias("repeated"),
            *[
                count_failures(results, rule)
                for rule in ("navigation", "boilerplate", "punctuation")
            ],
            sum_chars(results).alias("chars"),
            (sum_chars(results) - sum_chars(passed)).alias("lost_chars"),
            array_join(passed["text"], "\n").alias("rest"),
        )

    return let(transform(lines, evaluate_line), summarize)


def _first_failed_rule(line: Column, n_chars: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that the line fails, or null if it passes."""
    boilerplate_chars = n_chars - length(regexp_replace(line, _BOILERPLATE_PATTERN, ""))
    is_menu = let(
        sum(_count_occurrences(line, separator) for separator in _MENU_SEPARATORS),
        lambda n: (n >= 2) & (n_chars <= rules.max_menu_entry_chars * (n + 1)),
    )
    has_excess_special_chars = let(
        regexp_count(line, lit(_SPECIAL_CHAR_PATTERN)).cast("bigint"),
        lambda n: (n >= 3) & (100 * n > rules.max_mark_percent * n_chars),
    )
    return (
        when(~line.rlike(r"\S"), lit(None))
        .when(is_menu | line.rlike(_NAVIGATION_LABEL_PATTERN), "navigation")
        .when(
            100 * boilerplate_chars > rules.max_notice_percent * n_chars, "boilerplate"
        )
        .when(
            ~line.rlike(_SENTENCE_END_PATTERN) | has_excess_special_chars, "punctuation"
        )
    )


def _count_occurrences(line: Column, substring: str) -> Column:
    removed_bytes = octet_length(line) - octet_length(replace(line, lit(substring)))
    return (removed_bytes / len(substring.encode())).cast("bigint")


def _compute_word_metrics(words: Column) -> Column:
    windows, width = words, 1
    while width < REPEAT_WINDOW:
        windows = let(windows, partial(_double_window_hashes, width=width))
        width = 2 * width
    # If all hashes are distinct, no window repeats. Otherwise compare the window contents.
    n_repeated = when(
        let(windows, _count_duplicates) > 0, _count_words_in_repeated_windows(words)
    ).otherwise(0)
    return struct(
        size(words).cast("bigint").alias("n"),
        length(concat_ws("", words)).cast("bigint").alias("chars"),
        n_repeated.cast("bigint").alias("repeated"),
    )


def _double_window_hashes(windows: Column, width: int) -> Column:
    """Combine the ``width``-word windows at each position into hashes of windows twice as wide."""
    shifted = F.slice(windows, width + 1, size(windows))
    return zip_with(windows, shifted, lambda left, right: xxhash64(left, right))


def _count_duplicates(values: Column) -> Column:
    return (size(values) - size(array_distinct(values))).cast("bigint")


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting so that duplicates are adjacent."""

    def build_window(start: Column) -> Column:
        text = concat_ws(" ", *slice_words(words, start, REPEAT_WINDOW))
        return struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = get(windows, index - 1)
            next_window = get(windows, index + 1)
            return (window["text"] == prev_window["text"]) | (
                window["text"] == next_window["text"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    return count_covered_words(
        let(
            sort_array(transform(window_starts(words, REPEAT_WINDOW), build_window)),
            lambda windows: transform(
                find_duplicate_starts(windows),
                lambda start: struct(
                    start.alias("start"), (start + REPEAT_WINDOW).alias("end")
                ),
            ),
        )
    )
