"""Allow or block URLs using host and path rules, falling back to a model if no rule matches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    lit,
    regexp_extract,
    split,
    struct,
    when,
)

from pointstream.llm.documents import ascii_lower, let, expand_struct
from pointstream.llm.url_model import UrlModel

# Words that mark a host as advertising, gambling, pharmacy spam or adult content.
SPAM_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse ``url`` into ``host, path`` and add the longest matching ``rule`` and its ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL,
    with ASCII letters lowercased. The path extends from there to ``?``, ``#`` or the end. Both are
    empty if the URL is null or has no ``://``. Ties in rule length go to the first rule. If no rule
    matches, ``rule`` and ``verdict`` are null.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    url = coalesce("url", lit(""))
    url_parts = struct(
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )

    def match_rules(parsed_url: Column) -> Column:
        host = parsed_url["host"]
        path = parsed_url["path"]
        rule_matches = [
            when(
                ((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path),
                array(lit(rule.host + rule.path), lit(rule.verdict)),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        ]
        return let(
            coalesce(*rule_matches, lit(None).cast("array<string>")),
            lambda rule: struct(
                host.alias("host"),
                path.alias("path"),
                rule[0].alias("rule"),
                rule[1].alias("verdict"),
            ),
        )

    return expand_struct(pages, let(url_parts, match_rules))


def seed_labels(
    pages: DataFrame, rules: Sequence[UrlRule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate heuristic ``url, rejected`` training labels for when no labelled data exists.

    A matching rule decides the label. Any other URL is rejected if its host contains a spam word.
    """
    has_spam_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(spam_words)).cast("array<string>")
    )
    rejected = coalesce(col("verdict") == "block", has_spam_word)
    return apply_rules(pages.select("url"), rules).select(
        "url", rejected.alias("rejected")
    )


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, max_risk: float = 0.5
) -> DataFrame:
    """Add ``host, path, rule`` from `apply_rules`, plus ``log_ratio, risk, verdict``.

    A matching rule decides the verdict. Otherwise it is ``block`` if the model's ``risk`` exceeds
    ``max_risk``, and ``allow`` if not. Null and empty URLs have a null ratio and risk and are
    allowed. Each row is classified independently, using its full URL. Empty input returns no
    rows.
    """
    pages_with_rules = apply_rules(pages, rules)

    def classify(log_ratio: Column) -> Column:
        model_verdict = when(model.risk(log_ratio) > max_risk, "block").otherwise(
            "allow"
        )
        return struct(
            coalesce("verdict", model_verdict).alias("verdict"),
            log_ratio.alias("log_ratio"),
            model.risk(log_ratio).alias("risk"),
        )

    return expand_struct(pages_with_rules, let(model.log_ratio(col("url")), classify))
