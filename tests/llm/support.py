"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from pointstream.llm.tables import SCHEMAS
from pointstream.plans.small_frames import create_small_df

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "_doc",
    "_facts",
    "_result",
    "_salt",
    "n_words",
    "KEPT",
    "spans",
    "line",
    "node",
    "pos",
    "count",
    "total",
    "host",
    "verdict",
    "score",
    "n_tokens",
    "n_exact",
    "tokenizer",
    "a.b",
)


def make_random_text(n_words: int, seed: int) -> str:
    """Generate a line of random words that shares no 5-gram with text from another seed."""
    rng = random.Random(seed)
    return (
        " ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(n_words)) + "."
    )


def documents(spark, records) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples, or from texts numbered from 0."""
    pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(records)]
    rows = [
        (doc_id, text, "en" if doc_id else None, None, text and len(text) or None)
        for doc_id, text in pairs
    ]
    return create_small_df(spark, rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add map-typed columns with conflicting names to test name collisions and type handling."""
    return df.select(
        "*", *[create_map(lit(1), lit(2)).alias(name) for name in CONFLICTING_COLUMNS]
    )


def split_on_whitespace(text, lower=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWERCASE_TABLE) if lower else text
    )


def split_normalized_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def sort_records(records):
    """Sort records with nulls first, matching the order of `tests.support.rows`."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
