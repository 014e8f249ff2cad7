"""Shared helpers for document operators: keys, tokenization and attaching result columns."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from pointstream.plans.joins import can_broadcast

# Java's \s matches ASCII whitespace. Java checks listed characters with a lookup table, but checks
# ranges one at a time.
_WHITESPACE_PATTERN = r"\s+"
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def doc_key() -> Column:
    """Return a non-null ``doc`` key that sorts by id and distinguishes documents sharing an id."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias("doc")


def whitespace_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), _WHITESPACE_PATTERN), "")


def alphanumeric_words(text: Column) -> Column:
    """Split text on non-alphanumeric ASCII characters. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{_SEPARATORS}]+"), "")


def normalized_words(text: Column) -> Column:
    """Return the `alphanumeric_words` of the text with A-Z lowercased."""
    return alphanumeric_words(ascii_lower(text))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def window_starts(words: Column, width: int) -> Column:
    """Return the 0-based start index of each sliding window of ``width`` words."""
    last_start = size(words) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def slice_words(words: Column, start: Column, width: int) -> list[Column]:
    """Return ``width`` words beginning at ``start``, with nulls past the end of the array.

    Avoids ``slice``, which copies the whole array inside a lambda and would take quadratic time
    on long texts.
    """
    return [get(words, start + offset if offset else start) for offset in range(width)]


def count_covered_words(spans: Column) -> Column:
    """Count the word positions covered by ``start, end`` spans, which must be sorted by start."""

    def make_state(covered: Column, end: Column) -> Column:
        return struct(covered.alias("covered"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        return make_state(
            acc["covered"] + end - greatest(acc["end"], span["start"]), end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["covered"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column, *drop_cols: str) -> DataFrame:
    """Add the fields of a struct as top-level columns and drop the temporary ``drop_cols``.

    The struct goes through a generator so that a downstream filter cannot re-evaluate it.
    """
    temp_col = unique_column_name(df, "_result")
    with_struct_df = df.withColumn(temp_col, explode(array(struct_col)))
    field_names = with_struct_df.schema[temp_col].dataType.names
    return (
        with_struct_df.drop(*field_names, *drop_cols)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def join_doc_attributes(
    docs: DataFrame, attributes_df: DataFrame, max_size: int
) -> tuple[DataFrame, str]:
    """Left join ``attributes_df``, which has at most one row per ``doc``, onto ``docs``.

    Returns the joined DataFrame and the name of a struct column holding the attributes, which is
    null for unmatched documents. ``max_size`` is an upper bound on the rows and array elements in
    ``attributes_df``. If it is small, a broadcast join avoids shuffling the texts; otherwise
    adaptive query execution splits partitions skewed by a heavily duplicated document.
    """
    join_key = unique_column_name(docs, "_doc")
    attributes_col = unique_column_name(docs, "_facts")
    value_cols = [column for column in attributes_df.columns if column != "doc"]
    lookup_df = attributes_df.select(
        col("doc").alias(join_key), struct(*value_cols).alias(attributes_col)
    )
    lookup_df = (
        broadcast(lookup_df) if can_broadcast(max_size) else lookup_df.hint("merge")
    )
    return (
        docs.withColumn(join_key, doc_key())
        .join(lookup_df, join_key, "left")
        .drop(join_key),
        attributes_col,
    )
