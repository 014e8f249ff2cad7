"""Parse text lines into points and items using JVM-side expressions.

Spark's casts accept values that are invalid in a data file (``NaN``, ``1.5d``, ``0x1p3``), so each
field must match a regex before it is cast. The regexes never backtrack, even on malformed input.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pointstream.functions.geometry import is_valid_point

# A decimal number, optionally padded with spaces and tabs, optionally inside double quotes.
_NUMBER_PATTERN = r'^("?)[ \t]*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)[ \t]*+\1\z'
_INTEGER_PATTERN = r"^[ \t]*+([+-]?+[0-9]++)[ \t]*+\z"
_IS_BLANK = r"raw_line IS NULL OR btrim(raw_line, ' \t') = ''"

POINT_ERROR_TYPES = ("blank", "short", "not_number", "out_of_range")


def inspect_point_lines(lines: DataFrame) -> DataFrame:
    """Parse ``x, y`` from the first two fields of ``raw_line``, with any error type in ``problem``."""
    field_exprs = [
        f"regexp_extract(get(_fields, {index}), r'{_NUMBER_PATTERN}', 2)"
        for index in (0, 1)
    ]
    x, y = (f"try_cast({field_expr} AS double)" for field_expr in field_exprs)
    error_type_expr = f"""CASE
        WHEN {is_valid_point()} THEN NULL
        WHEN {_IS_BLANK} THEN 'blank'
        WHEN NOT contains(raw_line, ',') THEN 'short'
        WHEN x IS NULL OR y IS NULL THEN 'not_number'
        ELSE 'out_of_range'
    END"""
    return (
        lines.selectExpr("*", "split(raw_line, ',', 3) AS _fields")
        .selectExpr("* EXCEPT (_fields)", f"{_evaluate_once(x, y)} AS (x, y)")
        .selectExpr("*", f"{error_type_expr} AS problem")
    )


def validate_item_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into a 64-bit ``item``, with any error type in ``problem``."""
    item_expr = (
        f"try_cast(regexp_extract(raw_line, r'{_INTEGER_PATTERN}', 1) AS bigint)"
    )
    error_type_expr = f"""CASE
        WHEN item IS NOT NULL THEN NULL
        WHEN {_IS_BLANK} THEN 'blank'
        WHEN raw_line RLIKE r'{_INTEGER_PATTERN}' THEN 'out_of_range'
        ELSE 'not_integer'
    END"""
    parsed_df = lines.selectExpr("*", f"{_evaluate_once(item_expr)} AS (item)")
    return parsed_df.selectExpr("*", f"{error_type_expr} AS problem")


def fail_on_invalid_lines(parsed_df: DataFrame, tolerated: str = "") -> DataFrame:
    """Fail the job on any error type except ``tolerated``, including the line in the message."""
    message_expr = "concat('bad line (', problem, '): ', coalesce(raw_line, ''))"
    check_expr = f"if(problem != '{tolerated}', raise_error({message_expr}), problem)"
    return parsed_df.withColumn("problem", expr(check_expr))


def parse_points(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Replace ``raw_line`` with ``x, y``. Skip blank lines, and invalid ones unless ``strict``."""
    parsed_df = inspect_point_lines(lines)
    return filter_valid_lines(
        fail_on_invalid_lines(parsed_df, "blank") if strict else parsed_df
    )


def parse_items(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Replace ``raw_line`` with ``item``. Fail on invalid lines if ``strict``, else skip them."""
    parsed_df = validate_item_lines(lines)
    return filter_valid_lines(fail_on_invalid_lines(parsed_df) if strict else parsed_df)


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("problem IS NULL").drop("raw_line", "problem")


def _evaluate_once(*exprs: str) -> str:
    """Wrap expressions in a single-row generator so filter pushdown does not re-evaluate them."""
    return f"inline(array(struct({', '.join(exprs)})))"
