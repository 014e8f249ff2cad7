"""Equi-joins that handle skewed join keys."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit, pmod, xxhash64

from pointstream.plans.checkpoints import materialize_counted

MAX_BROADCAST_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 20_000

# Group sizes are estimated by sampling one in this many rows. Estimates only affect how a group
# is distributed across tasks: every row is processed regardless.
WITNESS_STRIDE = 128


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(rows: int | None) -> bool:
    """Return whether the row count is known and within the broadcast threshold."""
    return rows is not None and rows <= MAX_BROADCAST_ROWS


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_group_sizes(
    df: DataFrame,
    keys: Sequence[str],
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Estimate the ``_size`` of each group of ``df``, or of ``expand(df)``, from a hash sample.

    Small groups may be missing from the result.
    """
    sample_df = df.filter(pmod(xxhash64(*df.columns), lit(WITNESS_STRIDE)) == 0)
    grouped = (expand(sample_df) if expand else sample_df).groupBy(*keys)
    return grouped.agg(expr(f"count(*) * {WITNESS_STRIDE} AS _size"))


def salted_join(
    large: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str | None = None,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Shuffle join that salts the hot keys of ``large`` to spread them across tasks.

    Rows of ``other`` with a hot key are replicated once per salt; all other keys are joined as
    usual. Null keys never match, so those rows may go to any partition. The salt is a hash of the
    row, which keeps task retries deterministic, so ``large`` should include its id column.

    ``how`` is one of inner, left, left_semi and left_anti. ``condition`` is a SQL predicate applied
    in addition to key equality. Lower ``rows_per_salt`` for joins with a high fan-out.
    """
    keys = list(keys)
    hot_keys = broadcast(
        _find_hot_keys(large, keys, min(rows_per_salt or math.inf, ROWS_PER_SALT))
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salted = large.join(hot_keys, keys, "left").selectExpr(
        "* EXCEPT (_salts)",
        f"CASE WHEN {has_null_key} THEN hash(*) WHEN _salts IS NULL THEN 0"
        " ELSE pmod(hash(*), _salts) END AS _salt",
    )
    replicated = other.join(hot_keys, keys, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return _join(
        salted, replicated.hint("merge"), [*keys, "_salt"], how, condition
    ).drop("_salt")


def lookup_join(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Use a broadcast join if ``small`` is within the threshold, otherwise a salted join.

    ``rows`` is an upper bound on the row count of ``small``. If omitted, ``small`` is materialized
    and counted first.
    """
    if rows is None:
        small, rows = materialize_counted(small)
    if can_broadcast(rows):
        return _join(large, broadcast(small), list(keys), how, condition)
    return salted_join(large, small, keys, how, condition)


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, condition: str | None
) -> DataFrame:
    if condition is None:
        return left.join(right, keys, how)
    renames = {key: f"_right_{key}" for key in keys}
    keys_equal = " AND ".join(f"{key} = {renamed}" for key, renamed in renames.items())
    join_expr = expr(f"{keys_equal} AND ({condition})")
    return left.join(right.withColumnsRenamed(renames), join_expr, how).drop(
        *renames.values()
    )


def _find_hot_keys(df: DataFrame, keys: list[str], rows_per_salt: int) -> DataFrame:
    """Return the most frequent keys of ``df`` and the number of salts, ``_salts``, for each."""
    n_salts_expr = f"least(ceil(_size / {rows_per_salt}), {4 * shuffle_partitions(df)})"
    return (
        estimate_group_sizes(df, keys)
        .selectExpr(*keys, f"int({n_salts_expr}) AS _salts")
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_HOT_KEYS)
    )
