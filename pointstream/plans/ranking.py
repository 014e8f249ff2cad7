"""Ranking and row numbering without shuffling a whole table or group to a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    xxhash64,
)

from pointstream.plans.checkpoints import materialize_measured
from pointstream.plans.joins import shuffle_partitions

Order = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33
_QUANTILE_ACCURACY = 2_000


def top_rows(df: DataFrame, order: Order, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows of each ``by`` group, with a 1-based ``rank``.

    For small ``k``, Spark limits every group to ``k`` rows before the shuffle. For larger ``k``,
    a first top-k pass over salted groups has the same effect.
    """

    def select_top_k(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn("rank", row_number).filter(f"rank <= {k}")

    if not by:
        top_df = df.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
        return top_df.selectExpr("*", "monotonically_increasing_id() + 1 AS rank")
    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        salt = pmod(xxhash64(*df.columns), lit(shuffle_partitions(df)))
        df = select_top_k(df, *by, salt).drop("rank")
    return select_top_k(df, *by).withColumn("rank", expr("bigint(rank)"))


def with_positions(
    df: DataFrame, order: Order, **options: Any
) -> tuple[DataFrame, dict[str, Any]]:
    """Range-partition ``df`` by ``order`` and number its rows with `number_ranges`."""
    return number_ranges(df.repartitionByRange(*order), order, **options)


def number_ranges(
    ranges: DataFrame,
    order: Order,
    after: int = 0,
    skip: str | None = None,
    drop: Sequence[str] = (),
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Add a global row number ``pos``, starting at ``after`` + 1, to range-partitioned rows.

    Rows are numbered within each partition, and only the partition sizes are collected to compute
    the offsets. Also returns ``n_rows`` and any SQL ``aggregates``, which need no extra pass.

    Rows matching the SQL predicate ``skip`` get a null ``pos`` and do not consume a number. With
    ``skip``, a 1-based ``ordinal`` column also numbers all rows in the same order.

    Columns in ``drop`` are only used for sorting and are dropped afterwards to save memory and disk.
    """
    ranges = ranges.sortWithinPartitions(*order).drop(*drop)
    if skip:
        ranges = ranges.withColumn("ordinal", monotonically_increasing_id())
        ranges = ranges.sortWithinPartitions(expr(skip), "ordinal")
    partition_id = f"int(shiftright(_slot, {_ROW_BITS}))"
    indexed_df, metrics = materialize_measured(
        ranges.withColumn("_slot", monotonically_increasing_id()),
        n_rows="count(*)",
        last_range=f"coalesce(max({partition_id}), 0)",
        **aggregates,
    )
    leading_partitions = range(metrics.pop("last_range"))
    count_exprs = [
        expr("count(*) AS all"),
        expr(f"count_if(NOT ({skip or 'false'})) AS taken"),
    ]
    count_rows = (
        indexed_df.groupBy(expr(partition_id)).agg(*count_exprs).collect()
        if leading_partitions
        else []
    )
    counts = {row[0]: row for row in count_rows}

    def build_row_number_expr(id_col: str, count_col: str, start: int) -> str:
        sizes = (counts[i][count_col] if i in counts else 0 for i in leading_partitions)
        offsets = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=start))
        return f"array({offsets})[{partition_id}] + ({id_col} & {2**_ROW_BITS - 1})"

    pos_expr = build_row_number_expr("_slot", "taken", after + 1)
    if skip:
        pos_expr = f"if({skip}, NULL, {pos_expr})"
        indexed_df = indexed_df.withColumn(
            "ordinal", expr(build_row_number_expr("ordinal", "all", 1))
        )
    return indexed_df.selectExpr(f"{pos_expr} AS pos", "* EXCEPT (_slot)"), metrics


def values_at_ranks(
    df: DataFrame, column: str, ranks: Sequence[int], n_rows: int
) -> dict[int, int]:
    """Return the exact values at a few 1-based ranks of an integer column, without a full sort.

    A quantile sketch gives lower and upper bounds on the value at each rank. Only rows within the
    bounds are sorted; the remaining rows below each lower bound are counted to offset the rank.
    """
    ranks = sorted(set(ranks))
    if not ranks:
        return {}
    bounds = _estimate_rank_bounds(df, column, ranks, n_rows)
    in_bounds = " OR ".join(
        f"{column} BETWEEN {low} AND {high}" for low, high in bounds
    )
    skipped_counts = df.filter(f"NOT ({in_bounds})").selectExpr(
        *[f"count_if({column} < {low})" for low, _ in bounds]
    )
    rank_by_pos = {
        rank - n_below: rank for rank, n_below in zip(ranks, skipped_counts.first())
    }
    candidates, _ = with_positions(df.filter(in_bounds).select(column), [column])
    matches = candidates.filter(col("pos").isin(list(rank_by_pos))).collect()
    return {rank_by_pos[pos]: value for pos, value in matches}


def _estimate_rank_bounds(
    df: DataFrame, column: str, ranks: list[int], n_rows: int
) -> list[tuple[int, int]]:
    margin = 2 / _QUANTILE_ACCURACY + 2 / n_rows
    fractions = [
        min(1, max(0, rank / n_rows + delta))
        for rank in ranks
        for delta in (-margin, margin)
    ]
    sketch = percentile_approx(
        col(column).cast("double"), fractions, _QUANTILE_ACCURACY
    )
    quantiles = df.agg(sketch).first()[0]
    # The sketch uses doubles, so widen the bounds by more than the rounding error.
    return [
        (
            max(int(low - abs(low) * 1e-15), -(2**63)),
            min(int(high + abs(high) * 1e-15), 2**63 - 1),
        )
        for low, high in zip(quantiles[::2], quantiles[1::2])
    ]
