"""Exact item frequencies.

Items are rows with a non-null ``item`` and a unique ``seq`` that gives their arrival order and
may have gaps. An item is frequent if its share is strictly above ``phi``, compared as doubles.
Counts use map-side partial aggregation, so a dominant item does not become a hot key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from pointstream.arguments import require_at_least, require_phi
from pointstream.functions.literals import Parameter, double
from pointstream.plans.joins import lookup_join
from pointstream.plans.ranking import top_rows, values_at_ranks

_BUCKETS_PER_FREQUENT_KEY = 32
_MAX_BUCKETS = 2**20

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def total_count(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery for use in another DataFrame's plan."""
    return rows.selectExpr("count(*)").scalar()


def item_counts(items: DataFrame) -> DataFrame:
    """Count the occurrences of each item: ``item, cnt``."""
    return items.groupBy("item").agg(expr("count(*) AS cnt"))


def item_shares(items: DataFrame) -> DataFrame:
    """Return each item's count and its ``share`` of all occurrences."""
    return item_counts(items).withColumn("share", col("cnt") / total_count(items))


def top_items(items: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most common items: ``rank, item, cnt`` and the cumulative ``cum_share``."""
    require_at_least(0, k=k)
    top_k = top_rows(item_counts(items), [desc("cnt"), "item"], k)
    cum_share = F.sum("cnt").over(Window.orderBy("rank")) / total_count(items)
    return top_k.select("rank", "item", "cnt", cum_share.alias("cum_share"))


def first_n_items(items: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` occurrences by ``seq``, or raise ValueError if there are fewer."""
    require_at_least(0, n=n)
    if n == 0:
        return items.limit(0)
    n_items = items.count()
    if n_items < n:
        raise ValueError(f"the log ends after {n_items} of {n} items")
    return items.filter(f"seq <= {values_at_ranks(items, 'seq', [n], n_items)[n]}")


def frequent_candidates(
    rows: DataFrame,
    keys: Sequence[str],
    phi: Parameter,
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Keep rows whose key may be frequent in its ``by`` group and add the group total ``n_items``.

    A first scan counts hash buckets instead of keys. A key can only be frequent if its bucket is,
    so nearly all of a long tail is pruned before the shuffle (Fang et al., 1998).
    """
    max_heavy_buckets = None
    if not isinstance(phi, str):
        require_phi(phi)
        max_heavy_buckets = None if by else math.ceil(1 / phi)
    n_buckets = (
        f"ceil(least({_BUCKETS_PER_FREQUENT_KEY} / {double(phi)}, {_MAX_BUCKETS}))"
    )
    bucketed = rows.selectExpr(
        "*", f"pmod(xxhash64({', '.join(keys)}), {n_buckets}) AS _bucket"
    )
    bucket_sizes = bucketed.groupBy(*by, "_bucket").agg(expr(f"sum({weight}) AS size"))
    total = (
        F.sum("size").over(Window.partitionBy(*by))
        if by
        else bucket_sizes.agg(F.sum("size")).scalar()
    )
    heavy_buckets = (
        bucket_sizes.withColumn("n_items", total)
        .filter(f"size / n_items > {double(phi)}")
        .drop("size")
    )
    return lookup_join(
        bucketed, heavy_buckets, [*by, "_bucket"], rows=max_heavy_buckets
    ).drop("_bucket")


def true_frequent_items(
    items: DataFrame, phi: Parameter, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return the exact frequent items of each ``by`` group: ``item, cnt, n_items``.

    ``phi`` may name one of the ``by`` columns, and ``weight`` a column of partial counts.
    """
    return (
        frequent_candidates(items, ["item"], phi, by, weight)
        .groupBy(*by, "item", "n_items")
        .agg(expr(f"sum({weight}) AS cnt"))
        .filter(f"cnt / n_items > {double(phi)}")
        .select(*by, "item", "cnt", "n_items")
    )


def frequent_items_per_channel(items: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the frequent items of each channel with a valid ``phi``: ``channel_id, item, cnt, n_items``."""
    valid_channels = channels.filter("phi > 0 AND phi <= 1").select("channel_id", "phi")
    channel_items = lookup_join(items, valid_channels, ["channel_id"])
    return true_frequent_items(channel_items, "phi", ["channel_id", "phi"]).drop("phi")


def frequent_items_by_length(
    items: DataFrame, phi: float, parts: int = 10
) -> DataFrame:
    """Return the frequent items of ``parts`` evenly spaced log prefixes: ``part, item, n, cnt``."""
    require_phi(phi)
    require_at_least(1, parts=parts)
    n_items = items.count()
    prefix_lengths = {part: part * n_items // parts for part in range(1, parts + 1)}
    last_seq = values_at_ranks(
        items, "seq", [n for n in prefix_lengths.values() if n], n_items
    )
    count_aggs = [
        f"count_if(seq <= {last_seq.get(n, 'NULL')}) AS cnt{p}"
        for p, n in prefix_lengths.items()
    ]
    prefix_structs = ", ".join(
        f"struct({p}L, {n}L, cnt{p} AS cnt)" for p, n in prefix_lengths.items()
    )
    return (
        items.groupBy("item")
        .agg(*map(expr, count_aggs))
        .selectExpr("item", f"inline(array({prefix_structs})) AS (part, n, cnt)")
        .filter(f"try_divide(cnt, n) > {double(phi)}")
        .select("part", "item", "n", "cnt")
    )


def frequent_item_changes(items: DataFrame, phi: float) -> DataFrame:
    """Return items that 'entered' or 'left' the frequent set between consecutive dates with data.

    Columns: ``sent_date, item, movement, cnt, previous_cnt``.
    """
    timestamped = items.filter("sent_at IS NOT NULL")
    dated = timestamped.selectExpr("seq", "item", "date(sent_at) AS sent_date")
    ever_frequent = true_frequent_items(dated, phi, ["sent_date"]).select("item")
    daily_counts = (
        lookup_join(dated, ever_frequent, ["item"], "left_semi")
        .groupBy("sent_date", "item")
        .agg(expr("count(*) AS cnt"))
    )
    # One row per calendar day, so this unpartitioned window stays small.
    daily_totals = dated.groupBy("sent_date").agg(
        expr("count(*) AS n_items"),
        expr("lag(sent_date) OVER (ORDER BY sent_date) AS date_before"),
        expr("lead(sent_date) OVER (ORDER BY sent_date) AS date_after"),
    )
    stack_comparison_dates = (
        "stack(2, if(date_before IS NULL, NULL, sent_date), true, date_after, false)"
    )
    return (
        lookup_join(daily_counts, daily_totals, ["sent_date"])
        .selectExpr(
            "item",
            "cnt",
            f"cnt / n_items > {double(phi)} AS frequent",
            f"{stack_comparison_dates} AS (sent_date, is_later)",
        )
        .filter("sent_date IS NOT NULL")
        .groupBy("sent_date", "item")
        .agg(
            expr("count_if(frequent) AS n_frequent"),
            expr("if(bool_or(frequent AND is_later), 'entered', 'left') AS movement"),
            expr("sum(if(is_later, cnt, 0)) AS cnt"),
            expr("sum(if(is_later, 0, cnt)) AS previous_cnt"),
        )
        .filter("n_frequent = 1")
        .drop("n_frequent")
    )


def approx_distinct_items(items: DataFrame) -> DataFrame:
    """Estimate distinct items per channel and overall: ``is_total, channel_id, n_items, est_distinct``."""
    sketches = items.groupBy("channel_id").agg(
        expr("count(*) AS n_items"),
        expr(f"hll_sketch_agg(item, {_SKETCH_BITS}) AS sketch"),
    )
    per_channel = sketches.selectExpr(
        "false AS is_total",
        "channel_id",
        "n_items",
        "hll_sketch_estimate(sketch) AS est_distinct",
    )
    total = sketches.selectExpr(
        "true",
        "NULL",
        "coalesce(sum(n_items), 0)",
        "hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return per_channel.union(total)


def label_estimates(
    estimates: DataFrame, ground_truth: DataFrame, phi: float
) -> DataFrame:
    """Add ``is_true_frequent`` by joining the exact frequent items (fewer than 1/phi rows)."""
    frequent_flags = ground_truth.selectExpr("item", "true AS _frequent")
    labeled = lookup_join(
        estimates, frequent_flags, ["item"], "left", rows=math.ceil(1 / phi)
    )
    return labeled.selectExpr(
        *estimates.columns, "_frequent IS NOT NULL AS is_true_frequent"
    )
