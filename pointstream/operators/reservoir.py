"""Reservoir sampling: a uniform sample of a fixed number of occurrences.

Every occurrence gets a random priority, and the ``m`` lowest form the sample. This has the same
distribution as sequential reservoir sampling (Vitter, 1985), but it is order-independent and
mergeable: the sample of a union is the sample of its parts' samples. Tasks, batches and channels
can therefore be sampled independently and merged exactly.

On a log with consecutive positions, the sequential algorithm can itself be expressed as an
aggregation, which also runs on a stream; see `reservoir_slots`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, max_by, row_number, when

from pointstream.arguments import require_at_least, require_phi
from pointstream.functions.draws import uniform
from pointstream.operators.frequent import total_count
from pointstream.plans.joins import lookup_join

_PRIORITY_ORDER = ("priority", "seq")

# Up to this size, merging the per-task samples is cheaper than scanning the input twice.
_SMALL_SAMPLE_SIZE = 100


def reservoir_size(phi: float) -> int:
    """Return the sample size at which an item with frequency ``phi`` is expected to appear once."""
    require_phi(phi)
    return math.ceil(1 / phi)


def reservoir_sample(items: DataFrame, phi: float, seed: int) -> DataFrame:
    """Sample ceil(1/phi) occurrences as ``seq, item``, or all of them if there are fewer."""
    m = reservoir_size(phi)
    prioritized = _with_priority(items.select("seq", "item"), seed)
    if m > _SMALL_SAMPLE_SIZE:
        cutoff = _find_cutoff_octave(prioritized, m).select("last_octave").scalar()
        prioritized = prioritized.filter(col("octave") <= cutoff)
    return prioritized.orderBy(*_PRIORITY_ORDER).limit(m).select("seq", "item")


def random_slot(m: int, seed: int) -> Column:
    """Return the reservoir slot for the occurrence at ``pos``; only slots below ``m`` are kept."""
    pos = col("pos")
    return when(pos <= m, pos - 1).otherwise(floor(uniform(seed, "slot", "pos") * pos))


def reservoir_slots(log: DataFrame, m: int, seed: int) -> DataFrame:
    """Run Vitter's Algorithm R on a table or stream, returning ``pos, seq, item`` per ``slot``.

    The first ``m`` occurrences fill the slots, and occurrence t then replaces a random one with
    probability m / t. The chosen slot depends only on t, so rows may arrive in any order.
    """
    return latest_per_slot(
        log.withColumn("slot", random_slot(m, seed)).filter(f"slot < {m}")
    )


def latest_per_slot(rows: DataFrame) -> DataFrame:
    latest_aggs = [max_by(name, "pos").alias(name) for name in ("seq", "item")]
    return rows.groupBy("slot").agg(F.max("pos").alias("pos"), *latest_aggs)


def reservoir_frequent_items(items: DataFrame, phi: float, seed: int) -> DataFrame:
    """Verify the distinct sampled items against their exact counts.

    Columns: ``item, n_sampled, cnt, is_true_frequent``.
    """
    sample = reservoir_sample(items, phi, seed)
    sample_counts = sample.groupBy("item").agg(expr("count(*) AS n_sampled"))
    return (
        lookup_join(items, sample_counts, ["item"], rows=reservoir_size(phi))
        .groupBy("item", "n_sampled")
        .agg(expr("count(*) AS cnt"))
        .withColumn("is_true_frequent", col("cnt") / total_count(items) > phi)
    )


def channel_reservoirs(items: DataFrame, m: int, seed: int) -> DataFrame:
    """Sample ``m`` occurrences per channel as ``seq, channel_id, item, channel_length, priority``.

    A null ``channel_id`` is treated as a separate channel.
    """
    require_at_least(1, m=m)
    keyed = items.selectExpr(
        "seq", "channel_id", "item", "struct(channel_id) AS channel"
    )
    prioritized = _with_priority(keyed, seed)
    priority_window = Window.partitionBy("channel").orderBy(*_PRIORITY_ORDER)
    return (
        lookup_join(
            prioritized, _find_cutoff_octave(prioritized, m, ["channel"]), ["channel"]
        )
        .filter("octave <= last_octave")
        .withColumn("rank", row_number().over(priority_window))
        .filter(f"rank <= {m}")
        .selectExpr(
            "seq", "channel_id", "item", "n_items AS channel_length", "priority"
        )
    )


def merge_reservoirs(samples: DataFrame, m: int) -> DataFrame:
    """Flag as ``in_merged`` the ``m`` sampled rows that form a uniform sample of all channels.

    Samples from longer channels have lower priorities, so each channel is weighted by its length.
    """
    merged = (
        samples.orderBy(*_PRIORITY_ORDER).limit(m).selectExpr("seq", "true AS _merged")
    )
    flagged = lookup_join(samples, merged, ["seq"], "left", rows=m)
    return flagged.selectExpr(
        "* EXCEPT (priority, _merged)", "_merged IS NOT NULL AS in_merged"
    )


def _with_priority(items: DataFrame, seed: int) -> DataFrame:
    prioritized = items.withColumn("priority", uniform(seed, "reservoir", "seq"))
    return prioritized.selectExpr(
        "*", "floor(log2(greatest(priority, 1e-30D))) AS octave"
    )


def _find_cutoff_octave(
    prioritized: DataFrame, m: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``n_items`` and ``last_octave``, the highest octave in its sample.

    An octave is a log2 bucket of the priority. There are only about fifty, and those up to the
    cutoff hold at most about ``2 * m`` rows. Only these need sorting, however large the group is.
    """
    cutoff_expr = f"""aggregate(
        sort_array(collect_list(struct(octave, size))),
        struct(0L AS octave, 0L AS size),
        (below, next) -> if(below.size < {m},
                            struct(next.octave AS octave, below.size + next.size AS size),
                            below))"""
    return (
        prioritized.groupBy(*by, "octave")
        .agg(expr("count(*) AS size"))
        .groupBy(*by)
        .agg(expr("sum(size) AS n_items"), expr(f"{cutoff_expr}.octave AS last_octave"))
    )
