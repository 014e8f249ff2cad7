"""Fixed-rate sticky sampling (based on Manku and Motwani, 2002).

Each occurrence of an untracked item admits it with probability p, after which the item is counted
exactly. An item is thus admitted at its first sampled occurrence, which can be computed as an
aggregate instead of a sequential pass. The table is built in two scans with no large shuffle: one
finds the admissions, and the other counts the occurrences of the admitted items.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from pointstream.arguments import require_delta, require_epsilon
from pointstream.functions.draws import uniform
from pointstream.functions.literals import Parameter, double
from pointstream.plans.joins import lookup_join


@dataclass(frozen=True)
class StickySamplingParams:
    """Support threshold ``phi``, error tolerance ``epsilon`` and failure probability ``delta``.

    No item with frequency below ``phi - epsilon`` is reported. All items with frequency above
    ``phi`` are reported with probability at least ``1 - delta``.
    """

    phi: float
    epsilon: float
    delta: float

    def __post_init__(self):
        require_epsilon(self.phi, self.epsilon)
        require_delta(self.delta)

    @property
    def rate(self) -> float:
        """The expected number of sampled occurrences, independent of the stream length."""
        return math.log(1 / (self.delta * self.phi)) / self.epsilon

    def probability(self, n: int) -> float:
        return min(1.0, self.rate / max(n, 1))

    def threshold(self, n: int) -> float:
        """Return the minimum estimated count for an item to be reported."""
        return (self.phi - self.epsilon) * n


def admission_draw(seed: int) -> Column:
    """Return a uniform random draw per occurrence. A value below p admits the item."""
    return uniform(seed, "sticky", "seq")


def sample_occurrences(items: DataFrame, p: Parameter, seed: int) -> DataFrame:
    """Sample occurrences with probability ``p``, adding their random ``draw`` as a column."""
    return items.withColumn("draw", admission_draw(seed)).filter(f"draw < {double(p)}")


def first_admissions(sampled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each item's first sampled occurrence per ``by`` group as ``item, admitted_seq``."""
    return sampled.groupBy(*by, "item").agg(expr("min(seq) AS admitted_seq"))


def count_admitted(
    items: DataFrame, admitted: DataFrame, keys: Sequence[str] = ("item",)
) -> DataFrame:
    """Add each admitted item's count since admission (``est_cnt``) and total count (``cnt``)."""
    return (
        lookup_join(items.select("seq", *keys), admitted, keys)
        .groupBy(*admitted.columns)
        .agg(expr("count_if(seq >= admitted_seq) AS est_cnt"), expr("count(*) AS cnt"))
    )


def sticky_counts(
    items: DataFrame, n: int, goal: StickySamplingParams, seed: int
) -> DataFrame:
    """Build the sticky sampling table (``item, admitted_seq, est_cnt``) for ``n`` occurrences."""
    admitted = first_admissions(sample_occurrences(items, goal.probability(n), seed))
    return count_admitted(items, admitted).drop("cnt")


def sticky_frequent_items(
    counts: DataFrame, n: int, goal: StickySamplingParams
) -> DataFrame:
    """Filter a sticky sampling table to the items that meet the reporting threshold."""
    return counts.filter(f"est_cnt >= {double(goal.threshold(n))}")


def sticky_frequent_items_per_channel(
    items: DataFrame, channels: DataFrame, seed: int
) -> DataFrame:
    """Find the frequent items in each channel, using that channel's sampling parameters.

    Returns ``channel_id, item, admitted_seq, est_cnt, is_true_frequent``. Channels with an invalid
    ``phi``, ``epsilon`` or ``delta`` are skipped.
    """
    is_valid = "0 < epsilon AND epsilon < phi AND phi <= 1 AND 0 < delta AND delta < 1"
    by = ["channel_id", "n", "phi", "epsilon"]
    channel_params = (
        items.groupBy("channel_id")
        .agg(expr("count(*) AS n"))
        .join(channels.filter(is_valid).hint("merge"), "channel_id")
        .selectExpr(*by, "-(ln(delta) + ln(phi)) / (epsilon * n) AS p")
    )
    sampled = sample_occurrences(
        lookup_join(items, channel_params, ["channel_id"]), "p", seed
    )
    return (
        count_admitted(items, first_admissions(sampled, by), ["channel_id", "item"])
        .filter("est_cnt >= (phi - epsilon) * n")
        .withColumn("is_true_frequent", expr("cnt / n > phi"))
        .select("channel_id", "item", "admitted_seq", "est_cnt", "is_true_frequent")
    )
