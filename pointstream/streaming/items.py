"""Exact counts and frequent items of a stream of ``seq, channel_id, sent_at, item``."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from pointstream.arguments import require_at_least, require_phi
from pointstream.operators import frequent
from pointstream.plans.checkpoints import materialize_counted
from pointstream.plans.joins import lookup_join, union_all
from pointstream.plans.pruning import build_range_filter
from pointstream.sinks.batch_tables import get_latest_rows
from pointstream.streaming.job import BatchJob

# Panes and windows are indexed by their start time, in slide intervals since the epoch.
PANES_SCHEMA = "pane bigint, item bigint, cnt bigint"
WINDOWS_SCHEMA = (
    "window bigint, frequent array<struct<item: bigint, cnt: bigint, n_items: bigint>>"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


class ItemJob(BatchJob):
    """Base class for jobs that count each row with a non-null item as one occurrence."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("item IS NOT NULL")


class RunningCounts(ItemJob):
    """Maintain exact item counts grouped by the integer columns ``by``, as a streaming aggregation.

    The ``counts`` table stores the counts updated by each batch. Counts only increase, so an item's
    maximum is its current count. State is kept on disk unless ``max_items``, the expected maximum
    number of occurrences, is small enough. A stream that exceeds it is still counted in full.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        by: Sequence[str] = ("channel_id",),
        max_items: float = math.inf,
    ):
        super().__init__(spark, folder, by=list(by))
        self.keys = [*by, "item"]
        self.max_state_rows = max_items
        schema = ", ".join(f"{name} bigint" for name in (*self.keys, "cnt", "last_seq"))
        self.counts = self._table("counts", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        by_item = super().prepare(stream).groupBy(*self.keys)
        return by_item.agg(expr("count(*) AS cnt"), expr("max(seq) AS last_seq"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write(batch, batch_id)

    def result(self) -> DataFrame:
        return get_latest_rows(self.counts.read(), self.keys)


class WindowedFrequentItems(ItemJob):
    """Compute exact frequent items in sliding windows over ``sent_at``, with unbounded lateness.

    Counts are stored once per pane, the interval between consecutive window starts. Each batch
    appends counts to its panes, and only the windows containing those panes are recomputed and
    republished. Files outside that time range are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        phi: float,
        slide_hours: int = 6,
        n_panes: int = 4,
    ):
        require_phi(phi)
        require_at_least(1, slide_hours=slide_hours, n_panes=n_panes)
        super().__init__(
            spark, folder, phi=phi, slide_hours=slide_hours, n_panes=n_panes
        )
        self.phi = phi
        self.slide = f"{slide_hours} hours"
        self.n_panes = n_panes
        self.panes, self.windows = self._table("panes", PANES_SCHEMA), self._table(
            "windows", WINDOWS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        pane_start = window("sent_at", self.slide).start.alias("start")
        events = (
            super()
            .prepare(stream)
            .filter("sent_at IS NOT NULL")
            .select(pane_start, "item")
        )
        return events.selectExpr(
            f"(start - {_EPOCH}) DIV INTERVAL {self.slide} AS pane", "item"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        pane_counts = batch.groupBy("pane", "item").agg(expr("count(*) AS cnt"))
        self.panes.write(pane_counts.sortWithinPartitions("pane"), batch_id)
        new_counts = self.panes.read_batch(batch_id)
        span = self.n_panes - 1
        windows_expr = f"explode(sequence(pane - {span}, pane)) AS window"
        stale_windows, n_stale = materialize_counted(
            new_counts.selectExpr(windows_expr).distinct()
        )
        required_panes = stale_windows.selectExpr(
            f"explode(sequence(window, window + {span})) AS pane"
        )
        pruned_panes = self.panes.read().filter(
            build_range_filter(required_panes, "pane")
        )
        counts = pruned_panes.selectExpr("item", "cnt", windows_expr)
        counts = lookup_join(
            counts, stale_windows, ["window"], "left_semi", rows=n_stale
        )
        frequent_items = frequent.true_frequent_items(
            counts, self.phi, ["window"], weight="cnt"
        )
        collect_expr = "collect_list(struct(item, cnt, n_items)) FILTER (WHERE cnt > 0) AS frequent"
        updates = (
            union_all([stale_windows, frequent_items])
            .groupBy("window")
            .agg(expr(collect_expr))
        )
        self.windows.write(updates, batch_id)

    def result(self) -> DataFrame:
        start_expr = f"{_EPOCH} + window * INTERVAL {self.slide} AS window_start"
        return get_latest_rows(self.windows.read(), ["window"]).selectExpr(
            start_expr, "inline(frequent)"
        )
