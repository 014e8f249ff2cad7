"""Running statistics for a text stream, logged as one row per receiver batch.

Spark's state store holds the exact histogram and the ids of recent lines. A single aggregation
yields both the updated total of each item in a micro-batch and its count per receiver batch. Each
log row is derived from the micro-batch and the previous row, so earlier lines are never reread.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointstream.arguments import require_at_least, require_phi
from pointstream.functions.parsing import validate_item_lines
from pointstream.plans.checkpoints import materialize_counted
from pointstream.plans.joins import union_all
from pointstream.plans.ranking import top_rows
from pointstream.sinks.batch_tables import get_latest_rows
from pointstream.streaming.job import BatchJob, run_until
from pointstream.streaming.state import disable_row_count_tracking

LOG_SCHEMA = (
    "batch_time timestamp_ntz, n_items bigint, n_bad bigint, stream_length bigint,"
    " n_distinct bigint, n_frequent bigint, frequent array<struct<item: bigint, cnt: bigint>>"
)
_INITIAL_LOG_ROW = {
    "batch_time": None,
    "stream_length": 0,
    "n_distinct": 0,
    "frequent": [],
}

# Watermarks require event times after 1970, so shift timestamps to map year 0 to the Unix epoch.
_EVENT_TIME_EXPR = (
    "timestamp_micros((batch_time - TIMESTAMP_NTZ '0000-01-01 00:00:00')"
    " DIV INTERVAL 1 MICROSECOND) AS event_time"
)


class ProgressLog(BatchJob):
    """Log statistics for a time-ordered stream of ``line_id, batch_time, raw_line`` rows.

    Each row of the ``log`` table has the line counts ``n_items`` and ``n_bad`` for one receiver
    batch. It also has cumulative statistics: ``stream_length``, the exact ``n_distinct``, and the
    ``n_frequent`` items with relative frequency above ``phi``, listed in ``frequent``. If a receiver
    batch spans several micro-batches, each writes a row and the latest ``batch`` takes precedence.

    Lines are deduplicated by id, with a watermark delay of ``memory_minutes`` in event time. Within
    that delay, a new line from an earlier receiver batch fails the job. Lines older than the
    watermark are assumed to be duplicates and dropped.
    """

    output_mode = "update"
    max_state_rows = math.inf

    def __init__(
        self, spark: SparkSession, folder: str, phi: float, memory_minutes: int = 60
    ):
        require_phi(phi)
        require_at_least(1, memory_minutes=memory_minutes)
        super().__init__(spark, folder, phi=phi, memory_minutes=memory_minutes)
        self.phi = phi
        self.memory = f"{memory_minutes} minutes"
        self.log = self._table("log", LOG_SCHEMA)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, skipping state row counts as the query is not exposed."""
        with disable_row_count_tracking(self.spark):
            query = self.start(stream, availableNow=True)
        run_until(query, lambda: False)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate lines and aggregate them to ``item, batch_time, cnt``.

        A null ``batch_time`` marks a running total. Invalid lines have a null ``item``.
        """
        lines = (
            validate_item_lines(stream)
            .selectExpr(
                "line_id",
                "item",
                "batch_time",
                _EVENT_TIME_EXPR,
                "now() AS micro_batch",
            )
            .withWatermark("event_time", self.memory)
            .dropDuplicates(["line_id", "event_time"])
        )
        group_cols = ["item", "batch_time", "event_time", "micro_batch"]
        counts = lines.groupingSets([["item"], group_cols], *group_cols).agg(
            expr("count(*) AS cnt")
        )
        return counts.select("item", "batch_time", "cnt")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts, n_counts = materialize_counted(batch)
        if not n_counts:
            return
        desc_window = "OVER (PARTITION BY item ORDER BY batch_time DESC NULLS FIRST)"
        prior_count_expr = (
            f"sum(if(batch_time IS NULL, cnt, -cnt)) {desc_window} AS earlier"
        )
        batch_counts = counts.selectExpr("*", prior_count_expr).where(
            "batch_time IS NOT NULL"
        )
        totals = batch_counts.where("item IS NOT NULL").selectExpr(
            "batch_time", "struct(item, earlier + cnt AS cnt) AS leader"
        )
        # Fewer than 1 / phi items can be frequent, so each receiver batch needs only its top items.
        top_items = top_rows(
            totals, [desc("leader.cnt")], math.ceil(1 / self.phi), ["batch_time"]
        )
        batch_stats = (
            union_all([batch_counts, top_items])
            .groupBy("batch_time")
            .agg(
                expr(
                    "coalesce(sum(cnt) FILTER (WHERE item IS NOT NULL), 0) AS n_items"
                ),
                expr("coalesce(sum(cnt) FILTER (WHERE item IS NULL), 0) AS n_bad"),
                expr("count_if(item IS NOT NULL AND earlier = 0) AS n_new"),
                expr("collect_list(leader) AS leaders"),
            )
        )
        last_row = (
            self.log.read_last(before=batch_id).orderBy(desc("batch_time")).first()
        )
        build_rows = partial(
            _build_log_rows,
            last=last_row.asDict(recursive=True) if last_row else _INITIAL_LOG_ROW,
            phi=self.phi,
            schema=to_arrow_schema(StructType.fromDDL(LOG_SCHEMA)),
        )
        sorted_stats = batch_stats.repartition(1).sortWithinPartitions("batch_time")
        self.log.write(sorted_stats.mapInArrow(build_rows, LOG_SCHEMA), batch_id)

    def result(self) -> DataFrame:
        """Return the latest log row for each receiver batch.

        Columns: ``batch_time, n_items, n_bad, stream_length, n_distinct, n_frequent``.
        """
        return get_latest_rows(self.log.read().drop("frequent"), ["batch_time"])


def _build_log_rows(
    batches: Iterator[pa.RecordBatch],
    last: dict[str, Any],
    phi: float,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Compute running totals over a micro-batch aggregated to one row per receiver batch."""
    for batch in batches:
        rows = [
            last := _build_next_log_row(last, stats, phi) for stats in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _build_next_log_row(
    last: dict[str, Any], stats: dict[str, Any], phi: float
) -> dict[str, Any]:
    time = stats["batch_time"]
    last_time = last["batch_time"]
    if last_time and time < last_time:
        raise ValueError(
            f"a line of {time} came out of order, after one of {last_time}"
        )
    length = last["stream_length"] + stats["n_items"]
    counts = {entry["item"]: entry for entry in (*last["frequent"], *stats["leaders"])}
    frequent = [
        counts[item] for item in sorted(counts) if counts[item]["cnt"] / length > phi
    ]
    return {
        "batch_time": time,
        **{
            col: stats[col] + (last[col] if time == last_time else 0)
            for col in ("n_items", "n_bad")
        },
        "stream_length": length,
        "n_distinct": last["n_distinct"] + stats["n_new"],
        "n_frequent": len(frequent),
        "frequent": frequent,
    }
