"""Ingest a stream into a replayable log that records each item's exact arrival position.

A streaming plan cannot assign row numbers, so each batch is range-partitioned, sorted and numbered
from the log's end offset. No separate state is needed: a resumed job recovers that offset from the
log's last partition.
"""

import math
import uuid
from abc import abstractmethod
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from pointstream.arguments import require_at_least
from pointstream.functions import parsing
from pointstream.plans.joins import union_all
from pointstream.plans.pruning import build_range_filter
from pointstream.plans.ranking import number_ranges
from pointstream.sinks.batch_tables import BatchTable
from pointstream.streaming.job import BatchJob, run_until

REJECTED_LINES_SCHEMA = (
    "line_id bigint, batch_time timestamp_ntz, raw_line string, reason string"
)

ROWS_PER_RANGE = 400_000

_ARRIVAL_ORDER = ("batch_time", "line_id")
_STALE_REASON = "stale"


class LogEndOffset(NamedTuple):
    """The number of ingested items and, for line streams, the latest line's batch time and ID."""

    length: int = 0
    batch_time: datetime | None = None
    line_id: int = 0


class IngestionJob(BatchJob):
    """Ingest items into the ``items`` table with sequential positions ``pos`` = 1, 2, ...

    If ``n`` is set, the job finishes with the batch that reaches that position. The
    ``before_batch`` hook receives the current log length and may block to apply backpressure.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, n: int | None):
        require_at_least(0, n=n or 0)
        super().__init__(spark, folder, n=n)
        self.n, self.log = n, self._table("items", f"pos bigint, {schema}")
        self.before_batch: Callable[[int], None] = lambda length: None
        self._tables = [self.log]
        self._last_batch: tuple[int, LogEndOffset] | None = None
        self._final_batch_id: int | None = None

    @property
    def length(self) -> int:
        """The number of items ingested so far."""
        return self._end(None).length

    @property
    def finished(self) -> bool:
        """Whether the job has ingested all the input it needs."""
        return self._final_batch_id is not None or self._is_enough(self._end(None))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._final_batch_id is None:
            start = self._end(batch_id)
            self.before_batch(start.length)
            end = self._land(batch, batch_id, start)
            self._last_batch = batch_id, end
            self._final_batch_id = batch_id if self._is_enough(end) else None

    def catch_up(self, stream: DataFrame) -> None:
        if not self.finished:
            self._run(self.start(stream, availableNow=True), timeout=None)

    def follow(
        self, stream: DataFrame, timeout: float | None = None, replayable: bool = True
    ) -> None:
        """Ingest a live stream until the job finishes; fail after ``timeout`` seconds.

        A source that is not ``replayable``, such as a socket, cannot resume from a checkpoint. Each
        run uses a new checkpoint, and batch IDs continue from the last one stored.
        """
        if self.finished:
            return
        if replayable:
            self._run(self.start(stream), timeout)
            return
        first_id = (
            max(
                (bid for table in self._tables for bid in table.batch_ids()), default=-1
            )
            + 1
        )
        writer = self._sink(self._writer(stream), first_id)
        self._run(
            self._start(writer, f"_checkpoint-{uuid.uuid4().hex}", {}),
            timeout,
            first_id,
        )

    @abstractmethod
    def _land(self, batch: DataFrame, batch_id: int, end: LogEndOffset) -> LogEndOffset:
        """Append a batch to the log after offset ``end`` and return the new end offset."""

    def _stored_end(self, before: int | None) -> LogEndOffset:
        return LogEndOffset(
            *self.log.read_last(before).selectExpr("coalesce(max(pos), 0)").first()
        )

    def _is_enough(self, end: LogEndOffset) -> bool:
        return self.n is not None and end.length >= self.n

    def _end(self, before: int | None) -> LogEndOffset:
        """Return the log's end offset prior to batch ``before``, or after all batches if None."""
        if self._last_batch:
            last_id, end = self._last_batch
            if last_id + 1 == before or last_id == self._final_batch_id:
                return end
        if before == 0 or not any(table.batch_ids() for table in self._tables):
            return LogEndOffset()
        return self._stored_end(before)

    def _run(
        self, query: StreamingQuery, timeout: float | None, first_id: int = 0
    ) -> None:
        def is_final_batch_committed() -> bool:
            progress = self._final_batch_id is not None and query.lastProgress
            return (
                bool(progress) and progress.batchId >= self._final_batch_id - first_id
            )

        run_until(query, is_final_batch_committed, timeout)


class FeedIngestionJob(IngestionJob):
    """Ingest typed ``seq, item`` rows, ordering each batch by ``seq`` and dropping null items.

    ``keep`` is an optional predicate that may reference ``pos``. All rows are still numbered, but
    only matching rows and the last row of each batch are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int | None = None,
        keep: Column | None = None,
    ):
        super().__init__(spark, folder, "seq bigint, item bigint", n)
        self.keep = lit(True) if keep is None else keep

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("item IS NOT NULL").select("seq", "item")

    def result(self) -> DataFrame:
        return self.log.read().drop("batch")

    def _land(self, batch: DataFrame, batch_id: int, end: LogEndOffset) -> LogEndOffset:
        numbered, stats = number_ranges(
            _range_partition_batch(batch, ("seq",)), ["seq"], after=end.length
        )
        length = end.length + stats["n_rows"]
        self.log.write(numbered.filter(self.keep | (col("pos") == length)), batch_id)
        return LogEndOffset(length)


class LineIngestionJob(IngestionJob):
    """Ingest valid text lines as ``pos, line_id, batch_time, item``.

    Input is either captured receiver output (``line_id, batch_time, raw_line``, ordered by time and
    ID) or live lines from ``read_item_stream``, which are assigned an ID and time on arrival.

    Invalid lines go to the ``rejected`` table. If ``strict``, an invalid line before the n-th item
    fails the job. A line that sorts before the latest one is dropped as a duplicate if it was
    already ingested. Otherwise it is out of order and the job fails, because assigned positions
    are immutable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int | None = None,
        strict: bool = False,
    ):
        super().__init__(
            spark, folder, "line_id bigint, batch_time timestamp_ntz, item bigint", n
        )
        self.strict, self.bad_lines = strict, self._table(
            "rejected", REJECTED_LINES_SCHEMA
        )
        self._tables.append(self.bad_lines)

    def result(self) -> DataFrame:
        return self.log.read().select("pos", "line_id", "item")

    def rejected(self) -> DataFrame:
        """Return ``line_id, raw_line, reason`` for invalid lines before the n-th item."""
        invalid_lines = self._before_cut(self.bad_lines.read(), self.log.read())
        return invalid_lines.select("line_id", "raw_line", "reason")

    def _land(self, batch: DataFrame, batch_id: int, end: LogEndOffset) -> LogEndOffset:
        number_fn = (
            self._number_captured if "line_id" in batch.columns else self._number_live
        )
        lines, new_end, n_invalid = number_fn(batch, end)
        writes = [(self.log, parsing.filter_valid_lines(lines))]
        if n_invalid:
            invalid_lines = lines.filter("problem IS NOT NULL")
            if self.strict:
                parsing.fail_on_invalid_lines(
                    self._before_cut(invalid_lines, lines)
                ).first()
            # Commit the items last, so a log that has reached n is never missing rejected lines.
            writes.insert(
                0,
                (self.bad_lines, invalid_lines.withColumnRenamed("problem", "reason")),
            )
        BatchTable.write_together(batch_id, *writes)
        return new_end

    def _number_captured(
        self, batch: DataFrame, end: LogEndOffset
    ) -> tuple[DataFrame, LogEndOffset, int]:
        end_ts = f"TIMESTAMP_NTZ '{end.batch_time}'"
        is_later = f"(batch_time > {end_ts} OR batch_time = {end_ts} AND line_id > {end.line_id})"
        is_new = is_later if end.batch_time else "true"
        # Duplicate lines share a range partition, so deduplication needs no extra shuffle.
        partitioned = _range_partition_batch(
            batch.select(*_ARRIVAL_ORDER, "raw_line"), _ARRIVAL_ORDER
        )
        validated = parsing.validate_item_lines(
            partitioned.dropDuplicates([*_ARRIVAL_ORDER])
        )
        numbered, stats = _number_lines(
            validated.withColumn(
                "problem", expr(f"if({is_new}, problem, '{_STALE_REASON}')")
            ),
            _ARRIVAL_ORDER,
            end,
            n_new=f"count_if({is_new})",
            time="string(max(batch_time))",
            line_id="max(struct(batch_time, line_id)).line_id",
        )
        if stats["n_new"] < stats["n_rows"]:
            self._require_landed(numbered.filter(f"NOT {is_new}"), end)
        if stats["n_new"]:
            latest_line = datetime.fromisoformat(stats["time"]), stats["line_id"]
            end = LogEndOffset(end.length + stats["n_items"], *latest_line)
        return numbered.filter(is_new), end, stats["n_bad"]

    def _number_live(
        self, batch: DataFrame, end: LogEndOffset
    ) -> tuple[DataFrame, LogEndOffset, int]:
        sort_keys = ("origin", "row_no")
        partitioned = _range_partition_batch(
            batch.selectExpr("*", "monotonically_increasing_id() AS row_no"), sort_keys
        )
        numbered, stats = _number_lines(
            parsing.validate_item_lines(partitioned), sort_keys, end, drop=sort_keys
        )
        now = max(
            datetime.now(UTC).replace(tzinfo=None), end.batch_time or datetime.min
        )
        meta_exprs = (
            f"ordinal + {end.line_id} AS line_id",
            f"TIMESTAMP_NTZ '{now}' AS batch_time",
        )
        end = LogEndOffset(
            end.length + stats["n_items"], now, end.line_id + stats["n_rows"]
        )
        return numbered.selectExpr("*", *meta_exprs), end, stats["n_bad"]

    def _require_landed(self, stale_lines: DataFrame, end: LogEndOffset) -> None:
        ingested_ids = union_all(
            table.read().select("line_id") for table in self._tables
        )
        ingested_ids = ingested_ids.filter(build_range_filter(stale_lines, "line_id"))
        if late_line := stale_lines.join(
            ingested_ids.hint("merge"), "line_id", "left_anti"
        ).first():
            raise ValueError(
                f"line {late_line.line_id} of {late_line.batch_time} came out of order,"
                f" after line {end.line_id} of {end.batch_time}"
            )

    def _before_cut(self, lines: DataFrame, items: DataFrame) -> DataFrame:
        if self.n is None:
            return lines
        cutoff = (
            items.filter(f"pos = {self.n}").select(struct(*_ARRIVAL_ORDER)).scalar()
        )
        return lines.filter(coalesce(struct(*_ARRIVAL_ORDER) < cutoff, lit(True)))

    def _stored_end(self, before: int | None) -> LogEndOffset:
        last_lines = union_all(table.read_last(before) for table in self._tables)
        latest_id_expr = "coalesce(max(struct(batch_time, line_id)).line_id, 0)"
        offset_df = last_lines.selectExpr(
            "coalesce(max(pos), 0)", "max(batch_time)", latest_id_expr
        )
        return LogEndOffset(*offset_df.first())


class WholeBatchIngestionJob(LineIngestionJob):
    """Ingest past the n-th item until a later line confirms that its receiver batch is complete."""

    def _is_enough(self, end: LogEndOffset) -> bool:
        if not super()._is_enough(end):
            return False
        nth_item = self.log.read().filter(f"pos = {self.n}").first()
        return nth_item is None or nth_item.batch_time < end.batch_time


def _number_lines(
    validated: DataFrame,
    sort_keys: tuple[str, ...],
    end: LogEndOffset,
    drop: tuple[str, ...] = (),
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    return number_ranges(
        validated.withColumn("raw_line", expr("if(problem IS NULL, NULL, raw_line)")),
        sort_keys,
        after=end.length,
        skip="problem IS NOT NULL",
        drop=drop,
        n_items="count_if(problem IS NULL)",
        n_bad=f"count_if(problem != '{_STALE_REASON}')",
        **aggregates,
    )


def _range_partition_batch(batch: DataFrame, sort_keys: tuple[str, ...]) -> DataFrame:
    """Range-partition a batch based on its row count. A small single-split batch is not shuffled.

    By default, Spark sizes range partitions by compressed bytes, which underestimates sort memory
    when rows repeat a value, such as the file path on every line. The split count is also
    unreliable: a gzip file is a single split regardless of its size.
    """
    n_partitions = max(
        batch.rdd.getNumPartitions(), math.ceil(batch.count() / ROWS_PER_RANGE)
    )
    return (
        batch.repartitionByRange(n_partitions, *sort_keys)
        if n_partitions > 1
        else batch.coalesce(1)
    )
