"""Chained streaming queries: one ingests items into a log, and the others all read that log.

Queries reading the source directly would each get different batch boundaries, and a socket supports
only one consumer. The log is replayable, so each reader has its own checkpoint and can fail
independently.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from pointstream.streaming.intake import (
    LineIngestionJob,
    IngestionJob,
    WholeBatchIngestionJob,
)
from pointstream.streaming.job import FileSinkJob, StreamJob, run_until, wait_until

# A reader consumes its whole backlog in one batch, so ingestion applies backpressure when any
# reader lags by more than this many items per shuffle partition.
MAX_LAG_PER_PARTITION = 2_000_000

_OBSERVATION_NAME = "log"
_TRIGGER_INTERVAL = "200 milliseconds"


def limit_to_first_items(log: DataFrame, n: int | None) -> DataFrame:
    """Limit a log stream to positions up to ``n`` and report the max ``pos`` as an observed metric.

    The filter is pushed down to the Parquet scan, so files past the limit are opened but not read.
    """
    limited = log if n is None else log.filter(f"pos <= {n}")
    return limited.observe(_OBSERVATION_NAME, F.max("pos").alias("pos"))


def stop_at_position(query: StreamingQuery, pos: int) -> None:
    """Stop a query on `limit_to_first_items` once it commits ``pos``, which must be in the log."""
    run_until(query, partial(_has_reached_position, query, pos))


def _has_reached_position(query: StreamingQuery, pos: int) -> bool:
    if (progress := query.lastProgress) is None:
        return False
    metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
    if metrics and metrics["pos"]:
        return metrics["pos"] >= pos
    # An idle query reports no metrics. It may have reached the position before it was resumed.
    query.processAllAvailable()
    return True


class ChainedPipeline:
    """Run an ingestion job (``landing``) concurrently with the ``readers`` of its first n items.

    Readers receive ``pos, seq, item``. If the log has no ``seq`` column, it defaults to ``pos``.
    """

    def __init__(self, landing: IngestionJob, *readers: StreamJob):
        self.landing, self.readers = landing, readers

    def start(self, stream: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start all queries in the background, with the ingestion query last."""
        with ExitStack() as stack:
            queries = [
                *self._start_readers(stack),
                self.landing.start(stream, **trigger),
            ]
            stack.pop_all()
        return queries

    def catch_up(self, stream: DataFrame) -> None:
        """Process the available data up to the n-th item, then stop."""
        self._run(partial(self.landing.catch_up, stream))

    def follow(
        self, stream: DataFrame, timeout: float | None = None, replayable: bool = True
    ) -> None:
        """Process a live stream up to the n-th item; see `IngestionJob.follow`."""
        self._run(partial(self.landing.follow, stream, timeout, replayable))

    def require_all_items(self) -> None:
        if (length := self.landing.length) < self.landing.n:
            raise EOFError(f"the stream ended after {length} of {self.landing.n} items")

    def _run(self, ingest: Callable[[], None]) -> int:
        """Run ``ingest`` alongside the readers and return the position they all reached."""
        with ExitStack() as stack:
            queries = self._start_readers(stack)
            ingest()
            length, n = self.landing.length, self.landing.n
            last_pos = length if n is None else min(length, n)
            for query in queries:
                stop_at_position(query, last_pos)
        return last_pos

    def _start_readers(self, stack: ExitStack) -> list[StreamingQuery]:
        log, queries = self.landing.log.read_stream(), []
        projected = log.selectExpr(
            "pos", "seq" if "seq" in log.columns else "pos AS seq", "item"
        )
        items = limit_to_first_items(projected, self.landing.n)
        for reader in self.readers:
            queries.append(reader.start(items, processingTime=_TRIGGER_INTERVAL))
            stack.callback(queries[-1].stop)

        def wait_for_readers(length: int) -> None:
            min_pos = length - MAX_LAG_PER_PARTITION * self.landing.n_partitions
            for query in queries if min_pos > 0 else ():
                wait_until(query, partial(_has_reached_position, query, min_pos))

        self.landing.before_batch = wait_for_readers
        return queries


class ItemSinkJob(FileSinkJob):
    """Append the ``pos, item`` columns of the input stream to a table."""

    table, schema = "items", "pos bigint, item bigint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("pos", "item")

    def result(self) -> DataFrame:
        return self.appended()


class FirstItemsPipeline(ChainedPipeline):
    """Store exactly the first ``n`` items from text lines and report stats per receiver batch.

    A source may deliver a receiver batch in parts, so with ``whole_batches`` the job only finishes
    after seeing a line from a later batch. Live batches are never split and do not need this.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int,
        strict: bool = False,
        whole_batches: bool = True,
    ):
        ingestion_cls = WholeBatchIngestionJob if whole_batches else LineIngestionJob
        self.kept = ItemSinkJob(spark, f"{folder}/kept")
        super().__init__(ingestion_cls(spark, f"{folder}/log", n, strict), self.kept)

    def result(self) -> DataFrame:
        """Return ``batch_time, n_items, n_taken, stream_length, last_line_id, last_item``."""
        self.require_all_items()
        items = self.landing.log.read().selectExpr(
            "*", f"pos <= {self.landing.n} AS taken"
        )
        batch_stats = items.groupBy("batch_time").agg(
            expr("count(*) AS n_items"),
            expr("count_if(taken) AS n_taken"),
            expr("max(pos) FILTER (WHERE taken) AS stream_length"),
            expr("max_by(line_id, pos) FILTER (WHERE taken) AS last_line_id"),
            expr("max_by(item, pos) FILTER (WHERE taken) AS last_item"),
        )
        return batch_stats.filter("n_taken > 0")
