"""Base classes for streaming jobs, each with a folder for its settings, checkpoint and tables.

Append-only jobs write to Spark's file sink, and all others write to a `BatchTable`. In both cases
the tables are plain Parquet, and progress is tracked only by Spark's checkpoint.
"""

import json
import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pointstream.filesystem import FileSystemClient
from pointstream.functions.geometry import is_valid_point
from pointstream.plans.checkpoints import temporary_checkpoints
from pointstream.plans.small_frames import create_small_df
from pointstream.sinks.batch_tables import BatchTable
from pointstream.streaming.state import configure_state_store

_POLL_SECONDS = 0.05
_SETTINGS_FILE = "_settings.json"


class StreamJob(ABC):
    """Base class for a streaming query that stores its data in ``folder``.

    To resume a stopped job, recreate it with the same folder and ``settings`` and run it on the
    same source. ``n_partitions`` is the shuffle partition count when the job was first created.

    Jobs whose state grows with the stream set ``max_state_rows``, which selects the state store.
    """

    output_mode = "append"
    max_state_rows: float = 0

    def __init__(self, spark: SparkSession, folder: str, **settings: Any):
        fs = FileSystemClient(spark, folder)
        settings = {"job": type(self).__name__, **settings}
        if not fs.exists(_SETTINGS_FILE):
            n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            fs.write_text(
                _SETTINGS_FILE, json.dumps({**settings, "n_partitions": n_partitions})
            )
        stored = json.loads(fs.read_text(_SETTINGS_FILE))
        self.spark = spark
        self.folder = fs.root
        self.n_partitions = stored.pop("n_partitions")
        if stored != settings:
            raise ValueError(f"{folder} was started with {stored}, not {settings}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the job's streaming plan. Any state it has is kept in Spark's state store."""
        return stream

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the published result as of the last batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start processing micro-batches in the background."""
        return self._start(self._sink(self._writer(stream)), "_checkpoint", trigger)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, in as many batches as the source produces."""
        run_until(self.start(stream, availableNow=True), lambda: False)

    @abstractmethod
    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the prepared rows."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.prepare(stream).writeStream.outputMode(self.output_mode)

    def _start(
        self, writer: DataStreamWriter, checkpoint: str, trigger: dict
    ) -> StreamingQuery:
        configured_writer = writer.trigger(**trigger) if trigger else writer
        with configure_state_store(self.spark, self.max_state_rows / self.n_partitions):
            return configured_writer.start(
                checkpointLocation=f"{self.folder}/{checkpoint}"
            )


class FileSinkJob(StreamJob):
    """A job that appends its rows to ``<folder>/<table>`` exactly once via Spark's file sink."""

    table: str
    schema: str

    def appended(self) -> DataFrame:
        """Return the rows of all committed batches."""
        if not FileSystemClient(self.spark, self.folder).exists(self.table):
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/{self.table}"
        )

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.folder}/{self.table}")


class BatchJob(StreamJob):
    """A job that uses ``foreachBatch`` to write each micro-batch to partitions of its tables.

    Intermediate results materialized during a batch are cleaned up when it finishes.
    """

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's partitions. On a retry after a failure, some may already exist."""

    def _table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema)

    def _sink(self, writer: DataStreamWriter, first_id: int = 0) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_checkpoints(self.spark):
                self.apply(batch, first_id + batch_id)

        return writer.foreachBatch(process_batch)


class ArrivalJob(BatchJob):
    """A job on ``arrival_id, observed_at, x, y`` that drops invalid points and deduplicates by ID.

    Duplicates can arrive arbitrarily late, so seen IDs stay in Spark's state store indefinitely.
    """

    max_state_rows = math.inf

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_valid_point()).dropDuplicates(["arrival_id"])


def wait_until(
    query: StreamingQuery, is_done: Callable[[], bool], timeout: float | None = None
) -> None:
    """Block until the query terminates or ``is_done`` returns True. Query failures propagate."""
    start_time = time.monotonic()
    while not (query.awaitTermination(_POLL_SECONDS) or is_done()):
        if timeout is not None and time.monotonic() - start_time > timeout:
            raise TimeoutError(f"the stream delivered too little in {timeout} seconds")


def run_until(
    query: StreamingQuery, is_done: Callable[[], bool], timeout: float | None = None
) -> None:
    """Call `wait_until`, then stop the query even if waiting raised an error."""
    try:
        wait_until(query, is_done, timeout)
    finally:
        query.stop()
