"""Parquet tables partitioned by micro-batch, with one ``batch=<id>`` partition per batch.

These cover the cases that Spark's file sink does not support: ``foreachBatch`` and update output
mode. Writes are idempotent: each partition is written once, so a replayed batch changes nothing.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, max_by

from pointstream.filesystem import FileSystemClient
from pointstream.plans.concurrency import run_concurrently
from pointstream.plans.small_frames import create_small_df
from pointstream.sinks.folders import conform_to_schema, atomic_write_path

# Batch ID for the rows loaded into a table before the stream starts.
INITIAL_BATCH_ID = -1


class BatchTable:
    """A batch-partitioned table at ``path``. Empty batches are skipped unless written first."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._files = FileSystemClient(spark, path)
        self.folder = self._files.root

    def batch_ids(self) -> list[int]:
        return self._files.partition_numbers("batch")

    def holds(self, batch_id: int) -> bool:
        return self._files.exists(f"batch={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows with their ``batch`` column, optionally only where ``batch < before``."""
        schema = f"{self.schema}, batch bigint"
        if not self._files.exists(""):
            return create_small_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(self.folder)
        return df if before is None else df.filter(f"batch < {before}")

    def read_batch(self, batch_id: int | None) -> DataFrame:
        if batch_id is None or not self.holds(batch_id):
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/batch={batch_id}"
        )

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest partition, or the latest with a batch ID less than ``before``."""
        if before is not None and self.holds(before - 1):
            return self.read_batch(before - 1)
        candidate_ids = [
            bid for bid in self.batch_ids() if before is None or bid < before
        ]
        return self.read_batch(max(candidate_ids, default=None))

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. Micro-batches contain whole partitions, oldest first."""
        return self.spark.readStream.schema(self.schema).parquet(
            f"{self.folder}/batch=*"
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's partition. Can be passed directly to ``writeStream.foreachBatch``."""
        self.write_together(batch_id, (self, rows))

    @staticmethod
    def write_together(batch_id: int, *changes: tuple["BatchTable", DataFrame]) -> None:
        """Write several tables' partitions concurrently and commit them in the order given."""
        with ExitStack() as stack:
            writes = []
            for table, rows in reversed(changes):
                temp_path = stack.enter_context(
                    atomic_write_path(table._files, f"batch={batch_id}")
                )
                writes.append(partial(table._fill, temp_path, rows, batch_id))
            run_concurrently(table.spark, *writes)

    def _fill(self, temp_path: str, rows: DataFrame, batch_id: int) -> None:
        if self.holds(batch_id):
            # The batch is already committed, but must still run so Spark's state store advances.
            rows.write.format("noop").mode("append").save()
            return
        metrics = Observation()
        conform_to_schema(rows, self.schema).observe(
            metrics, expr("count(*) AS n")
        ).write.parquet(temp_path)
        if not metrics.get["n"] and self._files.matches("batch=*"):
            self._files.remove(temp_path.rsplit("/", 1)[1])


def get_latest_rows(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row from the latest ``batch`` for each key in a changelog."""
    value_cols = [name for name in changelog.columns if name not in (*keys, "batch")]
    return changelog.groupBy(*keys).agg(
        *[max_by(name, "batch").alias(name) for name in value_cols]
    )
