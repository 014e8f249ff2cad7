"""A persisted exact histogram with exactly-once ingestion of raw line deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pointstream.filesystem import FileSystemClient
from pointstream.functions import parsing
from pointstream.plans.checkpoints import (
    materialize,
    materialize_measured,
    temporary_checkpoints,
)
from pointstream.plans.concurrency import run_concurrently
from pointstream.plans.joins import lookup_join
from pointstream.plans.small_frames import create_small_df
from pointstream.sinks.folders import conform_to_schema, atomic_write_path
from pointstream.streaming.intake import REJECTED_LINES_SCHEMA

TABLE_SCHEMAS = {
    "counts": "item bigint, cnt bigint, first_batch timestamp_ntz, last_batch timestamp_ntz",
    "batches": "batch_time timestamp_ntz, n_lines bigint, checksum bigint",
    "rejected": REJECTED_LINES_SCHEMA,
}


class StoredHistogram:
    """A histogram of ``item, cnt, first_batch, last_batch`` persisted under ``table_dir``.

    A delivery contains the ``line_id, batch_time, raw_line`` rows of complete receiver batches. Its
    partition ``delivery=<number>`` stores its incremental ``counts``, its ``rejected`` lines, and a
    line count and checksum for each of its ``batches``. Partitions are committed atomically, so
    deliveries may arrive out of order, overlap or be replayed. A batch replayed with different
    lines fails the merge, because one of its two deliveries was incomplete.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self._files = FileSystemClient(spark, table_dir)

    def merge(self, delivery_df: DataFrame) -> None:
        """Merge the delivery's new batches, writing their invalid lines to ``rejected``."""
        with temporary_checkpoints(self.spark):
            self._merge(
                delivery_df.select("line_id", "batch_time", "raw_line").distinct()
            )

    def _merge(self, lines: DataFrame) -> None:
        # Choose the delivery id first, so that one of two concurrent merges fails on commit.
        delivery_id = max(self._files.partition_numbers("delivery"), default=-1) + 1
        lines = materialize(parsing.validate_item_lines(lines))
        new_batches_df, n_batches = self._new_batches(lines)
        if not n_batches:
            return
        new_lines_df = lookup_join(
            lines, new_batches_df, ["batch_time"], "left_semi", rows=n_batches
        )
        counts_df = (
            parsing.filter_valid_lines(new_lines_df)
            .groupBy("item")
            .agg(
                expr("count(*) AS cnt"),
                expr("min(batch_time) AS first_batch"),
                expr("max(batch_time) AS last_batch"),
            )
        )
        rejected_df = new_lines_df.filter("problem IS NOT NULL").withColumnRenamed(
            "problem", "reason"
        )
        outputs = {
            "counts": counts_df,
            "batches": new_batches_df,
            "rejected": rejected_df,
        }
        with atomic_write_path(self._files, f"delivery={delivery_id}") as staging_path:
            writes = [
                partial(
                    conform_to_schema(df, TABLE_SCHEMAS[name]).write.parquet,
                    f"{staging_path}/{name}",
                )
                for name, df in outputs.items()
            ]
            run_concurrently(self.spark, *writes)

    def _new_batches(self, lines: DataFrame) -> tuple[DataFrame, int]:
        """Return the unmerged batches and their count. Fail if an already merged batch differs."""
        incoming_df = lines.groupBy("batch_time").agg(
            expr("count(*) AS n_lines"),
            expr("bit_xor(xxhash64(line_id, raw_line)) AS checksum"),
        )
        existing_df = self._read("batches").selectExpr(
            "batch_time", "struct(n_lines, checksum) before"
        )
        new_batches_df, metrics = materialize_measured(
            incoming_df.join(existing_df.hint("merge"), "batch_time", "left"),
            keep="before IS NULL",
            n_new="count_if(before IS NULL)",
            differing="string(min(if(before != struct(n_lines, checksum), batch_time, NULL)))",
        )
        if metrics["differing"]:
            raise ValueError(
                f"the batch of {metrics['differing']} was merged with other lines before"
            )
        return new_batches_df, metrics["n_new"]

    def counts(self) -> DataFrame:
        grouped_counts = self._read("counts").groupBy("item")
        return grouped_counts.agg(
            expr("sum(cnt) AS cnt"),
            expr("min(first_batch) AS first_batch"),
            expr("max(last_batch) AS last_batch"),
        )

    def rejected(self) -> DataFrame:
        return self._read("rejected").drop("batch_time")

    def _read(self, name: str) -> DataFrame:
        if not self._files.matches("delivery=*"):
            return create_small_df(self.spark, [], TABLE_SCHEMAS[name])
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self._files.root}/delivery=*/{name}"
        )
