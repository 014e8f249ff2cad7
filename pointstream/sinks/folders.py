"""Atomic writes of result directories that preserve the output of previous runs."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from pointstream.filesystem import FileSystemClient
from pointstream.plans.concurrency import run_concurrently


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    return rows.to(StructType.fromDDL(schema))


@contextmanager
def atomic_write_path(files: FileSystemClient, name: str) -> Iterator[str]:
    """Yield a staging path that readers ignore, and rename it to ``name`` on success if written."""
    with _staging_path(files) as staging_dir:
        yield f"{files.root}/{staging_dir}"
        if files.exists(staging_dir):
            files.move(staging_dir, name)


def replace_results(
    spark: SparkSession, output_dir: str, writers: Mapping[str, DataFrameWriter]
) -> None:
    """Stage each writer's output and move it to ``<output_dir>/<name>`` once all writes succeed.

    Existing directories with the same names are archived under ``<output_dir>/_replaced``.
    """
    files = FileSystemClient(spark, output_dir)
    archive_dir = f"_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    with _staging_path(files) as staging_dir:
        paths = {name: f"{files.root}/{staging_dir}/{name}" for name in writers}
        run_concurrently(
            spark, *[partial(writers[name].save, path) for name, path in paths.items()]
        )
        # Archive all old directories first, so the output never mixes results from two runs.
        for name in filter(files.exists, writers):
            files.make_folder(archive_dir)
            files.move(name, f"{archive_dir}/{name}")
        for name in writers:
            files.move(f"{staging_dir}/{name}", name)


def save_results(output_dir: str, **tables: DataFrame) -> DataFrame:
    """Save the tables as Parquet with `replace_results` and read the first one back."""
    name, first_df = next(iter(tables.items()))
    writers = {name: df.write.format("parquet") for name, df in tables.items()}
    replace_results(first_df.sparkSession, output_dir, writers)
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        f"{output_dir}/{name}"
    )


def read_result(
    spark: SparkSession, output_dir: str, name: str, schema: str
) -> DataFrame:
    if not FileSystemClient(spark, output_dir).exists(name):
        raise FileNotFoundError(f"no {name} has been saved in {output_dir}")
    return spark.read.schema(schema).parquet(f"{output_dir}/{name}")


@contextmanager
def _staging_path(files: FileSystemClient) -> Iterator[str]:
    name = f"_draft-{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        files.remove(name)
