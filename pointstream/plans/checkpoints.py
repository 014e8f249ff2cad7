"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from pointstream.filesystem import FileSystemClient

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch directory of the active `temporary_checkpoints` context.
_TEMP_CHECKPOINT_DIR: ContextVar[str | None] = ContextVar(
    "temporary_checkpoints", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out, and then gets a folder until the process ends.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path and sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    if not path:
        path = tempfile.mkdtemp(prefix="pointstream-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique work directory and delete it on exit."""
    parent, name = new_work_dir(spark, purpose).rsplit("/", 1)
    try:
        yield f"{parent}/{name}"
    finally:
        FileSystemClient(spark, parent).remove(name)


@contextmanager
def scratch_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield ``df`` as a temporary Parquet table that is deleted on exit.

    Parquet is smaller than a checkpoint and supports column pruning.
    """
    with scratch_dir(df.sparkSession, purpose) as path:
        yield _write_and_reload(df, path)


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialized in this context on exit. It must not be read afterwards."""
    with scratch_dir(spark, "temporary") as path:
        token = _TEMP_CHECKPOINT_DIR.set(path)
        try:
            yield
        finally:
            _TEMP_CHECKPOINT_DIR.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage via a reliable checkpoint or temporary table."""
    return (
        materialize_table(df)
        if _TEMP_CHECKPOINT_DIR.get()
        else _reliable_checkpoint(df)
    )


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which gives Spark accurate size statistics.

    A checkpoint inherits its plan's size estimate, and a join multiplies the estimates of its
    inputs. In a loop that joins a table to its own aggregate, the estimate therefore doubles in
    digits on every iteration, until query planning takes hours. Such loops must materialize the
    table with this function.
    """
    base_dir = _TEMP_CHECKPOINT_DIR.get() or get_checkpoint_dir(df.sparkSession).rstrip(
        "/"
    )
    return _write_and_reload(df, f"{base_dir}/table-{uuid.uuid4().hex}")


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its shuffle files without waiting for garbage collection."""
    checkpointed_df = _reliable_checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def materialize_measured(
    df: DataFrame, keep: str | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the SQL ``aggregates`` in the same pass.

    The optional ``keep`` predicate filters the materialized rows. Aggregates cover all input rows.
    """
    observation = Observation()
    metrics = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    observed_df = df.observe(observation, *metrics)
    return (
        materialize(observed_df.filter(keep) if keep else observed_df),
        observation.get,
    )


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_measured(df, n_rows="count(*)")
    return materialized_df, metrics["n_rows"]


def _reliable_checkpoint(df: DataFrame) -> DataFrame:
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
