"""State store configuration for streaming queries.

Spark's default provider keeps all state on the executor heap. That is fastest for a sample or a
sketch, but a histogram or a set of seen ids grows with the stream until an executor runs out of
memory. Such state uses RocksDB, which spills to local disk and checkpoints incrementally.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# About 50 MB of heap at roughly 200 bytes per row.
MAX_HEAP_ROWS_PER_PARTITION = 250_000

PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROW_COUNT_SETTING = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

_ROCKSDB_SETTINGS = {
    PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
_QUERY_START_LOCK = Lock()


@contextmanager
def configure_state_store(
    spark: SparkSession, rows_per_partition: float
) -> Iterator[None]:
    """Use RocksDB for queries started in this block if ``rows_per_partition`` exceeds the heap limit.

    A query copies the session config at startup, so the config is restored on exit. Values already
    set on the session take precedence, and a resumed query keeps its original provider.
    """
    settings = (
        _ROCKSDB_SETTINGS if rows_per_partition > MAX_HEAP_ROWS_PER_PARTITION else {}
    )
    with _QUERY_START_LOCK, ExitStack() as stack:
        for name, value in settings.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                stack.callback(spark.conf.unset, name)
        yield


@contextmanager
def disable_row_count_tracking(spark: SparkSession) -> Iterator[None]:
    """Disable the ``numRowsTotal`` progress metric for queries started in this block.

    Tracking it costs a RocksDB key lookup before every write and delete. A value already set on
    the session takes precedence.
    """
    with ExitStack() as stack:
        if spark.conf.get(ROW_COUNT_SETTING, None) is None:
            spark.conf.set(ROW_COUNT_SETTING, "false")
            stack.callback(spark.conf.unset, ROW_COUNT_SETTING)
        yield
