import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pointstream.operators import density, links, outliers
from pointstream.plans import joins, pruning
from tests.odd_tables import write_edge_case_tables
from tests.streams import StreamHarness

# JVM options tuned for thousands of tiny jobs.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # The test data spans a DST transition in this time zone, which must not affect results.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the test data root, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd-tables"))
    write_edge_case_tables(spark, folder)
    return folder


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rehearsal(spark, tmp_path):
    """Yield a `StreamHarness` with few shuffle partitions, since each commits state every batch."""
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield StreamHarness(spark, tmp_path)
    spark.conf.set("spark.sql.shuffle.partitions", 8)


@pytest.fixture
def as_if_huge(monkeypatch):
    """Force the large-input code paths: salted joins, no broadcast, and few pruning ranges."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 16)
    monkeypatch.setattr(joins, "WITNESS_STRIDE", 2)
    monkeypatch.setattr(pruning, "MAX_RANGES", 2)


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(params=[None, 200, 1], ids=["ordinary", "mixed", "crowded"])
def any_density(request, monkeypatch):
    """Run with default limits, then with the densest tile or all tiles over the per-task limit."""
    if request.param:
        request.getfixturevalue("as_if_huge")
        for module in (density, links, outliers):
            monkeypatch.setattr(module, "MAX_TILE_POINTS", request.param)
        monkeypatch.setattr(density, "MAX_BOX_LOCATIONS", 12)


@pytest.fixture
def small_batches(spark):
    """Split the input of Python tasks into many small Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing to keep all eight shuffle partitions, however small."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
