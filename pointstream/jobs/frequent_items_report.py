"""Frequent-items job: compare exact counting, reservoir and sticky sampling on the first n items."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pointstream.arguments import require_at_least
from pointstream.filesystem import FileSystemClient
from pointstream.operators.evaluation import compare_methods
from pointstream.operators.sticky import StickySamplingParams
from pointstream.sinks.folders import read_result, save_results
from pointstream.sources.text_streams import read_item_stream
from pointstream.streaming.chains import ChainedPipeline
from pointstream.streaming.intake import LineIngestionJob
from pointstream.streaming.items import RunningCounts
from pointstream.streaming.samplers import Reservoir, RunningStickyTable

REPORT_SCHEMA = "method string, item bigint, is_true_frequent boolean, structure_size bigint, n_reported bigint"

# File micro-batch size is the requested item count times this estimate, clamped to BATCH_BYTES.
_BYTES_PER_LINE = 8
BATCH_BYTES = (1 << 20, 64 << 30)


class FrequentItemsReport(ChainedPipeline):
    """Runs all three methods on the same first ``n`` items of a text stream, in micro-batches.

    One streaming query ingests the lines into ``<folder>/log``. Three downstream queries (histogram,
    reservoir and sticky table) read that log up to position ``n``. Once all of them reach it, the
    report is written to ``<folder>/report``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int,
        goal: StickySamplingParams,
        seed: int = 0,
        strict: bool = False,
    ):
        require_at_least(1, n=n)
        self.spark = spark
        self.folder = folder
        self.n = n
        self.goal = goal
        ingestion_job = LineIngestionJob(spark, f"{folder}/log", n, strict)
        self.histogram = RunningCounts(spark, f"{folder}/exact", by=(), max_items=n)
        self.reservoir = Reservoir(spark, f"{folder}/reservoir", goal.phi, seed)
        self.sticky = RunningStickyTable(spark, f"{folder}/sticky", n, goal, seed)
        super().__init__(ingestion_job, self.histogram, self.reservoir, self.sticky)

    @property
    def is_written(self) -> bool:
        return FileSystemClient(self.spark, self.folder).exists("report")

    def result(self) -> DataFrame:
        if not self.is_written:
            self.require_all_items()
        return read_result(self.spark, self.folder, "report", REPORT_SCHEMA)

    def _run(self, ingest: Callable[[], None]) -> int:
        if self.is_written:
            return self.n
        if (n_processed := super()._run(ingest)) == self.n:
            method_results = [reader.result() for reader in self.readers]
            report_df = compare_methods(*method_results, self.n, self.goal)
            save_results(self.folder, report=report_df.coalesce(1))
        return n_processed


def frequent_items_report(
    lines: DataFrame,
    out: str,
    n: int,
    phi: float,
    epsilon: float,
    delta: float,
    seed: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Write the report on the first ``n`` available items of a stream to ``out``.

    Fails if fewer are available. A rerun with the same ``out`` resumes where it stopped.
    """
    sampling_params = StickySamplingParams(phi, epsilon, delta)
    job = FrequentItemsReport(lines.sparkSession, out, n, sampling_params, seed, strict)
    job.catch_up(lines)
    return job.result()


def frequent_items_from_files(
    spark: SparkSession, path: str, out: str, n: int, **arguments: float
) -> DataFrame:
    """Run `frequent_items_report` on a text file directory, reading little more than ``n`` lines."""
    min_bytes, max_bytes = BATCH_BYTES
    batch_bytes = min(max(n * _BYTES_PER_LINE, min_bytes), max_bytes)
    lines = read_item_stream(spark, "text", path=path, maxBytesPerTrigger=batch_bytes)
    return frequent_items_report(lines, out, n, **arguments)


def frequent_items_from_socket(
    spark: SparkSession,
    host: str,
    port: int,
    out: str,
    n: int,
    phi: float,
    epsilon: float,
    delta: float,
    seed: int = 0,
    strict: bool = False,
    timeout: float | None = None,
) -> DataFrame:
    """Read from a text socket until ``n`` items have arrived, and return their report.

    Socket sources are not replayable, so a rerun with the same ``out`` keeps the items already
    counted and reads the rest from a new connection.
    """
    job = FrequentItemsReport(
        spark, out, n, StickySamplingParams(phi, epsilon, delta), seed, strict
    )
    lines = read_item_stream(spark, "socket", host=host, port=port)
    job.follow(lines, timeout, replayable=False)
    return job.result()
