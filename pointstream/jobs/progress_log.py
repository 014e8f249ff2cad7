"""Monitoring job: a single streaming query that logs its input progress and frequent items."""

from pyspark.sql import DataFrame

from pointstream.streaming.progress import ProgressLog


def log_stream_progress(lines: DataFrame, out: str, phi: float) -> DataFrame:
    """Process all available captured lines, update the log in ``<out>/log``, and return it.

    A single query handles all micro-batches from the source. A later run with the same ``out``
    resumes where this one stopped. Use `ProgressLog.start` to keep the query running instead.
    """
    job = ProgressLog(lines.sparkSession, out, phi)
    job.catch_up(lines)
    return job.result()
