"""Persisted per-channel reservoir samples that can be merged without rereading the log."""

from pyspark.sql import DataFrame, SparkSession

from pointstream.operators import reservoir
from pointstream.sinks.folders import conform_to_schema, read_result, save_results

SAMPLES_SCHEMA = "seq bigint, channel_id bigint, item bigint, channel_length bigint, priority double, m bigint"


def save_samples(items: DataFrame, output_dir: str, m: int, seed: int) -> DataFrame:
    """Save a uniform sample of ``m`` occurrences per channel, along with the channel's length."""
    samples_df = reservoir.channel_reservoirs(items, m, seed).selectExpr(
        "*", f"{m} AS m"
    )
    return save_results(
        output_dir, sample=conform_to_schema(samples_df, SAMPLES_SCHEMA)
    )


def merge_samples(spark: SparkSession, samples_dir: str) -> DataFrame:
    """Return the saved samples, with ``in_merged`` flagging a uniform sample across all channels."""
    samples_df = read_result(spark, samples_dir, "sample", SAMPLES_SCHEMA)
    (m,) = samples_df.select("m").first() or (0,)
    return reservoir.merge_reservoirs(samples_df.drop("m"), m)
