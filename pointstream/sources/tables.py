"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pointstream.functions.geometry import is_valid_point
from pointstream.sources.text_streams import BYTES_PER_BATCH

SCHEMAS = {
    "point_lines": "line_id bigint, file_name string, raw_line string",
    "plane_points": "point_id bigint, set_id bigint, x double, y double",
    "point_arrivals": "arrival_id bigint, observed_at timestamp_ntz, x double, y double",
    "point_sets": "set_id bigint, set_name string, d double, m int, k int",
    "center_sites": "center_id bigint, layout string, x double, y double",
    "item_lines": "line_id bigint, batch_time timestamp_ntz, raw_line string",
    "item_feed": "seq bigint, channel_id bigint, sent_at timestamp_ntz, item bigint",
    "item_channels": (
        "channel_id bigint, channel_name string, phi double, epsilon double, delta double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, path: str, name: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream a table's Parquet files as they arrive under ``path``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def read_set_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the points with valid coordinates as ``point_id, set_id, x, y``."""
    return read_table(spark, data_dir, "plane_points").filter(is_valid_point())


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid points across all sets as ``point_id, x, y``."""
    return read_set_points(spark, data_dir).drop("set_id")


def read_centers(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    """Read the valid center sites of a layout as ``center_id, x, y``."""
    sites = read_table(spark, data_dir, "center_sites").filter(is_valid_point())
    return sites.filter(col("layout") == layout).drop("layout")


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed rows with a non-null item as ``seq, channel_id, sent_at, item``."""
    return read_table(spark, data_dir, "item_feed").filter("item IS NOT NULL")
