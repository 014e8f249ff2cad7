"""Parsing and validation of the archived raw lines in ``point_lines`` and ``item_lines``."""

from pyspark.sql import DataFrame, SparkSession

from pointstream.functions import parsing
from pointstream.sources import point_files
from pointstream.sources.tables import read_table


def parse_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse a point from each well-formed line."""
    lines = read_table(spark, sf_dir, "point_lines").drop("file_name")
    return parsing.parse_points(lines, strict=False)


def parse_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse an item from each well-formed line and deduplicate replayed lines."""
    return parsing.parse_items(
        read_table(spark, sf_dir, "item_lines"), strict=False
    ).distinct()


def validate_point_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each file's point count, its errors by type and whether it passes a strict read."""
    return point_files.validate_point_lines(read_table(spark, sf_dir, "point_lines"))
