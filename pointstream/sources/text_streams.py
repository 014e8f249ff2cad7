"""Streaming sources for text lines."""

from pyspark.sql import DataFrame, SparkSession

# Approximate micro-batch size for processing a file backlog. The limit lets a job that needs only
# the start of the backlog stop early, and bounds the progress lost when a job is interrupted.
BYTES_PER_BATCH = 4 << 30


def read_item_stream(
    spark: SparkSession, format: str, **options: str | int
) -> DataFrame:
    """Stream ``raw_line`` from a 'socket' (``host``, ``port``) or 'text' files (``path``).

    Arrival order is given by ``origin``, then by row order within each origin. Files are read
    oldest first, up to ``maxBytesPerTrigger`` per micro-batch. A socket is read as a single
    partition to preserve line order.
    """
    reader = spark.readStream.format(format).options(**options)
    if format == "socket":
        lines = reader.option("numPartitions", 1).load()
        origin = "0"
    elif format == "text":
        if not {"maxbytespertrigger", "maxfilespertrigger"} & set(
            map(str.lower, options)
        ):
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        fields = ("file_modification_time", "file_path", "file_block_start")
        lines = reader.load()
        origin = f"struct({', '.join(f'_metadata.{f}' for f in fields)})"
    else:
        raise ValueError(f"format must be 'socket' or 'text', got {format!r}")
    return lines.selectExpr(f"{origin} AS origin", "value AS raw_line")
