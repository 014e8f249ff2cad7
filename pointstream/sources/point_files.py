"""Readers for headerless CSV files with one ``x,y`` point per line; extra fields are ignored.

A path can be a file, a glob or a directory. A file too large for a single writer can also be given
as a partition directory ``file_name=<name>`` of part files, as written by Spark.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pointstream.filesystem import FileSystemClient
from pointstream.functions import parsing
from pointstream.plans.checkpoints import materialize_measured
from pointstream.sources.text_streams import BYTES_PER_BATCH

REJECTED_LINES_SCHEMA = "file_name string, raw_line string, reason string"


class ParsedPointFiles(NamedTuple):
    """The valid points (``point_id, x, y``) and rejected lines parsed from point files."""

    points: DataFrame
    rejected: DataFrame
    n_points: int


def read_point_lines(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read each line as ``file_name, raw_line``, in batch mode or as a stream of new files."""
    stream_reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    reader = stream_reader if streaming else spark.read
    files = FileSystemClient(spark, path)
    if files.matches("file_name=*"):
        lines = reader.schema("value string, file_name string").text(path)
        file_name_expr = "coalesce(file_name, '')"
    else:
        # The streaming file source rejects a single file, so use a glob matching only that file.
        single_file_glob = f"{path[:-1]}[{path[-1]}]"
        lines = reader.text(
            single_file_glob if streaming and files.root_is_file() else path
        )
        file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return lines.selectExpr(f"{file_name_expr} AS file_name", "value AS raw_line")


def parse_point_lines(
    lines: DataFrame, strict: bool, first_id: int = 0, name_points: bool = False
) -> ParsedPointFiles:
    """Parse lines once, assign stable point IDs, and reject invalid lines or fail if ``strict``.

    With ``name_points``, the points keep their ``file_name`` column. Rejected lines always keep it.
    """
    inspected = parsing.inspect_point_lines(lines)
    if strict:
        inspected = parsing.fail_on_invalid_lines(inspected, tolerated="blank")
    parsed, metrics = materialize_measured(
        inspected.selectExpr(
            f"monotonically_increasing_id() + {first_id} AS point_id",
            "x",
            "y",
            "problem",
            f"if(problem IS NOT NULL OR {name_points}, file_name, NULL) AS file_name",
            "if(problem IS NOT NULL, raw_line, NULL) AS raw_line",
        ),
        n_points="count_if(problem IS NULL)",
    )
    points = parsing.filter_valid_lines(parsed)
    rejected = parsed.filter("problem != 'blank'")
    return ParsedPointFiles(
        points if name_points else points.drop("file_name"),
        rejected.selectExpr("file_name", "raw_line", "problem AS reason"),
        **metrics,
    )


def read_point_files(
    spark: SparkSession, path: str, strict: bool = False
) -> ParsedPointFiles:
    return parse_point_lines(read_point_lines(spark, path), strict)


def read_points_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read ``point_id, x, y``. Invalid lines fail the read, or are skipped if not ``strict``."""
    return read_point_files(spark, path, strict).points


def validate_point_lines(lines: DataFrame) -> DataFrame:
    """Count lines by parse outcome per ``file_name``, and flag whether a strict read ``passes``."""
    error_counts = [
        f"count_if(problem = '{name}') AS n_{name}"
        for name in parsing.POINT_ERROR_TYPES
    ]
    return (
        parsing.inspect_point_lines(lines)
        .groupBy("file_name")
        .agg(
            expr("count(*) AS n_lines"),
            *map(expr, error_counts),
            expr("count_if(problem IS NULL) AS n_points"),
        )
        .selectExpr("*", "n_points + n_blank = n_lines AS passes")
    )
