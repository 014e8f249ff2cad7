"""Command line for the whole jobs. Cluster settings come from ``spark-submit`` as usual."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pointstream.functions.geometry import is_valid_point
from pointstream.jobs import (
    frequent_items_report,
    kcenter_report,
    outlier_report,
    point_files,
)
from pointstream.jobs.center_layout import save_relocated_layout
from pointstream.jobs.progress_log import log_stream_progress
from pointstream.operators.outliers import count_points
from pointstream.plans.batches import NARROW_ROW_SETTINGS
from pointstream.plans.small_frames import create_small_df
from pointstream.sources.point_files import read_points_csv
from pointstream.sources.tables import read_table_stream

# Limits console output only. Every command still writes its full result.
_MAX_DISPLAY_ROWS = 1_000


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    handler = arguments.pop("run")
    session_builder = SparkSession.builder.appName("pointstream").config(
        map=NARROW_ROW_SETTINGS
    )
    spark = SparkSession.getActiveSession() or session_builder.getOrCreate()
    try:
        result_df = handler(spark, **arguments)
    except (ValueError, EOFError, TimeoutError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_outliers(spark: SparkSession, **arguments) -> DataFrame:
    return outlier_report.outlier_report(spark, **arguments).orderBy("section", "rank")


def _run_kcenter(spark: SparkSession, **arguments) -> DataFrame:
    return kcenter_report.kcenter_outlier_report(spark, **arguments).orderBy(
        "center_rank"
    )


def _run_frequent_files(spark: SparkSession, **arguments) -> DataFrame:
    report_df = frequent_items_report.frequent_items_from_files(spark, **arguments)
    return report_df.orderBy("method", "item")


def _run_frequent_socket(spark: SparkSession, **arguments) -> DataFrame:
    report_df = frequent_items_report.frequent_items_from_socket(spark, **arguments)
    return report_df.orderBy("method", "item")


def _run_progress(spark: SparkSession, path: str, **arguments) -> DataFrame:
    lines = read_table_stream(spark, path, "item_lines")
    return log_stream_progress(lines, **arguments).orderBy(
        "batch_time", ascending=False
    )


def _run_relocate(
    spark: SparkSession, path: str, layout: str, out: str, strict: bool
) -> DataFrame:
    points = read_points_csv(spark, path, strict)
    centers = spark.read.parquet(layout)
    return save_relocated_layout(points, centers.filter(is_valid_point()), out).orderBy(
        "center_id"
    )


def _run_validate(spark: SparkSession, **arguments) -> DataFrame:
    return point_files.validate_point_files(spark, **arguments).orderBy(
        "passes", "file_name"
    )


def _run_load(spark: SparkSession, **arguments) -> DataFrame:
    return count_points(point_files.load_point_files(spark, **arguments))


def _run_split(spark: SparkSession, **arguments) -> DataFrame:
    output_dirs = point_files.split_outlier_files(spark, **arguments)
    return create_small_df(spark, output_dirs.items(), "name string, folder string")


_ARGUMENTS = {
    "path": {"help": "input file, glob or folder"},
    "layout": {"help": "Parquet table of center_id, x, y"},
    "host": {"help": "host that sends one integer per line"},
    "port": {"type": int},
    "d": {"type": float, "help": "neighbor distance"},
    "m": {"type": int, "help": "most neighbors that an outlier has, itself included"},
    "k": {"type": int, "help": "rows to list, or centers to pick"},
    "partitions": {
        "type": int,
        "nargs": "?",
        "help": "partitions to spread the points over",
    },
    "n_groups": {"type": int, "nargs": "?", "help": "groups that each pick k centers"},
    "n": {"type": int, "help": "number of items to take"},
    "phi": {"type": float, "help": "share above which an item is frequent"},
    "epsilon": {"type": float, "help": "allowed error of sticky sampling"},
    "delta": {
        "type": float,
        "help": "allowed chance that sticky sampling misses an item",
    },
    "--out": {"required": True, "help": "folder for the results"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of setting it aside",
    },
    "--seed": {
        "type": int,
        "default": argparse.SUPPRESS,
        "help": "seed of the random choices",
    },
    "--timeout": {"type": float, "help": "seconds to wait for the items"},
    "--quick": {
        "action": "store_const",
        "dest": "exact_limit",
        "const": outlier_report.QUICK_EXACT_LIMIT,
        "help": f"skip the exact sections above {outlier_report.QUICK_EXACT_LIMIT:,} points",
    },
}

_COMMANDS = (
    (
        "outliers",
        _run_outliers,
        "count and list exact and approximate outliers",
        "path d m k partitions --out --strict --quick",
    ),
    (
        "kcenter",
        _run_kcenter,
        "pick k centers and count the outliers at their radius",
        "path m k n_groups --out --strict --seed",
    ),
    (
        "frequent",
        _run_frequent_files,
        "find the frequent items among the first n in a folder of text files",
        "path n phi epsilon delta --out --strict --seed",
    ),
    (
        "frequent-socket",
        _run_frequent_socket,
        "find the frequent items among the first n from a text socket",
        "host port n phi epsilon delta --out --strict --seed --timeout",
    ),
    (
        "progress",
        _run_progress,
        "log the intake and frequent items of a folder of captured lines, batch by batch",
        "path phi --out",
    ),
    (
        "relocate",
        _run_relocate,
        "move given centers to where they cover their points with the smallest radius",
        "path layout --out --strict",
    ),
    (
        "validate",
        _run_validate,
        "tell which point files a strict read would fail on",
        "path --out",
    ),
    (
        "load",
        _run_load,
        "load new point files into a typed table",
        "path --out --strict",
    ),
    (
        "split",
        _run_split,
        "write outliers and inliers to two CSV folders",
        "path d m --out --strict",
    ),
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pointstream", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, handler, help_text, arg_names in _COMMANDS:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser
