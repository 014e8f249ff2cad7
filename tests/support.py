"""Helpers to build small inputs and to compare results."""

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from pointstream.filesystem import FileSystemClient
from pointstream.plans.small_frames import create_small_df
from pointstream.sources.tables import SCHEMAS


def make_points_df(spark, points):
    """Create a DataFrame from ``(point_id, x, y)`` tuples."""
    return create_small_df(spark, points, "point_id bigint, x double, y double")


def make_items_df(spark, values):
    """Create an ordered item log whose ``seq`` column has gaps and starts below zero."""
    return create_small_df(
        spark,
        [(7 * i - 20, v) for i, v in enumerate(values)],
        "seq bigint, item bigint",
    )


def make_table_df(spark, name, records):
    return create_small_df(spark, records, SCHEMAS[name])


def rows(df: DataFrame, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    records = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(input_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, input_dir, sql):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result.

    Doubles are compared with a relative tolerance to allow for rounding error in long sums.
    """
    actual = df.toArrow()
    expected = run_sql(input_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_pdf, expected_pdf = (
        table.sort_by([(name, "ascending") for name in table.column_names]).to_pandas(
            integer_object_nulls=True
        )
        for table in (actual, expected)
    )
    assert len(actual_pdf) == len(expected_pdf)
    for name in actual_pdf:
        tolerance = (
            {"rtol": 1e-12, "atol": 0}
            if actual_pdf[name].dtype == float
            else {"check_exact": True}
        )
        pd.testing.assert_series_equal(
            actual_pdf[name], expected_pdf[name], **tolerance
        )


def get_physical_plan(df: DataFrame, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def inject_commit_failure(monkeypatch, moment, table=""):
    """Make partition commits raise OSError just 'before' or 'after' the partition is moved into place.

    Applies to every table unless ``table`` is given.
    """
    original_move = FileSystemClient.move

    def failing_move(fs, name, new_name):
        should_fail = "=" in new_name and fs.root.endswith(table)
        if moment == "after" or not should_fail:
            original_move(fs, name, new_name)
        if should_fail:
            raise OSError("power cut")

    monkeypatch.setattr(FileSystemClient, "move", failing_move)
