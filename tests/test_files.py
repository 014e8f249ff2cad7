import math

import pytest
from pyspark.errors import PySparkException

from pointstream import cli
from pointstream.functions import parsing
from pointstream.jobs import kcenter_report, outlier_report
from pointstream.jobs import point_files as jobs
from pointstream.plans.small_frames import create_small_df
from pointstream.sources import point_files
from tests import brute_force
from tests.support import inject_commit_failure, rows

POINTS = brute_force.make_edge_case_points()

# The malformed lines in this module are synthetic test data.
POINT_LINE_CASES = {
    "1,2": (1.0, 2.0),
    ' \t-5.\t, .5e+1 ,"junk,': (-5.0, 5.0),
    '" +1E9 ","-1e-400"': (1e9, 0.0),
    "0.1,007": (0.1, 7.0),
    None: "blank",
    " \t": "blank",
    "1;2": "short",
    "9" * 20_000 + "x": "short",
    ",": "not_number",
    "x,y": "not_number",
    "NaN,1": "not_number",
    "1e400,Infinity": "not_number",
    "1.5d,1": "not_number",
    "0x1p3,1": "not_number",
    "1_000,1": "not_number",
    "\N{FULLWIDTH DIGIT ONE},1": "not_number",
    "1,\N{NO-BREAK SPACE}2": "not_number",
    ' "1",2': "not_number",
    '"1,2"': "not_number",
    "1,2\n": "not_number",
    "\N{ZERO WIDTH NO-BREAK SPACE}1,2": "not_number",
    "9" * 20_000 + "x,1": "not_number",
    "1e400,1": "out_of_range",
    "1,-1000000000.001": "out_of_range",
}
ITEM_LINE_CASES = {
    "7": 7,
    " +007\t": 7,
    "-0": 0,
    "0" * 5000 + "1": 1,
    "9223372036854775807": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    "9223372036854775808": "out_of_range",
    None: "blank",
    "12.0": "not_integer",
    "1e3": "not_integer",
    "5L": "not_integer",
    "5\n": "not_integer",
    "\N{ARABIC-INDIC DIGIT FOUR}": "not_integer",
}


def make_lines_df(spark, lines):
    return create_small_df(spark, [(line,) for line in lines], "raw_line string")


@pytest.fixture
def folder(tmp_path):
    """Write the edge-case points to two CSV files, one with a header, a blank line and CRLFs."""
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    lines = [f"{x!r},{y!r}" for _, x, y in POINTS]
    (input_dir / "a b+c%.csv").write_text("\r\n".join(["x,y", "", *lines[:100]]))
    (input_dir / "rest.csv").write_text("\n".join(lines[100:]) + "\n")
    return input_dir


def test_point_lines_are_parsed_or_flagged(spark):
    parsed = parsing.inspect_point_lines(
        make_lines_df(spark, POINT_LINE_CASES)
    ).collect()
    assert {
        row.raw_line: row.problem or (row.x, row.y) for row in parsed
    } == POINT_LINE_CASES


def test_item_lines_are_parsed_or_flagged(spark):
    parsed = parsing.validate_item_lines(
        make_lines_df(spark, ITEM_LINE_CASES)
    ).collect()
    assert {row.raw_line: row.problem or row.item for row in parsed} == ITEM_LINE_CASES


def test_strict_parsing_error_includes_malformed_line(spark):
    assert rows(parsing.parse_points(make_lines_df(spark, ["1,2", ""]))) == [(1.0, 2.0)]
    with pytest.raises(PySparkException, match=r"bad line \(not_number\): x,y"):
        parsing.parse_points(make_lines_df(spark, ["1,2", "x,y"])).count()
    with pytest.raises(PySparkException, match=r"bad line \(not_integer\): 1.5"):
        parsing.parse_items(make_lines_df(spark, ["1", "1.5"])).count()


def test_validation_identifies_invalid_file(spark, folder):
    assert rows(jobs.validate_point_files(spark, str(folder))) == [
        ("a b+c%.csv", 102, 1, 0, 1, 0, 100, False),
        ("rest.csv", len(POINTS) - 100, 0, 0, 0, 0, len(POINTS) - 100, True),
    ]
    assert (
        point_files.read_points_csv(spark, str(folder / "rest.csv")).count()
        == len(POINTS) - 100
    )
    with pytest.raises(PySparkException, match="bad line"):
        point_files.read_points_csv(spark, str(folder))


def test_incremental_load_appends_only_new_files(spark, folder, tmp_path):
    out_dir = str(tmp_path / "out")
    with pytest.raises(PySparkException, match="bad line"):
        jobs.load_point_files(spark, str(folder), out_dir, strict=True)
    initial_rows = rows(jobs.load_point_files(spark, str(folder), out_dir))
    assert sorted(row[2:] for row in initial_rows) == sorted(
        point[1:] for point in POINTS
    )
    assert rows(jobs.load_point_files(spark, str(folder), out_dir)) == initial_rows

    (folder / "new.csv").write_text("1,1\n1,1\n")
    updated_rows = rows(jobs.load_point_files(spark, str(folder), out_dir))
    assert [row[1:] for row in updated_rows if row not in initial_rows] == [
        ("new.csv", 1.0, 1.0)
    ] * 2
    assert len({row[0] for row in updated_rows}) == len(POINTS) + 2
    assert rows(jobs.PointLoader(spark, out_dir).rejected()) == [
        ("a b+c%.csv", "x,y", "not_number")
    ]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_load_is_exactly_once_after_commit_failure(
    spark, folder, tmp_path, monkeypatch, moment
):
    out_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="power cut"
    ):
        inject_commit_failure(patch, moment, "points")
        jobs.load_point_files(spark, str(folder), out_dir)
    jobs.load_point_files(spark, str(folder), out_dir)
    assert rows(spark.read.parquet(f"{out_dir}/points"), "x", "y") == sorted(
        p[1:] for p in POINTS
    )
    assert rows(spark.read.parquet(f"{out_dir}/rejected"), "raw_line") == [("x,y",)]


def test_split_files_round_trip_and_are_overwritten_on_rerun(spark, folder, tmp_path):
    out_dir = str(tmp_path / "out")
    for m in (50, 5):
        jobs.split_outlier_files(spark, str(folder), out_dir, 1.0, m)
    outliers = brute_force.outliers(POINTS, 1.0, 5)
    for name, is_outlier in (("outliers", True), ("inliers", False)):
        expected = sorted(
            (x, y) for point_id, x, y in POINTS if (point_id in outliers) == is_outlier
        )
        assert (
            rows(point_files.read_points_csv(spark, f"{out_dir}/{name}"), "x", "y")
            == expected
        )
        for path in (f"{out_dir}/{name}", f"{out_dir}/{name}/*"):
            assert rows(spark.read.csv(path, "x double, y double")) == expected


def test_loader_accepts_file_glob_or_split_output_directory(spark, folder, tmp_path):
    jobs.split_outlier_files(
        spark, f"{tmp_path}/i*/*.csv", str(tmp_path / "split"), 1.0, 5
    )
    expected_counts = {
        folder / "rest.csv": len(POINTS) - 100,
        folder / "a*": 100,
        tmp_path / "split" / "outliers": len(brute_force.outliers(POINTS, 1.0, 5)),
    }
    for index, (path, expected) in enumerate(expected_counts.items()):
        assert (
            jobs.load_point_files(spark, str(path), f"{tmp_path}/out{index}").count()
            == expected
        )


def test_outlier_report_is_partition_independent_and_can_skip_exact_detection(
    spark, folder, tmp_path
):
    def run_report(**options):
        return rows(
            outlier_report.outlier_report(
                spark, str(folder), out_dir, 1.0, 5, 3, **options
            )
        )

    out_dir = str(tmp_path / "out")
    full_report = run_report(partitions=1)
    counts = {row[0]: row[2] for row in full_report}
    assert (counts["points"], counts["outliers"]) == (
        len(POINTS),
        len(brute_force.outliers(POINTS, 1.0, 5)),
    )
    assert run_report(partitions=7, exact_limit=len(POINTS)) == full_report
    approx_report = run_report(exact_limit=len(POINTS) - 1)
    assert approx_report == [
        row for row in full_report if not row[0].startswith("outlier")
    ]
    assert rows(spark.read.parquet(f"{out_dir}/report")) == approx_report
    assert rows(spark.read.parquet(f"{out_dir}/rejected"), "raw_line") == [("x,y",)]


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (outlier_report.outlier_report, (0.0, 5, 3, 1)),
        (outlier_report.outlier_report, (1.0, -1, 3, 1)),
        (outlier_report.outlier_report, (1.0, 5, -1, 1)),
        (outlier_report.outlier_report, (1.0, 5, 3, 0)),
        (kcenter_report.kcenter_outlier_report, (-1, 3, 1)),
        (kcenter_report.kcenter_outlier_report, (5, 0, 1)),
        (kcenter_report.kcenter_outlier_report, (5, 3, 0)),
    ],
)
def test_reports_reject_invalid_arguments_before_reading(
    spark, tmp_path, job, arguments
):
    with pytest.raises(ValueError, match="must be"):
        job(spark, str(tmp_path / "missing"), str(tmp_path), *arguments)


def test_kcenter_report_is_independent_of_input_split_size(spark, folder, tmp_path):
    reports = []
    for split_size in ("128m", "1k"):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
        out_dir = str(tmp_path / split_size)
        reports.append(
            rows(
                kcenter_report.kcenter_outlier_report(
                    session, str(folder), out_dir, 5, 24
                )
            )
        )
    assert reports[0] == reports[1]


def test_cli_writes_validation_results(spark, folder, tmp_path):
    original_conf = spark.conf.getAll
    cli.main(["validate", str(folder), "--out", str(tmp_path / "out")])
    validation_df = spark.read.parquet(str(tmp_path / "out" / "validation"))
    assert rows(validation_df) == rows(jobs.validate_point_files(spark, str(folder)))
    assert spark.conf.getAll == original_conf


def test_cli_prints_kcenter_report(spark, tmp_path, capsys):
    (tmp_path / "points.csv").write_text("0,0\n0,1\n3,5\n")
    cli.main(
        [
            "kcenter",
            str(tmp_path / "points.csv"),
            "5",
            "1",
            "1",
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert f"|3       |{math.sqrt(34)}|3     |0 " in capsys.readouterr().out


def test_cli_prints_error_for_invalid_arguments(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "frequent",
                str(tmp_path),
                "9",
                "0.1",
                "0.2",
                "0.1",
                "--out",
                str(tmp_path),
            ]
        )
    assert "epsilon must be above 0 and below phi" in capsys.readouterr().err
