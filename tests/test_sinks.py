import pytest
from pyspark.errors import PySparkException

from pointstream.sinks.batch_tables import INITIAL_BATCH_ID, BatchTable, get_latest_rows
from pointstream.sinks.folders import read_result, save_results
from tests.support import inject_commit_failure, make_items_df, rows

SCHEMA = "seq bigint, item bigint"


def test_partition_writes_are_idempotent_and_reads_filter_by_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), SCHEMA)
    assert rows(table.read()) == rows(table.read_last()) == []
    for batch_id, values in (
        (INITIAL_BATCH_ID, [1, 2]),
        (2, [3]),
        (2, [4]),
        (3, []),
        (10, [5]),
    ):
        table.write(make_items_df(spark, values), batch_id)
    assert sorted(path.name for path in (tmp_path / "table").iterdir()) == [
        "batch=-1",
        "batch=10",
        "batch=2",
    ]
    assert rows(spark.read.parquet(table.folder), "item") == [(1,), (2,), (3,), (5,)]
    assert [rows(table.read_last(end), "item") for end in (3, 10, None)] == [
        [(3,)],
        [(3,)],
        [(5,)],
    ]
    assert rows(get_latest_rows(table.read(before=10), ["seq"]), "item") == [(2,), (3,)]


def test_write_together_commits_partitions_in_order(spark, tmp_path, monkeypatch):
    first, last = (
        BatchTable(spark, str(tmp_path / name), SCHEMA) for name in ("first", "last")
    )
    inject_commit_failure(monkeypatch, "after")
    with pytest.raises(OSError, match="power cut"):
        BatchTable.write_together(
            0, *[(table, make_items_df(spark, [1])) for table in (first, last)]
        )
    assert (first.batch_ids(), list((tmp_path / "last").iterdir())) == ([0], [])


def test_readers_ignore_staging_dir_left_by_killed_job(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    make_items_df(spark, [9]).write.parquet(str(tmp_path / "_draft-0"))
    assert rows(table.read()) == []
    table.write(make_items_df(spark, [1]), 0)
    assert rows(spark.read.parquet(table.folder), "item", "batch") == [(1, 0)]
    assert (tmp_path / "_draft-0").exists()


def test_save_results_commits_nothing_on_write_failure_and_archives_replaced_results(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    old_df = make_items_df(spark, [1])
    new_df = make_items_df(spark, [2])
    with pytest.raises(FileNotFoundError):
        read_result(spark, output_dir, "report", SCHEMA)
    save_results(output_dir, report=old_df)
    with pytest.raises(PySparkException, match="power cut"):
        failing_df = spark.range(1).filter("isnull(raise_error('power cut'))")
        save_results(output_dir, report=new_df, other=failing_df)
    assert [path.name for path in tmp_path.iterdir()] == ["report"]
    assert rows(read_result(spark, output_dir, "report", SCHEMA)) == rows(old_df)

    assert rows(save_results(output_dir, report=new_df)) == rows(new_df)
    (archived_path,) = tmp_path.glob("_replaced/*/report")
    assert rows(spark.read.parquet(str(archived_path))) == rows(old_df)
