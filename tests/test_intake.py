"""Tests for text stream ingestion, the n-item limit and the report built from the ingested log."""

import gzip
import os
import time
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from pointstream.jobs import frequent_items_report as report_job
from pointstream.jobs.frequent_items_report import (
    FrequentItemsReport,
    frequent_items_report,
)
from pointstream.operators.sticky import StickySamplingParams
from pointstream.plans import ranking
from pointstream.sources.text_streams import read_item_stream
from pointstream.streaming import chains, intake
from pointstream.streaming.items import RunningCounts
from tests import brute_force
from tests.streams import (
    EXPECTED_INGESTED_ROWS,
    LINE_BATCHES,
    OCCURRENCES,
    at_minute,
    query_stored_table,
)
from tests.support import inject_commit_failure, rows


def test_ingestion_numbers_each_line_exactly_once(spark, rehearsal):
    job = rehearsal.finish(
        lambda out_dir: intake.LineIngestionJob(spark, out_dir),
        "item_lines",
        LINE_BATCHES,
    )
    assert rows(job.result()) == EXPECTED_INGESTED_ROWS
    assert (
        rows(spark.read.parquet(f"{job.folder}/items"), "pos", "line_id", "item")
        == EXPECTED_INGESTED_ROWS
    )
    assert rows(job.rejected()) == [(12, "oops", "not_integer"), (40, None, "blank")]


@pytest.mark.parametrize("strict", [False, True])
def test_ingestion_deduplicates_replays_and_fails_on_out_of_order_line(
    spark, rehearsal, strict
):
    def ingest(*line_ids):
        batch = [(line_id, at_minute(0), str(line_id)) for line_id in line_ids]
        make_job = partial(intake.LineIngestionJob, spark, strict=strict)
        return rehearsal.finish(make_job, "item_lines", [batch])

    ingest(1, 3)
    assert rows(ingest(1, 3, 4).result()) == [(1, 1, 1), (2, 3, 3), (3, 4, 4)]
    with pytest.raises(StreamingQueryException, match="line 2 of .* came out of order"):
        ingest(2, 5)
    assert intake.LineIngestionJob(spark, rehearsal.folder).length == 3


def test_multi_split_batch_is_numbered_across_range_partitions(
    spark, rehearsal, uncoalesced
):
    lines = [(i * 37 % 500, at_minute(i * 37 % 500 // 100), "7") for i in range(700)]
    job = rehearsal.finish(
        partial(intake.LineIngestionJob, spark), "item_lines", [lines]
    )
    assert rows(job.result()) == [(line_id + 1, line_id, 7) for line_id in range(500)]


def test_log_end_offset_is_preserved_across_batches_without_items(spark, rehearsal):
    batches = [
        [(2, at_minute(0), None)],
        [(3, at_minute(0), "4")],
        *[[(5, at_minute(1), "")]] * 2,
    ]
    make_job = partial(intake.LineIngestionJob, spark)
    job = rehearsal.finish(make_job, "item_lines", [*batches, [(6, at_minute(1), "9")]])
    assert rows(job.result()) == [(1, 3, 4), (2, 6, 9)]
    assert rows(job.rejected(), "line_id") == [(2,), (5,)]


def test_consumer_stops_on_observed_metrics_and_pushes_down_position_filter(
    spark, rehearsal, monkeypatch, capsys
):
    ingestion_job = intake.LineIngestionJob(spark, f"{rehearsal.folder}/log")
    ingestion_job.catch_up(rehearsal.backlog("item_lines", LINE_BATCHES))
    monkeypatch.delattr(StreamingQuery, "processAllAvailable")
    sink_job = chains.ItemSinkJob(spark, f"{rehearsal.folder}/kept")
    query = sink_job.start(
        chains.limit_to_first_items(ingestion_job.log.read_stream(), 5)
    )
    chains.stop_at_position(query, 5)
    assert not query.isActive and "FileSink" in query.lastProgress.sink.description
    assert query.lastProgress.numInputRows == 6
    assert rows(spark.read.parquet(f"{sink_job.folder}/items")) == [
        row[::2] for row in EXPECTED_INGESTED_ROWS[:5]
    ]
    query.explain()
    assert "LessThanOrEqual(pos,5)" in capsys.readouterr().out


def test_slow_consumer_applies_backpressure_to_ingestion(spark, rehearsal, monkeypatch):
    class SlowCounts(RunningCounts):
        def apply(self, batch, batch_id):
            time.sleep(2)
            super().apply(batch, batch_id)

    monkeypatch.setattr(chains, "MAX_LAG_PER_PARTITION", 0)
    consumer = SlowCounts(spark, f"{rehearsal.folder}/counts", by=())
    pipeline = chains.ChainedPipeline(
        intake.FeedIngestionJob(spark, f"{rehearsal.folder}/log"), consumer
    )
    stream = rehearsal.backlog(
        "item_feed", [[(seq, None, None, 7)] for seq in range(3)]
    )
    consumer_query, ingestion_query = pipeline.start(stream, availableNow=True)
    ingestion_query.awaitTermination()
    chains.stop_at_position(consumer_query, 3)
    assert rows(consumer.counts.read(), "batch", "cnt") == [(0, 1), (1, 2), (2, 3)]


def test_empty_stream_succeeds_only_with_zero_limit(spark, rehearsal):
    stream = rehearsal.deliver("item_lines", [])
    job = chains.FirstItemsPipeline(spark, f"{rehearsal.folder}/none", 0)
    job.catch_up(stream)
    assert rows(job.result()) == rows(job.kept.result()) == []
    with pytest.raises(EOFError, match="after 0 of 1"):
        frequent_items_report(stream, f"{rehearsal.folder}/one", 1, 0.5, 0.1, 0.1)


@pytest.mark.parametrize(
    ("table", "moment"), [("counts", "after"), ("slots", "before")]
)
def test_all_methods_process_same_items_after_commit_failure(
    spark, rehearsal, monkeypatch, table, moment
):
    lines = [(seq, at_minute(seq // 200), str(item)) for seq, *_, item in OCCURRENCES]
    n = 700
    params = StickySamplingParams(0.1, 0.05, 0.1)
    make_job = partial(FrequentItemsReport, spark, n=n, goal=params, seed=3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        inject_commit_failure(patch, moment, table)
        stream = rehearsal.backlog(
            "item_lines", [lines[:300], lines[300:750], lines[750:]]
        )
        make_job(rehearsal.folder).catch_up(stream)
    job = make_job(rehearsal.folder)
    assert (job.is_written, job.landing.length, spark.streams.active) == (
        False,
        750,
        [],
    )

    job.catch_up(stream)
    first_items = [(pos, row[3]) for pos, row in enumerate(OCCURRENCES[:n], start=1)]
    assert dict(rows(job.histogram.result(), "item", "cnt")) == Counter(
        dict(first_items).values()
    )
    assert rows(job.reservoir.result(), "pos", "item") == brute_force.reservoir(
        first_items, 10, 3
    )
    assert rows(job.sticky.result()) == brute_force.sticky_table(
        first_items, params.probability(n), 3
    )
    assert query_stored_table("FROM {}", f"{job.folder}/report") == rows(job.result())


def test_last_batch_is_fully_counted_when_split_across_micro_batches(spark, rehearsal):
    lines = [
        (line_id, at_minute(line_id // 6), str(line_id)) for line_id in range(1, 9)
    ]
    micro_batches = [lines[:4], lines[4:5], lines[5:7], lines[7:]]
    jobs = rehearsal.run(
        lambda out_dir: chains.FirstItemsPipeline(spark, out_dir, 4),
        "item_lines",
        micro_batches,
    )
    snapshots = [
        (job.landing.finished, rows(job.result()), job.kept.result().count())
        for job in jobs
    ]
    assert [finished for finished, *_ in snapshots] == [False, False, True, True]
    assert snapshots[1][1:] == snapshots[3][1:] == ([(at_minute(0), 5, 4, 4, 4, 4)], 4)


def test_files_beyond_item_limit_are_not_ingested(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(report_job, "BATCH_BYTES", (1, 10**9))
    input_dir = tmp_path / "inbox"
    out_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for index in range(20):
        (input_dir / f"{index}.txt").write_text(f"{index}\n" * 1000)
        os.utime(input_dir / f"{index}.txt", (1e9 + index, 1e9 + index))
    report_df = report_job.frequent_items_from_files(
        spark, str(input_dir), out_dir, 10, phi=0.5, epsilon=0.1, delta=0.1
    )
    assert rows(report_df, "item") == [(0,)] * 3
    assert spark.read.parquet(f"{out_dir}/log/items").count() == 1000


@pytest.fixture
def range_sizes(monkeypatch):
    """Record the row count of each range partition sorted during ingestion, targeting 500 rows."""
    partition_sizes = []
    original_number_ranges = intake.number_ranges

    def spy_number_ranges(partitioned_df, *args, **kwargs):
        partition_sizes.extend(partitioned_df.rdd.glom().map(len).collect())
        return original_number_ranges(partitioned_df, *args, **kwargs)

    monkeypatch.setattr(intake, "ROWS_PER_RANGE", 500)
    monkeypatch.setattr(intake, "number_ranges", spy_number_ranges)
    return partition_sizes


def test_large_batch_is_numbered_in_bounded_range_partitions(
    spark, tmp_path, range_sizes
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = [str(i) if i % 7 else "noise" for i in range(12_000)]
    for index, name in enumerate("zam"):
        (input_dir / name).write_text(
            "\n".join(lines[4_000 * index : 4_000 * (index + 1)])
        )
        os.utime(input_dir / name, (1e9 + index, 1e9 + index))
    job = intake.LineIngestionJob(spark, str(tmp_path / "out"))
    job.catch_up(read_item_stream(spark, "text", path=str(input_dir)))
    items = [i for i in range(12_000) if i % 7]
    assert rows(job.result()) == [
        (pos, i + 1, i) for pos, i in enumerate(items, start=1)
    ]
    assert sum(range_sizes) == len(lines) and max(range_sizes) < 1_000


def test_identical_lines_in_large_file_do_not_skew_range_partitions(
    spark, tmp_path, range_sizes
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "long").write_text("7\n" * 10_000)
    (input_dir / "short").write_text("7\n")
    job = intake.LineIngestionJob(spark, str(tmp_path / "out"))
    job.catch_up(read_item_stream(spark, "text", path=str(input_dir)))
    assert rows(job.result()) == [(pos, pos, 7) for pos in range(1, 10_002)]
    assert max(range_sizes) < 1_000


@pytest.mark.parametrize(
    ("name", "encode"), [("lines", bytes), ("lines.gz", gzip.compress)]
)
def test_large_single_split_batch_is_range_partitioned(
    spark, tmp_path, range_sizes, name, encode
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = [str(-i) if i % 7 else "noise" for i in range(4_000)]
    (input_dir / name).write_bytes(encode("\n".join(lines).encode()))
    job = intake.LineIngestionJob(spark, str(tmp_path / "out"))
    job.catch_up(read_item_stream(spark, "text", path=str(input_dir)))
    items = [i for i in range(4_000) if i % 7]
    assert rows(job.result()) == [
        (pos, i + 1, -i) for pos, i in enumerate(items, start=1)
    ]
    assert rows(job.rejected()) == [
        (i + 1, "noise", "not_integer") for i in range(0, 4_000, 7)
    ]
    assert sum(range_sizes) == len(lines) and max(range_sizes) < 1_000


def test_sorted_lines_exclude_source_file_path(spark, tmp_path, monkeypatch):
    materialized_rows = []
    original_materialize = ranking.materialize_measured

    def spy_materialize(lines_df, **aggregates):
        materialized_df, metrics = original_materialize(lines_df, **aggregates)
        materialized_rows.extend(materialized_df.collect())
        return materialized_df, metrics

    monkeypatch.setattr(ranking, "materialize_measured", spy_materialize)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "lines").write_text("9\nnoise\n4\n")
    job = intake.LineIngestionJob(spark, str(tmp_path / "out"))
    job.catch_up(read_item_stream(spark, "text", path=str(input_dir)))
    assert rows(job.result()) == [(1, 1, 9), (2, 3, 4)]
    assert len(materialized_rows) == 3 and "inbox" not in str(materialized_rows)


def test_item_limit_is_applied_mid_batch(spark, rehearsal):
    jobs = rehearsal.run(
        lambda out_dir: chains.FirstItemsPipeline(spark, out_dir, 5),
        "item_lines",
        LINE_BATCHES,
    )
    with pytest.raises(EOFError, match="after 2 of 5"):
        next(jobs).result()
    *_, job = jobs
    assert rows(job.kept.result()) == [row[::2] for row in EXPECTED_INGESTED_ROWS[:5]]
    assert rows(job.result()) == [
        (at_minute(0), 2, 2, 2, 11, 7),
        (at_minute(1), 1, 1, 3, 20, 7),
        (at_minute(2), 3, 2, 5, 30, 9),
    ]
    assert rows(job.landing.rejected(), "line_id") == [(12,)]


def test_strict_mode_fails_only_on_malformed_lines_before_item_limit(
    spark, rehearsal, tmp_path
):
    stream = rehearsal.deliver("item_lines", LINE_BATCHES[0])
    with pytest.raises(PySparkException, match="bad line .*oops"):
        frequent_items_report(
            stream, str(tmp_path / "three"), 3, 0.5, 0.1, 0.1, strict=True
        )
    assert rows(
        frequent_items_report(
            stream, str(tmp_path / "two"), 2, 0.5, 0.1, 0.1, strict=True
        )
    ) == [
        ("exact", None, None, 2, 0),
        *[
            (method, item, False, 2, 2)
            for method in ("reservoir", "sticky")
            for item in (5, 7)
        ],
    ]


def test_live_text_stream_is_consumed_until_item_limit(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for index, (name, text) in enumerate(
        {"z": "1\n1\nnoise\n2\n", "a": "1\n2\n2\n2\n2\n2\n2\n2\n"}.items()
    ):
        (input_dir / name).write_text(text)
        os.utime(input_dir / name, (1e9 + index, 1e9 + index))
    stream = read_item_stream(spark, "text", path=str(input_dir))
    params = StickySamplingParams(0.5, 0.05, 0.1)
    job = FrequentItemsReport(spark, str(tmp_path / "enough"), 5, params)
    job.follow(stream, timeout=120)
    assert rows(job.result().filter("method != 'reservoir'")) == [
        ("exact", 1, True, 2, 1),
        ("sticky", 1, True, 2, 1),
    ]
    assert rows(job.landing.rejected()) == [(3, "noise", "not_integer")]
    with pytest.raises(TimeoutError):
        FrequentItemsReport(spark, str(tmp_path / "short"), 50, params).follow(
            stream, timeout=0.5
        )
    assert not spark.streams.active


def test_socket_job_resumes_count_after_reconnect(spark, tmp_path, monkeypatch):
    """Simulate the two socket connections with text files, so the test needs no server."""
    socket_stream = read_item_stream(spark, "socket", host="localhost", port=9)

    def fake_read_item_stream(session, format, host, port):
        lines_df = session.readStream.text(str(tmp_path / str(port)))
        fake_stream = lines_df.selectExpr("0 AS origin", "value AS raw_line")
        assert (format, fake_stream.dtypes) == ("socket", socket_stream.dtypes)
        return fake_stream

    def stop_when_idle(query, is_done, timeout):
        query.processAllAvailable()
        query.stop()

    for port, text in ((1, "4\n5\n"), (2, "4\n5\n5\n5\n")):
        (tmp_path / str(port)).mkdir()
        (tmp_path / str(port) / "lines").write_text(text)
    monkeypatch.setattr(report_job, "read_item_stream", fake_read_item_stream)
    report_args = str(tmp_path / "out"), 3, 0.5, 0.1, 0.1
    with monkeypatch.context() as patch, pytest.raises(EOFError, match="after 2 of 3"):
        patch.setattr(intake, "run_until", stop_when_idle)
        report_job.frequent_items_from_socket(spark, "localhost", 1, *report_args)
    report_df = report_job.frequent_items_from_socket(
        spark, "localhost", 2, *report_args, timeout=120
    )
    assert rows(report_df.filter("method = 'exact'")) == [("exact", 4, True, 2, 1)]
