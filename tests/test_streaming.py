"""Test that streaming results match batch results across micro-batch splits and failures."""

from collections import Counter
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pointstream.jobs.frequent_items_report import FrequentItemsReport
from pointstream.jobs.histogram import StoredHistogram
from pointstream.operators.sticky import StickySamplingParams
from pointstream.streaming import centers, intake, items, outliers, samplers
from pointstream.streaming.progress import ProgressLog
from tests import brute_force
from tests.streams import (
    ARRIVAL_BATCHES,
    ARRIVALS,
    BASE_POINTS,
    FEED,
    FEED_BATCHES,
    EXPECTED_INGESTED_ROWS,
    LINE_BATCHES,
    OCCURRENCES,
    delete_last_commits,
    at_minute,
    query_stored_table,
    snapshot_parquet_files,
)
from tests.support import inject_commit_failure, make_points_df, rows, make_table_df

STICKY_PARAMS = StickySamplingParams(0.1, 0.05, 0.1)
BATCHES_BY_TABLE = {
    "item_feed": FEED_BATCHES,
    "item_lines": LINE_BATCHES,
    "point_arrivals": ARRIVAL_BATCHES,
}


@pytest.mark.parametrize("moment", ["before", "after"])
def test_commit_failure_does_not_lose_or_duplicate_rows(
    spark, rehearsal, monkeypatch, moment
):
    center_rows = [(2, 0.0, 0.0), (1, 0.0, 0.0), (3, 10.0, -10.0)]
    centers_df = make_points_df(spark, center_rows).withColumnRenamed(
        "point_id", "center_id"
    )

    def make_job(output_dir):
        return centers.DailyCenterLoad(centers_df, output_dir)

    rehearsal.finish(make_job, "point_arrivals", ARRIVAL_BATCHES[:1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        inject_commit_failure(patch, moment)
        rehearsal.finish(make_job, "point_arrivals", ARRIVAL_BATCHES[1:2])
    job = rehearsal.finish(make_job, "point_arrivals", ARRIVAL_BATCHES[2:])

    date_by_id = {
        point_id: event_time.date()
        for point_id, event_time, *_ in ARRIVALS
        if event_time
    }
    expected = Counter(
        (date_by_id[point_id], center_id)
        for point_id, center_id, _ in brute_force.nearest_centers(ARRIVALS, center_rows)
        if point_id in date_by_id
    )
    assert {row[:2]: row[2] for row in rows(job.result())} == expected
    assert date(2025, 3, 9) in date_by_id.values()
    with pytest.raises(ValueError, match="was started with"):
        centers.DailyCenterLoad(centers_df.filter("center_id > 1"), rehearsal.folder)


@pytest.mark.parametrize("moment", ["before", "after"])
@pytest.mark.parametrize("name", ["counts", "outliers", "report"])
def test_job_recovers_from_commit_failure(spark, rehearsal, monkeypatch, name, moment):
    make_job, table, batches = {
        "counts": (partial(items.RunningCounts, spark), "item_feed", FEED_BATCHES),
        "outliers": (
            partial(
                outliers.RunningOutliers, make_points_df(spark, BASE_POINTS), d=1.0, m=5
            ),
            "point_arrivals",
            ARRIVAL_BATCHES,
        ),
        "report": (
            partial(FrequentItemsReport, spark, n=7, goal=STICKY_PARAMS),
            "item_lines",
            LINE_BATCHES,
        ),
    }[name]
    rehearsal.finish(make_job, table, batches[:1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        inject_commit_failure(patch, moment)
        rehearsal.finish(make_job, table, batches[1:2])
    job = rehearsal.finish(make_job, table, batches[2:])

    if name == "counts":
        counts = Counter((channel, item) for _, channel, _, item in OCCURRENCES)
        assert {row[:2]: row[2] for row in rows(job.result())} == counts
    elif name == "outliers":
        all_points = [(("base", point_id), x, y) for point_id, x, y in BASE_POINTS]
        all_points += [(("arrival", point_id), x, y) for point_id, _, x, y in ARRIVALS]
        actual = {row[:2]: row[-1] for row in rows(job.result())}
        assert actual == brute_force.outliers(all_points, 1.0, 5)
    else:
        counts = Counter(item for *_, item in EXPECTED_INGESTED_ROWS)
        assert dict(rows(job.histogram.result(), "item", "cnt")) == counts
        assert dict(rows(job.sticky.result(), "item", "est_cnt")) == counts
        assert job.result().count() == 3 * len(counts)


@pytest.mark.parametrize(
    ("kind", "arguments", "table"),
    [
        (intake.LineIngestionJob, (), "item_lines"),
        (ProgressLog, (0.3,), "item_lines"),
        (items.WindowedFrequentItems, (0.1,), "item_feed"),
        (samplers.RunningSample, (0.1, 1), "item_feed"),
        (samplers.RunningStickyTable, (900, STICKY_PARAMS, 1), "item_feed"),
        (samplers.UnboundedFrequentItems, (0.1, 0.05), "item_feed"),
        (centers.RunningCenters, (3,), "point_arrivals"),
        (outliers.WindowedOutliers, (1.0, 5), "point_arrivals"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_replay_is_idempotent(spark, rehearsal, kind, arguments, table):
    baseline_job, replayed_job = (
        kind(spark, f"{rehearsal.folder}/{name}", *arguments) for name in "ab"
    )
    *initial_batches, last_batch = BATCHES_BY_TABLE[table]
    stream = rehearsal.backlog(table, initial_batches)
    replayed_job.catch_up(stream)
    files_before = snapshot_parquet_files(rehearsal.folder)
    delete_last_commits(rehearsal.folder)
    replayed_job = kind(spark, f"{rehearsal.folder}/b", *arguments)
    replayed_job.catch_up(stream)
    assert snapshot_parquet_files(rehearsal.folder) == files_before

    stream = rehearsal.backlog(table, [last_batch])
    for job in (baseline_job, replayed_job):
        job.catch_up(stream)
    assert rows(replayed_job.result()) == rows(baseline_job.result()) != []


def test_long_stream_leaves_only_output_partitions(spark, rehearsal):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*"))

    stream = rehearsal.backlog("item_feed", [[row] for row in FEED[30:50]])
    checkpoints_before = list_checkpoints()
    original_conf = spark.conf.getAll
    job = intake.FeedIngestionJob(spark, rehearsal.folder)
    job.catch_up(stream)
    assert (list_checkpoints(), spark.conf.getAll, job.length) == (
        checkpoints_before,
        original_conf,
        19,
    )
    partitions = {path.name for path in Path(job.log.folder).iterdir()}
    assert partitions == {
        f"batch={batch_id}" for batch_id in range(20) if batch_id != 10
    }


def test_resume_with_different_settings_raises(spark, rehearsal):
    rehearsal.finish(
        lambda output_dir: samplers.RunningSample(spark, output_dir, 0.1, 1),
        "item_feed",
        FEED_BATCHES[:1],
    )
    with pytest.raises(ValueError, match="was started with"):
        samplers.RunningSample(spark, rehearsal.folder, 0.2, 1)


def test_running_counts_write_only_changed_rows(spark, rehearsal):
    job = rehearsal.finish(
        lambda output_dir: items.RunningCounts(spark, output_dir),
        "item_feed",
        [FEED[2:], FEED[:2]],
    )
    counts = Counter((channel, item) for _, channel, _, item in OCCURRENCES)
    last_seq = {(channel, item): seq for seq, channel, _, item in OCCURRENCES}
    assert {row[:2]: row[2:] for row in rows(job.result())} == {
        key: (counts[key], last_seq[key]) for key in counts
    }
    assert job.counts.read().count() == len(counts) + 1
    latest_sql = "SELECT item, max(cnt) FROM {} WHERE channel_id = 1 GROUP BY item"
    assert query_stored_table(latest_sql, job.counts.folder) == rows(
        job.result().filter("channel_id = 1"), "item", "cnt"
    )


def test_late_rows_update_published_windows(spark, rehearsal):
    noon = datetime(2025, 3, 9, 12)
    batches = [
        [(1, 1, noon, 7), (2, 1, noon + timedelta(days=5), 8)],
        [(3, 1, noon, 9), (4, 1, noon, 9)],
    ]
    jobs = rehearsal.run(
        lambda output_dir: items.WindowedFrequentItems(spark, output_dir, 0.5),
        "item_feed",
        batches,
    )
    window_starts = [noon - timedelta(hours=hours) for hours in (18, 12, 6, 0)]
    later_windows = [(start + timedelta(days=5), 8, 1, 1) for start in window_starts]
    assert (
        rows(next(jobs).result())
        == [(start, 7, 1, 1) for start in window_starts] + later_windows
    )
    job = next(jobs)
    assert (
        rows(job.result())
        == [(start, 9, 2, 3) for start in window_starts] + later_windows
    )
    assert job.windows.read().count() == 8 + 4

    job.catch_up(rehearsal.deliver("item_feed", [(5, 1, noon, 7)]))
    assert rows(job.result()) == later_windows


def test_histogram_merge_is_idempotent_and_order_independent(
    spark, tmp_path, monkeypatch, either_size
):
    first_df, second_df = (
        make_table_df(spark, "item_lines", batch) for batch in LINE_BATCHES[:2]
    )
    histogram = StoredHistogram(spark, str(tmp_path))
    histogram.merge(second_df)
    counts_before = rows(histogram.counts())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        inject_commit_failure(patch, "before")
        histogram.merge(first_df)
    histogram = StoredHistogram(spark, str(tmp_path))
    assert rows(histogram.counts()) == counts_before
    for batch_df in (second_df, first_df.union(second_df), first_df):
        histogram.merge(batch_df)
    assert rows(histogram.counts()) == [
        (5, 2, at_minute(0), at_minute(2)),
        (7, 3, at_minute(0), at_minute(2)),
        (9, 1, at_minute(2), at_minute(2)),
    ]
    assert rows(histogram.rejected()) == [(12, "oops", "not_integer")]


def test_merging_remainder_of_partially_merged_batch_raises(spark, tmp_path):
    histogram = StoredHistogram(spark, str(tmp_path))
    histogram.merge(make_table_df(spark, "item_lines", LINE_BATCHES[1][:2]))
    with pytest.raises(ValueError, match="merged with other lines"):
        histogram.merge(make_table_df(spark, "item_lines", LINE_BATCHES[1][2:]))
    assert rows(histogram.counts(), "item", "cnt") == [(5, 1), (7, 1)]
