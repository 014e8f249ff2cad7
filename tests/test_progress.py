"""Tests for the streaming progress log. The malformed lines used here are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from itertools import groupby, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from pointstream import cli
from pointstream.jobs.progress_log import log_stream_progress
from pointstream.streaming.progress import ProgressLog
from pointstream.streaming.state import ROW_COUNT_SETTING, disable_row_count_tracking
from tests.streams import at_minute, query_stored_table
from tests.support import rows


def reference_progress_log(lines, phi):
    counts, log = Counter(), []
    for batch_time, batch_lines in groupby(
        sorted(set(lines), key=lambda line: line[1]), lambda line: line[1]
    ):
        texts = [text for *_, text in batch_lines]
        items = [int(text) for text in texts if text and text.strip(" +").isdigit()]
        counts.update(items)
        n_frequent = sum(cnt / counts.total() > phi for cnt in counts.values())
        log.append(
            (
                batch_time,
                len(items),
                len(texts) - len(items),
                counts.total(),
                len(counts),
                n_frequent,
            )
        )
    return log


def make_drifting_lines():
    """Generate lines in unevenly sized receiver batches around the Unix epoch.

    The most frequent item changes over time, and some batches contain only malformed lines.
    """
    rng, lines = random.Random(0), []
    for step, size in enumerate([2, 1, 30, 4, 60, 3, 1, 90, 8, 40]):
        batch_time = datetime(1970, 1, 1) + timedelta(minutes=step - 3)
        for _ in range(size):
            valid_texts = [
                f" +{step // 3}",
                str(rng.randrange(4)),
                str(2**63 - rng.randrange(1, 40)),
            ]
            text = rng.choice(
                [None, "", "1.5"] if step % 5 == 0 else [*valid_texts * 3, "x"]
            )
            lines.append((rng.randrange(10**9), batch_time, text))
    return lines


def test_log_is_independent_of_batch_boundaries_and_restarts(spark, rehearsal):
    lines = make_drifting_lines()
    bounds = pairwise([0, 1, 20, 25, 101, 195, len(lines)])
    batches = [lines[start:end] + lines[:end:7] for start, end in bounds]
    partial_log_df = log_stream_progress(
        rehearsal.backlog("item_lines", batches[:4]), rehearsal.folder, 0.2
    )
    assert rows(partial_log_df) == reference_progress_log(lines[:101], 0.2)
    log_df = log_stream_progress(
        rehearsal.backlog("item_lines", batches[4:]), rehearsal.folder, 0.2
    )
    assert rows(log_df) == reference_progress_log(lines, 0.2)
    assert len({row[-1] for row in rows(log_df)}) > 2

    latest_batch_filter = "QUALIFY batch = max(batch) OVER (PARTITION BY batch_time)"
    sql = "SELECT * EXCLUDE (frequent, batch) FROM {} " + latest_batch_filter
    assert query_stored_table(sql, f"{rehearsal.folder}/log") == rows(log_df)


def test_running_stream_appends_to_log_and_evicts_old_dedup_state(spark, rehearsal):
    batches = [
        [(100 * h + i, at_minute(90 * h), str(i % 2)) for i in range(100)]
        for h in range(3)
    ]
    job = ProgressLog(spark, rehearsal.folder, phi=0.5)
    query = job.start(rehearsal.backlog("item_lines", [batches[0]]))
    try:
        for n_batches, batch in enumerate(
            [batches[1], batches[2] + batches[0]], start=2
        ):
            rehearsal.backlog("item_lines", [batch])
            query.processAllAvailable()
            assert rows(job.result()) == reference_progress_log(
                sum(batches[:n_batches], []), 0.5
            )
        state_sizes = sorted(
            state.numRowsTotal for state in query.lastProgress.stateOperators
        )
    finally:
        query.stop()
    assert state_sizes == [4, 100]


def test_catch_up_does_one_state_lookup_per_line(spark, rehearsal, monkeypatch):
    texts = ["7", "+7", None, "", "x", "8"]
    batches = [
        [(10 * h + i, at_minute(90 * h), text) for i, text in enumerate(texts)]
        for h in range(3)
    ]
    job = ProgressLog(spark, rehearsal.folder, phi=0.5)
    original_conf = spark.conf.getAll
    queries = []

    def spy_start(stream, **trigger):
        queries.append(ProgressLog.start(job, stream, **trigger))
        return queries[-1]

    monkeypatch.setattr(job, "start", spy_start)
    job.catch_up(rehearsal.backlog("item_lines", [batches[0] * 2, [], batches[1]]))
    states = [
        state
        for progress in queries[0].recentProgress
        for state in progress.stateOperators
    ]
    dedup_metrics = [
        state.customMetrics for state in states if state.operatorName == "dedupe"
    ]
    assert sum(metrics["rocksdbGetCount"] for metrics in dedup_metrics) == 3 * len(
        texts
    )
    assert spark.conf.getAll == original_conf

    resumed_query = job.start(
        rehearsal.backlog("item_lines", [batches[2] + batches[1]]), availableNow=True
    )
    resumed_query.awaitTermination()
    assert rows(job.result()) == reference_progress_log(sum(batches, []), 0.5)
    assert [
        state.numRowsTotal for state in resumed_query.lastProgress.stateOperators
    ] == [6, 6]


def test_explicit_row_count_setting_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(ROW_COUNT_SETTING, "true")
    with disable_row_count_tracking(session):
        assert session.conf.get(ROW_COUNT_SETTING) == "true"
    assert session.conf.get(ROW_COUNT_SETTING) == "true"


def test_late_line_for_closed_batch_fails_job(spark, rehearsal):
    batches = [[(1, at_minute(1), "4")], [(2, at_minute(0), "4")]]
    with pytest.raises(StreamingQueryException, match="came out of order"):
        rehearsal.finish(partial(ProgressLog, spark, phi=0.5), "item_lines", batches)


def test_cli_logs_progress_for_input_directory(spark, rehearsal, capsys):
    rehearsal.deliver("item_lines", [])
    cli.main(["progress", rehearsal.inbox, "0.5", "--out", rehearsal.folder])
    rehearsal.deliver("item_lines", [(1, at_minute(0), "4"), (2, at_minute(0), "?")])
    cli.main(["progress", rehearsal.inbox, "0.5", "--out", rehearsal.folder])
    assert f"|{at_minute(0)}|1      |1    |1 " in capsys.readouterr().out
