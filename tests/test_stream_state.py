"""Test that unbounded streaming state is stored on disk and bounded state on the heap."""

import math
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from pointstream.streaming.items import RunningCounts
from pointstream.streaming.state import PROVIDER_SETTING, configure_state_store
from tests.streams import FEED, FEED_BATCHES, OCCURRENCES, delete_last_commits
from tests.support import rows

HEAP_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
# Each state store provider writes checkpoint files with a different extension.
ON_DISK, ON_HEAP = ".changelog", ".delta"
EXPECTED_COUNTS = Counter(item for *_, item in OCCURRENCES)


def get_state_store_types(job):
    files = Path(job.folder, "_checkpoint", "state").rglob("*")
    return {path.suffix for path in files} & {ON_DISK, ON_HEAP}


def test_unbounded_state_is_stored_on_disk_and_survives_replay(spark, rehearsal):
    make_job = partial(RunningCounts, spark, by=())
    original_conf = spark.conf.getAll
    rehearsal.finish(make_job, "item_feed", FEED_BATCHES[:2])
    delete_last_commits(rehearsal.folder)
    job = rehearsal.finish(make_job, "item_feed", FEED_BATCHES[2:])
    assert dict(rows(job.result(), "item", "cnt")) == EXPECTED_COUNTS
    assert (get_state_store_types(job), spark.conf.getAll) == ({ON_DISK}, original_conf)


@pytest.mark.parametrize(
    ("max_items", "store"), [(len(FEED), ON_HEAP), (10**9, ON_DISK)]
)
def test_max_items_selects_state_store_without_changing_result(
    spark, rehearsal, max_items, store
):
    make_job = partial(RunningCounts, spark, by=(), max_items=max_items)
    job = rehearsal.finish(make_job, "item_feed", [FEED])
    assert (get_state_store_types(job), dict(rows(job.result(), "item", "cnt"))) == (
        {store},
        EXPECTED_COUNTS,
    )


def test_session_provider_takes_precedence_and_persists_on_resume(spark, rehearsal):
    make_job = partial(RunningCounts, spark, by=())
    spark.conf.set(PROVIDER_SETTING, HEAP_PROVIDER)
    try:
        rehearsal.finish(make_job, "item_feed", [FEED[:600]])
        assert spark.conf.get(PROVIDER_SETTING, None) == HEAP_PROVIDER
    finally:
        spark.conf.unset(PROVIDER_SETTING)
    job = rehearsal.finish(make_job, "item_feed", [FEED[600:]])
    assert (get_state_store_types(job), dict(rows(job.result(), "item", "cnt"))) == (
        {ON_HEAP},
        EXPECTED_COUNTS,
    )


def test_failed_start_restores_spark_conf(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError, match="no source"), configure_state_store(
        spark, math.inf
    ):
        raise OSError("no source")
    assert spark.conf.getAll == original_conf
