"""Test data and helpers for running streaming jobs one batch at a time."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np

from pointstream.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import make_table_df

START_TIME = datetime(2025, 3, 8, 2, 30)
BASE_POINTS = brute_force.make_edge_case_points()
ARRIVALS = [
    (
        point_id,
        None if i % 50 == 0 else START_TIME + timedelta(hours=6 * (i * 7 % 13)),
        x,
        y,
    )
    for i, (point_id, x, y) in enumerate(brute_force.make_edge_case_points(seed=1))
]
# The batches overlap, so some arrivals are delivered twice.
ARRIVAL_BATCHES = [
    [
        *ARRIVALS[:200],
        (-1000, START_TIME, math.nan, 0.0),
        (-1001, START_TIME, None, 0.0),
    ],
    ARRIVALS[190:320],
    [*ARRIVALS[320:], *ARRIVALS[:5], ARRIVALS[-1]],
]
FEED = [
    (
        3 * i,
        (1, 2, None)[i % 3],
        START_TIME + timedelta(hours=i * 37 % 60),
        int(item) if i % 40 else None,
    )
    for i, item in enumerate(np.random.default_rng(0).zipf(1.5, 900))
]
FEED_BATCHES = [FEED[:5], FEED[5:600], FEED[600:]]
OCCURRENCES = [row for row in FEED if row[3] is not None]


def at_minute(n):
    return START_TIME + timedelta(minutes=n)


# The malformed lines are synthetic. Line 15 arrives late, and lines 11 and 20 are replayed.
LINE_BATCHES = [
    [
        (11, at_minute(0), "+7"),
        (10, at_minute(0), "5"),
        (11, at_minute(0), "+7"),
        (12, at_minute(0), "oops"),
    ],
    [
        (20, at_minute(1), "007"),
        (15, at_minute(2), " 5"),
        (30, at_minute(2), "9"),
        (31, at_minute(2), "7"),
    ],
    [(20, at_minute(1), "007"), (40, at_minute(3), None), (41, at_minute(3), "-1")],
]
EXPECTED_INGESTED_ROWS = [
    (1, 10, 5),
    (2, 11, 7),
    (3, 20, 7),
    (4, 15, 5),
    (5, 30, 9),
    (6, 31, 7),
    (7, 41, -1),
]


class StreamHarness:
    """Writes batches to a file stream source and runs a new job instance on each."""

    def __init__(self, spark, path):
        self.spark = spark
        self.inbox = str(path / "inbox")
        self.folder = str(path / "job")

    def deliver(self, table, batch):
        make_table_df(self.spark, table, batch).coalesce(2).write.mode(
            "append"
        ).parquet(self.inbox)
        return self.spark.readStream.schema(SCHEMAS[table]).parquet(self.inbox)

    def run(self, make_job, table, batches):
        """Process each batch with a new job instance and yield that job."""
        for batch in batches:
            job = make_job(self.folder)
            job.catch_up(self.deliver(table, batch))
            yield job

    def finish(self, make_job, table, batches):
        return list(self.run(make_job, table, batches))[-1]

    def backlog(self, table, batches):
        """Write all batches up front and return a stream that reads one per micro-batch."""
        for batch in batches:
            make_table_df(self.spark, table, batch).coalesce(1).write.parquet(
                self.inbox, "append"
            )
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxFilesPerTrigger", 1).parquet(self.inbox)


def delete_last_commits(root_dir):
    """Delete the last commit of each checkpoint under ``root_dir`` to simulate a pre-commit crash."""
    for commits_dir in Path(root_dir).rglob("_checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def snapshot_parquet_files(root_dir):
    return {path: path.read_bytes() for path in Path(root_dir).rglob("*.parquet")}


def read_state_store(job):
    return job.spark.read.format("statestore").load(f"{job.folder}/_checkpoint")


def query_stored_table(sql, table_path):
    """Query a table's Parquet files with DuckDB, independently of Spark, and return sorted rows."""
    with duckdb.connect() as connection:
        return sorted(
            connection.sql(sql.format(f"'{table_path}/**/*.parquet'")).fetchall()
        )
