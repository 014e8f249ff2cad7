"""Test the streaming point jobs against batch results over all points received so far."""

import re
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from pointstream.operators import density, sketch
from pointstream.plans import tiles
from pointstream.streaming import centers, outliers
from tests import brute_force
from tests.streams import (
    ARRIVAL_BATCHES,
    ARRIVALS,
    BASE_POINTS,
    START_TIME,
    query_stored_table,
    read_state_store,
)
from tests.support import make_points_df, rows, make_table_df


@pytest.mark.parametrize(
    ("make_job", "table"),
    [
        (outliers.RunningGrid, "grid"),
        (outliers.ArrivalClassifier, "base"),
        (outliers.RunningOutliers, "locations"),
    ],
)
def test_large_localized_batch_prunes_most_stored_files(
    spark, rehearsal, monkeypatch, make_job, table, uncoalesced
):
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    base_df = spark.range(20_000).selectExpr(
        "id point_id", "id % 200 * 20D x", "id DIV 200 * 40D y"
    )
    job = make_job(base_df, rehearsal.folder, 1.0, 5)
    stored_files = list(Path(job.folder, table).glob("*/*.parquet"))

    filters = []
    zones_around = tiles.Tiling.zones_around

    def spy_zones_around(tiling, batch):
        filters.append(zones_around(tiling, batch))
        return filters[-1]

    monkeypatch.setattr(tiles.Tiling, "zones_around", spy_zones_around)
    batch = [
        (i, START_TIME, 1000 + i % 110 * 1.5, 2000 + i // 110 * 1.5)
        for i in range(12_000)
    ]
    job.catch_up(rehearsal.deliver("point_arrivals", batch))

    bounds = np.array(re.findall(r"(\d+)L", filters[0]), np.int64).reshape(-1, 2)
    zones_per_file = [pq.read_table(path)["zone"].to_numpy() for path in stored_files]
    overlaps = [
        ((bounds[:, 0] <= zones.max()) & (zones.min() <= bounds[:, 1])).any()
        for zones in zones_per_file
    ]
    assert len(stored_files) == 8 and 1 <= sum(overlaps) <= 3


def test_running_grid_matches_brute_force(spark, rehearsal, either_size):
    job = rehearsal.finish(
        lambda output_dir: outliers.RunningGrid(
            make_points_df(spark, BASE_POINTS), output_dir, 1.0, 5
        ),
        "point_arrivals",
        ARRIVAL_BATCHES,
    )
    arrival_counts = Counter(brute_force.cell(x, y, 1.0) for *_, x, y in ARRIVALS)
    cells = brute_force.grid(
        BASE_POINTS + [(key, x, y) for key, _, x, y in ARRIVALS], 1.0, 5
    )
    assert rows(job.result()) == [
        (i, j, size, arrival_counts[i, j], label) for i, j, size, *_, label in cells
    ]


def test_arrivals_are_classified_against_base_points_only(
    spark, rehearsal, either_size, monkeypatch
):
    monkeypatch.setattr(density, "MAX_BOX_LOCATIONS", 30)
    job = rehearsal.finish(
        lambda output_dir: outliers.ArrivalClassifier(
            make_points_df(spark, BASE_POINTS), output_dir, 1.0, 5
        ),
        "point_arrivals",
        ARRIVAL_BATCHES,
    )
    counts = 1 + (brute_force.squared_distances(ARRIVALS, BASE_POINTS) <= 1).sum(axis=1)
    expected = [
        (row[0], n <= 5, n if n <= 5 else None) for row, n in zip(ARRIVALS, counts)
    ]
    assert rows(job.result()) == sorted(expected)


def test_running_outliers_match_brute_force_after_each_batch(
    spark, rehearsal, either_size
):
    seen = {(("base", key), x, y) for key, x, y in BASE_POINTS}
    jobs = rehearsal.run(
        lambda output_dir: outliers.RunningOutliers(
            make_points_df(spark, BASE_POINTS), output_dir, 1.0, 5
        ),
        "point_arrivals",
        ARRIVAL_BATCHES,
    )
    for batch, job in zip(ARRIVAL_BATCHES, jobs):
        seen |= {(("arrival", key), x, y) for key, _, x, y in batch if key > -1000}
        expected = sorted(
            (*key, n) for key, n in brute_force.outliers(list(seen), 1.0, 5).items()
        )
        assert rows(job.result(), "origin", "id", "n_neighbors") == expected
    current_outliers_sql = (
        "SELECT origin, id, max(n_neighbors) AS n FROM {} GROUP BY ALL HAVING n <= 5"
    )
    assert query_stored_table(current_outliers_sql, job.outliers.folder) == expected


@pytest.mark.parametrize(
    "base", [[], BASE_POINTS + BASE_POINTS[::3]], ids=["empty", "repeated"]
)
def test_initial_outliers_are_computed_once(spark, rehearsal, monkeypatch, base):
    row_counter = spark.sparkContext.accumulator(0)
    exact_outliers = outliers.exact_outliers

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def spy_exact_outliers(*args):
        outliers_df = exact_outliers(*args)
        return outliers_df.mapInArrow(count_rows, outliers_df.schema)

    monkeypatch.setattr(outliers, "exact_outliers", spy_exact_outliers)
    job = outliers.RunningOutliers(
        make_points_df(spark, base), rehearsal.folder, 1.0, 5
    )
    expected = rows(exact_outliers(make_points_df(spark, base), 1.0, 5))
    assert rows(job.outliers.read(), "id", "x", "y", "n_neighbors") == expected
    assert row_counter.value == len(expected)

    far_point = (1, None, 5e8, 5e8)
    job.catch_up(
        rehearsal.deliver(
            "point_arrivals", [far_point, far_point, (2, START_TIME, None, 0.0)]
        )
    )
    expected_after_batch = {
        ("arrival", 1, 5e8, 5e8, 1),
        *(("base", *row) for row in expected),
    }
    assert rows(job.result()) == sorted(expected_after_batch)


def test_windowed_outliers_count_neighbors_exactly_one_day_apart(
    spark, rehearsal, either_size
):
    job = rehearsal.finish(
        lambda output_dir: outliers.WindowedOutliers(spark, output_dir, 1.0, 5),
        "point_arrivals",
        ARRIVAL_BATCHES,
    )
    timestamped = [row for row in ARRIVALS if row[1]]
    hours = np.array(
        [(row[1] - START_TIME) / timedelta(hours=1) for row in timestamped]
    )
    is_neighbor = (brute_force.squared_distances(timestamped) <= 1) & (
        np.abs(hours[:, None] - hours) <= 24
    )
    assert rows(job.result()) == sorted(
        (*row[:2], n) for row, n in zip(timestamped, is_neighbor.sum(axis=1)) if n <= 5
    )


def test_all_locations_become_centers_when_fewer_than_k(spark, rehearsal):
    batches = [
        [(1, None, 0.0, -0.0), (2, None, 1e-9, 0.0)],
        [(3, None, -0.0, 0.0), (4, None, -1e9, 1e9)],
    ]
    job = rehearsal.finish(
        lambda output_dir: centers.RunningCenters(spark, output_dir, 5),
        "point_arrivals",
        batches,
    )
    assert rows(job.result(), "x", "y", "radius_bound") == [
        (-1e9, 1e9, 0),
        (0, 0, 0),
        (1e-9, 0, 0),
    ]


def test_sketch_is_bounded_and_independent_of_order_and_partitioning(spark, rehearsal):
    spiral = [(i, None, i * np.cos(i), i * np.sin(i)) for i in range(20_000)]
    batches = [spiral[15_000:], spiral[:50], spiral[50:15_000]]
    job = rehearsal.finish(
        partial(centers.RunningCenters, spark, k=2), "point_arrivals", batches
    )
    streaming_sketch = rows(
        read_state_store(job).selectExpr("inline(value.groupState.squares)")
    )
    repartitioned_df = make_table_df(spark, "point_arrivals", spiral).repartition(16)
    (batch_sketch,) = sketch.merge_sketches(
        [sketch.build_partition_sketches(repartitioned_df, 2).toPandas()], 2
    )
    assert streaming_sketch == sorted(batch_sketch.itertuples(index=False, name=None))
    assert len(streaming_sketch) <= 2 * sketch.SQUARES_PER_CENTER

    center_coords = rows(job.result(), "x", "y")
    radius_bound = job.result().first().radius_bound
    assert (
        brute_force.radius(spiral, center_coords)
        <= radius_bound
        <= 2 * brute_force.min_center_distance(center_coords)
    )
