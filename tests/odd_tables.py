"""Small synthetic input tables covering nulls, duplicates and extreme values."""

import math
import random
from datetime import datetime, timedelta

from tests import brute_force
from tests.support import make_table_df

INVALID_COORDINATES = [(None, 0.0), (0.0, math.nan), (math.inf, 0.0), (0.0, -1e9 - 1)]
MALFORMED_LINES = [None, "", "\t", "x,y", "1e400,0", "1.5", "9" * 30]


def write_edge_case_tables(spark, output_dir):
    for name, records in {**_make_point_tables(), **_make_item_tables()}.items():
        make_table_df(spark, name, records).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )


def _make_timestamp(index):
    """Return a timestamp shortly before or after the Unix epoch, or None for every 29th index."""
    return (
        datetime(1969, 12, 30) + timedelta(hours=index * 7 % 100)
        if index % 29
        else None
    )


def _make_point_tables():
    points = brute_force.make_edge_case_points() + [
        (-(2**63) + i, *xy) for i, xy in enumerate(INVALID_COORDINATES)
    ]
    arrivals = [
        (point_id, _make_timestamp(i), x, y)
        for i, (point_id, x, y) in enumerate(points)
    ]
    sites = [(0.0, 0.0), (0.0, -0.0), (12.0, -12.0), *INVALID_COORDINATES]
    lines = [f"{x},{y}" for _, x, y in points] + MALFORMED_LINES
    return {
        "plane_points": [(point_id, None, x, y) for point_id, x, y in points],
        "point_arrivals": arrivals + arrivals[::7],
        "point_lines": [(i, f"{i % 3}.csv", line) for i, line in enumerate(lines)],
        "point_sets": [],
        "center_sites": [(i, "regional", *xy) for i, xy in enumerate(sites)],
    }


def _make_item_tables():
    rng = random.Random(0)
    boundary_values = [None, 0, -1, 2**53, 2**53 + 1, 2**63 - 1, -(2**63)]
    values = [
        (
            rng.choice(boundary_values)
            if rng.random() < 0.3
            else int(rng.paretovariate(0.6))
        )
        for _ in range(9000)
    ]
    channels = [
        (1, None, 0.02, 0.01, 0.1),
        (2, "", 1.0, 0.5, 0.5),
        (3, "", 1e-9, 1e-10, 0.9),
        (4, "", math.nan, 0.1, 0.1),
        (5, "", 0.1, None, 0.1),
    ]
    channel_ids = [1, 1, 1, 2, 3, 4, 5, 6, None]
    texts = [
        rng.choice(MALFORMED_LINES) if value is None else f" {value:+}"
        for value in values
    ]
    lines = [
        (i - 99, datetime(1970, 1, 1, 0, i * i % 7), text)
        for i, text in enumerate(texts)
    ]
    return {
        "item_feed": [
            (2**63 - 1 - 3 * i, rng.choice(channel_ids), _make_timestamp(i), value)
            for i, value in enumerate(values)
        ],
        "item_lines": lines + lines[::5],
        "item_channels": channels,
    }
