"""Streaming jobs that compute cluster centers and per-center load from arriving points."""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pointstream.arguments import require_at_least
from pointstream.functions.geometry import is_valid_point
from pointstream.operators import sketch
from pointstream.operators.nearest import nearest_center
from pointstream.plans.checkpoints import materialize
from pointstream.streaming.job import ArrivalJob, FileSinkJob

LOAD_SCHEMA = "observed_date date, center_id bigint, n_points bigint, radius double"

_SKETCH_STATE_SCHEMA = f"version bigint, squares array<struct<{sketch.SKETCH_SCHEMA}>>"
_DAY_CENTER_KEYS = ("observed_date", "center_id")


class RunningCenters(FileSinkJob):
    """Maintain ``k`` centers and a radius covering all points so far, using a fixed-size sketch.

    Each task builds a sketch of its partition, and these are merged into the sketch in Spark's
    state store. Each batch appends the centers as a new ``version``.
    """

    table, schema = "centers", f"version bigint, {sketch.CENTER_SCHEMA}"

    def __init__(self, spark: SparkSession, folder: str, k: int):
        require_at_least(1, k=k)
        super().__init__(spark, folder, k=k)
        self.k = k

    def prepare(self, stream: DataFrame) -> DataFrame:
        sketches = sketch.build_partition_sketches(
            stream.where(is_valid_point()), self.k
        )
        grouped = sketches.selectExpr("*", "0 AS stream").groupBy("stream")
        merge_fn = partial(_merge_sketches, k=self.k)
        return grouped.applyInPandasWithState(
            merge_fn,
            self.schema,
            _SKETCH_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )

    def result(self) -> DataFrame:
        versions = self.appended()
        latest_version = versions.select(F.max("version")).scalar()
        return versions.where(col("version") == latest_version).drop("version")


def _merge_sketches(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, k: int
) -> Iterator[pd.DataFrame]:
    version, state_rows = state.getOption or (0, [])
    sketches = chain(
        [pd.DataFrame(map(tuple, state_rows), columns=sketch.SKETCH_COLUMNS)], batches
    )
    for merged in sketch.merge_sketches(sketches, k):
        state.update((version + 1, list(merged.itertuples(index=False, name=None))))
        yield sketch.sketch_centers(merged, k).assign(version=version + 1)


class DailyCenterLoad(ArrivalJob):
    """Aggregate the arrival count and covering radius by day and nearest center.

    The ``load`` table stores per-batch aggregates, so late rows count toward their observation
    date. Resuming with different centers raises an error, as it would mix incompatible aggregates.
    """

    def __init__(self, centers: DataFrame, folder: str):
        (fingerprint,) = centers.selectExpr(
            "bit_xor(xxhash64(center_id, x, y))"
        ).first()
        super().__init__(centers.sparkSession, folder, centers=fingerprint)
        self.centers, self.load = centers, self._table("load", LOAD_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrivals = super().prepare(stream.where("observed_at IS NOT NULL"))
        return arrivals.selectExpr(
            "arrival_id", "date(observed_at) AS observed_date", "x", "y"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        assigned = nearest_center(
            materialize(batch), self.centers, keep=["observed_date"]
        )
        assigned = assigned.where("center_id IS NOT NULL")
        batch_load = assigned.groupBy(*_DAY_CENTER_KEYS).agg(
            expr("count(*) AS n_points"), expr("sqrt(max(dist_sq)) AS radius")
        )
        self.load.write(batch_load, batch_id)

    def result(self) -> DataFrame:
        grouped = self.load.read().groupBy(*_DAY_CENTER_KEYS)
        return grouped.agg(
            expr("sum(n_points) AS n_points"), expr("max(radius) AS radius")
        )
