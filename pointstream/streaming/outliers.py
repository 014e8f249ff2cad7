"""Incremental outlier detection on a stream of points.

Neighbor counts only increase, so a batch can only change stored classifications near its own
points, and only those changes are written. Stored rows are sorted by ``zone``, a tile's index on a
space-filling curve, so a batch of any size reads only the files for nearby zones. Stored points are
never shuffled unless a batch is too large to broadcast.

In an outliers table, a point's maximum ``n_neighbors`` is its current count, and a count above
``m`` retracts the outlier. In the grid table, a cell's current row is the one with the latest
``batch``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length
from pyspark.sql.types import StructType

from pointstream.arguments import require_at_least
from pointstream.functions.geometry import Ball
from pointstream.operators import density, grid
from pointstream.operators.outliers import exact_outliers
from pointstream.operators.proximity import locations, near_pairs, prune_dense_points
from pointstream.operators.tiled import point_tiling
from pointstream.plans.checkpoints import materialize, materialize_counted
from pointstream.plans.joins import lookup_join, union_all
from pointstream.plans.tiles import TILE_KEYS, Tiling
from pointstream.sinks.batch_tables import INITIAL_BATCH_ID, BatchTable, get_latest_rows
from pointstream.streaming.job import ArrivalJob

GRID_SCHEMA = "cell_i bigint, cell_j bigint, size bigint, n_arrived bigint, cell_class string, zone bigint"
LOCATIONS_SCHEMA = "x double, y double, weight bigint, zone bigint"
OUTLIERS_SCHEMA = (
    "origin string, id bigint, x double, y double, zone bigint, n_neighbors bigint"
)
VERDICTS_SCHEMA = "arrival_id bigint, is_outlier boolean, n_neighbors bigint"
OBSERVATIONS_SCHEMA = "arrival_id bigint, observed_at timestamp_ntz, x double, y double"

# An arrival can reclassify cells up to 3 away, and those depend on cells another 3 away.
_ZONE_TILING = Tiling(grid.CELL, bits=8, margin=6)
_PATCH_TILING = Tiling(grid.CELL, bits=4, margin=6)
_DENSITY_RANK_EXPR = "CASE cell_class WHEN 'sure' THEN 0 WHEN 'uncertain' THEN 1 WHEN 'inlier' THEN 2 END"


class OutlierJob(ArrivalJob):
    """Base class for jobs where an outlier has at most ``m`` points within distance ``d``."""

    def __init__(
        self, spark: SparkSession, folder: str, d: float, m: int, **settings: int
    ):
        require_at_least(0, m=m)
        self.d = d
        self.m = m
        self._zones = point_tiling(Ball.of(d))
        super().__init__(spark, folder, d=d, m=m, **settings)

    def _current(self, changes: DataFrame) -> DataFrame:
        """Return the current outliers, given change records from an outliers table."""
        by_point = changes.groupBy(*changes.drop("n_neighbors", "batch").columns)
        latest = by_point.agg(expr("max(n_neighbors) AS n_neighbors"))
        return latest.filter(f"n_neighbors <= {self.m}")

    def _publish(
        self,
        table: BatchTable,
        batch_id: int,
        new_pairs: DataFrame,
        existing_pairs: DataFrame,
    ) -> None:
        """Write new outliers and the updated neighbor counts of existing ones.

        Both inputs have one ``table`` row per added neighbor, with that neighbor's ``near_weight``.
        """
        *key_cols, _ = StructType.fromDDL(table.schema).names
        pairs = union_all(
            [new_pairs.selectExpr("*", "0L AS n_neighbors"), existing_pairs]
        )
        changes = (
            pairs.groupBy(*key_cols, expr("n_neighbors AS n_before"))
            .agg(expr("sum(near_weight) AS n_gained"))
            .selectExpr("*", "n_before + n_gained AS n_neighbors")
        )
        table.write(
            changes.filter(f"n_before > 0 OR n_neighbors <= {self.m}"), batch_id
        )


def _partition_by_zone(rows: DataFrame) -> DataFrame:
    """Range-partition and sort by zone so that zone filters can skip most files."""
    return rows.repartitionByRange("zone").sortWithinPartitions("zone")


class RunningGrid(OutlierJob):
    """Maintain the classified grid of the ``base`` points and all arrivals."""

    def __init__(self, base: DataFrame, folder: str, d: float, m: int):
        super().__init__(base.sparkSession, folder, d, m)
        self.grid = self._table("grid", GRID_SCHEMA)
        if not self.grid.holds(INITIAL_BATCH_ID):
            cells = grid.classified_grid(base, d, m).selectExpr("*", "0L AS n_arrived")
            self.grid.write(
                _partition_by_zone(_ZONE_TILING.with_zone(cells)), INITIAL_BATCH_ID
            )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_cells, n_cells = materialize_counted(grid.cell_counts(batch, self.d))
        existing_cells = self._around(batch_cells, n_cells, batch_id)
        merged = (
            union_all([existing_cells, batch_cells.selectExpr("*", "size AS added")])
            .groupBy(*grid.CELL)
            .agg(
                expr("sum(size) AS size"),
                expr("sum(coalesce(n_arrived, added)) AS n_arrived"),
                expr("count(added) > 0 AS grown"),
                expr(f"max({_DENSITY_RANK_EXPR}) AS old_density"),
            )
        )
        # Neighborhoods at the boundary of the loaded area may be undercounted, but a class can
        # only move toward 'inlier', so those cells are never falsely flagged as changed.
        classified = grid.classify_cells(grid.cell_neighborhoods(merged), self.m)
        changed = classified.filter(f"grown OR {_DENSITY_RANK_EXPR} > old_density")
        self.grid.write(_ZONE_TILING.with_zone(changed), batch_id)

    def result(self) -> DataFrame:
        return get_latest_rows(self.grid.read().drop("zone"), grid.CELL)

    def _around(self, batch_cells: DataFrame, n_cells: int, batch_id: int) -> DataFrame:
        candidates = self.grid.read(before=batch_id).filter(
            _ZONE_TILING.zones_around(batch_cells)
        )
        tiled = _PATCH_TILING.with_tile(candidates.drop("zone"))
        batch_tiles = _PATCH_TILING.copies(batch_cells).select(*TILE_KEYS)
        nearby = lookup_join(
            tiled, batch_tiles, TILE_KEYS, "left_semi", rows=4 * n_cells
        )
        return get_latest_rows(nearby.drop(*TILE_KEYS), grid.CELL)


class ArrivalClassifier(OutlierJob):
    """Classify each arrival as an outlier or inlier against the static ``base`` points only."""

    def __init__(self, base: DataFrame, folder: str, d: float, m: int):
        super().__init__(base.sparkSession, folder, d, m)
        self.base = self._table("base", f"{density.MEMBER_SCHEMA}, zone bigint")
        self.boxes = self._table("boxes", density.BOX_STATS_SCHEMA)
        self.verdicts = self._table("verdicts", VERDICTS_SCHEMA)
        if not self.base.holds(INITIAL_BATCH_ID):
            index = density.BoxIndex.build(locations(base), d)
            members = _partition_by_zone(self._zones.with_zone(index.members))
            BatchTable.write_together(
                INITIAL_BATCH_ID, (self.boxes, index.boxes), (self.base, members)
            )
        depth_counts = self.boxes.read().groupBy(length("path")).count().collect()
        self._boxes_per_split = [n_boxes for _, n_boxes in sorted(depth_counts)]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        arrivals, n_arrivals = materialize_counted(batch.select("arrival_id", "x", "y"))
        nearby = self.base.read_batch(INITIAL_BATCH_ID).filter(
            self._zones.zones_around(arrivals)
        )
        boxes = self.boxes.read_batch(INITIAL_BATCH_ID)
        index = density.BoxIndex(self.d, nearby, boxes, self._boxes_per_split)
        counts = index.count_near(
            arrivals.select("x", "y").distinct(), n_arrivals, enough=self.m
        )
        classified = (
            lookup_join(arrivals, counts, ["x", "y"], "left", rows=n_arrivals)
            .selectExpr("arrival_id", "1 + coalesce(n_neighbors, 0) AS n")
            .selectExpr("*", f"n <= {self.m} AS is_outlier")
            .selectExpr("*", "if(is_outlier, n, NULL) AS n_neighbors")
        )
        self.verdicts.write(classified, batch_id)

    def result(self) -> DataFrame:
        return self.verdicts.read().drop("batch")


class RunningOutliers(OutlierJob):
    """Maintain the exact outliers over the union of the ``base`` points and all arrivals."""

    def __init__(self, base: DataFrame, folder: str, d: float, m: int):
        super().__init__(base.sparkSession, folder, d, m)
        self.places = self._table("locations", LOCATIONS_SCHEMA)
        self.outliers = self._table("outliers", OUTLIERS_SCHEMA)
        if not self.outliers.holds(INITIAL_BATCH_ID):
            points = base.selectExpr("'base' AS origin", "point_id AS id", "x", "y")
            # Range partitioning reads its input twice; materialize to run the neighbor search once.
            base_outliers = materialize(
                self._zones.with_zone(exact_outliers(points, d, m))
            )
            BatchTable.write_together(
                INITIAL_BATCH_ID,
                (
                    self.places,
                    _partition_by_zone(self._zones.with_zone(locations(base))),
                ),
                (self.outliers, _partition_by_zone(base_outliers)),
            )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        points = batch.selectExpr("'arrival' AS origin", "arrival_id AS id", "x", "y")
        arrivals, n_arrivals = materialize_counted(self._zones.with_zone(points))
        zone_filter = self._zones.zones_around(arrivals)
        self.places.write(locations(arrivals, ["zone"]), batch_id)
        new_locations = self.places.read_batch(batch_id)
        nearby_locations = self.places.read().filter(zone_filter).drop("zone", "batch")
        existing_outliers = self._current(
            self.outliers.read(before=batch_id).filter(zone_filter)
        )
        candidates = prune_dense_points(arrivals, self.d, self.m, n_points=n_arrivals)
        self._publish(
            self.outliers,
            batch_id,
            near_pairs(candidates, nearby_locations, self.d, n_probes=n_arrivals),
            near_pairs(existing_outliers, new_locations, self.d, n_targets=n_arrivals),
        )

    def result(self) -> DataFrame:
        return self._current(self.outliers.read().drop("zone"))


class WindowedOutliers(OutlierJob):
    """Find arrivals with at most ``m`` arrivals within distance ``d`` and within ``hours`` of them.

    Time is bucketed into slots of that length and used as a third join dimension. All arrivals are
    retained, so arbitrarily late rows still count and retract any outliers they push above ``m``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, d: float, m: int, hours: int = 24
    ):
        require_at_least(1, hours=hours)
        super().__init__(spark, folder, d, m, hours=hours)
        self._span = f"INTERVAL {hours} HOURS"
        self.sightings = self._table("sightings", OBSERVATIONS_SCHEMA)
        self.outliers = self._table(
            "outliers", f"{OBSERVATIONS_SCHEMA}, n_neighbors bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream.filter("observed_at IS NOT NULL"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.sightings.write(batch, batch_id)
        arrivals = self._slotted(self.sightings.read_batch(batch_id))
        n_arrivals, min_ts, max_ts = arrivals.selectExpr(
            "count(*)",
            f"string(min(observed_at) - {self._span})",
            f"string(max(observed_at) + {self._span})",
        ).first()
        if not n_arrivals:
            return
        # Parquet statistics let the scan skip stored batches outside this time range.
        time_filter = (
            f"observed_at BETWEEN TIMESTAMP_NTZ '{min_ts}' AND TIMESTAMP_NTZ '{max_ts}'"
        )
        observations = self._slotted(
            self.sightings.read().filter(time_filter).drop("batch")
        )
        existing_outliers = self._slotted(
            self._current(self.outliers.read(before=batch_id).filter(time_filter))
        )
        candidates = prune_dense_points(arrivals, self.d, self.m, ["slot"], n_arrivals)
        self._publish(
            self.outliers,
            batch_id,
            self._pairs(candidates, observations, n_probes=3 * n_arrivals),
            self._pairs(existing_outliers, arrivals, n_targets=n_arrivals),
        )

    def result(self) -> DataFrame:
        return self._current(self.outliers.read().drop("x", "y"))

    def _slotted(self, arrivals: DataFrame) -> DataFrame:
        elapsed_expr = "observed_at - TIMESTAMP_NTZ '0001-01-01 00:00:00'"
        return arrivals.selectExpr("*", f"({elapsed_expr}) DIV {self._span} AS slot")

    def _pairs(self, probes: DataFrame, targets: DataFrame, **size: int) -> DataFrame:
        exploded_probes = probes.withColumn(
            "slot", expr("explode(sequence(slot - 1, slot + 1))")
        )
        weighted_targets = targets.selectExpr("*", "1L AS weight")
        pairs = near_pairs(exploded_probes, weighted_targets, self.d, ["slot"], **size)
        return pairs.filter(f"abs(observed_at - near_observed_at) <= {self._span}")
