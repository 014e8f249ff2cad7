"""DuckDB reference SQL for the clustering queries that have a uniquely defined result."""

from pointstream.queries import definitions_sql as sql
from pointstream.queries.definitions_sql import (
    ARRIVALS,
    DIST_SQ,
    POINTS,
    VALID_COORDINATES,
)

_NEIGHBOR_COUNTS = sql.neighbor_counts(POINTS, "1e0")
_TWO_ROUND_CTES = f"""
    WITH grouped AS (
        SELECT ceil(sqrt(count(*) OVER () / 32))::BIGINT AS l,
               (point_id % l + l) % l AS g, point_id, x, y
        FROM {POINTS}),
    coreset AS MATERIALIZED {sql.farthest_first("grouped", "32")},
    centers AS MATERIALIZED {sql.farthest_first("(SELECT * REPLACE (0 AS g) FROM coreset)", "32")},
    assigned AS MATERIALIZED {sql.nearest_centers(POINTS, "centers", "center_rank")}"""

FARTHEST_FIRST_CENTERS = f"SELECT * EXCLUDE (g) FROM {sql.farthest_first(POINTS, '32')}"

KCENTER_CORESET = (
    f"{_TWO_ROUND_CTES} SELECT g AS group_id, center_rank, point_id, x, y FROM coreset"
)

KCENTER_CENTERS = f"""{_TWO_ROUND_CTES}
    SELECT center_rank, centers.point_id, x, y, count(*) AS n_points,
           sqrt(max(dist_sq)) AS radius, avg(sqrt(dist_sq)) AS mean_distance
    FROM centers JOIN assigned USING (center_rank) GROUP BY ALL"""

NEAREST_CENTER_DISTANCE = f"{_TWO_ROUND_CTES} SELECT * EXCLUDE (g) FROM assigned"

KCENTER_OUTLIERS = f"""{_TWO_ROUND_CTES},
    measured AS (SELECT *, (SELECT sqrt(max(dist_sq)) FROM assigned) AS d FROM {POINTS})
    SELECT sum(size)::BIGINT AS n_points, (SELECT max(d) FROM measured) AS radius,
           {sql.class_counts("50")}
    FROM {sql.cell_block_counts("measured", "d")}"""

KCENTER_EXACT_OUTLIERS = f"""{_TWO_ROUND_CTES},
    measured AS (SELECT *, (SELECT max(dist_sq) FROM assigned) AS s FROM {POINTS})
    SELECT a.point_id, a.x, a.y, count(*) AS n_neighbors, sqrt(a.s) AS radius
    FROM measured a JOIN {POINTS} b ON {DIST_SQ} <= a.s GROUP BY ALL HAVING n_neighbors <= 50"""

KCENTER_MODEL_SCORING = f"""{_TWO_ROUND_CTES},
    arrivals AS (SELECT arrival_id AS point_id, x, y FROM {ARRIVALS})
    SELECT point_id AS arrival_id, center_rank, dist_sq, dist_sq > reach AS is_novel
    FROM {sql.nearest_centers("arrivals", "centers", "center_rank")}
    JOIN (SELECT center_rank, max(dist_sq) AS reach FROM assigned GROUP BY ALL)
    USING (center_rank)"""

KCENTER_SWEEP = f"""
    WITH factors AS (
        SELECT *, unnest([1, 4]) AS l_factor
        FROM (SELECT point_id, x, y, ceil(sqrt(count(*) OVER () / 64))::BIGINT AS base
              FROM {POINTS})),
    grouped AS (
        SELECT l_factor * base AS l, [l_factor, l, (point_id % l + l) % l] AS g, point_id, x, y
        FROM factors),
    coresets AS MATERIALIZED (
        SELECT [g[1], g[2], k] AS g, k, point_id, x, y
        FROM (SELECT *, unnest([8, 16, 32, 64]) AS k FROM {sql.farthest_first("grouped", "64")})
        WHERE center_rank <= k),
    radii AS MATERIALIZED (
        SELECT g, sqrt(max(dist_sq)) AS d
        FROM {sql.nearest_centers(POINTS, sql.farthest_first("coresets", "k"), "center_rank")} GROUP BY g),
    measured AS (SELECT radii.g, d, x, y FROM radii, {POINTS} WHERE d > 0)
    SELECT g[3] AS k, g[1] AS l_factor, g[2] AS n_groups, d AS radius, n_sure, n_uncertain
    FROM radii LEFT JOIN (
        SELECT g, {sql.class_counts("50")} FROM {sql.cell_block_counts("measured", "d")} GROUP BY g)
    USING (g)"""

KCENTER_PER_SET = f"""
    WITH members AS (
        SELECT set_id AS g, k, point_id, x, y FROM plane_points JOIN point_sets USING (set_id)
        WHERE {VALID_COORDINATES} AND k >= 1)
    SELECT g AS set_id, * EXCLUDE (g) FROM {sql.farthest_first("members", "k")}"""

KCENTER_WITHOUT_OUTLIERS = f"""
    WITH inliers AS MATERIALIZED (SELECT * FROM {_NEIGHBOR_COUNTS} WHERE n_neighbors > 5),
    centers AS MATERIALIZED {sql.farthest_first("inliers", "16")}
    SELECT center_rank, centers.point_id, x, y, count(*) AS n_points, sqrt(max(dist_sq)) AS radius
    FROM centers JOIN {sql.nearest_centers("inliers", "centers", "center_rank")} USING (center_rank)
    GROUP BY ALL"""

NEAREST_CENTER = f"""
    SELECT point_id, center_id, dist_sq
    FROM {POINTS} LEFT JOIN {sql.nearest_centers(POINTS, sql.center_sites("current"), "center_id")}
    USING (point_id)"""

CLUSTERING_RADIUS = f"""
    WITH centers AS (SELECT layout AS g, * FROM center_sites WHERE {VALID_COORDINATES}),
    farthest AS (
        SELECT g AS layout, sqrt(dist_sq) AS radius, point_id AS farthest_point_id
        FROM {sql.nearest_centers(POINTS, "centers", "center_id")}
        QUALIFY row_number() OVER (PARTITION BY g ORDER BY dist_sq DESC, point_id) = 1)
    SELECT * FROM (SELECT layout, count(*) FILTER ({VALID_COORDINATES}) AS n_centers
                   FROM center_sites GROUP BY ALL)
    LEFT JOIN farthest USING (layout)"""

OUTLIERS_BY_CENTER = f"""
    SELECT center_id, count(point_id) AS n_points,
           count(*) FILTER (n_neighbors <= 5) AS n_outliers, sqrt(max(dist_sq)) AS radius,
           sqrt(max(dist_sq) FILTER (n_neighbors > 5)) AS inlier_radius
    FROM ({NEAREST_CENTER}) JOIN {_NEIGHBOR_COUNTS} USING (point_id)
    RIGHT JOIN {sql.center_sites("current")} USING (center_id) GROUP BY center_id"""

EXTEND_CENTER_LAYOUT = f"""
    WITH served AS (
        SELECT * FROM {POINTS}
        LEFT JOIN {sql.nearest_centers(POINTS, sql.center_sites("regional"), "center_id")} USING (g, point_id))
    SELECT * EXCLUDE (g)
    FROM {sql.farthest_first("served", "16", "coalesce(dist_sq, 'inf'::DOUBLE)")}"""
