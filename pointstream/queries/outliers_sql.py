"""DuckDB reference queries for the outlier analyses."""

from pointstream.queries import definitions_sql as sql
from pointstream.queries.definitions_sql import DIST_SQ, POINTS, VALID_COORDINATES

_POINTS_WITH_NEIGHBOR_COUNTS = sql.neighbor_counts(POINTS, "1e0")
_OUTLIERS = f"(SELECT * FROM {_POINTS_WITH_NEIGHBOR_COUNTS} WHERE n_neighbors <= 5)"
_CLASSIFIED_CELLS = f"(SELECT *, {sql.cell_class('5')} AS cell_class FROM {sql.cell_block_counts(POINTS, '1e0')})"
_VALID_D_CONDITION = "isfinite(d) AND d BETWEEN 1e-3 AND 1e9"
_SET_POINTS = f"""(
    SELECT set_id AS g, point_id, x, y, d FROM plane_points JOIN point_sets USING (set_id)
    WHERE {VALID_COORDINATES} AND {_VALID_D_CONDITION})"""

COUNT_POINTS = f"SELECT count(*) AS n_points FROM {POINTS}"

ASSIGN_CELLS = (
    f"SELECT point_id, cell_i, cell_j FROM {sql.with_cell_indices(POINTS, '1e-1')}"
)

CELL_COUNTS = f"SELECT * EXCLUDE (g) FROM {sql.cells(POINTS, '4e0')}"

CELL_NEIGHBORHOODS = f"SELECT * EXCLUDE (g) FROM {sql.cell_block_counts(POINTS, '1e0')}"

CLASSIFY_CELLS = f"SELECT * EXCLUDE (g) FROM {_CLASSIFIED_CELLS}"

APPROX_OUTLIERS = f"SELECT {sql.class_counts('5')} FROM {_CLASSIFIED_CELLS}"

APPROX_OUTLIER_POINTS = f"""
    SELECT point_id, x, y, cell_class
    FROM {sql.with_cell_indices(POINTS, "1e0")} JOIN {_CLASSIFIED_CELLS} USING (cell_i, cell_j)
    WHERE cell_class != 'inlier'"""

APPROX_OUTLIER_SWEEP = f"""
    WITH repeated AS (
        SELECT unnest([0.25, 0.5, 1, 2, 4, 8]::DOUBLE[]) AS g, x, y FROM {POINTS})
    SELECT g AS d, m, count(*) AS n_cells, {sql.class_counts("m")}
    FROM (SELECT *, unnest([3, 5, 10, 20]::BIGINT[]) AS m FROM {sql.cell_block_counts("repeated", "g")})
    GROUP BY ALL"""

SMALLEST_CELLS = f"""
    SELECT row_number() OVER (ORDER BY size, cell_i, cell_j) AS rank, cell_i, cell_j, size
    FROM {sql.cells(POINTS, "1e0")} QUALIFY rank <= 8"""

FREQUENT_CELLS = f"""
    SELECT cell_i, cell_j, sum(n)::BIGINT AS size, sum(n) / ({COUNT_POINTS}) AS share,
           count(*) AS n_locations, max(n) AS top_location_size
    FROM (SELECT cell_i, cell_j, x, y, count(*) AS n
          FROM {sql.with_cell_indices(POINTS, "1e0")} GROUP BY ALL)
    GROUP BY cell_i, cell_j HAVING share > 5e-4"""

EXACT_OUTLIERS = f"SELECT * EXCLUDE (g) FROM {_OUTLIERS}"

EXACT_OUTLIER_COUNT = f"SELECT count(*) AS n_outliers FROM {_OUTLIERS}"

TOP_OUTLIERS = f"""
    SELECT row_number() OVER (ORDER BY n_neighbors, point_id) AS rank, * EXCLUDE (g)
    FROM {_OUTLIERS} QUALIFY rank <= 8"""

EXACT_OUTLIER_SWEEP = f"""
    WITH repeated AS (
        SELECT unnest([0.5, 1, 2, 4]::DOUBLE[]) AS g, point_id, x, y FROM {POINTS})
    SELECT g AS d, m, count(*) FILTER (n_neighbors <= m) AS n_outliers
    FROM (SELECT *, unnest(range(1, 11)) AS m FROM {sql.neighbor_counts("repeated", "g")})
    GROUP BY ALL"""

GRID_CLASS_ACCURACY = f"""
    SELECT cell_class, count(DISTINCT (cell_i, cell_j)) FILTER (size > 0) AS n_cells,
           count(point_id) AS n_points, count(*) FILTER (n_neighbors <= 5) AS n_outliers,
           n_outliers / nullif(n_points, 0) AS outlier_share
    FROM {sql.with_cell_indices(_POINTS_WITH_NEIGHBOR_COUNTS, "1e0")} JOIN {_CLASSIFIED_CELLS} USING (cell_i, cell_j)
    RIGHT JOIN (SELECT unnest(['sure', 'uncertain', 'inlier']) AS cell_class) USING (cell_class)
    GROUP BY cell_class"""

NEIGHBOR_COUNTS = f"SELECT point_id, n_neighbors FROM {_POINTS_WITH_NEIGHBOR_COUNTS}"

NEIGHBOR_PAIRS = f"""
    WITH places AS (SELECT g, x, y, min(point_id) AS id, count(*) AS n FROM {POINTS} GROUP BY ALL)
    SELECT a.id AS id_a, b.id AS id_b, {DIST_SQ} AS dist_sq,
           if(a.id = b.id, a.n * (a.n - 1) // 2, a.n * b.n) AS n_pairs
    FROM {sql.pairs("places", "places", "0.25e0")}
    WHERE a.id <= b.id AND n_pairs > 0"""

OUTLIER_DISTANCE_SCORES = f"""
    WITH close AS MATERIALIZED (
        SELECT a.point_id, sqrt(min({DIST_SQ}, 6)[6]) AS score
        FROM {sql.pairs(POINTS, POINTS, "2e0")} GROUP BY ALL HAVING count(*) > 5)
    SELECT * FROM close
    UNION ALL
    SELECT a.point_id, sqrt(min({DIST_SQ}, 6)[6])
    FROM (SELECT * FROM {POINTS} ANTI JOIN close USING (point_id)) a, {POINTS} b GROUP BY ALL"""

OUTLIER_GROUPS = f"""
    WITH RECURSIVE lonely AS MATERIALIZED {_OUTLIERS},
    links AS MATERIALIZED (
        SELECT a.point_id AS here, b.point_id AS there FROM {sql.pairs("lonely", "lonely", "1e0")}),
    reached(point_id, origin) AS (
        SELECT point_id, point_id FROM lonely
        UNION
        SELECT there, origin FROM reached JOIN links ON here = point_id WHERE origin < there)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT point_id, min(origin) AS group_id FROM reached GROUP BY ALL)"""

DENSE_REGIONS = f"""
    WITH RECURSIVE dense AS MATERIALIZED (
        SELECT cell_i, cell_j, row_number() OVER (ORDER BY cell_i, cell_j) AS cell
        FROM {_CLASSIFIED_CELLS} WHERE cell_class = 'inlier'),
    links AS MATERIALIZED (
        SELECT a.cell AS here, b.cell AS there
        FROM (SELECT *, cell_i + unnest([-1, 0, 1]) AS beside FROM dense) a
        JOIN dense b ON b.cell_i = beside AND abs(a.cell_j - b.cell_j) <= 1),
    reached(cell, origin) AS (
        SELECT here, here FROM links GROUP BY here HAVING min(there) = here
        UNION
        SELECT there, origin FROM reached JOIN links ON here = cell WHERE origin < there)
    SELECT arg_min(cell_i, cell) AS cell_i, arg_min(cell_j, cell) AS cell_j,
           count(DISTINCT cell) AS n_cells, count(*) AS n_points,
           min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
    FROM {sql.with_cell_indices(POINTS, "1e0")} JOIN dense USING (cell_i, cell_j)
    JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY ALL) USING (cell)
    GROUP BY region"""

PEEL_OUTLIERS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT a.point_id, b.point_id AS other FROM {sql.pairs(POINTS, POINTS, "1e0")}),
    present(point_id, round_no, n_neighbors) AS (
        SELECT point_id, 1::BIGINT, count(*) FROM links GROUP BY ALL
        UNION ALL
        SELECT point_id, round_no + 1, n_neighbors - coalesce(lost, 0)
        FROM present LEFT JOIN (
            SELECT links.point_id, count(*) AS lost
            FROM links JOIN present ON other = present.point_id
            WHERE n_neighbors <= 5 GROUP BY ALL) USING (point_id)
        WHERE n_neighbors > 5 AND (SELECT min(n_neighbors) FROM present) <= 5)
    SELECT * FROM present WHERE n_neighbors <= 5"""

OUTLIER_COUNTS_PER_SET = f"""
    WITH sets AS (SELECT set_id AS g, m, {_VALID_D_CONDITION} AND m >= 0 AS ok FROM point_sets),
    sizes AS (SELECT set_id AS g, count(*) AS n FROM plane_points WHERE {VALID_COORDINATES} GROUP BY ALL),
    exact AS (
        SELECT g, count(*) FILTER (n_neighbors <= m) AS n_outliers
        FROM {sql.neighbor_counts(_SET_POINTS, "d")} JOIN sets USING (g) GROUP BY ALL),
    approximate AS (
        SELECT g, {sql.class_counts("m")}
        FROM {sql.cell_block_counts(_SET_POINTS, "d")} JOIN sets USING (g) GROUP BY ALL)
    SELECT g AS set_id, coalesce(n, 0) AS n_points,
           if(ok, coalesce(n_outliers, 0), NULL) AS n_outliers,
           if(ok, coalesce(n_sure, 0), NULL) AS n_sure,
           if(ok, coalesce(n_uncertain, 0), NULL) AS n_uncertain
    FROM sets LEFT JOIN sizes USING (g) LEFT JOIN exact USING (g) LEFT JOIN approximate USING (g)"""

TOP_OUTLIERS_PER_SET = f"""
    SELECT set_id, row_number() OVER (PARTITION BY g ORDER BY n_neighbors, point_id) AS rank,
           point_id, x, y, n_neighbors
    FROM {sql.neighbor_counts(_SET_POINTS, "d")} JOIN point_sets ON set_id = g
    WHERE n_neighbors <= m QUALIFY rank <= k"""

SMALLEST_CELLS_PER_SET = f"""
    SELECT set_id, row_number() OVER (PARTITION BY g ORDER BY size, cell_i, cell_j) AS rank,
           cell_i, cell_j, size
    FROM {sql.cells(_SET_POINTS, "d")} JOIN point_sets ON set_id = g QUALIFY rank <= k"""
