"""DuckDB reference queries for parsing and validation."""

from pointstream.queries.definitions_sql import (
    POINT_LINES,
    DEDUPLICATED_ITEMS,
    VALID_COORDINATES,
)

PARSE_POINTS = f"SELECT line_id, x, y FROM {POINT_LINES} WHERE {VALID_COORDINATES}"

PARSE_ITEMS = f"SELECT line_id, batch_time, item FROM {DEDUPLICATED_ITEMS}"

VALIDATE_POINT_FILES = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (blank) AS n_blank,
           count(*) FILTER (NOT blank AND raw_line NOT LIKE '%,%') AS n_short,
           count(*) FILTER (raw_line LIKE '%,%' AND x + y IS NULL) AS n_not_number,
           count(*) FILTER (x + y IS NOT NULL AND NOT ({VALID_COORDINATES})) AS n_out_of_range,
           count(*) FILTER ({VALID_COORDINATES}) AS n_points,
           n_short + n_not_number + n_out_of_range = 0 AS passes
    FROM {POINT_LINES} GROUP BY file_name"""
