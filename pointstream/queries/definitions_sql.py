"""Reference definitions for the analyses, written as straightforward DuckDB subqueries.

Input relations are table names or parenthesized subqueries. Column ``g`` is a grouping key that
separates independent problem instances.
"""

from pointstream.functions.draws import XXH64_PRIMES, hash_keys

# Parquet statistics ignore NaN, so a range check alone may be optimized away.
VALID_COORDINATES = "isfinite(x + y) AND abs(x) <= 1e9 AND abs(y) <= 1e9"
POINTS = f"(SELECT 0 AS g, point_id, x, y FROM plane_points WHERE {VALID_COORDINATES})"
ARRIVALS = f"(SELECT DISTINCT * FROM point_arrivals WHERE {VALID_COORDINATES})"
ITEMS = "(SELECT * FROM item_feed WHERE item IS NOT NULL)"
DIST_SQ = "((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"

_TRIM_CHARS = "' ' || chr(9)"


def _parse_double(field: str) -> str:
    text = f"""trim(regexp_replace({field}, '(?s)^"(.*)"$', '\\1'), {_TRIM_CHARS})"""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}')
                    THEN coalesce(try_cast({text} AS DOUBLE), 'inf'::DOUBLE) END"""


POINT_LINES = f"""(
    SELECT *, coalesce(trim(raw_line, {_TRIM_CHARS}), '') = '' AS blank,
           {_parse_double("split_part(raw_line, ',', 1)")} AS x,
           {_parse_double("split_part(raw_line, ',', 2)")} AS y
    FROM point_lines)"""

FILE_POINTS = f"(SELECT 0 AS g, line_id AS point_id, x, y FROM {POINT_LINES} WHERE {VALID_COORDINATES})"

RECEIVED_ITEMS = f"""(
    SELECT line_id, batch_time, try_cast(trim(raw_line, {_TRIM_CHARS}) AS BIGINT) AS item
    FROM item_lines
    WHERE regexp_full_match(trim(raw_line, {_TRIM_CHARS}), '[+-]?[0-9]+') AND item IS NOT NULL)"""

DEDUPLICATED_ITEMS = f"""(
    SELECT row_number() OVER (ORDER BY batch_time, line_id) AS pos, *
    FROM (SELECT DISTINCT * FROM {RECEIVED_ITEMS}))"""


def with_random_draw(rows: str, seed: int, purpose: str, key: str) -> str:
    """Add a uniform ``draw`` by hashing the bigint ``key`` as the last step of an XXH64 chain."""
    p1, p2, p3, p4, p5 = XXH64_PRIMES

    def to_uint64(value: int) -> str:
        return f"{value % 2**64}::UHUGEINT"

    def rotate_left(bits: int) -> str:
        return f"(draw << {to_uint64(bits)}) | (draw >> {to_uint64(64 - bits)})"

    def xor_shift(bits: int) -> str:
        return f"xor(draw, draw >> {to_uint64(bits)})"

    steps = (
        f"draw * {to_uint64(p2)}",
        rotate_left(31),
        f"xor(draw * {to_uint64(p1)}, {to_uint64(hash_keys(seed, purpose) + p5 + 8)})",
        rotate_left(27),
        f"draw * {to_uint64(p1)} + {to_uint64(p4)}",
        f"{xor_shift(33)} * {to_uint64(p2)}",
        f"{xor_shift(29)} * {to_uint64(p3)}",
        f"{xor_shift(32)} >> {to_uint64(11)}",
    )
    rows = f"(SELECT *, ({key}::HUGEINT & {2**64 - 1})::UHUGEINT AS draw FROM {rows})"
    for step in steps:
        rows = f"(SELECT * REPLACE (({step}) & {to_uint64(-1)} AS draw) FROM {rows})"
    return f"(SELECT * REPLACE (draw::BIGINT / {2**53}::DOUBLE AS draw) FROM {rows})"


def sticky_table(items: str, seed: int, rate: float) -> str:
    """Build the sticky-sampling table ``item, admitted_seq, est_cnt`` from ``seq, item`` rows.

    ``rate`` is the expected number of sampled rows.
    """
    return f"""(
        SELECT item, admitted_seq, count(*) AS est_cnt
        FROM (SELECT *, min(seq) FILTER (lucky) OVER (PARTITION BY item) AS admitted_seq
              FROM (SELECT *, draw < '{rate!r}'::DOUBLE / count(*) OVER () AS lucky
                    FROM {with_random_draw(items, seed, "sticky", "seq")}))
        WHERE seq >= admitted_seq GROUP BY ALL)"""


def reservoir_slots(items: str, seed: int, m: int) -> str:
    """Select the last row, by ``pos``, assigned to each of the ``m`` reservoir slots."""
    return f"""(
        SELECT *, if(pos <= {m}, pos - 1, floor(draw * pos)) AS slot
        FROM {with_random_draw(items, seed, "slot", "pos")}
        WHERE slot < {m} QUALIFY pos = max(pos) OVER (PARTITION BY slot))"""


def center_sites(layout: str) -> str:
    return f"(SELECT 0 AS g, * FROM center_sites WHERE layout = '{layout}' AND {VALID_COORDINATES})"


def with_cell_indices(points: str, d: str) -> str:
    """Add ``cell_i, cell_j`` to the points, using floor division based on the exact remainder."""

    def cell_index(axis: str) -> str:
        scaled = f"({axis} * 2.8284271247461903e0)"
        return f"round(({scaled} - {scaled} % {d}) / {d})::BIGINT - ({scaled} % {d} < 0)::INT"

    return f"(SELECT *, {cell_index('x')} AS cell_i, {cell_index('y')} AS cell_j FROM {points})"


def cells(points: str, d: str) -> str:
    return f"(SELECT g, cell_i, cell_j, count(*) AS size FROM {with_cell_indices(points, d)} GROUP BY ALL)"


def cell_block_counts(points: str, d: str) -> str:
    """Compute the point counts ``n3, n7`` by joining each cell to its 7x7 neighborhood."""
    return f"""(
        WITH occupied AS MATERIALIZED {cells(points, d)},
        around AS MATERIALIZED (
            SELECT *, unnest(range(-3, 4)) AS dj
            FROM (SELECT *, unnest(range(-3, 4)) AS di FROM occupied))
        SELECT a.g, a.cell_i, a.cell_j, a.size,
               sum(b.size) FILTER (abs(di) <= 1 AND abs(dj) <= 1)::BIGINT AS n3,
               sum(b.size)::BIGINT AS n7
        FROM around a JOIN occupied b
          ON a.g = b.g AND b.cell_i = a.cell_i + di AND b.cell_j = a.cell_j + dj
        GROUP BY ALL)"""


def cell_class(m: str) -> str:
    return f"CASE WHEN n7 <= {m} THEN 'sure' WHEN n3 <= {m} THEN 'uncertain' ELSE 'inlier' END"


def class_counts(m: str) -> str:
    return f"""coalesce(sum(size) FILTER (n7 <= {m}), 0)::BIGINT AS n_sure,
               coalesce(sum(size) FILTER (n7 > {m} AND n3 <= {m}), 0)::BIGINT AS n_uncertain"""


def pairs(left: str, right: str, d: str) -> str:
    """Build a join of ordered pairs ``a, b`` within ``d``, searching adjacent vertical bands."""
    return f"""
        (SELECT *, {d} AS reach, floor(x / (2 * {d})) + unnest([-1, 0, 1]) AS band FROM {left}) a
        JOIN (SELECT *, floor(x / (2 * {d})) AS band FROM {right}) b
          ON a.g = b.g AND a.band = b.band AND {DIST_SQ} <= a.reach * a.reach"""


def neighbor_counts(points: str, d: str) -> str:
    return f"""(SELECT a.g, a.point_id, a.x, a.y, count(*) AS n_neighbors
                FROM {pairs(points, points, d)} GROUP BY ALL)"""


def nearest_centers(points: str, centers: str, key: str) -> str:
    """Select the nearest center's ``key`` and ``dist_sq`` per point and center group ``g``."""
    return f"""(
        SELECT g, point_id, best.center AS {key}, best.dist_sq
        FROM (SELECT b.g, a.point_id, min({{'dist_sq': {DIST_SQ}, 'center': b.{key}}}) AS best
              FROM {points} a, {centers} b GROUP BY ALL))"""


def farthest_first(points: str, k: str, initial_dist_sq: str = "'inf'::DOUBLE") -> str:
    """Build a farthest-first traversal with one recursive step per center.

    The output columns are ``g, center_rank, point_id, x, y, radius``.
    """
    window_clause = "WINDOW w AS (PARTITION BY g ORDER BY gap DESC, point_id)"
    next_center_cols = (
        "row_number() OVER w = 1, first_value(x) OVER w, first_value(y) OVER w"
    )
    return f"""(
        WITH RECURSIVE walk(g, k, point_id, x, y, gap, center_rank, chosen, cx, cy) AS (
            SELECT *, 1::BIGINT, {next_center_cols}
            FROM (SELECT g, {k} AS k, point_id, x, y, {initial_dist_sq} AS gap FROM {points}) {window_clause}
            UNION ALL
            SELECT *, {next_center_cols}
            FROM (SELECT g, k, point_id, x, y,
                         least(gap, (x - cx) * (x - cx) + (y - cy) * (y - cy)) AS gap,
                         center_rank + 1
                  FROM walk WHERE center_rank <= k AND walk.gap > 0) {window_clause})
        SELECT g, center_rank, point_id, x, y,
               sqrt(lead(gap) OVER (PARTITION BY g ORDER BY center_rank)) AS radius
        FROM walk WHERE chosen QUALIFY radius IS NOT NULL)"""
