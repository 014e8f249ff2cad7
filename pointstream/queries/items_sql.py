"""The results of the frequency analyses in DuckDB SQL. The samplers make the very same draws."""

from pointstream.queries import definitions_sql as sql
from pointstream.queries.definitions_sql import ITEMS
from pointstream.queries.items import STICKY_PARAMS, SEED

_PRIORITIES = sql.with_random_draw(ITEMS, SEED, "reservoir", "seq")

ITEM_COUNTS = f"""
    SELECT item, count(*) AS cnt, count(*) / sum(count(*)) OVER () AS share
    FROM {ITEMS} GROUP BY item"""

TRUE_FREQUENT_ITEMS = f"SELECT item, cnt FROM ({ITEM_COUNTS}) WHERE share > 2e-2"

TOP_ITEMS = f"""
    SELECT row_number() OVER w AS rank, item, cnt, sum(cnt) OVER w / sum(cnt) OVER () AS cum_share
    FROM ({ITEM_COUNTS}) WINDOW w AS (ORDER BY cnt DESC, item) QUALIFY rank <= 100"""

FIRST_N_ITEMS = f"""
    SELECT seq, item FROM {ITEMS}
    QUALIFY row_number() OVER (ORDER BY seq) <= 4 * count(*) OVER () // 5"""

FREQUENT_ITEMS_PER_CHANNEL = f"""
    SELECT channel_id, item, count(*) AS cnt,
           (sum(count(*)) OVER (PARTITION BY channel_id))::BIGINT AS n_items
    FROM {ITEMS} JOIN item_channels USING (channel_id)
    WHERE isfinite(phi) AND phi > 0 AND phi <= 1
    GROUP BY channel_id, phi, item QUALIFY cnt / n_items > phi"""

FREQUENT_ITEMS_BY_LENGTH = f"""
    WITH numbered AS (
        SELECT item, row_number() OVER (ORDER BY seq) AS pos, count(*) OVER () AS total
        FROM {ITEMS})
    SELECT tenth, item, tenth * total // 10 AS n, count(*) AS cnt
    FROM (SELECT *, unnest(range(1, 11)) AS tenth FROM numbered)
    WHERE pos <= n GROUP BY ALL HAVING cnt / n > 2e-2"""

FREQUENT_ITEM_CHANGES = f"""
    WITH daily AS MATERIALIZED (
        SELECT sent_date, item, count(*) AS cnt, dense_rank() OVER (ORDER BY sent_date) AS day_no,
               count(*) / sum(count(*)) OVER (PARTITION BY sent_date) > 2e-2 AS frequent
        FROM (SELECT sent_at::DATE AS sent_date, item FROM {ITEMS} WHERE sent_at IS NOT NULL)
        GROUP BY sent_date, item),
    compared AS (
        SELECT day_no, item, if(later.frequent, 'entered', 'left') AS movement,
               coalesce(later.cnt, 0) AS cnt, coalesce(earlier.cnt, 0) AS previous_cnt
        FROM daily later
        FULL JOIN (SELECT * REPLACE (day_no + 1 AS day_no) FROM daily) earlier USING (day_no, item)
        WHERE coalesce(later.frequent, false) != coalesce(earlier.frequent, false))
    SELECT sent_date, item, movement, cnt, previous_cnt
    FROM compared JOIN (SELECT DISTINCT day_no, sent_date FROM daily) USING (day_no)
    WHERE day_no > 1"""

RESERVOIR_SAMPLE = f"SELECT seq, item FROM {_PRIORITIES} ORDER BY draw, seq LIMIT 1000"

RESERVOIR_FREQUENT_ITEMS = f"""
    SELECT item, count(*) AS n_sampled, cnt, share > 2e-3 AS is_true_frequent
    FROM (SELECT item FROM {_PRIORITIES} ORDER BY draw, seq LIMIT 500)
    JOIN ({ITEM_COUNTS}) USING (item) GROUP BY ALL"""

MERGE_CHANNEL_RESERVOIRS = f"""
    SELECT seq, channel_id, item, count(*) OVER (PARTITION BY channel_id) AS channel_length,
           row_number() OVER (ORDER BY draw, seq) <= 2000 AS in_merged
    FROM {_PRIORITIES}
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY draw, seq) <= 2000"""

STICKY_COUNTS = f"FROM {sql.sticky_table(ITEMS, SEED, STICKY_PARAMS.rate)}"

STICKY_FREQUENT_ITEMS = f"""
    SELECT item, est_cnt FROM ({STICKY_COUNTS})
    WHERE est_cnt >= (2e-2 - 1e-2) * (SELECT count(*) FROM {ITEMS})"""

LABEL_ESTIMATES = f"""
    SELECT item, item IN (SELECT item FROM ({TRUE_FREQUENT_ITEMS})) AS is_true_frequent
    FROM ({STICKY_FREQUENT_ITEMS})"""
