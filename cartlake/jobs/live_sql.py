"""DuckDB reference queries for the `live` jobs' output once their feeds are fully consumed."""

from __future__ import annotations

from cartlake.jobs.marts_sql import demand_mart_sql
from cartlake.jobs.shared_sql import (
    ALL_ENVELOPES,
    LINE_INSERTS,
    ORDER_INSERTS,
    REORDER_RATE,
    changes,
    latest,
    live,
    merged_table_sql,
)
from cartlake.tables import ORDER_LINES, ORDERS

CHANGE_RATES = f"""
SELECT feed, date_trunc('hour', arrival) AS window_start, count(*) AS messages,
       count(*) FILTER (op = 'r') AS snapshots, count(*) FILTER (op = 'c') AS inserts,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
       count(*) FILTER (msg_value IS NULL) AS tombstones,
       messages - snapshots - inserts - updates - deletes - tombstones AS others
FROM (SELECT DISTINCT * FROM {ALL_ENVELOPES}) GROUP BY feed, window_start
"""

DISTINCT_LINE_CHANGES = f"""
SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered, op, ts_ms, lsn
FROM {changes(ORDER_LINES)}
"""

DEMAND_BY_TIME = demand_mart_sql(live(latest(ORDERS)))

PRODUCT_SALES = f"""
SELECT product_id, count(*) AS total_purchases, sum(reordered)::BIGINT AS total_reorders,
       {REORDER_RATE} AS reordered_rate_pct
FROM {live(merged_table_sql(ORDER_LINES))} GROUP BY product_id
"""

DEPARTMENT_SALES = f"""
SELECT date_trunc('hour', committed_at) AS window_start, department_id, department,
       count(*) AS total_items, count(DISTINCT order_id) AS distinct_orders
FROM {LINE_INSERTS}
LEFT JOIN source_products USING (product_id) LEFT JOIN source_departments USING (department_id)
GROUP BY ALL
"""

TRENDING_PRODUCTS = f"""
SELECT window_start,
       row_number() OVER (PARTITION BY window_start
                          ORDER BY count(*) DESC, product_id)::INT AS place,
       product_id, count(*) AS purchases
FROM (SELECT product_id, time_bucket(INTERVAL 6 HOUR, committed_at)
                         - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM {LINE_INSERTS})
GROUP BY window_start, product_id QUALIFY place <= 10
"""

EARLY_ORDER_LINES = f"""
SELECT order_id, user_id, o.committed_at AS ordered_at, product_id, l.committed_at AS added_at,
       l.committed_ms - o.committed_ms AS delay_ms
FROM {ORDER_INSERTS} AS o JOIN {LINE_INSERTS} AS l USING (order_id)
WHERE delay_ms BETWEEN 0 AND 3600000
"""

EMPTY_ORDERS = f"""
SELECT * FROM (SELECT order_id, min(committed_at) AS ordered_at FROM {ORDER_INSERTS} GROUP BY ALL) o
WHERE NOT EXISTS (
    FROM {LINE_INSERTS} AS l
    WHERE l.order_id = o.order_id
      AND committed_at BETWEEN ordered_at AND ordered_at + INTERVAL 30 MINUTE)
"""

CART_SESSIONS = f"""
WITH paused AS (
    SELECT *, committed_ms - lag(committed_ms) OVER (PARTITION BY order_id ORDER BY committed_ms)
              > 1800000 AS after_pause
    FROM {LINE_INSERTS})
SELECT order_id, min(committed_at) AS session_start, max(committed_at) AS session_end,
       count(*) AS lines
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY order_id ORDER BY committed_ms)
                AS pauses
      FROM paused)
GROUP BY order_id, pauses
"""
