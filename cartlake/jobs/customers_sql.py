"""DuckDB reference queries for the `customers` jobs."""

from __future__ import annotations

from cartlake.jobs.shared_sql import REORDER_RATE, DENORMALIZED_LINES

_SEQUENCED_ORDERS = (
    "source_orders WHERE user_id IS NOT NULL AND order_number IS NOT NULL"
)
_CUSTOMER_ORDER_WINDOW = "(PARTITION BY user_id ORDER BY order_number, order_id)"

_ORDER_DAYS = f"""(
    SELECT *, (sum(gap) OVER {_CUSTOMER_ORDER_WINDOW})::BIGINT AS day
    FROM (SELECT *, if(row_number() OVER {_CUSTOMER_ORDER_WINDOW} > 1 AND days_since_prior_order > 0,
                       days_since_prior_order, 0) AS gap
          FROM {_SEQUENCED_ORDERS}))"""

_BASKETS = f"""(
    SELECT order_id, user_id, row_number() OVER {_CUSTOMER_ORDER_WINDOW} AS basket,
           count(*) OVER (PARTITION BY user_id) AS baskets,
           lag(order_id) OVER {_CUSTOMER_ORDER_WINDOW} AS previous_order_id
    FROM {_SEQUENCED_ORDERS} AND order_id IN (SELECT order_id FROM source_order_lines))"""

CUSTOMER_SUMMARY = f"""
WITH ordering AS (
    SELECT user_id, count(*) AS total_orders, avg(days_since_prior_order) AS avg_days_between
    FROM source_orders WHERE user_id IS NOT NULL GROUP BY ALL),
buying AS (
    SELECT user_id, count(*) AS items, count(DISTINCT product_id) AS products,
           sum(reordered)::BIGINT AS total_reorders, {REORDER_RATE} AS reorder_rate_pct
    FROM {DENORMALIZED_LINES} GROUP BY ALL),
favourite AS (
    SELECT user_id, department_id FROM {DENORMALIZED_LINES} WHERE department_id IS NOT NULL
    GROUP BY user_id, department_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, department_id) = 1)
SELECT user_id, total_orders, avg_days_between::DOUBLE AS avg_days_between,
       coalesce(items, 0) AS total_items, coalesce(products, 0) AS distinct_products,
       total_reorders, reorder_rate_pct, department_id AS top_department_id
FROM ordering LEFT JOIN buying USING (user_id) LEFT JOIN favourite USING (user_id)
"""

PURCHASE_HISTORY = f"""
WITH purchases AS (
    SELECT *,
           basket - row_number() OVER (PARTITION BY user_id, product_id ORDER BY basket) AS streak
    FROM source_order_lines JOIN {_BASKETS} USING (order_id))
SELECT user_id, product_id, count(*) AS times_bought, min(basket) AS first_basket,
       max(basket) AS last_basket, baskets - max(basket) AS baskets_since,
       max(streak_length) AS longest_streak, count(*) / (baskets - min(basket) + 1) AS buy_rate
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, product_id, streak) AS streak_length
      FROM purchases)
GROUP BY user_id, product_id, baskets
"""

RETENTION = f"""
WITH weekly AS (SELECT user_id, day // 7 AS week FROM {_ORDER_DAYS}),
customers AS (SELECT max(week) AS last_week FROM weekly GROUP BY user_id)
SELECT *, retained_customers / (SELECT count(*) FROM customers) AS retention_rate
FROM (
    SELECT week, count(*) AS total_orders, count(DISTINCT user_id) AS active_customers,
           (SELECT count(*) FROM customers WHERE last_week >= week) AS retained_customers
    FROM weekly GROUP BY week)
"""

REPURCHASE_INTERVALS = f"""
SELECT product_id, count(*) AS intervals, count(DISTINCT user_id) AS repeat_customers,
       avg(waited) AS mean_days, median(waited) AS median_days
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY user_id, product_id
                                   ORDER BY order_number, order_id) AS waited
    FROM source_order_lines JOIN {_ORDER_DAYS} USING (order_id))
WHERE waited IS NOT NULL GROUP BY product_id
"""

BASKET_OVERLAP = f"""
WITH contents AS (SELECT order_id, list(product_id) AS items FROM source_order_lines GROUP BY ALL)
SELECT b.order_id, user_id, previous_order_id,
       len(list_intersect(later.items, earlier.items)) AS kept, len(later.items) - kept AS added,
       len(earlier.items) - kept AS dropped, kept / (kept + added + dropped) AS overlap
FROM {_BASKETS} AS b
JOIN contents AS later ON later.order_id = b.order_id
JOIN contents AS earlier ON earlier.order_id = b.previous_order_id
"""
