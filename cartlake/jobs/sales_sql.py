"""DuckDB reference queries for the expected output of the jobs in `sales`."""

from __future__ import annotations

from cartlake.jobs.shared_sql import (
    REORDER_RATE,
    DENORMALIZED_LINES,
    live,
    merged_table_sql,
)
from cartlake.tables import ORDER_LINES

ENRICHED_LINES = f"""
SELECT order_id, product_id, add_to_cart_order, reordered, user_id, eval_set, order_number,
       order_dow, order_hour_of_day, days_since_prior_order, product_name, aisle_id, aisle,
       department_id, department
FROM {DENORMALIZED_LINES}
"""

TOP_PRODUCTS_PER_DEPARTMENT = f"""
SELECT department_id,
       row_number() OVER (PARTITION BY department_id ORDER BY count(*) DESC,
                          sum(reordered) DESC NULLS LAST, product_id)::INT AS place,
       product_id, product_name, count(*) AS total_purchases,
       sum(reordered)::BIGINT AS total_reorders,
       count(*) / sum(count(*)) OVER (PARTITION BY department_id) AS department_share
FROM {DENORMALIZED_LINES} GROUP BY department_id, product_id, product_name QUALIFY place <= 10
"""

SALES_ROLLUP = f"""
SELECT CASE grouping(department_id, aisle_id) WHEN 0 THEN 'aisle' WHEN 1 THEN 'department'
            ELSE 'total' END AS level,
       department_id, aisle_id, count(*) AS total_items, sum(reordered)::BIGINT AS total_reorders,
       count(DISTINCT order_id) AS distinct_orders, count(DISTINCT user_id) AS unique_customers,
       count(DISTINCT product_id) AS distinct_products
FROM {DENORMALIZED_LINES} GROUP BY ROLLUP (department_id, aisle_id)
"""

DEPARTMENT_DEMAND = f"""
SELECT *, total_items / sum(total_items) OVER (PARTITION BY order_dow, order_hour_of_day)
              AS slot_share,
       slot_share / (sum(total_items) OVER (PARTITION BY department_id) / sum(total_items) OVER ())
           AS demand_index
FROM (
    SELECT department_id, order_dow, order_hour_of_day, count(*) AS total_items,
           count(DISTINCT order_id) AS distinct_orders
    FROM {DENORMALIZED_LINES} GROUP BY ALL)
"""

BASKET_SIZE_DISTRIBUTION = f"""
SELECT order_dow, order_hour_of_day, len(sizes) AS baskets, sizes[1] AS min_size,
       sizes[(50 * baskets + 99) // 100] AS p50_size, sizes[(90 * baskets + 99) // 100] AS p90_size,
       sizes[(99 * baskets + 99) // 100] AS p99_size, sizes[-1] AS max_size
FROM (
    SELECT order_dow, order_hour_of_day, list(size ORDER BY size) AS sizes
    FROM (SELECT order_id, order_dow, order_hour_of_day, count(*) AS size
          FROM {DENORMALIZED_LINES} GROUP BY ALL)
    GROUP BY ALL)
"""

REORDER_RATE_CURVES = " UNION ALL ".join(
    f"""
    SELECT '{factor}' AS factor, {factor}::BIGINT AS factor_value, count(*) AS total_items,
           sum(reordered)::BIGINT AS total_reorders, {REORDER_RATE} AS reorder_rate_pct
    FROM {DENORMALIZED_LINES} GROUP BY {factor}"""
    for factor in ("add_to_cart_order", "order_number", "days_since_prior_order")
)

ABC_CLASSES = """
WITH sold AS (SELECT product_id, count(*) AS lines FROM source_order_lines GROUP BY ALL),
placed AS (
    SELECT product_id, coalesce(lines, 0) AS total_purchases, row_number() OVER best AS place,
           (sum(coalesce(lines, 0)) OVER best)::BIGINT AS cumulative_purchases
    FROM sold FULL JOIN source_products USING (product_id)
    WINDOW best AS (ORDER BY lines DESC NULLS LAST, product_id))
SELECT *, CASE WHEN total_purchases = 0 THEN 'unsold'
               WHEN 100 * (cumulative_purchases - total_purchases)
                    < 80 * sum(total_purchases) OVER () THEN 'A'
               WHEN 100 * (cumulative_purchases - total_purchases)
                    < 95 * sum(total_purchases) OVER () THEN 'B'
               ELSE 'C' END AS abc_class
FROM placed
"""


def _leaderboard_sql(lines: str) -> str:
    return f"""(
    SELECT product_id, count(*) AS purchases,
           dense_rank() OVER (ORDER BY count(*) DESC, sum(reordered) DESC NULLS LAST)::INT AS place
    FROM {lines} GROUP BY product_id)"""


RANK_MOVEMENT = f"""
SELECT product_id, coalesce(earlier.purchases, 0) AS old_purchases,
       coalesce(later.purchases, 0) AS new_purchases, earlier.place AS old_rank,
       later.place AS new_rank, earlier.place - later.place AS rank_gain
FROM {_leaderboard_sql("source_order_lines")} AS earlier
FULL JOIN {_leaderboard_sql(live(merged_table_sql(ORDER_LINES)))} AS later USING (product_id)
"""
