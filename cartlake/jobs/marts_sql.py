"""DuckDB reference queries for the expected output of the jobs in `marts`."""

from __future__ import annotations

from cartlake.jobs.shared_sql import (
    REORDER_RATE,
    DENORMALIZED_LINES,
    latest,
    scaled_mean_sql,
    denormalized_lines_sql,
)
from cartlake.tables import ALL_TABLES


def product_leaderboard_sql(lines: str) -> str:
    return f"""
    SELECT *, dense_rank() OVER (ORDER BY total_purchases DESC, distinct_orders DESC,
                                          total_reorders DESC NULLS LAST)::INT AS product_rank
    FROM (
        SELECT product_id, product_name, aisle_id, aisle, department_id, department,
               count(*) AS total_purchases, count(DISTINCT order_id) AS distinct_orders,
               count(DISTINCT user_id) AS unique_users, sum(reordered)::BIGINT AS total_reorders,
               {REORDER_RATE} AS reordered_rate_pct
        FROM {lines} GROUP BY ALL)"""


def _department_mart_sql(lines: str) -> str:
    return f"""
    SELECT *, dense_rank() OVER (ORDER BY total_items DESC, distinct_orders DESC,
                                          total_reorders DESC NULLS LAST)::INT AS department_rank
    FROM (
        SELECT department_id, department, count(*) AS total_items,
               sum(reordered)::BIGINT AS total_reorders, {REORDER_RATE} AS reorder_rate_pct,
               count(DISTINCT product_id) AS distinct_products,
               count(DISTINCT order_id) AS distinct_orders,
               count(DISTINCT user_id) AS unique_customers
        FROM {lines} GROUP BY ALL)"""


def demand_mart_sql(orders: str) -> str:
    return f"""
    SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT user_id) AS active_customer,
           ({scaled_mean_sql("days_since_prior_order")}::DECIMAL(20, 0) * 0.0001)::DECIMAL(14, 4)
               AS avg_days_since_previous_order
    FROM {orders} GROUP BY ALL"""


def _top_products_sql(condition: str) -> str:
    return f"""
    SELECT product_id, product_name, aisle, department, total_purchases, distinct_orders,
           unique_users, total_reorders, reordered_rate_pct AS reorder_rate_pct, product_rank
    FROM ({TOP_PRODUCTS}) WHERE {condition} ORDER BY product_rank, product_id LIMIT 10"""


def _mart_totals_sql(
    mart_name: str,
    mart_sql: str,
    count_column: str,
    source_table: str = "source_order_lines",
) -> str:
    return f"""
    SELECT '{mart_name}' AS mart, count(*) AS row_count,
           coalesce(sum({count_column}), 0)::BIGINT AS counted_rows,
           (SELECT count(*) FROM {source_table}) AS input_rows
    FROM ({mart_sql})"""


TOP_PRODUCTS = product_leaderboard_sql(DENORMALIZED_LINES)

TOP_AISLES = f"""
SELECT *, dense_rank() OVER (ORDER BY total_items_sold DESC, distinct_orders DESC,
                                      unique_customers DESC)::INT AS aisle_rank
FROM (
    SELECT aisle_id, aisle, department_id, department, count(*) AS total_items_sold,
           count(DISTINCT order_id) AS distinct_orders, count(DISTINCT user_id) AS unique_customers,
           count(DISTINCT product_id) AS distinct_products
    FROM {DENORMALIZED_LINES} GROUP BY ALL)
"""

DEPARTMENT_REORDERS = _department_mart_sql(DENORMALIZED_LINES)

GROSS_DEPARTMENT_REORDERS = _department_mart_sql(
    denormalized_lines_sql(*map(latest, ALL_TABLES))
)

DEMAND_BY_TIME = demand_mart_sql("source_orders")

BASKET_SIZE = f"""
SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS total_orders,
       count(*) AS total_items, count(DISTINCT product_id) AS distinct_products,
       total_items / total_orders AS avg_items_per_order,
       distinct_products / total_orders AS avg_distinct_products_per_order
FROM {DENORMALIZED_LINES} GROUP BY order_dow, order_hour_of_day
"""

MART_TOTALS = " UNION ALL ".join(
    [
        _mart_totals_sql("top_products_clean", TOP_PRODUCTS, "total_purchases"),
        _mart_totals_sql("top_aisles_clean", TOP_AISLES, "total_items_sold"),
        _mart_totals_sql(
            "reorder_rate_by_department_clean", DEPARTMENT_REORDERS, "total_items"
        ),
        _mart_totals_sql("average_basket_size_clean", BASKET_SIZE, "total_items"),
        _mart_totals_sql(
            "order_demand_by_time", DEMAND_BY_TIME, "total_orders", "source_orders"
        ),
    ]
)

DEMAND_BESIDE_BASKETS = """
SELECT order_dow, order_hour_of_day, count(DISTINCT o.order_id) AS total_orders,
       count(DISTINCT user_id) AS active_customer, count(DISTINCT l.order_id) AS orders_with_lines,
       count(l.order_id) AS total_items,
       total_items / nullif(orders_with_lines, 0) AS avg_items_per_order
FROM source_orders AS o LEFT JOIN source_order_lines AS l ON l.order_id = o.order_id
WHERE order_dow IS NOT NULL AND order_hour_of_day BETWEEN 8 AND 20
GROUP BY order_dow, order_hour_of_day
"""

BEST_PRODUCTS = _top_products_sql("TRUE")

BEST_PRODUCTS_OF_DEPARTMENT = _top_products_sql("department = 'cold case'")
