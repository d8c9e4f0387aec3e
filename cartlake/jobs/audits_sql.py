"""DuckDB reference queries for the jobs in `audits`."""

from __future__ import annotations

from cartlake.jobs.shared_sql import (
    ALL_ENVELOPES,
    changes,
    envelopes_sql,
    latest,
    live,
    merged_table_sql,
)
from cartlake.tables import ALL_TABLES, ORDER_LINES, ORDERS, PRODUCTS

TRANSACTIONS = f"""
SELECT tx_id, count(DISTINCT feed)::INT AS tables_touched,
       count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes, min(lsn) AS first_lsn, max(lsn) AS last_lsn,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM (
    SELECT feed, tx_id, lsn, op, min(arrival) AS arrival FROM {ALL_ENVELOPES}
    WHERE op IN ('c', 'u', 'd') AND tx_id IS NOT NULL GROUP BY ALL)
GROUP BY tx_id
"""

LINE_ARRIVAL_OUTCOMES = f"""
WITH stamped AS (
    SELECT *, [(ts_ms IS NOT NULL)::BIGINT, coalesce(ts_ms, 0),
               (lsn IS NOT NULL)::BIGINT, coalesce(lsn, 0)] AS stamp
    FROM {changes(ORDER_LINES)}),
compared AS (
    SELECT *, list(stamp) OVER earlier AS stamps, max(stamp) OVER earlier AS newest,
           max(ts_ms) OVER earlier AS newest_ms
    FROM stamped
    WINDOW earlier AS (PARTITION BY order_id, product_id ORDER BY arrival, msg_partition, msg_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT msg_partition, msg_offset, order_id, product_id,
       CASE WHEN newest IS NULL THEN 'first' WHEN list_contains(stamps, stamp) THEN 'replayed'
            WHEN newest < stamp THEN 'newer' ELSE 'late' END AS outcome,
       CASE WHEN outcome IN ('late', 'replayed') THEN newest_ms - ts_ms END AS behind_ms
FROM compared
"""

OFFSET_GAPS = f"""
SELECT feed, msg_partition, lag(msg_offset) OVER in_order + 1 AS gap_start,
       msg_offset - 1 AS gap_end, msg_offset - lag(msg_offset) OVER in_order - 1 AS missing,
       lag(arrival) OVER in_order AS time_before, arrival AS time_after
FROM (SELECT DISTINCT feed, msg_partition, msg_offset, arrival FROM {ALL_ENVELOPES})
WINDOW in_order AS (PARTITION BY feed, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
"""

UNDECLARED_FIELDS = " UNION ALL ".join(
    f"""
    SELECT feed, field_name, count(*) AS messages,
           count(*) FILTER (json_type(after, '/' || field_name) <> 'NULL') AS filled,
           min(arrival) AS first_seen, max(arrival) AS last_seen
    FROM (SELECT DISTINCT *, unnest(json_keys(after)) AS field_name FROM {envelopes_sql(spec)})
    WHERE field_name NOT IN {tuple(spec.columns)} GROUP BY ALL""" for spec in ALL_TABLES
)

PRODUCT_DIFFERENCES = f"""
SELECT product_id, status, if(status = 'different', new_name, NULL) AS name_differs,
       if(status = 'different', new_aisle, NULL) AS aisle_differs,
       if(status = 'different', new_department, NULL) AS department_differs
FROM (
    SELECT product_id, dump.product_name IS DISTINCT FROM built.product_name AS new_name,
           dump.aisle_id IS DISTINCT FROM built.aisle_id AS new_aisle,
           dump.department_id IS DISTINCT FROM built.department_id AS new_department,
           CASE WHEN built.product_id IS NULL THEN 'missing'
                WHEN dump.product_id IS NULL THEN if(is_deleted, NULL, 'extra')
                WHEN is_deleted THEN 'deleted'
                WHEN new_name OR new_aisle OR new_department THEN 'different' END AS status
    FROM source_products AS dump FULL JOIN {latest(PRODUCTS)} AS built USING (product_id))
WHERE status IS NOT NULL
"""

ORPHAN_LINES = f"""
SELECT order_id, product_id,
       CASE WHEN o.is_deleted THEN 'deleted' WHEN NOT o.is_deleted THEN 'live' ELSE 'unknown' END
           AS order_state,
       CASE WHEN p.is_deleted THEN 'deleted' WHEN NOT p.is_deleted THEN 'live' ELSE 'unknown' END
           AS product_state
FROM {live(merged_table_sql(ORDER_LINES))} AS l
LEFT JOIN {merged_table_sql(ORDERS)} AS o USING (order_id)
LEFT JOIN {merged_table_sql(PRODUCTS)} AS p USING (product_id)
WHERE order_state <> 'live' OR product_state <> 'live'
"""


def _quality_rule_sql(
    name: str, table: str, columns: str, failure_condition: str
) -> str:
    has_null = " OR ".join(f"{column} IS NULL" for column in columns.split())
    return f"""
    SELECT '{name}' AS rule, count(*) AS total_rows, count(*) FILTER (has_null) AS null_rows,
           count(*) FILTER (NOT has_null AND fails) AS failed_rows
    FROM (SELECT {has_null} AS has_null, {failure_condition} AS fails FROM source_{table})"""


def _foreign_key_rule_sql(name: str, table: str, entity: str) -> str:
    key = f"{entity}_id"
    return _quality_rule_sql(
        name, table, key, f"{key} NOT IN (SELECT {key} FROM source_{entity}s)"
    )


def _uniqueness_rule_sql(
    name: str, table: str, group_column: str, sequence_column: str
) -> str:
    count_expr = f"count(*) OVER (PARTITION BY {group_column}, {sequence_column})"
    return _quality_rule_sql(
        name, table, f"{group_column} {sequence_column}", f"{count_expr} > 1"
    )


def _range_rule_sql(name: str, column: str, max_value: int) -> str:
    return _quality_rule_sql(
        name, "orders", column, f"{column} NOT BETWEEN 0 AND {max_value}"
    )


QUALITY_REPORT = " UNION ALL ".join(
    [
        _foreign_key_rule_sql("line_order", "order_lines", "order"),
        _foreign_key_rule_sql("line_product", "order_lines", "product"),
        _quality_rule_sql(
            "line_reordered", "order_lines", "reordered", "reordered NOT IN (0, 1)"
        ),
        _uniqueness_rule_sql(
            "line_position", "order_lines", "order_id", "add_to_cart_order"
        ),
        _foreign_key_rule_sql("product_aisle", "products", "aisle"),
        _foreign_key_rule_sql("product_department", "products", "department"),
        _range_rule_sql("order_dow", "order_dow", 6),
        _range_rule_sql("order_hour", "order_hour_of_day", 23),
        _uniqueness_rule_sql("order_number", "orders", "user_id", "order_number"),
    ]
)

WRONG_REORDER_FLAGS = """
SELECT order_id, product_id, user_id, order_number,
       min(order_number) OVER (PARTITION BY user_id, product_id) AS first_order_number, reordered,
       (order_number > first_order_number)::INT AS expected
FROM source_order_lines JOIN source_orders USING (order_id)
WHERE user_id IS NOT NULL AND order_number IS NOT NULL
QUALIFY reordered IS DISTINCT FROM expected
"""
