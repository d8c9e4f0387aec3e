"""DuckDB reference queries for the `history` jobs."""

from __future__ import annotations

from cartlake.jobs.shared_sql import (
    LINE_INSERTS,
    NEWEST_FIRST,
    OLDEST_FIRST,
    changes,
    json_field_sql,
    live,
    merged_table_sql,
    messages,
)
from cartlake.tables import ORDER_LINES, ORDERS, PRODUCTS

PRODUCT_VERSIONS = f"""
WITH opening AS (
    SELECT *,
           [product_name, aisle_id::VARCHAR, department_id::VARCHAR, is_deleted::VARCHAR] AS state
    FROM {changes(PRODUCTS)} WHERE ts_ms IS NOT NULL
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY product_id ORDER BY {OLDEST_FIRST}))
SELECT product_id, (row_number() OVER in_order)::INT AS version_no, product_name, aisle_id,
       department_id, is_deleted, updated_at AS valid_from,
       lead(updated_at) OVER in_order AS valid_to
FROM opening WINDOW in_order AS (PARTITION BY product_id ORDER BY {OLDEST_FIRST})
"""

ORDERS_AS_OF = f"""
SELECT * EXCLUDE (is_deleted) FROM {merged_table_sql(ORDERS, "updated_at <= TIMESTAMP '2025-03-16'")}
WHERE NOT is_deleted
"""

NET_LINE_CHANGES = f"""
WITH earlier AS {live(merged_table_sql(ORDER_LINES, "updated_at < TIMESTAMP '2025-03-09'"))},
later AS {live(merged_table_sql(ORDER_LINES, "updated_at < TIMESTAMP '2025-03-23'"))}
SELECT order_id, product_id,
       CASE WHEN earlier.order_id IS NULL THEN 'insert' WHEN later.order_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       earlier.add_to_cart_order AS old_add_to_cart_order, earlier.reordered AS old_reordered,
       later.add_to_cart_order AS new_add_to_cart_order, later.reordered AS new_reordered
FROM earlier FULL JOIN later USING (order_id, product_id)
WHERE earlier.order_id IS NULL OR later.order_id IS NULL
   OR earlier.add_to_cart_order IS DISTINCT FROM later.add_to_cart_order
   OR earlier.reordered IS DISTINCT FROM later.reordered
"""

_COLUMN_VALUES = " UNION ALL ".join(f"""
    SELECT msg_partition, msg_offset, '{name}' AS column_name, order_id, updated_at AS changed_at,
           ({json_field_sql("old_image", name, ORDERS.columns[name])})::VARCHAR AS old_value,
           {name}::VARCHAR AS new_value
    FROM updates""" for name in ORDERS.values)

ORDER_COLUMN_CHANGES = f"""
WITH updates AS (
    SELECT *, coalesce(before, lag(image) OVER (PARTITION BY order_id ORDER BY {OLDEST_FIRST}))
              AS old_image
    FROM {changes(ORDERS)} QUALIFY op = 'u' AND old_image IS NOT NULL)
SELECT * FROM ({_COLUMN_VALUES}) WHERE old_value IS DISTINCT FROM new_value
"""

PRODUCT_AT_SALE = f"""
SELECT sale.order_id, sale.product_id, sale.committed_at AS sold_at,
       CASE WHEN is_deleted THEN 'deleted' WHEN NOT is_deleted THEN 'live' ELSE 'unknown' END
           AS product_state,
       if(is_deleted, NULL, product_name) AS product_name,
       if(is_deleted, NULL, aisle_id) AS aisle_id,
       if(is_deleted, NULL, department_id) AS department_id
FROM {LINE_INSERTS} AS sale
LEFT JOIN {changes(PRODUCTS)} AS edit
    ON edit.product_id = sale.product_id AND edit.committed_ms <= sale.committed_ms
QUALIFY row_number() OVER (PARTITION BY sale.order_id, sale.product_id, sale.committed_ms
                           ORDER BY {NEWEST_FIRST}) = 1
"""

_COMPACTED_COLUMNS = """msg_partition AS _partition, msg_offset AS _offset, arrival::DATE AS arrival_date,
       op AS _op, order_id, product_id"""

COMPACTED_LINE_LOG = f"""
SELECT {_COMPACTED_COLUMNS} FROM {messages(ORDER_LINES)} WHERE arrival >= TIMESTAMP '2025-03-23'
UNION
SELECT {_COMPACTED_COLUMNS} FROM {changes(ORDER_LINES)} WHERE arrival < TIMESTAMP '2025-03-23'
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY {NEWEST_FIRST}) = 1
"""
