"""DuckDB reference queries for the `baskets` jobs. Brute force, intended for small datasets."""

from __future__ import annotations

_BASKET_COUNT = "(SELECT count(DISTINCT order_id) FROM source_order_lines)"


def _product_pairs_sql(relation: str, join_key: str) -> str:
    return f"""(
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM {relation})
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared,
           a.size AS size_a, b.size AS size_b
    FROM sized AS a JOIN sized AS b ON a.{join_key} = b.{join_key} AND a.product_id < b.product_id
    GROUP BY ALL)"""


_BASKET_PAIRS = _product_pairs_sql("source_order_lines", "order_id")

_CUSTOMER_PRODUCTS = """(
    SELECT DISTINCT user_id, product_id FROM source_order_lines JOIN source_orders USING (order_id)
    WHERE user_id IS NOT NULL)"""

PAIR_AFFINITY = f"""
SELECT product_a, product_b, shared AS pair_orders, size_a AS orders_a, size_b AS orders_b,
       shared / size_a AS confidence_a_to_b, shared / size_b AS confidence_b_to_a,
       shared::DOUBLE * {_BASKET_COUNT} / (size_a::DOUBLE * size_b) AS lift
FROM {_BASKET_PAIRS} WHERE shared >= 5
"""

SIMILAR_AUDIENCES = f"""
SELECT product_a, product_b, shared AS shared_customers,
       shared / (size_a + size_b - shared) AS similarity
FROM {_product_pairs_sql(_CUSTOMER_PRODUCTS, "user_id")}
WHERE least(size_a, size_b) >= 10 AND 10 * shared >= 3 * (size_a + size_b - shared)
"""

FREQUENT_BUNDLES = f"""
WITH RECURSIVE contained (order_id, items) AS (
    SELECT DISTINCT order_id, []::BIGINT[] FROM source_order_lines
    UNION ALL
    SELECT order_id, list_append(items, product_id)
    FROM contained JOIN source_order_lines USING (order_id)
    WHERE len(items) = 0 OR product_id > items[-1]
    QUALIFY 1000 * count(*) OVER (PARTITION BY items, product_id)
            >= greatest(10000, 2 * {_BASKET_COUNT}))
SELECT array_to_string(items, ',') AS product_ids, len(items)::INT AS set_size,
       count(*) AS baskets, count(*) / {_BASKET_COUNT} AS support
FROM contained WHERE len(items) > 0 GROUP BY items
"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE strong AS (
    FROM {_BASKET_PAIRS} WHERE shared >= 5 AND 10 * shared >= size_a + size_b - shared),
links (here, there) AS (
    SELECT product_a, product_b FROM strong UNION ALL SELECT product_b, product_a FROM strong),
reached (product_id, here) AS (
    SELECT DISTINCT product_id, product_id FROM source_order_lines
    UNION
    SELECT product_id, there FROM reached JOIN links USING (here))
SELECT product_id, min(here) AS group_id, count(*) AS group_size FROM reached GROUP BY product_id
"""

_PAGE_RANK_STEPS = ",".join(f"""
    step_{step + 1} AS MATERIALIZED (
        SELECT product_id, 0.85 * coalesce(received, 0) + (0.15 + 0.85 * (
                   SELECT coalesce(sum(score), 0) FROM step_{step}
                   WHERE product_id NOT IN (SELECT sender FROM shares))) / count(*) OVER () AS score
        FROM step_{step} LEFT JOIN (
            SELECT receiver, sum(score * share) AS received
            FROM shares JOIN step_{step} ON product_id = sender GROUP BY receiver)
        ON receiver = product_id)""" for step in range(20))

CART_INFLUENCE = f"""
WITH moves AS (
    SELECT product_id AS sender, lead(product_id) OVER (
               PARTITION BY order_id ORDER BY add_to_cart_order, product_id) AS receiver
    FROM source_order_lines WHERE add_to_cart_order IS NOT NULL QUALIFY receiver IS NOT NULL),
shares AS MATERIALIZED (
    SELECT sender, receiver, count(*) / sum(count(*)) OVER (PARTITION BY sender) AS share
    FROM moves GROUP BY sender, receiver),
step_0 AS (
    SELECT product_id, 1 / count(*) OVER () AS score FROM source_order_lines GROUP BY product_id),
{_PAGE_RANK_STEPS}
SELECT product_id, (SELECT count(*) FROM moves WHERE receiver = product_id) AS in_weight, score
FROM step_20
"""
