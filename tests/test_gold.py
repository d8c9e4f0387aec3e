"""Test the gold marts and serving queries on a dataset small enough to verify by hand.

Product 999 and order 77 appear only in order lines, orders 5 and 6 have no lines, and aisle 1
spans two departments.
"""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from cartlake import gold
from cartlake.functions.measures import decimal_mean, reorder_rate_pct
from cartlake.plans import marts
from cartlake.tables import AISLES, DEPARTMENTS, ORDER_LINES, ORDERS, PRODUCTS, Shop
from tests.builders import make_df, collect_sorted

BASKETS = {1: [100, 200], 2: [100, 101], 3: [100, 201], 4: [200, 100, 999], 77: [101]}
REORDERED = {(2, 100), (4, 100), (77, 101)}
ROWS_BY_TABLE = {
    AISLES: [(1, "fruit"), (2, "yogurt"), (3, "unused")],
    DEPARTMENTS: [(10, "produce"), (20, "dairy")],
    PRODUCTS: [
        (100, "Banana", 1, 10),
        (101, "Apple", 1, 10),
        (200, "Skyr", 2, 20),
        (201, "Cup", 1, 20),
    ],
    ORDERS: [
        (1, 7, "prior", 1, 0, 9, None),
        (2, 7, "prior", 2, 0, 9, 7),
        (3, 8, "prior", 1, 0, 9, None),
        (4, 8, "prior", 2, 3, 18, 30),
        (5, 9, "train", 1, 3, 18, None),
        (6, 10, "test", 1, 6, 23, None),
    ],
    ORDER_LINES: [
        (order_id, product_id, position, int((order_id, product_id) in REORDERED))
        for order_id, product_ids in BASKETS.items()
        for position, product_id in enumerate(product_ids, start=1)
    ],
}


def make_shop(spark, rows_by_table):
    return Shop(lambda spec: make_df(spark, spec.columns, rows_by_table[spec]))


@pytest.fixture
def shop(spark):
    return make_shop(spark, ROWS_BY_TABLE)


def test_top_products(shop):
    assert collect_sorted(marts.top_products(shop)) == [
        (100, "Banana", 1, "fruit", 10, "produce", 4, 4, 2, 2, 50.0, 1),
        (101, "Apple", 1, "fruit", 10, "produce", 2, 2, 1, 1, 50.0, 2),
        (200, "Skyr", 2, "yogurt", 20, "dairy", 2, 2, 2, 0, 0.0, 3),
        (201, "Cup", 1, "fruit", 20, "dairy", 1, 1, 1, 0, 0.0, 4),
        (999, None, None, None, None, None, 1, 1, 1, 0, 0.0, 4),
    ]


def test_top_aisles(shop):
    assert collect_sorted(marts.top_aisles(shop)) == [
        (None, None, None, None, 1, 1, 1, 1, 3),
        (1, "fruit", 10, "produce", 6, 5, 2, 2, 1),
        (1, "fruit", 20, "dairy", 1, 1, 1, 1, 3),
        (2, "yogurt", 20, "dairy", 2, 2, 2, 1, 2),
    ]


def test_department_reorders(shop):
    assert collect_sorted(marts.department_reorders(shop)) == [
        (None, None, 1, 0, 0.0, 1, 1, 1, 3),
        (10, "produce", 6, 3, 50.0, 2, 5, 2, 1),
        (20, "dairy", 3, 0, 0.0, 2, 3, 2, 2),
    ]


def test_demand_by_time(shop):
    expected = [
        (0, 9, 3, 2, Decimal(7)),
        (3, 18, 2, 2, Decimal(30)),
        (6, 23, 1, 1, None),
    ]
    assert collect_sorted(marts.demand_by_time(shop)) == expected


def test_basket_size(shop):
    assert collect_sorted(marts.basket_size(shop)) == [
        (None, None, 1, 1, 1, 1.0, 1.0),
        (0, 9, 3, 6, 4, 2.0, 4 / 3),
        (3, 18, 1, 3, 3, 3.0, 3.0),
    ]


def test_measures_round_half_away_from_zero(spark):
    cases = [
        (201, 20_000),
        (-201, 20_000),
        (1, 32),
        (-1, 32),
        (2, 3),
        (0, 5),
        (10**18, 8 * 10**12),
    ]
    totals_df = make_df(spark, "reorders flagged_lines", cases)
    result_df = totals_df.select(
        "*", reorder_rate_pct(), decimal_mean("reorders", "flagged_lines")
    )
    for total, count, rate, mean in result_df.collect():
        expected = (Decimal(total) / count).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        assert (rate, mean) == (float(100 * expected), expected)


def test_mart_failing_reconciliation_is_not_published(spark, lake, shop):
    published_rows = collect_sorted(gold.publish_mart(lake, gold.BASKET_SIZE, shop))
    shop_with_duplicate = make_shop(
        spark,
        {**ROWS_BY_TABLE, ORDERS: [*ROWS_BY_TABLE[ORDERS], ROWS_BY_TABLE[ORDERS][0]]},
    )
    with pytest.raises(gold.MartReconciliationError, match="12 of 10"):
        gold.publish_mart(lake, gold.BASKET_SIZE, shop_with_duplicate)
    assert (
        collect_sorted(spark.table(f"gold.{gold.BASKET_SIZE.name}")) == published_rows
    )


def test_serving_queries(spark, lake, shop):
    gold.publish_mart(lake, gold.TOP_PRODUCTS, shop)

    def get_product_ranks(**kwargs):
        rows = gold.get_top_products(spark, **kwargs).collect()
        return [(row.product_id, row.product_rank) for row in rows]

    assert get_product_ranks(limit=4) == [(100, 1), (101, 2), (200, 3), (201, 4)]
    assert get_product_ranks(department="dairy") == [(200, 3), (201, 4)]
    assert len(get_product_ranks(department="")) == 5

    query = "SELECT count(*) FROM gold.top_products_clean WHERE department = :name"
    assert gold.run_sql(spark, query, {"name": "dairy"}).first()[0] == 2
    for unmatched_name in ("Dairy", "dairy' OR 'a' = 'a"):
        assert get_product_ranks(department=unmatched_name) == []
        assert gold.run_sql(spark, query, {"name": unmatched_name}).first()[0] == 0


@pytest.mark.parametrize("limit", [0, 51])
def test_rejects_out_of_range_limit(spark, limit):
    with pytest.raises(ValueError, match="from 1 to 50"):
        gold.get_top_products(spark, limit)
