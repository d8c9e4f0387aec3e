"""Compare sketch-based approximations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from cartlake.jobs import audits, live, sales
from cartlake.jobs.shared_sql import ALL_ENVELOPES, DENORMALIZED_LINES, messages
from cartlake.plans import reach
from cartlake.tables import ORDER_LINES, Shop
from tests.compare import fetch_rows


@pytest.fixture(params=["odd_export", "medium_export", "empty_export"])
def export(request):
    return request.getfixturevalue(request.param)


def assert_approx_counts_match(rows, exact_rows):
    """Assert that each group's line count is exact and its customer estimate is within 5%.

    Each row holds the grouping keys followed by the line count and the customer count.
    """
    expected = {
        tuple(group): (lines, customers) for *group, lines, customers in exact_rows
    }
    assert len(rows) == len(expected)
    for *group, lines, customers in rows:
        assert lines == expected[tuple(group)][0]
        assert customers == pytest.approx(expected[tuple(group)][1], rel=0.05)


def test_product_reach(spark, export):
    exact_sql = f"SELECT product_id, count(*), count(DISTINCT user_id) FROM {DENORMALIZED_LINES} GROUP BY 1"
    assert_approx_counts_match(
        sales.approx_product_reach(spark, export).collect(),
        fetch_rows(export, exact_sql),
    )


def test_reach_cube(spark, export):
    exact_sql = f"""
        SELECT ['both', 'department', 'weekday', 'total'][grouping(department_id, order_dow) + 1],
               department_id, order_dow, count(*), count(DISTINCT user_id)
        FROM {DENORMALIZED_LINES} GROUP BY CUBE (department_id, order_dow) HAVING count(*) > 0"""
    rows = sales.approx_customer_reach_cube(spark, export).collect()
    assert_approx_counts_match(rows, fetch_rows(export, exact_sql))


def test_high_cardinality_sketches_stay_compact_and_accurate(spark):
    df = spark.range(300_000).selectExpr(
        "id AS order_id",
        "id AS product_id",
        "id % 2 AS department_id",
        "0 AS order_dow",
        "id DIV 3 AS user_id",
    )
    shop = Shop(
        lambda spec: df.select(*(name for name in df.columns if name in spec.columns))
    )
    sketches_df = reach.customer_sketches(shop)
    assert all(len(row.customers) < 10_000 for row in sketches_df.collect())
    for row in reach.reach_cube(sketches_df).collect():
        assert row.unique_customers == pytest.approx(100_000, rel=0.05)


def test_capture_lag(spark, export):
    exact_sql = f"""
        SELECT feed, arrival::DATE, list_sort(list(epoch_ms(arrival) - committed_ms))
        FROM {ALL_ENVELOPES}
        WHERE op IN ('c', 'u', 'd') AND committed_ms IS NOT NULL GROUP BY ALL"""
    lags_by_feed_day = {
        (feed, day): lags for feed, day, lags in fetch_rows(export, exact_sql)
    }
    rows = audits.approx_capture_lag(spark, export).collect()
    assert len(rows) == len(lags_by_feed_day)
    for feed, day, count, max_lag, *percentiles in rows:
        lags = lags_by_feed_day[feed, day]
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, lag in zip((0.5, 0.95, 0.99), percentiles):
            assert lag in lags
            assert bisect_left(lags, lag) <= (quantile + 0.005) * count + 1
            assert bisect_right(lags, lag) >= (quantile - 0.005) * count - 1


def test_hot_products(spark, export):
    exact_sql = f"""
        SELECT product_id, count(*) FROM {messages(ORDER_LINES)}
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1"""
    counts = dict(fetch_rows(export, exact_sql))
    total = sum(counts.values())
    rows = live.approx_hot_products(spark, export).collect()
    assert {row.product_id for row in rows} >= {
        p for p, n in counts.items() if n > 0.004 * total
    }
    for product_id, estimate, total_changes in rows:
        assert total_changes == total and counts[product_id] >= 0.002 * total
        assert abs(estimate - counts[product_id]) <= 0.002 * total
