"""Live tables must not depend on arrival order, batching, restarts or failures."""

import pytest
from pyspark.errors import StreamingQueryException

from cartlake.functions.instants import MINUTE_MS
from cartlake.jobs import history, history_sql, live, live_sql, loads, loads_sql
from cartlake.sources.versions import VersionLog
from cartlake.streaming import carts, monitoring, totals
from cartlake.streaming.runner import await_all
from cartlake.tables import ALL_TABLES, ORDER_LINES, ORDERS
from tests.builders import Inbox, envelope, collect_sorted, write_export
from tests.compare import assert_matches_sql
from tests.odd_shop import make_edge_case_tables

SQL_BY_JOB = {
    live.stream_change_rates: live_sql.CHANGE_RATES,
    live.stream_dedup_changes: live_sql.DISTINCT_LINE_CHANGES,
    live.stream_demand_by_time: live_sql.DEMAND_BY_TIME,
    live.stream_product_sales: live_sql.PRODUCT_SALES,
    live.stream_department_sales: live_sql.DEPARTMENT_SALES,
    live.stream_trending_products: live_sql.TRENDING_PRODUCTS,
    live.stream_order_line_join: live_sql.EARLY_ORDER_LINES,
    live.stream_orders_without_lines: live_sql.EMPTY_ORDERS,
    live.stream_cart_sessions: live_sql.CART_SESSIONS,
    history.product_history: history_sql.PRODUCT_VERSIONS,
    loads.cdc_dead_letters: loads_sql.DEAD_LETTERS,
}


def run_with_restarts(monkeypatch, run):
    """Run a stream again and again, stopping it once after each table that it publishes."""
    publish, published = VersionLog.publish, set()

    def publish_and_stop(log, *arguments, **details):
        publish(log, *arguments, **details)
        if log.path not in published:
            published.add(log.path)
            raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(VersionLog, "publish", publish_and_stop)
        while True:
            try:
                return run()
            except StreamingQueryException as failure:
                assert "stopped on purpose" in str(failure)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_the_table_is_right_after_every_delivery(
    spark, lake, tmp_path, monkeypatch, job
):
    tables = make_edge_case_tables(seed=1)
    feeds = {spec: tables.pop(spec.feed) for spec in ALL_TABLES}
    inboxes = [Inbox(tmp_path, spec) for spec in ALL_TABLES]
    export = write_export(tmp_path, **tables)

    def run():
        return job(spark, export, lake)

    for part in range(3):
        for inbox in inboxes:
            inbox.deliver_rows(feeds[inbox.spec][part::3])
        rows = run_with_restarts(monkeypatch, run) if part == 1 else run()
        assert assert_matches_sql(rows, SQL_BY_JOB[job], export) > 0


def order(op, order_id, minute=0, hour=9):
    image = (order_id, 7, "live", 1, 0, hour, None)
    return envelope(
        ORDERS, op, *((None, image) if op == "d" else (image,)), at=minute * MINUTE_MS
    )


def make_order_line_event(order_id, product_id, minute=0):
    return envelope(
        ORDER_LINES, "c", (order_id, product_id, 1, 0), at=minute * MINUTE_MS
    )


def test_a_slot_vanishes_with_its_last_order(lake, tmp_path):
    orders = Inbox(tmp_path, ORDERS)
    orders.deliver(order("c", 1), order("c", 2), order("c", 3, hour=10))
    orders.deliver(order("d", 1, minute=1), order("u", 2, minute=1, hour=10))
    await_all(totals.start_demand_by_time(lake, orders.feed))
    assert collect_sorted(totals.read_demand_by_time(lake)) == [(0, 10, 2, 1, None)]


def test_copies_of_a_change_are_removed_before_they_reach_the_state(lake, tmp_path):
    lines = Inbox(tmp_path, ORDER_LINES)
    lines.deliver(*[make_order_line_event(1, 1)] * 5000, make_order_line_event(1, 2))
    query = monitoring.start_distinct_changes(lake, ORDER_LINES, lines.feed)
    await_all(query)
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )


def test_a_late_line_joins_two_sessions(lake, tmp_path):
    lines = Inbox(tmp_path, ORDER_LINES)
    for delivery, sizes in (
        ([make_order_line_event(1, 1, 0), make_order_line_event(1, 2, 60)], [1, 1]),
        ([make_order_line_event(1, 3, 30)], [3]),
    ):
        lines.deliver(*delivery)
        await_all(carts.start_cart_sessions(lake, lines.feed))
        assert [row.lines for row in carts.CART_SESSIONS.read(lake).collect()] == sizes


def test_an_alert_waits_for_its_deadline_and_can_be_withdrawn(lake, tmp_path):
    orders = Inbox(tmp_path, ORDERS)
    lines = Inbox(tmp_path, ORDER_LINES)

    def alerts_after(inbox, message):
        inbox.deliver(message)
        await_all(carts.start_empty_order_alerts(lake, orders.feed, lines.feed))
        return collect_sorted(carts.EMPTY_ORDER_ALERTS.read(lake), "order_id")

    assert alerts_after(orders, order("c", 1)) == []
    assert alerts_after(orders, order("c", 2, minute=31)) == [(1,)]
    assert alerts_after(lines, make_order_line_event(1, 5, minute=30)) == []
    carts.flush_open_orders(lake)
    assert collect_sorted(carts.EMPTY_ORDER_ALERTS.read(lake), "order_id") == [(2,)]


def test_hot_products_stay_within_their_bound_in_a_small_summary(
    lake, tmp_path, monkeypatch
):
    """Product 2 is never among the leaders of a single batch, yet is hot overall."""
    lines, counters = Inbox(tmp_path, ORDER_LINES), 19
    for batch in range(4):
        passing = [
            product for product in range(100 * batch + 10, 100 * batch + 15)
        ] * 12
        rare = range(1000 + 100 * batch, 1030 + 100 * batch)
        products = [*[1] * 50, *[2] * 10, *passing, *rare]
        lines.deliver(
            *(make_order_line_event(1, product) for product in products), None
        )
    run_with_restarts(
        monkeypatch,
        lambda: await_all(monitoring.start_hot_products(lake, lines.feed, counters)),
    )
    first, second = collect_sorted(monitoring.read_hot_products(lake, min_share=0.06))
    assert (first[0], second[0], first[2]) == (1, 2, 600)
    assert (first[1], second[1]) == pytest.approx((200, 40), abs=600 / (counters + 1))
    assert lake.table("state", monitoring.HOT_PRODUCTS).read().count() <= counters
    with pytest.raises(ValueError, match="too few counters"):
        monitoring.read_hot_products(lake, min_share=0.001)
