"""Test purge, resync and erasure, and that streaming resumes correctly after each."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartlake import erasure, maintenance
from cartlake.refresh import run_incremental_load
from cartlake.sources.lake import Lake
from cartlake.sources.versions import VersionLog
from cartlake.streaming.silver import load_silver, rejected_changes_table
from cartlake.tables import AISLES, ORDER_LINES, ORDERS
from tests.builders import START_MS, Inbox, envelope, make_df, messages, collect_sorted


def put(key, name, at):
    return envelope(AISLES, "u", (key, name), at=at)


def delete(key, at):
    return envelope(AISLES, "d", before=(key, None), at=at)


@pytest.fixture
def stream(lake, tmp_path):
    """Provide a function that loads messages into the silver aisles table and returns its rows."""
    inbox = Inbox(tmp_path, AISLES)

    def ingest(*values):
        inbox.deliver(*values)
        run_incremental_load(lake, {AISLES: inbox.feed})
        updated_offset_ms = F.unix_millis("updated_at") - START_MS
        return collect_sorted(
            lake.silver_rows(AISLES),
            "aisle_id",
            "aisle",
            "is_deleted",
            updated_offset_ms,
        )

    return ingest


def failing_publish(log, *arguments, **details):
    raise RuntimeError("stopped on purpose")


def test_stale_change_does_not_restore_purged_row(spark, lake, stream, monkeypatch):
    stream(put(1, "a", 1), put(2, "b", 1), put(3, "c", 1))
    rows_before_purge = stream(delete(1, 9), delete(2, 10), delete(4, None))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(VersionLog, "publish", failing_publish)
        maintenance.purge_deleted(lake, AISLES, START_MS + 10)
    assert stream() == rows_before_purge

    maintenance.purge_deleted(lake, AISLES, START_MS + 10)
    stored_df = spark.read.parquet(*lake.silver_rows(AISLES).inputFiles())
    assert collect_sorted(stored_df, "aisle_id") == [(2,), (3,), (4,)]
    next_batch = (
        put(1, "a", 1),
        put(3, "late", 2),
        put(5, "undated", None),
        put(6, "new", 10),
    )
    assert stream(*next_batch) == [
        (2, None, True, 10),
        (3, "late", False, 2),
        (4, None, True, None),
        (6, "new", False, 10),
    ]
    assert collect_sorted(rejected_changes_table(lake, AISLES).read(), "aisle") == [
        ("a",),
        ("undated",),
    ]


def test_resync_is_idempotent_and_not_reverted_by_stale_changes(spark, lake, stream):
    stream(
        put(1, "right", 1),
        put(2, "wrong", 1),
        put(3, "gone", 1),
        put(4, "newer", 11),
        delete(5, 2),
    )
    snapshot_df = make_df(
        spark,
        AISLES.columns,
        [(1, "right"), (2, None), (4, "older"), (5, "back"), (6, "lost")],
    )
    assert maintenance.resync(lake, AISLES, snapshot_df, START_MS + 10) == (
        "aisles",
        2,
        1,
        1,
    )
    version = lake.silver(AISLES).versions.latest()
    assert maintenance.resync(lake, AISLES, snapshot_df, START_MS + 10) == (
        "aisles",
        0,
        0,
        0,
    )
    assert lake.silver(AISLES).versions.latest() == version
    with pytest.raises(ValueError, match="before the last resync"):
        maintenance.resync(lake, AISLES, snapshot_df, START_MS + 9)

    next_batch = (
        put(2, "late", 10),
        put(3, "late", 5),
        put(7, "late", None),
        put(6, "next", 11),
    )
    assert stream(*next_batch) == [
        (1, "right", False, 10),
        (2, None, False, 10),
        (3, None, True, 10),
        (4, "newer", False, 11),
        (5, "back", False, 10),
        (6, "next", False, 11),
        (7, None, True, 10),
    ]


def order(op, order_id, user_id, previous_user_id=None):
    before = previous_user_id and (order_id, previous_user_id, *[None] * 5)
    return envelope(ORDERS, op, (order_id, user_id, *[None] * 5), before)


def filled(spark, lake, tmp_path):
    """Seed the lake. Customer 7 owned orders 1 (bulk load) and 2 (before image), and owns 3."""
    bulk_orders_df = make_df(
        spark, ORDERS.columns, [(1, 7, *[None] * 5), (4, 8, *[None] * 5)]
    )
    load_silver(lake, ORDERS, bulk_orders_df)
    orders = Inbox(tmp_path, ORDERS)
    lines = Inbox(tmp_path, ORDER_LINES)
    # The malformed payload is synthetic test data.
    values = [
        order("u", 1, 8),
        order("u", 2, 8, 7),
        order("c", 3, 7),
        order("c", None, 7),
        None,
        "{no",
    ]
    order_messages = messages(ORDERS, [*values, order("u", 4, 8), None])
    orders.deliver_rows(
        [
            m._replace(key=b'{"order_id":3}') if m.offset in (4, 5) else m
            for m in order_messages
        ]
    )
    lines.deliver(
        *(envelope(ORDER_LINES, "c", (order_id, 1, 1, 0)) for order_id in range(1, 5))
    )
    feeds = {ORDERS: orders.feed, ORDER_LINES: lines.feed}
    run_incremental_load(lake, feeds)
    return bulk_orders_df, lines, feeds


def test_interrupted_erasure_completes_on_retry_and_leaves_no_erased_rows_on_disk(
    spark, tmp_path, monkeypatch
):
    lake = Lake.scratch(spark)
    customers_df = make_df(spark, "user_id", [(7,), (7,), (None,)])
    bulk_orders_df, lines, feeds = filled(spark, lake, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(erasure, "_erase_silver", failing_publish)
        erasure.erase_customers(lake, customers_df, bulk_orders_df)
    for _ in range(2):
        reports = erasure.erase_customers(lake, customers_df)
        assert [report[1:] for report in reports] == [
            (6, []),
            (3, []),
            (3, []),
            (3, []),
        ]

    lines.deliver(
        *(envelope(ORDER_LINES, "c", (order_id, 2, 1, 0)) for order_id in (2, 4))
    )
    run_incremental_load(lake, feeds)
    assert collect_sorted(erasure.count_rows_per_order(lake)) == [
        (None, 1, 0, 0, 0),
        (4, 1, 2, 1, 2),
    ]
    layer_dirs = (
        Path(lake.settings.area_path(layer)) for layer in ("bronze", "silver")
    )
    files = [
        str(path) for layer_dir in layer_dirs for path in layer_dir.rglob("*.parquet")
    ]
    stored_df = spark.read.schema("order_id bigint").parquet(*files)
    assert collect_sorted(stored_df.distinct()) == [(None,), (4,)]


def test_erasure_in_persistent_lake_reports_folders_without_deleting_them(
    spark, lake, tmp_path
):
    bulk_orders_df, _, _ = filled(spark, lake, tmp_path)
    for report in erasure.erase_customers(
        lake, make_df(spark, "user_id", [(7,)]), bulk_orders_df
    ):
        assert report.folders_to_remove
        assert all(
            Path(path.removeprefix("file:")).exists()
            for path in report.folders_to_remove
        )
        assert spark.table(report.table_name).where("order_id != 4").isEmpty()
