"""Test how much each layer sorts, shuffles and writes when loading a feed into a table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartlake import erasure, maintenance
from cartlake.jobs import layers, layers_sql
from cartlake.operators.sieves import KeySet
from cartlake.refresh import run_incremental_load
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.stored import ParquetTable
from cartlake.streaming.bronze import start_bronze
from cartlake.streaming.runner import await_all
from cartlake.streaming.silver import load_silver
from cartlake.tables import ORDER_LINES, ORDERS
from tests.builders import (
    START_MS,
    Inbox,
    envelope,
    make_df,
    count_shuffled_rows,
    collect_sorted,
)
from tests.compare import assert_matches_sql

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_bronze_stream_enables_concurrent_writers_to_avoid_sort(spark, lake, tmp_path):
    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    inbox = Inbox(tmp_path, ORDER_LINES)
    inbox.deliver(envelope(ORDER_LINES, "c", (1, 2, 1, 0)))
    query = start_bronze(lake, ORDER_LINES, inbox.feed)
    max_writers = int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY))
    await_all(query)
    assert max_writers > 1 and lake.bronze(ORDER_LINES).read().count() == 1


@pytest.fixture
def many_changes(monkeypatch, set_option):
    """Treat any set of pending changes as too large to broadcast."""
    monkeypatch.setattr("cartlake.sources.keyed.MAX_BROADCAST_KEYS", 0)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)


def test_large_upsert_does_not_shuffle_unchanged_rows(spark, lake, many_changes):
    table = lake.keyed("silver", "sieved", ["key"])
    table.replace(spark.range(100_000).selectExpr("id AS key", "0L AS age"))
    table.upsert(spark.range(1000).selectExpr("id * 7 AS key", "1L AS age"), ["age"])
    for df in (table.read(), spark.table("silver.sieved")):
        totals_df = df.selectExpr("count(*)", "sum(age)")
        assert (
            collect_sorted(totals_df) == [(100_000, 1000)]
            and count_shuffled_rows(totals_df) < 5000
        )


@pytest.mark.parametrize("by_version", [True, False])
def test_bitmap_false_positives_do_not_drop_unchanged_rows(
    spark, lake, many_changes, monkeypatch, by_version
):
    monkeypatch.setattr("cartlake.sources.keyed._BITMAP_WORDS", 1)
    table = lake.keyed("state", "sieved", ["key"])
    keys = [None, *range(300)]
    table.replace(make_df(spark, "key age", [(key, 0) for key in keys] * 2))
    updates = [(key, 1) for key in keys[:150]]
    if by_version:
        table.upsert(make_df(spark, "key age", updates), ["age"])
    else:
        table.put(make_df(spark, "key age", updates))
    assert collect_sorted(table.read()) == updates + sorted(
        [(key, 0) for key in keys[150:]] * 2
    )


def test_snapshot_handover_compresses_every_layer_with_zstd(
    spark, lake, odd_export, many_changes
):
    result_df = layers.cdc_snapshot_handover(spark, odd_export, lake)
    assert_matches_sql(result_df, layers_sql.SILVER_AFTER_HANDOVER, odd_export)
    footers = [
        pq.read_metadata(path) for path in Path(lake.settings.root).rglob("*.parquet")
    ]
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"ZSTD"}


def load_order_lines(lake, num_rows):
    columns = (
        "id AS order_id",
        "1L AS product_id",
        "1L AS add_to_cart_order",
        "0 AS reordered",
    )
    load_silver(lake, ORDER_LINES, lake.spark.range(num_rows).selectExpr(*columns))


@pytest.fixture
def rewrites(monkeypatch):
    """Record the output and shuffled row counts of each KeyedTable.replace call."""
    original_replace, metrics = KeyedTable.replace, []

    def replace_with_metrics(table, df, **kwargs):
        metrics.append((len(df.collect()), count_shuffled_rows(df)))
        return original_replace(table, df, **kwargs)

    monkeypatch.setattr(KeyedTable, "replace", replace_with_metrics)
    return metrics


def test_purge_does_not_shuffle_unchanged_rows(lake, tmp_path, many_changes, rewrites):
    load_order_lines(lake, 5000)
    inbox = Inbox(tmp_path, ORDER_LINES)
    inbox.deliver(envelope(ORDER_LINES, "d", before=(7, 1, 1, 0)))
    run_incremental_load(lake, {ORDER_LINES: inbox.feed})
    maintenance.purge_deleted(lake, ORDER_LINES, START_MS + 1)
    output_count, shuffled_count = rewrites[-1]
    assert output_count == 4999 and shuffled_count < 50


def test_erasure_does_not_shuffle_unchanged_rows(
    lake, tmp_path, many_changes, rewrites
):
    load_order_lines(lake, 5000)
    lines = Inbox(tmp_path, ORDER_LINES)
    orders = Inbox(tmp_path, ORDERS)
    lines.deliver(envelope(ORDER_LINES, "u", (8, 1, 2, 1)))
    orders.deliver(envelope(ORDERS, "c", (7, 20)))
    run_incremental_load(lake, {ORDER_LINES: lines.feed, ORDERS: orders.feed})
    rewrites.clear()
    erasure.erase_customers(lake, make_df(lake.spark, "user_id", [(20,)]))
    output_count, shuffled_count = max(rewrites)
    assert output_count == 4999 and shuffled_count < 50


def test_parallel_streams_keep_concurrent_writers_enabled(
    spark, lake, odd_export, many_changes
):
    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    result_df = layers.layers_from_bulk_load(spark, odd_export, lake)
    assert_matches_sql(
        result_df, layers_sql.LEADERBOARD_FROM_LOAD_AND_FEEDS, odd_export
    )
    assert int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)) > 1


@pytest.fixture
def many_keys(monkeypatch, many_changes):
    """Treat any set of keys as too large to broadcast."""
    for module in ("joins", "sieves"):
        monkeypatch.setattr(f"cartlake.operators.{module}.MAX_BROADCAST_KEYS", 0)


def test_large_erasure_does_not_shuffle_retained_rows(
    lake, tmp_path, many_keys, monkeypatch
):
    load_order_lines(lake, 5000)
    lines = Inbox(tmp_path, ORDER_LINES)
    orders = Inbox(tmp_path, ORDERS)
    lines.deliver(
        *(
            envelope(ORDER_LINES, "u", (order_id, 1, 2, 1))
            for order_id in [7] + [8] * 500
        )
    )
    orders.deliver(envelope(ORDERS, "c", (7, 20)))
    run_incremental_load(lake, {ORDER_LINES: lines.feed, ORDERS: orders.feed})
    original_replace = ParquetTable.replace
    shuffled_by_output_count = {}

    def replace_with_metrics(table, df, **kwargs):
        output_count = len(df.collect())
        shuffled_by_output_count[output_count] = count_shuffled_rows(df)
        return original_replace(table, df, **kwargs)

    monkeypatch.setattr(ParquetTable, "replace", replace_with_metrics)
    reports = erasure.erase_customers(lake, make_df(lake.spark, "user_id", [(20,)]))
    assert [report.erased_rows for report in reports] == [1, 1, 1, 1]
    assert shuffled_by_output_count[500] < 50 and shuffled_by_output_count[4999] < 50


def test_key_set_filters_exactly_with_saturated_bitmap(spark, many_keys, monkeypatch):
    monkeypatch.setattr("cartlake.operators.sieves.BITMAP_WORDS", 1)
    ids = [(key,) for key in range(300)]
    df = make_df(spark, "key", [(None,), *ids] * 2).selectExpr("INT(key) AS key")
    key_set = KeySet(make_df(spark, "key", [(None,), (2**40,), *ids[:100]] * 2))
    assert collect_sorted(key_set.matching(df)) == sorted(ids[:100] * 2)
    assert collect_sorted(key_set.others(df)) == [(None,)] * 2 + sorted(ids[100:] * 2)


def test_purge_after_large_change_set_shuffles_few_unchanged_rows(
    lake, tmp_path, many_keys, rewrites, monkeypatch
):
    monkeypatch.setattr("cartlake.sources.keyed._BITMAP_WORDS", 10)
    load_order_lines(lake, 5000)
    inbox = Inbox(tmp_path, ORDER_LINES)
    inbox.deliver(
        *(
            envelope(ORDER_LINES, "d", before=(order_id, 1, 1, 0))
            for order_id in range(400)
        )
    )
    run_incremental_load(lake, {ORDER_LINES: inbox.feed})
    maintenance.purge_deleted(lake, ORDER_LINES, START_MS + 1)
    output_count, shuffled_count = rewrites[-1]
    assert output_count == 4600 and shuffled_count < 2 * 400 + output_count / 10

    inbox.deliver(
        *(envelope(ORDER_LINES, "u", (order_id, 1, 2, 1)) for order_id in (399, 400))
    )
    run_incremental_load(lake, {ORDER_LINES: inbox.feed})
    assert collect_sorted(
        lake.silver_rows(ORDER_LINES).where("reordered = 1"), "order_id"
    ) == [(400,)]
