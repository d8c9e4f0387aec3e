"""Streaming jobs. Each processes the export's available messages and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.export import Export
from cartlake.sources.lake import Lake
from cartlake.streaming import carts, monitoring, sales, totals
from cartlake.streaming.runner import await_all
from cartlake.tables import ORDER_LINES, ORDERS


def stream_change_rates(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count messages by feed, hour and message type."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    await_all(monitoring.start_change_rates(lake, export.feeds()))
    return monitoring.CHANGE_RATES.read(lake)


def stream_dedup_changes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write a deduplicated change log from the at-least-once order line feed."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    await_all(
        monitoring.start_distinct_changes(lake, ORDER_LINES, export.feed(ORDER_LINES))
    )
    return lake.log(
        "silver", monitoring.distinct_changes_table_name(ORDER_LINES)
    ).read()


def approx_hot_products(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    min_share: float = 0.004,
) -> DataFrame:
    """Track heavy-hitter products in the order line feed using a fixed-size sketch."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    await_all(monitoring.start_hot_products(lake, export.feed(ORDER_LINES)))
    return monitoring.read_hot_products(lake, min_share)


def stream_demand_by_time(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Incrementally maintain the demand mart as orders are inserted, updated and deleted."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    await_all(totals.start_demand_by_time(lake, export.feed(ORDERS)))
    return totals.read_demand_by_time(lake)


def stream_product_sales(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain purchase and reorder totals per product, starting from the bulk-loaded history."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    totals.load_product_sales(lake, export.lines)
    await_all(totals.start_product_sales(lake, export.feed(ORDER_LINES)))
    return totals.read_product_sales(lake)


def stream_department_sales(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count new order lines and their distinct orders per department and hour."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    await_all(sales.start_department_sales(lake, export.feed(ORDER_LINES), export))
    return sales.DEPARTMENT_SALES.read(lake)


def stream_trending_products(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Maintain the top ten products per 24-hour window, sliding every six hours."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    await_all(sales.start_trending_products(lake, export.feed(ORDER_LINES)))
    return sales.TRENDING_PRODUCTS.read(lake)


def stream_order_line_join(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Join new orders to the lines added in their first hour, regardless of arrival order."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    await_all(
        carts.start_early_order_lines(
            lake, export.feed(ORDERS), export.feed(ORDER_LINES)
        )
    )
    return lake.log("silver", carts.EARLY_ORDER_LINES).read()


def stream_orders_without_lines(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Alert on new orders with no lines within 30 minutes; flush pending orders at end of input."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    await_all(
        carts.start_empty_order_alerts(
            lake, export.feed(ORDERS), export.feed(ORDER_LINES)
        )
    )
    carts.flush_open_orders(lake)
    return carts.EMPTY_ORDER_ALERTS.read(lake)


def stream_cart_sessions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Sessionize each order's add-to-cart events, splitting on gaps longer than 30 minutes."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    await_all(carts.start_cart_sessions(lake, export.feed(ORDER_LINES)))
    return carts.CART_SESSIONS.read(lake)
