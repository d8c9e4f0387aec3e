"""History and point-in-time jobs built on the CDC log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.instants import epoch_ms, utc_date
from cartlake.jobs.layers import ingest
from cartlake.plans import history
from cartlake.sources.export import Export
from cartlake.sources.lake import Lake
from cartlake.streaming.bronze import compact_bronze
from cartlake.streaming.runner import await_all
from cartlake.streaming.silver import read_history, start_history
from cartlake.tables import ORDER_LINES, ORDERS, PRODUCTS


def product_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the SCD Type 2 product history, with a validity interval for each version."""
    lake = lake or Lake.scratch(spark)
    await_all(start_history(lake, PRODUCTS, Export(spark, data_dir).feed(PRODUCTS)))
    return read_history(lake, PRODUCTS)


def orders_as_of(
    spark: SparkSession, data_dir: str, at: str = "2025-03-16"
) -> DataFrame:
    """Reconstruct the orders table as of the given timestamp."""
    export = Export(spark, data_dir)
    return history.table_as_of(
        export.orders, export.changes(ORDERS), ORDERS, epoch_ms(at)
    )


def cdc_net_changes(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    since: str = "2025-03-09",
    until: str = "2025-03-23",
) -> DataFrame:
    """Write the net inserts, updates and deletes of order lines between two timestamps."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    since_ms = epoch_ms(since)
    until_ms = epoch_ms(until)
    changes = export.changes(ORDER_LINES)
    net_changes = history.net_changes(
        export.lines, changes, ORDER_LINES, since_ms, until_ms
    )
    return lake.table("outbox", f"{ORDER_LINES.name}_{since_ms}_{until_ms}").replace(
        net_changes
    )


def cdc_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of each order column changed by an update."""
    return history.column_changes(Export(spark, data_dir).change_log(ORDERS), ORDERS)


def lines_with_product_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich new order lines with the product name, aisle and department as of the sale."""
    export = Export(spark, data_dir)
    return history.product_at_sale(
        export.change_log(ORDER_LINES), export.change_log(PRODUCTS)
    )


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    keep_from: str = "2025-03-23",
) -> DataFrame:
    """Drop superseded order line messages older than `keep_from` and return those retained."""
    lake = lake or Lake.scratch(spark)
    ingest(Export(spark, data_dir), lake, ORDER_LINES)
    compacted = compact_bronze(lake, ORDER_LINES, epoch_ms(keep_from))
    arrival_date = utc_date("_kafka_timestamp").alias("arrival_date")
    return compacted.select(
        "_partition", "_offset", arrival_date, "_op", *ORDER_LINES.key
    )
