"""Bronze and silver jobs for each source table, and the end-to-end pipeline to gold."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.functions.instants import epoch_ms
from cartlake.functions.nulls import all_not_null
from cartlake.gold import TOP_PRODUCTS
from cartlake.operators.envelopes import IS_SNAPSHOT
from cartlake.operators.frames import union_by_name, estimate_num_partitions
from cartlake.refresh import refresh_lake, bootstrap_cdc
from cartlake.session import run_concurrently
from cartlake.sources.export import Export
from cartlake.sources.feeds import get_parse_task_count
from cartlake.sources.lake import Lake
from cartlake.streaming.bronze import start_bronze
from cartlake.streaming.runner import await_all
from cartlake.streaming.silver import load_silver, merge_changes, start_silver
from cartlake.tables import (
    AISLES,
    ALL_TABLES,
    DEPARTMENTS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    TableSpec,
)

# With no rate limit configured, split a backlog into at least this many micro-batches so that a
# failure does not lose all progress. Use more if needed to stay within MAX_BATCH_MESSAGES.
BACKLOG_BATCHES = 3
MAX_BATCH_MESSAGES = 500_000_000


def with_backlog_rate_limit(export: Export, lake: Lake, spec: TableSpec) -> Lake:
    """Return the lake with a per-batch message limit sized to the backlog, unless one is set."""
    limit = lake.settings.max_offsets_per_batch
    if not limit:
        batch_size = math.ceil(
            export.feed(spec).read(export.spark).count() / BACKLOG_BATCHES
        )
        limit = min(max(batch_size, 1), MAX_BATCH_MESSAGES)
    return lake.with_settings(max_offsets_per_batch=limit)


def ingest(export: Export, lake: Lake, spec: TableSpec) -> DataFrame:
    """Ingest the export's backlog into bronze, using the lake's start position and rate limit."""
    await_all(start_bronze(lake, spec, export.feed(spec).paced_by(lake.settings)))
    return lake.bronze(spec).read()


def _build_bronze(
    spark: SparkSession, data_dir: str, lake: Lake | None, spec: TableSpec
) -> DataFrame:
    bronze_df = ingest(Export(spark, data_dir), lake or Lake.scratch(spark), spec)
    return bronze_df.drop("_raw_key", "_raw_value", "_ingested_at")


def _build_silver(
    spark: SparkSession, data_dir: str, lake: Lake | None, spec: TableSpec
) -> DataFrame:
    """Stream a table's feed through bronze into silver and return its current state.

    Bronze files have a row limit, so limiting files per silver batch also limits its messages.
    """
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    limit = with_backlog_rate_limit(export, lake, spec).settings.max_offsets_per_batch
    num_files = max(
        math.ceil(limit / lake.settings.rows_per_file),
        min(get_parse_task_count(spark), limit),
    )
    ingest(export, lake.with_settings(rows_per_file=math.ceil(limit / num_files)), spec)
    limited_lake = lake.with_settings(
        max_files_per_batch=lake.settings.max_files_per_batch or num_files
    )
    await_all(start_silver(limited_lake, spec))
    return _read_current_state(lake, spec)


def _read_current_state(lake: Lake, spec: TableSpec) -> DataFrame:
    return lake.silver_rows(spec).select(*spec.columns, "updated_at", "is_deleted")


def bronze_orders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land every order message in `bronze.orders`, with its row, both images and lineage."""
    return _build_bronze(spark, data_dir, lake, ORDERS)


def bronze_order_lines(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest all order line messages into `bronze.order_products_prior`."""
    return _build_bronze(spark, data_dir, lake, ORDER_LINES)


def bronze_products(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest all product messages into `bronze.products`."""
    return _build_bronze(spark, data_dir, lake, PRODUCTS)


def bronze_aisles(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Land every aisle message in `bronze.aisles`."""
    return _build_bronze(spark, data_dir, lake, AISLES)


def bronze_departments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest all department messages into `bronze.departments`."""
    return _build_bronze(spark, data_dir, lake, DEPARTMENTS)


def bronze_from_offsets(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    start_from: str = "2025-03-09",
) -> DataFrame:
    """Start `bronze.orders` in the middle of its feed, and work off the rest under a rate cap."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    limited_lake = with_backlog_rate_limit(export, lake, ORDERS).with_settings(
        start_from=start_from
    )
    bronze_df = ingest(export, limited_lake, ORDERS)
    return bronze_df.select(
        "_partition", "_offset", "_kafka_timestamp", "_op", "order_id"
    )


def silver_orders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Bring the latest state of every order through bronze into `silver.orders_clean`."""
    return _build_silver(spark, data_dir, lake, ORDERS)


def silver_order_lines(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the latest state of each order line into `silver.order_products_prior_clean`."""
    return _build_silver(spark, data_dir, lake, ORDER_LINES)


def silver_products(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the latest state of each product into `silver.products_clean`."""
    return _build_silver(spark, data_dir, lake, PRODUCTS)


def silver_aisles(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Bring the latest state of every aisle into `silver.aisles_clean`."""
    return _build_silver(spark, data_dir, lake, AISLES)


def silver_departments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert the latest state of each department into `silver.departments_clean`."""
    return _build_silver(spark, data_dir, lake, DEPARTMENTS)


def cdc_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge the backlog of order line changes into the bulk-loaded silver table."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    load_silver(lake, ORDER_LINES, export.lines)
    merge_changes(lake, ORDER_LINES, export.changes(ORDER_LINES))
    return _read_current_state(lake, ORDER_LINES)


def cdc_snapshot_handover(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    taken_at: str = "2025-03-02",
) -> DataFrame:
    """Ingest a snapshot of all five tables, switch to their CDC feeds, and return the silver rows.

    Each row includes the number of bronze change events for its key.
    """
    export, lake = Export(spark, data_dir), lake or Lake.scratch(spark)
    feeds = {
        spec: feed.paced_by(with_backlog_rate_limit(export, lake, spec).settings)
        for spec, feed in export.feeds().items()
    }
    bootstrap_cdc(lake, export, epoch_ms(taken_at), feeds)
    return union_by_name(_build_inventory(lake, spec) for spec in ALL_TABLES)


def _build_inventory(lake: Lake, spec: TableSpec) -> DataFrame:
    """Combine silver rows with their bronze change counts in a single shuffle.

    Snapshot messages are ingested exactly once, so only CDC messages need deduplicating first.
    """
    key_cols = list(spec.key)
    bronze_df = lake.bronze(spec).read().where(all_not_null(*key_cols))
    snapshot_counts = bronze_df.where(IS_SNAPSHOT).select(
        *key_cols, F.lit(1).alias("changes")
    )
    cdc_by_key = bronze_df.where(f"NOT {IS_SNAPSHOT}").groupBy(key_cols)
    cdc_counts = cdc_by_key.agg(
        F.count_distinct("_partition", "_offset").alias("changes")
    )
    return (
        union_by_name([_read_current_state(lake, spec), snapshot_counts, cdc_counts])
        .repartition(
            estimate_num_partitions(lake.spark, 2 * bronze_df.count()), key_cols[0]
        )
        .withColumn("of_key", F.sum("changes").over(Window.partitionBy(key_cols)))
        .where("changes IS NULL")
        .select(
            F.lit(spec.name).alias("table_name"),
            F.to_json(F.struct(*spec.key)).alias("row_key"),
            F.to_json(F.struct(*spec.columns)).alias("row_json"),
            "updated_at",
            "is_deleted",
            F.coalesce("of_key", F.lit(0)).alias("changes"),
        )
    )


def layers_end_to_end(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run all five feeds through bronze and silver to the marts; return the product leaderboard."""
    lake = lake or Lake.scratch(spark)
    feeds = Export(spark, data_dir).feeds()
    refresh_lake(
        lake, {spec: feed.paced_by(lake.settings) for spec, feed in feeds.items()}
    )
    return lake.gold(TOP_PRODUCTS.name).read().drop("gold_created_at")


def layers_from_bulk_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Bulk-load silver from the source tables, apply the CDC feeds, and return the leaderboard.

    This covers the full dataset even if the broker no longer retains the initial snapshot.
    """
    export, lake = Export(spark, data_dir), lake or Lake.scratch(spark)
    lake.create_namespaces()
    run_concurrently(
        spark, lambda spec: load_silver(lake, spec, export.table(spec)), ALL_TABLES
    )
    return layers_end_to_end(spark, data_dir, lake)
