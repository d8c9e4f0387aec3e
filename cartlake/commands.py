"""CLI command handlers. Each handler may return rows to print."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartlake import erasure, gold, loading, maintenance
from cartlake.functions.instants import epoch_ms
from cartlake.plans import baskets, customers, feed_audit, quality, reach, sales
from cartlake.refresh import refresh_lake
from cartlake.session import run_concurrently
from cartlake.sources.csv_files import read_csv_records
from cartlake.sources.database import Database
from cartlake.sources.feeds import Feed, get_configured_feed
from cartlake.sources.lake import Lake
from cartlake.streaming import bronze, carts, monitoring, silver, totals
from cartlake.streaming.runner import await_all
from cartlake.streaming.sales import start_department_sales, start_trending_products
from cartlake.tables import ALL_TABLES, ORDER_LINES, ORDERS, PRODUCTS, Shop, TableSpec


class LoadRejectedError(Exception):
    """At least one load was rejected, leaving its table unchanged. `reports` covers all tables."""

    def __init__(self, reports: list[dict]):
        super().__init__("some tables were not loaded")
        self.reports = reports


def _get_feed(lake: Lake, spec: TableSpec) -> Feed:
    return get_configured_feed(lake.settings, spec.name)


def _get_all_feeds(lake: Lake) -> dict[TableSpec, Feed]:
    return {spec: _get_feed(lake, spec) for spec in ALL_TABLES}


def _get_bronze_feed(lake: Lake, spec: TableSpec) -> Feed:
    """Combine snapshots with the configured feed, which is optional if a snapshot exists."""
    has_feed = lake.settings.feed_path or lake.settings.kafka_servers
    only_snapshots = lake.snapshots().latest().number and not has_feed
    return bronze.feed_with_snapshots(
        lake, spec, None if only_snapshots else _get_feed(lake, spec)
    )


def _bind_feeds(
    start_query: Callable, *specs: TableSpec
) -> Callable[[Lake], StreamingQuery]:
    return lambda lake: start_query(lake, *(_get_feed(lake, spec) for spec in specs))


def _start_product_sales(lake: Lake) -> StreamingQuery:
    source_table = lake.source(ORDER_LINES)
    if source_table.exists():
        totals.load_product_sales(lake, source_table.read())
    return totals.start_product_sales(lake, _get_feed(lake, ORDER_LINES))


LIVE_TABLES: dict[str, Callable[[Lake], StreamingQuery]] = {
    "cart_sessions": _bind_feeds(carts.start_cart_sessions, ORDER_LINES),
    "change_rates": lambda lake: monitoring.start_change_rates(
        lake, _get_all_feeds(lake)
    ),
    "dead_letters": lambda lake: bronze.start_dead_letters(lake, _get_all_feeds(lake)),
    "demand_by_time": _bind_feeds(totals.start_demand_by_time, ORDERS),
    "department_sales": lambda lake: start_department_sales(
        lake, _get_feed(lake, ORDER_LINES), lake.shop()
    ),
    "distinct_line_changes": lambda lake: monitoring.start_distinct_changes(
        lake, ORDER_LINES, _get_feed(lake, ORDER_LINES)
    ),
    "early_order_lines": _bind_feeds(
        carts.start_early_order_lines, ORDERS, ORDER_LINES
    ),
    "empty_order_alerts": _bind_feeds(
        carts.start_empty_order_alerts, ORDERS, ORDER_LINES
    ),
    "hot_products": _bind_feeds(monitoring.start_hot_products, ORDER_LINES),
    "product_history": lambda lake: silver.start_history(
        lake, PRODUCTS, _get_feed(lake, PRODUCTS)
    ),
    "product_sales": _start_product_sales,
    "trending_products": _bind_feeds(start_trending_products, ORDER_LINES),
}

SILVER_REPORTS: dict[str, Callable[[Shop], DataFrame]] = {
    "abc_classes": sales.abc_classes,
    "basket_overlap": customers.basket_overlap,
    "basket_size_distribution": sales.basket_size_distribution,
    "cart_influence": lambda shop: baskets.product_page_rank(shop.lines),
    "customer_retention": customers.retention,
    "customer_sketches": reach.customer_sketches,
    "customer_summary": customers.customer_summary,
    "department_demand": sales.department_demand,
    "frequent_bundles": lambda shop: baskets.frequent_bundles(shop.lines),
    "order_lines_enriched": sales.enriched_lines,
    "pair_affinity": lambda shop: baskets.pair_affinity(shop.lines),
    "product_groups": lambda shop: baskets.product_groups(shop.lines),
    "product_reach": reach.product_reach,
    "quality_report": quality.quality_report,
    "reorder_rate_curves": sales.reorder_rate_curves,
    "repurchase_intervals": customers.repurchase_intervals,
    "sales_rollup": sales.rollup,
    "top_products_per_department": sales.top_products_per_department,
    "wrong_reorder_flags": quality.wrong_reorder_flags,
}
BRONZE_REPORTS: dict[str, Callable[[feed_audit.MessagesByTable], DataFrame]] = {
    "capture_lag": feed_audit.capture_lag,
    "offset_gaps": feed_audit.offset_gaps,
    "schema_drift": feed_audit.schema_drift,
    "transactions": feed_audit.transactions,
}


def init(lake: Lake) -> None:
    """Create the bronze, silver and gold namespaces and register the tables stored in them."""
    lake.register_tables()


def load_csv(
    lake: Lake, files: Sequence[tuple[TableSpec, str]], quarantine: bool = False
) -> list[dict]:
    """Overwrite source tables from CSV files, atomically per table."""

    def load_file(table_file: tuple[TableSpec, str]) -> dict:
        spec, path = table_file
        records = read_csv_records(lake.spark, path, consecutive=quarantine)
        if not quarantine or records.isEmpty():
            return loading.load_table(lake, spec, records)._asdict()
        counts_df = (
            loading.load_with_quarantine(lake, spec, records).groupBy("status").count()
        )
        return {
            "table_name": spec.name,
            "status": "loaded",
            "records": dict(counts_df.collect()),
        }

    reports = run_concurrently(lake.spark, load_file, files)
    if any(report["status"] == "rejected" for report in reports):
        raise LoadRejectedError(reports)
    return reports


def reload_database(lake: Lake, tables: Sequence[TableSpec], schema: str) -> None:
    """Overwrite database tables with the rows of the loaded source tables."""
    database = Database.configured(lake.spark, lake.settings)
    for spec in tables:
        database.reload(spec, f"{schema}.{spec.name}", lake.source(spec).read())


def snapshot(
    lake: Lake, tables: Sequence[TableSpec], schema: str, taken_at: str | None
) -> list[dict]:
    """Write one snapshot message per row from the database, if configured, or the source tables."""
    taken_at_ms = epoch_ms(taken_at) if taken_at else time.time_ns() // 1_000_000
    source = _read_source_tables(lake, schema)
    return [
        {"path": loading.write_snapshot(lake, source, taken_at_ms, tables, schema).path}
    ]


def load_silver(lake: Lake, tables: Sequence[TableSpec], schema: str) -> list[dict]:
    """Bootstrap missing silver tables directly from the database or the source tables."""
    source = _read_source_tables(lake, schema)
    return [
        {
            "table_name": spec.name,
            "loaded": silver.load_silver(lake, spec, source.table(spec)),
        }
        for spec in tables
    ]


def _read_source_tables(lake: Lake, schema: str) -> Shop:
    if not lake.settings.jdbc_url:
        return Shop(lambda spec: lake.source(spec).read())
    database = Database.configured(lake.spark, lake.settings)
    return Shop(lambda spec: database.read(spec, f"{schema}.{spec.name}"))


def route(lake: Lake, tables: Sequence[TableSpec]) -> list[dict]:
    """Route messages for the selected tables from a multiplexed feed to one folder per table."""
    allowed = [spec.name for spec in tables]
    await_all(
        bronze.start_routing(
            lake, get_configured_feed(lake.settings, *allowed), allowed
        )
    )
    return [{"feed_path": bronze.routed_feed(lake).path}]


def run_bronze(lake: Lake, tables: Sequence[TableSpec]) -> None:
    """Append new snapshots and change messages to the bronze tables."""
    await_all(
        *(
            bronze.start_bronze(lake, spec, _get_bronze_feed(lake, spec))
            for spec in tables
        )
    )


def run_silver(lake: Lake, tables: Sequence[TableSpec]) -> None:
    """Merge new bronze rows into the silver tables."""
    await_all(*(silver.start_silver(lake, spec) for spec in tables))


def run_gold(lake: Lake, marts: Sequence[gold.Mart], include_deleted: bool) -> None:
    """Rebuild and publish marts from the silver tables."""
    gold.publish_marts(lake, lake.shop(include_deleted), marts)


def refresh(lake: Lake, include_deleted: bool) -> None:
    """Incrementally refresh bronze, then silver, then publish all marts."""
    refresh_lake(
        lake,
        {spec: _get_bronze_feed(lake, spec) for spec in ALL_TABLES},
        include_deleted,
    )


def run_live(lake: Lake, names: Sequence[str]) -> None:
    """Run the streaming queries that update live tables from the change feeds."""
    await_all(*(LIVE_TABLES[name](lake) for name in names))


def report(lake: Lake, names: Sequence[str]) -> None:
    """Publish reports on the silver or bronze tables as gold tables of the same name."""
    for name in names:
        if name in SILVER_REPORTS:
            report_df = SILVER_REPORTS[name](lake.shop())
        else:
            report_df = BRONZE_REPORTS[name](lake.all_messages())
        lake.gold(name).replace(report_df)


def add_columns(
    lake: Lake, table: TableSpec, columns: Sequence[tuple[str, str]]
) -> None:
    """Add new source columns to a silver table and backfill them from bronze."""
    silver.add_columns(lake, table, dict(columns))


def compact(lake: Lake, tables: Sequence[TableSpec], keep_from: str) -> None:
    """Compact bronze tables by removing old, superseded messages."""
    for spec in tables:
        bronze.compact_bronze(lake, spec, epoch_ms(keep_from))


def restore_silver(lake: Lake, tables: Sequence[TableSpec]) -> None:
    """Replay full bronze tables into silver to recover lost data."""
    for spec in tables:
        silver.restore_silver(lake, spec)


def fold(lake: Lake) -> None:
    """Compact the accumulated changes in silver and live tables to speed up reads."""
    lake.fold_tables()


def purge(lake: Lake, tables: Sequence[TableSpec], before: str) -> None:
    """Permanently remove silver rows that were soft-deleted before a cutoff time."""
    for spec in tables:
        maintenance.purge_deleted(lake, spec, epoch_ms(before))


def resync(
    lake: Lake, tables: Sequence[TableSpec], schema: str, taken_at: str
) -> list[dict]:
    """Resync silver tables from a full dump of the database, if configured, or the source tables."""
    dump = _read_source_tables(lake, schema)
    taken_at_ms = epoch_ms(taken_at)
    reports = (
        maintenance.resync(lake, spec, dump.table(spec), taken_at_ms) for spec in tables
    )
    return [report._asdict() for report in reports]


def erase(lake: Lake, requests: str) -> list[dict]:
    """Remove customers' orders and lines from bronze and silver, and list the folders to delete."""
    source_table = lake.source(ORDERS)
    loaded_orders = source_table.read() if source_table.exists() else None
    reports = erasure.erase_customers(
        lake, lake.spark.read.parquet(requests), loaded_orders
    )
    return [report._asdict() for report in reports]


def unused_folders(lake: Lake, keep_versions: int) -> list[dict]:
    """List the folders of superseded table versions, for a cleanup job to remove."""
    return [{"path": path} for path in lake.unused_folders(keep_versions)]


def top_products(lake: Lake, limit: int, department: str | None) -> DataFrame:
    """Print the top products from the published leaderboard."""
    lake.gold(gold.TOP_PRODUCTS.name).register()
    return gold.get_top_products(lake.spark, limit, department)


def sql(lake: Lake, text: str, values: Sequence[tuple[str, object]]) -> DataFrame:
    """Print the result of a SQL query on the lake's tables, binding values to :name parameters."""
    lake.register_tables()
    return gold.run_sql(lake.spark, text, dict(values))
