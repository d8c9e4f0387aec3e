"""Ingestion jobs: CSV loads, the initial snapshot, and CDC message routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake import loading
from cartlake.functions.instants import epoch_ms
from cartlake.operators.envelopes import extract_snapshot_fields
from cartlake.operators.frames import create_literal_df
from cartlake.session import run_concurrently
from cartlake.sources.csv_files import blocks_to_records
from cartlake.sources.export import Export
from cartlake.sources.lake import Lake
from cartlake.streaming import bronze
from cartlake.streaming.runner import await_all
from cartlake.tables import ALL_TABLES, ORDERS, PRODUCTS, TableSpec


def _reload(export: Export, lake: Lake, spec: TableSpec) -> loading.LoadReport:
    """Reload a source table from CSV, first seeding it from the export if it does not exist."""
    table = lake.source(spec)
    if not table.exists():
        table.replace(export.table(spec))
    return loading.load_table(lake, spec, export.csv_records(spec))


def csv_bulk_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Reload all five source tables from CSV, atomically per table, and return the load reports."""
    export, lake = Export(spark, data_dir), lake or Lake.scratch(spark)
    reports = run_concurrently(
        spark, lambda spec: _reload(export, lake, spec), ALL_TABLES
    )
    return create_literal_df(spark, reports, loading.LOAD_REPORT_SCHEMA)


def csv_load_products(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Overwrite the product table from CSV, preserving names verbatim, and return the table."""
    lake = lake or Lake.scratch(spark)
    _reload(Export(spark, data_dir), lake, PRODUCTS)
    return lake.source(PRODUCTS).read()


def csv_load_with_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load valid order records from CSV, quarantine the rest, and return each record's status."""
    records = Export(spark, data_dir).csv_records(ORDERS)
    return loading.load_with_quarantine(lake or Lake.scratch(spark), ORDERS, records)


def csv_load_from_blocks(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Split raw product file blocks into records, load the valid ones, and return all statuses."""
    records = blocks_to_records(Export(spark, data_dir).product_file_blocks)
    return loading.load_with_quarantine(lake or Lake.scratch(spark), PRODUCTS, records)


def cdc_snapshot(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    taken_at: str = "2025-03-02",
) -> DataFrame:
    """Write the initial CDC snapshot, one message per source row, and return the messages."""
    export = Export(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    return extract_snapshot_fields(
        loading.write_snapshot(lake, export, epoch_ms(taken_at)).read(spark)
    )


def cdc_route_topics(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    tables: Sequence[str] = ("orders", "products", "aisles", "departments"),
) -> DataFrame:
    """Route the combined feed to one output per allowed table; return stats for all messages."""
    lake = lake or Lake.scratch(spark)
    feed = Export(spark, data_dir).feed(*ALL_TABLES)
    await_all(bronze.start_routing(lake, feed, tables))

    prefix = lake.settings.topic_prefix
    is_routed = F.col("topic").isin([prefix + table for table in tables])
    messages = (
        bronze.routed_feed(lake)
        .read(spark)
        .unionByName(feed.read(spark).where(~is_routed))
    )
    return messages.groupBy("topic", "msg_partition").agg(
        F.when(is_routed, F.substr("topic", F.lit(len(prefix) + 1))).alias(
            "target_table"
        ),
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.expr("coalesce(sum(octet_length(msg_value)), 0) AS value_bytes"),
    )


def cdc_dead_letters(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine messages that cannot be applied to silver and return them with the reason."""
    lake = lake or Lake.scratch(spark)
    await_all(bronze.start_dead_letters(lake, Export(spark, data_dir).feeds()))
    return (
        lake.log("bronze", bronze.DEAD_LETTERS)
        .read()
        .selectExpr(
            "feed",
            "msg_partition",
            "msg_offset",
            "reason",
            "make_valid_utf8(STRING(msg_key)) AS key_text",
            "make_valid_utf8(STRING(msg_value)) AS value_text",
        )
    )
