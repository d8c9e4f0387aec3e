"""CDC feed audits and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans import feed_audit, quality
from cartlake.sources.export import Export
from cartlake.tables import ORDER_LINES, ORDERS, PRODUCTS


def cdc_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct source transactions from the five feeds, with change counts and arrival times."""
    return feed_audit.transactions(Export(spark, data_dir).all_messages())


def cdc_late_and_replayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order line change as first, newer, late or replayed at arrival time."""
    return feed_audit.classify_arrivals(
        Export(spark, data_dir).change_log(ORDER_LINES), ORDER_LINES
    )


def cdc_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges of messages lost before ingestion."""
    return feed_audit.offset_gaps(Export(spark, data_dir).all_messages())


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source fields that are missing from the declared schemas and would be dropped."""
    return feed_audit.schema_drift(Export(spark, data_dir).all_messages())


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of commit-to-arrival latency for each feed."""
    return feed_audit.capture_lag(Export(spark, data_dir).all_messages())


def source_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the products table dump against the change log and list the mismatches."""
    export = Export(spark, data_dir)
    differences = quality.reconcile(export.products, export.changes(PRODUCTS), PRODUCTS)
    return differences.withColumnsRenamed(
        {
            "product_name_differs": "name_differs",
            "aisle_id_differs": "aisle_differs",
            "department_id_differs": "department_differs",
        }
    )


def silver_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-deleted order lines whose order or product is deleted or unknown."""
    export = Export(spark, data_dir)
    changes = {spec: export.changes(spec) for spec in (ORDER_LINES, ORDERS, PRODUCTS)}
    return quality.orphan_lines(export, changes)


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key, range and uniqueness violations in the source tables."""
    return quality.quality_report(Export(spark, data_dir))


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order lines whose reordered flag contradicts the customer's history."""
    return quality.wrong_reorder_flags(Export(spark, data_dir))
