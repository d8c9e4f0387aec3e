"""Sales reports for analysts and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans import reach, sales
from cartlake.sources.export import Export
from cartlake.sources.lake import Lake
from cartlake.tables import ORDER_LINES


def order_lines_enriched(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write denormalized order lines with order, product, aisle and department attributes."""
    table = (lake or Lake.scratch(spark)).table("gold", "order_lines_enriched")
    return table.replace(sales.enriched_lines(Export(spark, data_dir)))


def top_products_per_department(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the `n` best-selling products in each department."""
    return sales.top_products_per_department(Export(spark, data_dir), n)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact item, order and customer counts per aisle, per department and overall."""
    return sales.rollup(Export(spark, data_dir))


def department_demand_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's sales share per weekday and hour with its overall share."""
    return sales.department_demand(Export(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact basket size percentiles per weekday and hour."""
    return sales.basket_size_distribution(Export(spark, data_dir))


def reorder_rate_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder rates by cart position, order number and days since the previous order."""
    return sales.reorder_rate_curves(Export(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every product an ABC class based on cumulative share of purchases."""
    return sales.abc_classes(Export(spark, data_dir))


def product_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's rank before and after merging the order line changes."""
    export = Export(spark, data_dir)
    return sales.rank_movement(export.lines, export.changes(ORDER_LINES))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per product."""
    return reach.product_reach(Export(spark, data_dir))


def approx_customer_reach_cube(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write customer sketches per department and weekday, then merge them for each cube level."""
    table = (lake or Lake.scratch(spark)).table("gold", "customer_sketches")
    return reach.reach_cube(
        table.replace(reach.customer_sketches(Export(spark, data_dir)))
    )
