"""Customer purchase behaviour reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans import customers
from cartlake.sources.export import Export


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, items, distinct products, reorder rate and top department per customer."""
    return customers.customer_summary(Export(spark, data_dir))


def customer_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency, recency and streaks per customer and product for buy-again lists."""
    export = Export(spark, data_dir)
    history = customers.purchase_history(
        customers.sequenced_orders(export), export.lines
    )
    return history.drop("baskets")


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by week since first order."""
    return customers.retention(Export(spark, data_dir))


def product_repurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days between repeat purchases of each product."""
    return customers.repurchase_intervals(Export(spark, data_dir))


def basket_repeat_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between each basket and the same customer's previous basket."""
    return customers.basket_overlap(Export(spark, data_dir))
