"""Approximate distinct customer counts using compact, mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.plans.marts import with_order_columns, with_product_columns
from cartlake.tables import Shop

# 2**13 registers: at most 8 KB per sketch, with a standard error of about 1.2 percent.
# Low-cardinality sketches stay in list mode and are practically exact.
SKETCH_BITS = 13

_CUBE_LEVELS = ["both", "department", "weekday", "total"]


def product_reach(shop: Shop) -> DataFrame:
    """Count exact purchases and approximate distinct customers per product in one aggregation."""
    approx_customers = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS))
    return (
        with_order_columns(shop.lines, shop, "user_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("total_purchases"),
            approx_customers.alias("unique_users"),
        )
    )


def customer_sketches(shop: Shop) -> DataFrame:
    """Return the order line count and a customer sketch for each department and weekday."""
    categorized_lines = with_product_columns(shop.lines, shop, "department_id")
    lines = with_order_columns(categorized_lines, shop, "user_id", "order_dow")
    return lines.groupBy("department_id", "order_dow").agg(
        F.count("*").alias("total_items"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("customers"),
    )


def reach_cube(sketches: DataFrame) -> DataFrame:
    """Build a department and weekday cube of line and customer counts from the sketches alone."""
    cube = sketches.cube("department_id", "order_dow").agg(
        F.lit(_CUBE_LEVELS)[F.grouping_id()].alias("level"),
        F.sum("total_items").alias("total_items"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("unique_customers"),
    )
    return cube.select(
        "level", "department_id", "order_dow", "total_items", "unique_customers"
    )
