"""Gold layer: build, validate, publish and query the data marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.frames import with_sized_shuffles
from cartlake.plans import marts
from cartlake.session import run_concurrently
from cartlake.sources.lake import Lake
from cartlake.tables import (
    ALL_TABLES,
    DEPARTMENTS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Shop,
    TableSpec,
)

DEFAULT_TOP_PRODUCTS = 10
MAX_TOP_PRODUCTS = 50

DEMAND_WITH_BASKET_SIZE_SQL = """
SELECT demand.order_dow, demand.order_hour_of_day, demand.total_orders, demand.active_customer,
       coalesce(baskets.total_orders, 0) AS orders_with_lines,
       coalesce(baskets.total_items, 0) AS total_items,
       baskets.avg_items_per_order
FROM gold.order_demand_by_time AS demand
LEFT JOIN gold.average_basket_size_clean AS baskets USING (order_dow, order_hour_of_day)
WHERE demand.order_dow IS NOT NULL AND demand.order_hour_of_day BETWEEN :from_hour AND :to_hour
"""


class MartReconciliationError(Exception):
    """A mart's total does not match its input row count, which suggests a duplicate join key."""


@dataclass(frozen=True)
class Mart:
    """A gold table whose `counter` column must sum to the row count of its first input."""

    name: str
    build: Callable[[Shop], DataFrame]
    counter: str
    inputs: Sequence[TableSpec] = ALL_TABLES

    @property
    def counts(self) -> TableSpec:
        return self.inputs[0]

    def totals(self, mart_df: DataFrame, shop: Shop) -> DataFrame:
        """Return one reconciliation row with `row_count`, `counted_rows` and `input_rows`."""
        mart_counts_df = mart_df.selectExpr(
            "1 AS groups", f"{self.counter} AS counted", "0 AS input"
        )
        input_count_df = shop.table(self.counts).selectExpr("0", "0", "count(*)")
        return mart_counts_df.union(input_count_df).select(
            F.lit(self.name).alias("mart"),
            F.sum("groups").alias("row_count"),
            F.sum("counted").alias("counted_rows"),
            F.sum("input").alias("input_rows"),
        )


TOP_PRODUCTS = Mart("top_products_clean", marts.top_products, "total_purchases")
TOP_AISLES = Mart("top_aisles_clean", marts.top_aisles, "total_items_sold")
DEPARTMENT_REORDERS = Mart(
    "reorder_rate_by_department_clean",
    marts.department_reorders,
    "total_items",
    (ORDER_LINES, ORDERS, PRODUCTS, DEPARTMENTS),
)
DEMAND_BY_TIME = Mart(
    "order_demand_by_time", marts.demand_by_time, "total_orders", (ORDERS,)
)
BASKET_SIZE = Mart(
    "average_basket_size_clean", marts.basket_size, "total_items", (ORDER_LINES, ORDERS)
)

ALL_MARTS = (TOP_PRODUCTS, TOP_AISLES, DEPARTMENT_REORDERS, DEMAND_BY_TIME, BASKET_SIZE)
MARTS_BY_NAME = {mart.name: mart for mart in ALL_MARTS}


def _publish(lake: Lake, mart: Mart, shop: Shop, input_count: int) -> DataFrame:
    def validate_total(df: DataFrame) -> None:
        mart_total = df.select(F.sum(mart.counter)).first()[0] or 0
        if mart_total != input_count:
            raise MartReconciliationError(
                f"{mart.name} counts {mart_total} of {input_count}"
            )

    mart_df = mart.build(shop).withColumn("gold_created_at", F.current_timestamp())
    return lake.gold(mart.name).replace(
        with_sized_shuffles(mart_df, input_count), check=validate_total
    )


def publish_mart(lake: Lake, mart: Mart, shop: Shop) -> DataFrame:
    """Overwrite `gold.<mart>` and return its rows. Nothing is published if reconciliation fails."""
    return _publish(lake, mart, shop, shop.row_count(mart.counts))


def publish_marts(
    lake: Lake, shop: Shop, selected_marts: Sequence[Mart] = ALL_MARTS
) -> None:
    """Publish marts concurrently, all from the same version of each input table.

    Every input is opened before anything is published. Input row counts and the join of order
    lines to orders and products are computed once and shared across marts.
    """
    lake.create_namespaces()
    for spec in {spec for mart in selected_marts for spec in mart.inputs}:
        shop.table(spec)
    fact_tables = [mart.counts for mart in selected_marts]
    row_counts = {spec: shop.row_count(spec) for spec in set(fact_tables)}
    if fact_tables.count(ORDER_LINES) > 1:
        shop = marts.with_denormalized_lines(shop)
    run_concurrently(
        lake.spark,
        lambda mart: _publish(lake, mart, shop, row_counts[mart.counts]),
        selected_marts,
    )


def get_top_products(
    spark: SparkSession,
    limit: int = DEFAULT_TOP_PRODUCTS,
    department: str | None = None,
) -> DataFrame:
    """Return the top products from the published mart, optionally for an exact department name.

    Products keep their overall ranks, and ties are broken by ascending product ID.
    """
    if not 1 <= limit <= MAX_TOP_PRODUCTS:
        raise ValueError(f"limit must be from 1 to {MAX_TOP_PRODUCTS}, not {limit}")
    leaderboard = spark.table(f"gold.{TOP_PRODUCTS.name}")
    if department:
        leaderboard = leaderboard.where(F.col("department") == department)
    result_df = leaderboard.select(
        "product_id",
        "product_name",
        "aisle",
        "department",
        "total_purchases",
        "distinct_orders",
        "unique_users",
        "total_reorders",
        F.col("reordered_rate_pct").alias("reorder_rate_pct"),
        "product_rank",
    )
    return result_df.orderBy("product_rank", "product_id").limit(limit)


def run_sql(
    spark: SparkSession, sql: str, params: Mapping | list | None = None
) -> DataFrame:
    """Run SQL against the registered tables, binding `params` to `:name` or `?` markers."""
    return spark.sql(sql, args=params)
