"""Jobs that publish the gold marts and serve queries from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake import gold
from cartlake.operators.frames import create_empty_df, union_by_name
from cartlake.session import run_concurrently
from cartlake.sources.export import Export
from cartlake.sources.lake import Lake
from cartlake.streaming.silver import load_silver, merge_changes
from cartlake.tables import TableSpec, to_ddl


def _publish(
    spark: SparkSession, data_dir: str, lake: Lake | None, mart: gold.Mart
) -> DataFrame:
    published_df = gold.publish_mart(
        lake or Lake.scratch(spark), mart, Export(spark, data_dir)
    )
    return published_df.drop("gold_created_at")


def gold_top_products(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the purchases, customers, reorders and rank of every product sold."""
    return _publish(spark, data_dir, lake, gold.TOP_PRODUCTS)


def gold_top_aisles(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the items, orders, customers, products and rank of every aisle."""
    return _publish(spark, data_dir, lake, gold.TOP_AISLES)


def gold_department_reorders(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the volume, reorder rate, customer reach and rank of every department."""
    return _publish(spark, data_dir, lake, gold.DEPARTMENT_REORDERS)


def gold_demand_by_time(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish orders, customers and days between orders per weekday and hour."""
    return _publish(spark, data_dir, lake, gold.DEMAND_BY_TIME)


def gold_basket_size(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish orders, items and the average basket size per weekday and hour."""
    return _publish(spark, data_dir, lake, gold.BASKET_SIZE)


def gold_including_deleted(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    include_deleted: bool = True,
) -> DataFrame:
    """Publish the department mart from silver, including soft-deleted rows by default."""
    export, lake = Export(spark, data_dir), lake or Lake.scratch(spark)

    def populate_silver(spec: TableSpec) -> None:
        merge_changes(lake, spec, export.changes(spec))
        # There is no bronze table to confirm that a feed is empty, so create its silver table anyway.
        load_silver(lake, spec, create_empty_df(spark, to_ddl(spec.columns)))

    run_concurrently(spark, populate_silver, gold.DEPARTMENT_REORDERS.inputs)
    published_df = gold.publish_mart(
        lake, gold.DEPARTMENT_REORDERS, lake.shop(include_deleted)
    )
    return published_df.drop("gold_created_at")


def gold_publish(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish all five marts, overwriting previous versions, and return their control totals."""
    export = Export(spark, data_dir)
    gold.publish_marts(lake or Lake.scratch(spark), export)
    return union_by_name(
        mart.totals(spark.table(f"gold.{mart.name}"), export) for mart in gold.ALL_MARTS
    )


def gold_sql_query(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    from_hour: int = 8,
    to_hour: int = 20,
) -> DataFrame:
    """Publish the demand and basket size marts, then query them with parameterized SQL."""
    required_marts = [gold.DEMAND_BY_TIME, gold.BASKET_SIZE]
    gold.publish_marts(
        lake or Lake.scratch(spark), Export(spark, data_dir), required_marts
    )
    return gold.run_sql(
        spark,
        gold.DEMAND_WITH_BASKET_SIZE_SQL,
        {"from_hour": from_hour, "to_hour": to_hour},
    )


def serve_top_products(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    limit: int = gold.DEFAULT_TOP_PRODUCTS,
    department: str | None = None,
) -> DataFrame:
    """Return the top-ranked products, publishing the leaderboard first if it is missing."""
    lake = lake or Lake.scratch(spark)
    leaderboard = lake.gold(gold.TOP_PRODUCTS.name)
    if leaderboard.exists():
        leaderboard.register()
    else:
        gold_top_products(spark, data_dir, lake)
    return gold.get_top_products(spark, limit, department)


def serve_top_products_by_department(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    limit: int = gold.DEFAULT_TOP_PRODUCTS,
    department: str | None = "cold case",
) -> DataFrame:
    """Return the top-ranked products in one department, with their overall ranks."""
    return serve_top_products(spark, data_dir, lake, limit, department)
