"""The five gold marts.

Every order line is counted, even if its order or product is missing; unmatched rows are grouped
under null. The plans aggregate on IDs and join names last to keep strings out of large
shuffles, and they rely on the tables' primary keys to turn most distinct counts into plain counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.measures import (
    LINE_TOTAL_COLUMNS,
    decimal_mean,
    line_total_aggs,
    reorder_rate_pct,
    sum_columns,
)
from cartlake.operators.frames import rebind_to_session, with_sized_shuffles
from cartlake.operators.joins import combine_aggregates, with_hash_join_hint
from cartlake.operators.ranking import with_dense_rank
from cartlake.scratch import materialize
from cartlake.tables import ORDER_LINES, PRODUCTS, Shop

TIME_SLOT_COLUMNS = ["order_dow", "order_hour_of_day"]
CATEGORY_COLUMNS = ["aisle_id", "department_id"]


def _existing_columns(df: DataFrame, *columns: str) -> list[str]:
    return [name for name in columns if name in df.columns]


def _join_missing_columns(
    df: DataFrame, lookup_df: DataFrame, join_key: str, columns: Sequence[str]
) -> DataFrame:
    missing_columns = [name for name in columns if name not in df.columns]
    return (
        df.join(lookup_df.select(join_key, *missing_columns), join_key, "left")
        if missing_columns
        else df
    )


def with_order_columns(df: DataFrame, shop: Shop, *columns: str) -> DataFrame:
    """Left join the requested order columns that `df` does not already have."""
    if set(columns) <= set(df.columns):
        return df
    return _join_missing_columns(
        shop.in_tasks(df, "order_id"), shop.orders, "order_id", columns
    )


def with_product_columns(df: DataFrame, shop: Shop, *columns: str) -> DataFrame:
    """Left join the requested product columns that `df` does not already have."""
    return _join_missing_columns(df, shop.products, "product_id", columns)


def with_category_ids(df: DataFrame, shop: Shop, *id_columns: str) -> DataFrame:
    """Like `with_product_columns`, but for ID columns and inputs too large for a sort-merge join."""
    missing_columns = [name for name in id_columns if name not in df.columns]
    if not missing_columns:
        return df
    product_categories = shop.products.select("product_id", *missing_columns)
    return df.join(
        with_hash_join_hint(product_categories, shop.row_count(PRODUCTS)),
        "product_id",
        "left",
    )


def with_denormalized_lines(shop: Shop) -> Shop:
    """Return a shop whose order lines are pre-joined with the IDs that several marts reuse."""
    categorized_lines = with_category_ids(
        shop.lines.drop("add_to_cart_order"), shop, *CATEGORY_COLUMNS
    )
    # Join orders last so that the marts inherit that join's bounded partition sizes.
    joined = with_sized_shuffles(
        with_order_columns(categorized_lines, shop, "user_id", *TIME_SLOT_COLUMNS),
        shop.row_count(ORDER_LINES),
    )
    lines = rebind_to_session(categorized_lines.sparkSession, materialize(joined))
    return Shop(lambda spec: lines if spec == ORDER_LINES else shop.table(spec))


def with_category_names(df: DataFrame, shop: Shop) -> DataFrame:
    with_aisle_names = df.join(shop.aisles, "aisle_id", "left")
    return with_aisle_names.join(shop.departments, "department_id", "left")


def _ranked(
    totals: DataFrame, shop: Shop, score_columns: Sequence[str], rank_column: str
) -> DataFrame:
    """Compute `totals` with shuffles sized for the order line count, and add a dense rank."""
    sized_totals = with_sized_shuffles(totals, shop.row_count(ORDER_LINES))
    return rebind_to_session(
        totals.sparkSession, with_dense_rank(sized_totals, score_columns, rank_column)
    )


def top_products(shop: Shop) -> DataFrame:
    """Rank all products sold. A product is unique within an order, so orders equal lines."""
    totals = (
        with_order_columns(shop.lines, shop, "user_id")
        .groupBy("product_id")
        .agg(*line_total_aggs(), F.count_distinct("user_id").alias("unique_users"))
    )
    ranked = _ranked(totals, shop, ["lines", "reorders"], "product_rank")
    enriched = with_product_columns(
        ranked, shop, "product_name", "aisle_id", "department_id"
    )
    return with_category_names(enriched, shop).select(
        "product_id",
        "product_name",
        "aisle_id",
        "aisle",
        "department_id",
        "department",
        F.col("lines").alias("total_purchases"),
        F.col("lines").alias("distinct_orders"),
        "unique_users",
        F.col("reorders").alias("total_reorders"),
        reorder_rate_pct().alias("reordered_rate_pct"),
        "product_rank",
    )


def category_totals(
    shop: Shop,
    group_columns: Sequence[str],
    add_group_columns: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Aggregate line totals and distinct products, orders and customers by product columns.

    `add_group_columns` overrides the default lookup and may assign a product to several groups.

    Three distinct counts in one aggregation would shuffle every line four times. Pre-aggregating
    by product and by order turns the first two into row counts.
    """
    add_group_columns = add_group_columns or (
        lambda df: with_category_ids(df, shop, *group_columns)
    )
    product_totals = shop.lines.groupBy(
        "product_id", *_existing_columns(shop.lines, *group_columns)
    ).agg(*line_total_aggs())
    volume = (
        add_group_columns(product_totals)
        .groupBy(*group_columns)
        .agg(*sum_columns(*LINE_TOTAL_COLUMNS), F.count("*").alias("distinct_products"))
    )
    categorized_lines = add_group_columns(shop.lines).select(
        "order_id", *group_columns, *_existing_columns(shop.lines, "user_id")
    )
    order_categories = shop.in_tasks(categorized_lines, "order_id").distinct()
    reach = (
        with_order_columns(order_categories, shop, "user_id")
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("distinct_orders"),
            F.count_distinct("user_id").alias("unique_customers"),
        )
    )
    return combine_aggregates([volume, reach], group_columns)


def top_aisles(shop: Shop) -> DataFrame:
    """Rank aisles by items sold, with one row per aisle and department."""
    totals = category_totals(shop, CATEGORY_COLUMNS)
    ranked = _ranked(
        totals, shop, ["lines", "distinct_orders", "unique_customers"], "aisle_rank"
    )
    return with_category_names(ranked, shop).select(
        "aisle_id",
        "aisle",
        "department_id",
        "department",
        F.col("lines").alias("total_items_sold"),
        "distinct_orders",
        "unique_customers",
        "distinct_products",
        "aisle_rank",
    )


def department_reorders(shop: Shop) -> DataFrame:
    """Compute volume, reorder rate and reach for each department, ranked by volume."""
    totals = category_totals(shop, ["department_id"])
    ranked = _ranked(
        totals, shop, ["lines", "distinct_orders", "reorders"], "department_rank"
    )
    return ranked.join(shop.departments, "department_id", "left").select(
        "department_id",
        "department",
        F.col("lines").alias("total_items"),
        F.col("reorders").alias("total_reorders"),
        reorder_rate_pct().alias("reorder_rate_pct"),
        "distinct_products",
        "distinct_orders",
        "unique_customers",
        "department_rank",
    )


def demand_by_time(shop: Shop) -> DataFrame:
    """Aggregate orders, customers and mean days since the previous order by weekday and hour."""
    totals = shop.orders.groupBy(TIME_SLOT_COLUMNS).agg(
        F.count("*").alias("total_orders"),
        F.count_distinct("user_id").alias("active_customer"),
        F.sum("days_since_prior_order").alias("gap_days"),
        F.count("days_since_prior_order").alias("gaps"),
    )
    return with_mean_gap(totals).drop("gap_days", "gaps")


def with_mean_gap(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "avg_days_since_previous_order", decimal_mean("gap_days", "gaps")
    )


def basket_size(shop: Shop) -> DataFrame:
    """Count non-empty orders, items and distinct products sold by weekday and hour.

    `avg_distinct_products_per_order` divides the time slot's distinct products by its orders. It
    is not a mean over orders, which would always equal `avg_items_per_order`.
    """
    baskets = shop.lines.groupBy(
        "order_id", *_existing_columns(shop.lines, *TIME_SLOT_COLUMNS)
    ).count()
    volume = (
        with_order_columns(baskets, shop, *TIME_SLOT_COLUMNS)
        .groupBy(TIME_SLOT_COLUMNS)
        .agg(F.count("*").alias("total_orders"), F.sum("count").alias("total_items"))
    )
    product_counts = (
        with_order_columns(shop.lines, shop, *TIME_SLOT_COLUMNS)
        .groupBy(TIME_SLOT_COLUMNS)
        .agg(F.count_distinct("product_id").alias("distinct_products"))
    )
    return combine_aggregates([volume, product_counts], TIME_SLOT_COLUMNS).selectExpr(
        "*",
        "total_items / total_orders AS avg_items_per_order",
        "distinct_products / total_orders AS avg_distinct_products_per_order",
    )
