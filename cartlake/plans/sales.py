"""Sales reports that supplement the marts: by category, time, basket and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.measures import (
    LINE_TOTAL_COLUMNS,
    line_total_aggs,
    reorder_rate_pct,
    sum_columns,
)
from cartlake.operators.changes import apply_changes, live
from cartlake.operators.joins import combine_aggregates, join_group_aggregates
from cartlake.operators.percentiles import cumulative_histogram, percentile
from cartlake.operators.ranking import top_n_per_group, with_dense_rank
from cartlake.operators.sequences import (
    running_row_number,
    running_total,
    with_running_aggregates,
)
from cartlake.plans.marts import (
    CATEGORY_COLUMNS,
    TIME_SLOT_COLUMNS,
    category_totals,
    with_order_columns,
    with_product_columns,
    with_category_names,
)
from cartlake.scratch import materialize
from cartlake.tables import ORDER_LINES, ORDERS, Shop

ROLLUP_LEVELS = {
    "aisle": ["department_id", "aisle_id"],
    "department": ["department_id"],
    "total": [],
}


def enriched_lines(shop: Shop) -> DataFrame:
    """Enrich each order line with its order, product, aisle and department attributes."""
    lines_with_orders = with_order_columns(shop.lines, shop, *ORDERS.values)
    return lines_with_orders.join(
        with_category_names(shop.products, shop), "product_id", "left"
    ).select(
        *ORDER_LINES.columns,
        *ORDERS.values,
        "product_name",
        "aisle_id",
        "aisle",
        "department_id",
        "department",
    )


def top_products_per_department(shop: Shop, n: int = 10) -> DataFrame:
    """Return each department's `n` best-selling products and their share of its order lines."""
    product_totals = shop.lines.groupBy("product_id").agg(*line_total_aggs())
    products = materialize(
        with_product_columns(product_totals, shop, "product_name", "department_id")
    )
    sort_order = [F.desc("lines"), F.desc_nulls_last("reorders"), "product_id"]
    top_products = top_n_per_group(products, ["department_id"], sort_order, n)
    department_totals = products.groupBy("department_id").agg(
        F.sum("lines").alias("department_lines")
    )
    return join_group_aggregates(
        top_products, department_totals, ["department_id"]
    ).selectExpr(
        "department_id",
        "place",
        "product_id",
        "product_name",
        "lines AS total_purchases",
        "reorders AS total_reorders",
        "lines / department_lines AS department_share",
    )


def rollup(shop: Shop) -> DataFrame:
    """Compute exact totals and distinct counts by aisle, by department and overall in one plan."""

    def build_grouping_key(level: str, level_columns: list[str]) -> Column:
        category_ids = (
            F.when(F.lit(name in level_columns), F.col(name)).alias(name)
            for name in CATEGORY_COLUMNS
        )
        return F.struct(F.lit(level).alias("level"), *category_ids)

    def explode_rollup_levels(df: DataFrame) -> DataFrame:
        grouping_keys = F.inline(
            F.array(*(build_grouping_key(*level) for level in ROLLUP_LEVELS.items()))
        )
        return with_product_columns(df, shop, *CATEGORY_COLUMNS).select(
            *df.columns, grouping_keys
        )

    group_columns = ["level", *CATEGORY_COLUMNS]
    default_total_row = shop.lines.sparkSession.sql("SELECT 'total' AS level")
    level_totals = combine_aggregates(
        [
            category_totals(shop, group_columns, explode_rollup_levels),
            default_total_row,
        ],
        group_columns,
    )
    count_columns = [
        "lines",
        "distinct_orders",
        "unique_customers",
        "distinct_products",
    ]
    return level_totals.fillna(0, count_columns).selectExpr(
        "level",
        "department_id",
        "aisle_id",
        "lines AS total_items",
        "reorders AS total_reorders",
        "distinct_orders",
        "unique_customers",
        "distinct_products",
    )


def department_demand(shop: Shop) -> DataFrame:
    """Compute each department's item share by weekday and hour, indexed to its overall share."""
    grouped_lines = with_product_columns(shop.lines, shop, "department_id").groupBy(
        "order_id", "department_id"
    )
    slot_totals = (
        with_order_columns(grouped_lines.count(), shop, *TIME_SLOT_COLUMNS)
        .groupBy("department_id", *TIME_SLOT_COLUMNS)
        .agg(F.sum("count").alias("total_items"), F.count("*").alias("distinct_orders"))
    )
    total_lines = shop.lines.select(F.count("*")).scalar()
    slot_share = F.col("total_items") / F.sum("total_items").over(
        Window.partitionBy(TIME_SLOT_COLUMNS)
    )
    overall_share = (
        F.sum("total_items").over(Window.partitionBy("department_id")) / total_lines
    )
    return slot_totals.withColumns(
        {"slot_share": slot_share, "demand_index": slot_share / overall_share}
    )


def basket_size_distribution(shop: Shop) -> DataFrame:
    """Compute exact percentiles of basket size (lines per order) by weekday and hour."""
    basket_sizes = shop.lines.groupBy("order_id").agg(F.count("*").alias("size"))
    histogram = cumulative_histogram(
        with_order_columns(basket_sizes, shop, *TIME_SLOT_COLUMNS),
        TIME_SLOT_COLUMNS,
        "size",
    )
    return histogram.groupBy(TIME_SLOT_COLUMNS).agg(
        F.sum("frequency").alias("baskets"),
        F.min("size").alias("min_size"),
        *(
            percentile("size", percent).alias(f"p{percent}_size")
            for percent in (50, 90, 99)
        ),
        F.max("size").alias("max_size"),
    )


def reorder_rate_curves(shop: Shop) -> DataFrame:
    """Compute the reorder rate by cart position, by order number and by days since prior order."""
    by_position = shop.lines.groupBy(
        F.lit("add_to_cart_order").alias("factor"),
        F.col("add_to_cart_order").alias("factor_value"),
    ).agg(*line_total_aggs())
    order_factors = ["order_number", "days_since_prior_order"]
    order_totals = with_order_columns(
        shop.lines.groupBy("order_id").agg(*line_total_aggs()), shop, *order_factors
    )
    integer_factors = [F.col(name).cast("bigint").alias(name) for name in order_factors]
    by_order_factor = (
        order_totals.unpivot(
            list(LINE_TOTAL_COLUMNS), integer_factors, "factor", "factor_value"
        )
        .groupBy("factor", "factor_value")
        .agg(*sum_columns(*LINE_TOTAL_COLUMNS))
    )
    return by_position.unionByName(by_order_factor).select(
        "factor",
        "factor_value",
        F.col("lines").alias("total_items"),
        F.col("reorders").alias("total_reorders"),
        reorder_rate_pct().alias("reorder_rate_pct"),
    )


def abc_classes(shop: Shop, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Classify every product, sold or not, by the cumulative line share of those ranked above it."""
    products = materialize(
        shop.lines.select("product_id", F.lit(1).alias("sold"))
        .union(shop.products.select("product_id", F.lit(0)))
        .groupBy("product_id")
        .agg(F.sum("sold").alias("total_purchases"))
        .withColumn("most_first", -F.col("total_purchases"))
    )
    ranked = with_running_aggregates(
        products,
        [],
        ["most_first", "product_id"],
        place=running_row_number(),
        cumulative_purchases=running_total("total_purchases"),
    )
    total_lines = products.select(F.sum("total_purchases")).scalar()
    preceding_purchases_x100 = 100 * (
        F.col("cumulative_purchases") - F.col("total_purchases")
    )
    abc_class = (
        F.when(F.col("total_purchases") == 0, "unsold")
        .when(preceding_purchases_x100 < a_percent * total_lines, "A")
        .when(preceding_purchases_x100 < b_percent * total_lines, "B")
        .otherwise("C")
    )
    return ranked.drop("most_first").withColumn("abc_class", abc_class)


def rank_movement(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare each product's purchases and rank before and after merging order line changes."""

    def rank_products(df: DataFrame, prefix: str) -> DataFrame:
        totals = df.groupBy("product_id").agg(*line_total_aggs())
        ranked = with_dense_rank(totals, ["lines", "reorders"], f"{prefix}_rank")
        return ranked.select(
            "product_id", F.col("lines").alias(f"{prefix}_lines"), f"{prefix}_rank"
        )

    merged = live(apply_changes(lines, changes, ORDER_LINES))
    comparison = rank_products(lines, "old").join(
        rank_products(merged, "new"), "product_id", "full"
    )
    return comparison.selectExpr(
        "product_id",
        "coalesce(old_lines, 0) AS old_purchases",
        "coalesce(new_lines, 0) AS new_purchases",
        "old_rank",
        "new_rank",
        "old_rank - new_rank AS rank_gain",
    )
