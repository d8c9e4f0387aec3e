"""Customer metrics derived from order history.

Orders have no date. They are sorted by `order_number`, then `order_id`, and elapsed time is the
cumulative sum of days between them. Orders may be heavily skewed to one account, such as the guest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.measures import (
    LINE_TOTAL_COLUMNS,
    line_total_aggs,
    reorder_rate_pct,
    sum_columns,
)
from cartlake.operators.frames import union_by_name, estimate_num_partitions
from cartlake.operators.joins import combine_aggregates, join_group_aggregates
from cartlake.operators.percentiles import cumulative_histogram, median
from cartlake.operators.sequences import (
    ChunkedWindow,
    running_first,
    running_row_number,
    previous_row,
    running_total,
    with_running_aggregates,
)
from cartlake.plans.marts import with_category_ids
from cartlake.scratch import materialize
from cartlake.tables import Shop

ORDER_SORT_COLUMNS = ["order_number", "order_id"]
_USER_PRODUCT_KEY = ["user_id", "product_id"]


def customer_orders(shop: Shop) -> DataFrame:
    return shop.orders.where("user_id IS NOT NULL")


def customer_lines(shop: Shop, lines: DataFrame | None = None) -> DataFrame:
    """Add `user_id` to `lines` (default: `shop.lines`), dropping lines with no customer."""
    partitioned_lines = shop.in_tasks(
        shop.lines if lines is None else lines, "order_id"
    )
    return partitioned_lines.join(
        customer_orders(shop).select("order_id", "user_id"), "order_id"
    )


def sequenced_orders(shop: Shop) -> DataFrame:
    """Return orders with a non-null `user_id` and `order_number`."""
    return customer_orders(shop).where("order_number IS NOT NULL")


def order_days(orders: DataFrame) -> DataFrame:
    """Return `order_id`, `user_id` and `day`, the days since the customer's first order."""
    gap_days = F.greatest(F.col("days_since_prior_order").cast("bigint"), F.lit(0))
    with_gaps = with_running_aggregates(
        orders,
        ["user_id"],
        ORDER_SORT_COLUMNS,
        gaps=running_total(gap_days),
        first_gap=running_first(gap_days),
    )
    return with_gaps.selectExpr("order_id", "user_id", "gaps - first_gap AS day")


def customer_summary(shop: Shop) -> DataFrame:
    """Summarize each customer's orders, frequency, items, products, reorders and top department."""
    order_stats = (
        customer_orders(shop)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.avg(F.col("days_since_prior_order").cast("bigint")).alias(
                "avg_days_between"
            ),
        )
    )
    per_product = (
        customer_lines(shop).groupBy("user_id", "product_id").agg(*line_total_aggs())
    )
    per_department = (
        shop.in_tasks(
            with_category_ids(per_product, shop, "department_id"),
            "user_id",
            "department_id",
        )
        .groupBy("user_id", "department_id")
        .agg(*sum_columns(*LINE_TOTAL_COLUMNS), F.count("*").alias("products"))
    )
    top_department = F.expr(
        "min_by(department_id, struct(-lines, department_id))"
        " FILTER (WHERE department_id IS NOT NULL) AS top_department_id"
    )
    purchase_stats = per_department.groupBy("user_id").agg(
        *sum_columns(*LINE_TOTAL_COLUMNS, "products"), top_department
    )
    return order_stats.join(purchase_stats, "user_id", "left").select(
        *order_stats.columns,
        F.coalesce("lines", F.lit(0)).alias("total_items"),
        F.coalesce("products", F.lit(0)).alias("distinct_products"),
        F.col("reorders").alias("total_reorders"),
        reorder_rate_pct().alias("reorder_rate_pct"),
        "top_department_id",
    )


def purchase_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute purchase frequency, recency and streaks per customer and product.

    Baskets are a customer's non-empty `orders`, numbered from 1; `baskets` holds their count.
    """
    non_empty_orders = orders.select("user_id", *ORDER_SORT_COLUMNS).join(
        lines.select("order_id").distinct(), "order_id"
    )
    non_empty_orders = materialize(non_empty_orders)
    baskets = with_running_aggregates(
        non_empty_orders, ["user_id"], ORDER_SORT_COLUMNS, basket=running_row_number()
    )
    basket_counts = non_empty_orders.groupBy("user_id").agg(
        F.count("*").alias("baskets")
    )
    baskets = join_group_aggregates(baskets, basket_counts, ["user_id"])
    num_partitions = estimate_num_partitions(lines.sparkSession, lines.count())
    basket_lines = lines.repartition(num_partitions, "order_id").join(
        baskets, "order_id"
    )
    purchases = materialize(
        basket_lines.select(*_USER_PRODUCT_KEY, "basket", "baskets")
    )
    numbered_dfs = ChunkedWindow(purchases, _USER_PRODUCT_KEY, ["basket"]).scan_apart(
        purchases, num_partitions, nth=running_row_number()
    )
    return union_by_name(map(_aggregate_purchases, numbered_dfs))


def _aggregate_purchases(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases, numbered by `basket` and `nth`, to one row per customer and product."""
    # Gaps and islands: `basket - nth` is constant within a streak of consecutive baskets.
    streaks = purchases.groupBy(
        *_USER_PRODUCT_KEY, "baskets", F.col("basket") - F.col("nth")
    ).agg(F.min("basket").alias("first"), F.count("*").alias("length"))
    history = streaks.groupBy(*_USER_PRODUCT_KEY, "baskets").agg(
        F.sum("length").alias("times_bought"),
        F.min("first").alias("first_basket"),
        F.expr("max(first + length - 1) AS last_basket"),
        F.max("length").alias("longest_streak"),
    )
    return history.selectExpr(
        *_USER_PRODUCT_KEY,
        "times_bought",
        "first_basket",
        "last_basket",
        "baskets - last_basket AS baskets_since",
        "longest_streak",
        "times_bought / (baskets - first_basket + 1) AS buy_rate",
        "baskets",
    )


def retention(shop: Shop) -> DataFrame:
    """Count active and retained (active that week or later) customers by week since first order."""
    weekly_orders = materialize(
        order_days(sequenced_orders(shop))
        .groupBy("user_id", F.expr("day DIV 7").alias("week"))
        .count()
    )
    activity = weekly_orders.groupBy("week").agg(
        F.sum("count").alias("total_orders"), F.count("*").alias("active_customers")
    )
    last_active_weeks = weekly_orders.groupBy("user_id").agg(
        F.max("week").alias("week")
    )
    churn_counts = last_active_weeks.groupBy("week").agg(F.count("*").alias("leavers"))
    weekly_stats = materialize(
        combine_aggregates([activity, churn_counts], ["week"]).withColumn(
            "back", -F.col("week")
        )
    )
    total_customers = weekly_stats.select(F.sum("leavers")).scalar()
    return with_running_aggregates(
        weekly_stats, [], ["back"], retained_customers=running_total("leavers")
    ).select(
        *activity.columns,
        "retained_customers",
        (F.col("retained_customers") / total_customers).alias("retention_rate"),
    )


def repurchase_intervals(shop: Shop) -> DataFrame:
    """Compute the mean and exact median days between a customer's purchases, per product."""
    purchases = materialize(
        shop.lines.select("order_id", "product_id").join(
            order_days(sequenced_orders(shop)), "order_id"
        )
    )
    sequenced = with_running_aggregates(
        purchases,
        ["user_id", "product_id"],
        ["day", "order_id"],
        nth=running_row_number(),
        before=previous_row("day"),
    )
    intervals = sequenced.where("nth > 1").withColumn(
        "days", F.expr("day - before.day")
    )
    repeat_customer_count = F.expr("count_if(nth = 2) AS returning")
    return (
        cumulative_histogram(intervals, ["product_id"], "days", repeat_customer_count)
        .groupBy("product_id")
        .agg(
            F.sum("frequency").alias("intervals"),
            F.sum("returning").alias("repeat_customers"),
            F.expr("sum(days * frequency) / sum(frequency) AS mean_days"),
            median("days").alias("median_days"),
        )
    )


def successive_baskets(shop: Shop) -> DataFrame:
    """Return each customer's consecutive basket pairs, with the order id and size of both."""
    basket_sizes = shop.lines.groupBy("order_id").agg(F.count("*").alias("size"))
    baskets = (
        sequenced_orders(shop)
        .select("user_id", *ORDER_SORT_COLUMNS)
        .join(basket_sizes, "order_id")
    )
    with_previous = with_running_aggregates(
        materialize(baskets),
        ["user_id"],
        ORDER_SORT_COLUMNS,
        before=previous_row("order_id", "size"),
    )
    return materialize(
        with_previous.where("before IS NOT NULL").selectExpr(
            "order_id",
            "user_id",
            "before.order_id AS previous_order_id",
            "size",
            "before.size AS previous_size",
        )
    )


def basket_overlap(shop: Shop) -> DataFrame:
    """Count the products kept, added and dropped between a customer's consecutive baskets."""
    pairs = successive_baskets(shop)
    previous_lines = shop.lines.selectExpr(
        "order_id AS previous_order_id", "product_id"
    )
    overlap_counts = (
        shop.lines.join(pairs, "order_id")
        .join(previous_lines, ["previous_order_id", "product_id"], "left_semi")
        .groupBy("order_id")
        .agg(F.count("*").alias("kept"))
    )
    return (
        pairs.join(overlap_counts, "order_id", "left")
        .fillna(0, "kept")
        .selectExpr(
            "order_id",
            "user_id",
            "previous_order_id",
            "kept",
            "size - kept AS added",
            "previous_size - kept AS dropped",
            "kept / (size + previous_size - kept) AS overlap",
        )
    )
