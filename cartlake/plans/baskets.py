"""Market basket analysis. A basket is the set of products in one order, with no size limit."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.graphs import connected_components, page_rank
from cartlake.operators.itemsets import find_frequent_itemsets
from cartlake.operators.joins import join_group_aggregates, with_hash_join_hint
from cartlake.operators.overlaps import find_overlapping_pairs
from cartlake.operators.sequences import previous_row, with_running_aggregates
from cartlake.plans.customers import customer_lines
from cartlake.scratch import materialize
from cartlake.tables import Shop

# Default support and similarity thresholds, which callers can override.
MIN_PAIR_BASKETS = 5
MIN_BUNDLE_SUPPORT = 0.002
MIN_BUNDLE_BASKETS = 10
MIN_LINK_SIMILARITY = 0.1
MIN_AUDIENCE_CUSTOMERS = 10
MIN_AUDIENCE_SIMILARITY = 0.3
PAGE_RANK_ITERATIONS = 20
PAGE_RANK_DAMPING = 0.85


def basket_members(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("order_id AS group", "product_id AS item")


def pair_affinity(lines: DataFrame, min_baskets: int = MIN_PAIR_BASKETS) -> DataFrame:
    """Compute confidence and lift for product pairs that share at least `min_baskets` baskets."""
    total_baskets = lines.select(F.count_distinct("order_id").cast("double")).scalar()
    pair_orders = F.col("shared")
    orders_a = F.col("groups_a")
    orders_b = F.col("groups_b")
    return find_overlapping_pairs(basket_members(lines), min_baskets).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        pair_orders.alias("pair_orders"),
        orders_a.alias("orders_a"),
        orders_b.alias("orders_b"),
        (pair_orders / orders_a).alias("confidence_a_to_b"),
        (pair_orders / orders_b).alias("confidence_b_to_a"),
        (pair_orders * total_baskets / (orders_a.cast("double") * orders_b)).alias(
            "lift"
        ),
    )


def frequent_bundles(
    lines: DataFrame,
    min_support: float = MIN_BUNDLE_SUPPORT,
    min_baskets: int = MIN_BUNDLE_BASKETS,
) -> DataFrame:
    """Find all frequent product itemsets that meet both `min_support` and `min_baskets`."""
    total_baskets = lines.select("order_id").distinct().count()
    min_count = max(
        math.ceil(Fraction(str(min_support)) * total_baskets), min_baskets, 1
    )
    return find_frequent_itemsets(basket_members(lines), min_count).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("groups").alias("baskets"),
        (F.col("groups") / total_baskets).alias("support"),
    )


def product_groups(
    lines: DataFrame,
    min_baskets: int = MIN_PAIR_BASKETS,
    min_similarity: float = MIN_LINK_SIMILARITY,
) -> DataFrame:
    """Group products into connected components of qualifying pairs, keyed by minimum product id."""
    edges = find_overlapping_pairs(basket_members(lines), min_baskets, min_similarity)
    components = connected_components(edges.select("item_a", "item_b"))
    non_root_products = components.toDF("product_id", "group_id")
    grouped = (
        lines.select("product_id")
        .distinct()
        .join(non_root_products, "product_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "product_id"))
    )
    with_counts = join_group_aggregates(
        grouped, non_root_products.groupBy("group_id").count(), ["group_id"], "left"
    )
    return with_counts.selectExpr(
        "product_id", "group_id", "coalesce(count, 0) + 1 AS group_size"
    )


def product_page_rank(
    lines: DataFrame,
    iterations: int = PAGE_RANK_ITERATIONS,
    damping: float = PAGE_RANK_DAMPING,
) -> DataFrame:
    """Compute product PageRank, with an edge from each product to the next one in the cart."""
    positioned_lines = lines.where("add_to_cart_order IS NOT NULL")
    transitions = with_running_aggregates(
        positioned_lines,
        ["order_id"],
        ["add_to_cart_order", "product_id"],
        before=previous_row("product_id"),
    )
    edges = materialize(
        transitions.where("before IS NOT NULL")
        .selectExpr("before.product_id AS source", "product_id AS target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    nodes = (
        lines.selectExpr("product_id AS node", "0L AS weight")
        .union(edges.select("target", "weight"))
        .groupBy("node")
        .agg(F.sum("weight").alias("in_weight"))
    )
    return page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "product_id"
    )


def similar_audiences(
    shop: Shop,
    min_customers: int = MIN_AUDIENCE_CUSTOMERS,
    min_similarity: float = MIN_AUDIENCE_SIMILARITY,
) -> DataFrame:
    """Find product pairs whose customer sets have a Jaccard similarity >= `min_similarity`."""
    audiences = materialize(
        customer_lines(shop)
        .selectExpr("user_id AS group", "product_id AS item")
        .distinct()
    )
    eligible_products = materialize(
        audiences.groupBy("item").count().where(F.col("count") >= min_customers)
    )
    similarity = Fraction(str(min_similarity))
    min_shared = math.ceil(2 * min_customers * similarity / (1 + similarity))
    members = audiences.join(
        with_hash_join_hint(eligible_products, eligible_products.count()),
        "item",
        "left_semi",
    )
    return find_overlapping_pairs(members, min_shared, similarity).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS shared_customers",
        "shared / (groups_a + groups_b - shared) AS similarity",
    )
