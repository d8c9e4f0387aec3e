"""Market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans import baskets
from cartlake.sources.export import Export


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = baskets.MIN_PAIR_BASKETS
) -> DataFrame:
    """Find products that are bought together, with confidence and lift."""
    return baskets.pair_affinity(Export(spark, data_dir).lines, min_baskets)


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = baskets.MIN_BUNDLE_SUPPORT,
    min_baskets: int = baskets.MIN_BUNDLE_BASKETS,
) -> DataFrame:
    """Find all frequent product itemsets of any size."""
    return baskets.frequent_bundles(
        Export(spark, data_dir).lines, min_support, min_baskets
    )


def product_groups(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = baskets.MIN_PAIR_BASKETS,
    min_similarity: float = baskets.MIN_LINK_SIMILARITY,
) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return baskets.product_groups(
        Export(spark, data_dir).lines, min_baskets, min_similarity
    )


def product_cart_influence(
    spark: SparkSession,
    data_dir: str,
    iterations: int = baskets.PAGE_RANK_ITERATIONS,
    damping: float = baskets.PAGE_RANK_DAMPING,
) -> DataFrame:
    """Score products with PageRank over add-to-cart transitions."""
    return baskets.product_page_rank(Export(spark, data_dir).lines, iterations, damping)


def approx_similar_products(
    spark: SparkSession,
    data_dir: str,
    min_customers: int = baskets.MIN_AUDIENCE_CUSTOMERS,
    min_similarity: float = baskets.MIN_AUDIENCE_SIMILARITY,
) -> DataFrame:
    """Find product pairs with high customer overlap."""
    return baskets.similar_audiences(
        Export(spark, data_dir), min_customers, min_similarity
    )
