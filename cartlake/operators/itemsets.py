"""Frequent itemset mining that extends prefixes one item at a time over projected baskets.

For every frequent itemset, each iteration keeps only the basket items that extend it to another
frequent itemset, so the cost scales with the output size. Every step is a join or an aggregation
and can spill to disk, whereas MLlib's FP-growth holds each partition's tree on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.frames import union_by_name
from cartlake.operators.joins import join_group_aggregates
from cartlake.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, min_support_count: int
) -> DataFrame:
    """Return each frequent itemset (`items`, sorted ascending) and its support count (`groups`).

    `basket_items` has the columns `group` and `item`, with no nulls or duplicates. An itemset is
    frequent if at least `min_support_count` groups contain it. Array lengths are bounded by the
    number of frequent items, which is at most the input row count divided by `min_support_count`.
    """
    is_frequent = F.col("groups") >= min_support_count
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("groups"))
        .where(is_frequent)
    )
    frequent_items = materialize(frequent_items)
    itemsets = [frequent_items.select(F.array("item").alias("items"), "groups")]

    # Sort by ascending support, so that very common items end itemsets instead of starting them.
    rarest_first = F.sort_array(F.collect_list(F.struct("groups", "item")))["item"]
    projected = (
        basket_items.join(frequent_items, "item")
        .groupBy("group")
        .agg(rarest_first.alias("rest"))
        .select(F.slice("rest", 1, 0).alias("prefix"), "rest", F.lit(1).alias("groups"))
    )
    while True:
        expanded = _grow_prefixes(projected)
        extensions = materialize(
            expanded.select("prefix", F.explode("rest").alias("item"), "groups")
            .groupBy("prefix", "item")
            .agg(F.sum("groups").alias("groups"))
            .where(is_frequent)
        )
        if extensions.isEmpty():
            return union_by_name(itemsets).withColumn("items", F.sort_array("items"))
        itemsets.append(
            extensions.selectExpr("array_append(prefix, item) AS items", "groups")
        )
        extensions_by_prefix = extensions.groupBy("prefix").agg(
            F.collect_list("item").alias("useful")
        )
        projected = join_group_aggregates(
            expanded, extensions_by_prefix, ["prefix"]
        ).withColumn("rest", F.array_intersect("rest", "useful"))


def _grow_prefixes(projected: DataFrame) -> DataFrame:
    """Merge duplicate projections, then extend the prefix by each item of `rest` but the last."""
    merged = materialize(
        projected.where("size(rest) > 1")
        .groupBy("prefix", "rest")
        .agg(F.sum("groups").alias("groups"))
    )
    all_but_last = "posexplode(slice(rest, 1, size(rest) - 1)) AS (index, item)"
    return merged.selectExpr("*", all_but_last).selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(rest, index + 2, size(rest)) AS rest",
        "groups",
    )
