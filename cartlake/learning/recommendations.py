"""Recommend products that a customer has not purchased but is likely to buy.

Association rules (a -> b) and their confidences are mined from baskets. A product's score for a
customer is the sum of the confidences of the rules from their purchased products to that product,
plus the share of all customers who buy it. The ranking is exact over the full catalogue without
scoring every product: products with no matching rule differ only in popularity, so only the most
popular of those can reach the top N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.learning.store import ModelResult
from cartlake.operators.frames import union_by_name, estimate_num_partitions
from cartlake.operators.joins import MAX_BROADCAST_KEYS, broadcast_if_small
from cartlake.operators.overlaps import find_overlapping_pairs
from cartlake.operators.ranking import top_n_per_group
from cartlake.operators.sequences import (
    running_row_number,
    running_total,
    with_running_aggregates,
)
from cartlake.plans.baskets import basket_members
from cartlake.plans.customers import customer_lines
from cartlake.scratch import materialize, materialize_all
from cartlake.tables import Shop

MIN_RULE_BASKETS = 5
MIN_RULE_CONFIDENCE = 0.05
# Smoothing term added to the confidence denominator to down-weight rules for rare products.
PRIOR_BASKETS = 5

_USER_PRODUCT_KEYS = ["user_id", "product_id"]
# The model ranks by score; the baseline ranks by buyer count.
_RANKINGS = ("score", "buyers")
_RANKS_PER_ROW = 1024
# Customers with more products, such as the guest account, are salted into parts to limit skew.
_PRODUCTS_PER_PART = 10_000


def recommend(
    shop: Shop,
    next_lines: DataFrame,
    n: int,
    min_baskets: int = MIN_RULE_BASKETS,
    min_confidence: float = MIN_RULE_CONFIDENCE,
) -> ModelResult:
    """Return each customer's top `n` unpurchased products, flagging those in their next order.

    A rule needs at least `min_baskets` shared baskets and a confidence of `min_confidence` or more.
    """
    lines = materialize(customer_lines(shop).select("order_id", *_USER_PRODUCT_KEYS))
    purchased = materialize(lines.select(_USER_PRODUCT_KEYS).distinct())
    customers = materialize(
        purchased.groupBy("user_id").agg(F.count("*").alias("products"))
    )
    popularity = _rank_by_popularity(purchased)
    actuals = next_lines.join(shop.orders, "order_id").select(
        *_USER_PRODUCT_KEYS, F.lit(True).alias("is_hit")
    )
    rules, actuals = materialize_all(
        _mine_association_rules(lines, popularity, min_baskets, min_confidence),
        actuals.distinct(),
    )
    candidates = materialize(
        _select_top_candidates(purchased, customers, popularity, rules, n)
    )
    model_top_n, baseline_top_n = (
        top_n_per_group(
            candidates.where(f"by_{name}"), ["user_id"], [F.desc(name), "product_id"], n
        )
        for name in _RANKINGS
    )
    predictions = materialize(
        model_top_n.join(actuals, _USER_PRODUCT_KEYS, "left")
        .fillna(False, "is_hit")
        .select("user_id", "place", "product_id", "score", "is_hit")
    )
    hits = predictions.where("is_hit").count()
    baseline_hits = baseline_top_n.join(actuals, _USER_PRODUCT_KEYS).count()
    return ModelResult(predictions, {"hits": hits, "baseline_hits": baseline_hits})


def _select_top_candidates(
    purchased: DataFrame,
    customers: DataFrame,
    popularity: DataFrame,
    rules: DataFrame,
    n: int,
) -> DataFrame:
    """Return the top `n` unpurchased products `by_score` and `by_buyers` per customer and part."""
    signals = _build_candidate_signals(purchased, customers, popularity, rules, n)
    buyer_share = F.max("buyers") / customers.count()
    candidates = signals.groupBy("user_id", "part", "product_id").agg(
        (F.expr("coalesce(sum(confidence), 0)") + buyer_share).alias("score"),
        F.max("buyers").alias("buyers"),
        F.expr("any(buyers IS NULL) AS is_owned"),
    )
    part_window = Window.partitionBy("user_id", "part")
    top_n_flags = {
        f"by_{name}": F.row_number().over(
            part_window.orderBy(F.desc(name), "product_id")
        )
        <= n
        for name in _RANKINGS
    }
    ranked = candidates.where("NOT is_owned").withColumns(top_n_flags)
    return ranked.where(" OR ".join(top_n_flags)).drop("part", "is_owned")


def _build_candidate_signals(
    purchased: DataFrame,
    customers: DataFrame,
    popularity: DataFrame,
    rules: DataFrame,
    n: int,
) -> DataFrame:
    """Build the scoring and exclusion signals for candidates, partitioned by customer and `part`.

    Popularity rows have `buyers`, rule rows also have `confidence`, and rows for purchased products
    have neither. Rules are exploded after the shuffle. Rules for the best sellers, which match most
    often, are broadcast up to the size limit and skip the shuffle entirely.
    """
    rule_count = F.size("rules.suggestion")
    ranked = rules.join(popularity, "product_id")
    num_suggestions = ranked.select(F.sum(rule_count * F.col("buyers"))).first()[0] or 0
    num_partitions = estimate_num_partitions(
        purchased.sparkSession,
        num_suggestions + 2 * purchased.count() + n * customers.count(),
    )
    ranked = materialize(
        with_running_aggregates(ranked, [], ["rank"], so_far=running_total(rule_count))
    )
    fits_broadcast = F.col("so_far") <= MAX_BROADCAST_KEYS
    common_rules = ranked.where(fits_broadcast).selectExpr(
        "product_id", "rules AS common_rules"
    )
    rare_rules = ranked.where(~fits_broadcast).select("product_id", "rules")

    num_parts = F.ceil(F.col("products") / _PRODUCTS_PER_PART).alias("parts")
    skewed_users = broadcast_if_small(
        customers.select("user_id", num_parts).where("parts > 1")
    )
    regular_rows = purchased.join(skewed_users, "user_id", "left_anti").join(
        rare_rules, "product_id", "left"
    )
    # The salt is derived from the suggested product, so explode these rules before the shuffle.
    skewed_rows = purchased.join(skewed_users, "user_id", "left_semi").join(
        rules, "product_id", "left"
    )
    packed = regular_rows.withColumn("is_packed", F.lit(True))
    partitioned = (
        union_by_name(
            [
                packed,
                _explode_rules(skewed_rows),
                _get_popular_candidates(customers, popularity, n),
            ]
        )
        .join(skewed_users, "user_id", "left")
        .withColumn(
            "part", F.pmod(F.xxhash64("product_id"), F.coalesce("parts", F.lit(1)))
        )
        .repartition(num_partitions, "user_id", "part")
        .join(F.broadcast(common_rules), "product_id", "left")
        .withColumn(
            "rules", F.when(F.col("is_packed"), F.coalesce("rules", "common_rules"))
        )
    )
    return _explode_rules(partitioned)


def _explode_rules(rows: DataFrame) -> DataFrame:
    """Keep each row and add one per rule with the suggested product, `buyers` and `confidence`."""
    exploded = rows.selectExpr(
        "*", "explode(sequence(0, greatest(size(rules.shared), 0))) AS nth"
    )
    rule_exprs = {
        "product_id": "rules.suggestion[nth - 1]",
        "buyers": "rules.buyers[nth - 1]",
        "confidence": f"rules.shared[nth - 1] / (rules.baskets + {PRIOR_BASKETS})",
    }
    columns = {
        name: F.expr(f"IF(nth > 0, {expr}, {name if name in rows.columns else 'NULL'})")
        for name, expr in rule_exprs.items()
    }
    return exploded.withColumns(columns).drop("rules", "nth")


def _mine_association_rules(
    lines: DataFrame, popularity: DataFrame, min_baskets: int, min_confidence: float
) -> DataFrame:
    """Return each product's `rules`: `baskets` plus `suggestion`, `buyers` and `shared` arrays."""
    pairs = find_overlapping_pairs(basket_members(lines), min_baskets)
    directed_pairs = pairs.selectExpr(
        "shared",
        "stack(2, item_a, item_b, groups_a, item_b, item_a, groups_b)"
        " AS (product_id, suggestion, baskets)",
    )
    confidence = F.col("shared") / (F.col("baskets") + PRIOR_BASKETS)
    buyer_counts = popularity.selectExpr("product_id AS suggestion", "buyers")
    grouped_rules = (
        directed_pairs.where(confidence >= min_confidence)
        .join(buyer_counts, "suggestion")
        .groupBy("product_id", "baskets")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(buyers, suggestion, shared))) AS list"
            )
        )
    )
    array_columns = (
        F.col("list")[name].alias(name) for name in ("suggestion", "buyers", "shared")
    )
    return grouped_rules.select(
        "product_id", F.struct("baskets", *array_columns).alias("rules")
    )


def _rank_by_popularity(purchased: DataFrame) -> DataFrame:
    """Count each product's distinct `buyers` and assign a `rank` in descending order."""
    products = materialize(
        purchased.groupBy("product_id")
        .count()
        .withColumn("most_first", -F.col("count"))
    )
    ranked = with_running_aggregates(
        products, [], ["most_first", "product_id"], rank=running_row_number()
    )
    return materialize(ranked.selectExpr("product_id", "rank", "count AS buyers"))


def _get_popular_candidates(
    customers: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Return enough top-ranked products per customer to include `n` they have not purchased.

    For a customer with k products, the top k + n ranks suffice, so the output scales with purchases
    rather than catalogue size. Long rank sequences are generated in chunks.
    """
    rank_limits = customers.withColumn("depth", F.col("products") + n)
    ranks = rank_limits.selectExpr(
        "*", f"explode(sequence(1L, depth, {_RANKS_PER_ROW})) AS first"
    ).selectExpr(
        "user_id",
        f"explode(sequence(first, least(first + {_RANKS_PER_ROW} - 1, depth))) AS rank",
    )
    # Nearly all customers need only the top ranks, a fixed-size set that can be broadcast.
    is_top_rank = F.col("rank") <= _PRODUCTS_PER_PART
    head_candidates = ranks.join(F.broadcast(popularity.where(is_top_rank)), "rank")
    tail_candidates = ranks.where(~is_top_rank).join(popularity, "rank")
    return head_candidates.union(tail_candidates).select(*_USER_PRODUCT_KEYS, "buyers")
