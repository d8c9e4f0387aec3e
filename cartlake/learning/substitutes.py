"""Find substitute products to offer when a product is deleted.

The score estimates the share of customers switching away from a product who choose the substitute.
It combines three signals using learned weights:

- *Swaps.* Between a customer's consecutive baskets, exactly one product in an aisle is removed and
  exactly one is added. Complements are added and removed together, so they never count as swaps.
- *Similarity.* Two products in an aisle are bought with the same products, but not with each other.
- *Share* of the aisle's other sales, so that new and rarely sold products also get substitutes.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.learning.store import ModelResult, holdout_split
from cartlake.operators.changes import VERSION_COLUMNS, with_bulk_load_metadata
from cartlake.operators.frames import union_by_name
from cartlake.operators.joins import (
    combine_aggregates,
    join_group_aggregates,
    with_hash_join_hint,
)
from cartlake.operators.overlaps import find_overlapping_pairs
from cartlake.operators.ranking import top_n_per_group
from cartlake.plans.baskets import basket_members
from cartlake.plans.customers import successive_baskets
from cartlake.scratch import materialize, materialize_all
from cartlake.tables import Shop

# Search grid: the prior's weight as a swap pseudo-count, and the fraction given to similarity.
PRIOR_WEIGHTS = [4**power for power in range(9)]
SIMILARITY_WEIGHTS = [0.0, 0.05, 0.25, 0.75]
# Minimum shared basket count and Jaccard similarity for a pair to count as co-purchased.
CO_PURCHASE_THRESHOLDS = (5, 0.02)
MIN_SIMILARITY = 0.2

_PAIR_KEYS = ["product_id", "substitute_id"]


def get_current_catalogue(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each product's latest `is_deleted` flag and last non-null aisle (deletes omit it)."""
    version = f"struct({', '.join(VERSION_COLUMNS)})"
    history = with_bulk_load_metadata(snapshot).unionByName(changes)
    return history.groupBy("product_id").agg(
        F.expr(f"max_by(is_deleted, {version}) AS is_deleted"),
        F.expr(
            f"max_by(aisle_id, {version}) FILTER (WHERE aisle_id IS NOT NULL) AS aisle_id"
        ),
    )


def find_substitutes(shop: Shop, product_changes: DataFrame, n: int) -> ModelResult:
    """Return up to `n` active substitutes for every product with an aisle, including deleted ones.

    Published scores use all customers' swaps. For tuning and evaluation, every fifth customer is
    held out. The metrics are the holdout hit rates of the model, of a ranking by similarity and
    then share, and of the aisle's best sellers.
    """
    catalogue = materialize(
        get_current_catalogue(shop.products, product_changes).dropna()
    )
    active_products = catalogue.where("NOT is_deleted").selectExpr(
        "aisle_id", "product_id substitute_id"
    )
    swaps = _find_swaps(shop, catalogue)
    swaps, shares, similar_pairs = materialize_all(
        swaps.join(active_products, "substitute_id", "left_semi"),
        _compute_aisle_shares(active_products, shop.lines),
        _compute_similarity(shop.lines, catalogue).join(
            active_products, "substitute_id", "left_semi"
        ),
    )

    # Without swaps or similarity, only share counts, so only best sellers can reach the top N.
    candidates = materialize(
        _build_candidates(
            swaps, similar_pairs, _get_best_sellers(catalogue, shares, n), shares
        )
    )
    prior_weight, similarity_weight = _tune_prior_weights(candidates)

    def top_n_by(*score_exprs: str) -> DataFrame:
        order_by = [*(F.expr(expr).desc() for expr in score_exprs), "substitute_id"]
        return top_n_per_group(candidates, ["product_id"], order_by, n)

    def score_sql(swaps_column: str) -> str:
        return f"({swaps_column} + {prior_weight} * {_prior_sql(similarity_weight)}) / (all_{swaps_column} + {prior_weight})"

    top_substitutes = top_n_by(score_sql("swaps")).withColumn(
        "score", F.expr(score_sql("swaps"))
    )
    predictions = top_substitutes.join(
        catalogue.select("product_id", "is_deleted"), "product_id"
    ).select("product_id", "is_deleted", "place", "substitute_id", "swaps", "score")
    rankings = {
        "hit_rate": top_n_by(score_sql("fit_swaps")),
        "likeness_hit_rate": top_n_by("likeness", "share"),
        "baseline_hit_rate": top_n_by("share"),
    }
    metrics = {
        **_compute_hit_rates(candidates, rankings),
        "prior_weight": prior_weight,
        "likeness_weight": similarity_weight,
    }
    return ModelResult(materialize(predictions), metrics)


def _compute_similarity(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute Jaccard similarity of co-purchase sets for same-aisle pairs not co-purchased."""

    def to_directed_pairs(pairs: DataFrame, target_column: str) -> DataFrame:
        stack_sql = (
            f"stack(2, item_a, item_b, item_b, item_a) AS (product_id, {target_column})"
        )
        return pairs.selectExpr(
            stack_sql, "shared / (groups_a + groups_b - shared) AS likeness"
        )

    co_purchases = materialize(
        find_overlapping_pairs(basket_members(lines), *CO_PURCHASE_THRESHOLDS)
    )
    members = (
        to_directed_pairs(co_purchases, "companion")
        .join(catalogue, "product_id")
        .selectExpr("xxhash64(companion, aisle_id) AS group", "product_id AS item")
    )
    similar_pairs = find_overlapping_pairs(materialize(members), 1, MIN_SIMILARITY)
    return to_directed_pairs(
        similar_pairs.join(co_purchases, ["item_a", "item_b"], "left_anti"),
        "substitute_id",
    )


def _find_swaps(shop: Shop, catalogue: DataFrame) -> DataFrame:
    """Find swaps from `product_id` to `substitute_id`, deduplicated per customer."""
    lines = shop.lines.join(
        with_hash_join_hint(catalogue, catalogue.count()), "product_id"
    )
    transition_orders = successive_baskets(shop).selectExpr(
        "user_id",
        "order_id AS step",
        "stack(2, order_id, 1, previous_order_id, -1) AS (order_id, side)",
    )
    transition_lines = shop.in_tasks(lines, "order_id").join(
        transition_orders, "order_id"
    )
    deltas = (
        shop.in_tasks(transition_lines, "step", per_line=2)
        .groupBy("user_id", "step", "aisle_id", "product_id")
        .agg(F.sum("side").alias("move"))
        .where("move != 0")
    )
    aisle_deltas = deltas.groupBy("user_id", "step", "aisle_id").agg(
        F.count("*").alias("moves"),
        F.expr("max(product_id) FILTER (WHERE move < 0) AS product_id"),
        F.expr("max(product_id) FILTER (WHERE move > 0) AS substitute_id"),
    )
    swaps = (
        aisle_deltas.where("moves = 2")
        .select("user_id", *_PAIR_KEYS)
        .dropna()
        .distinct()
    )
    return swaps.withColumn("split", holdout_split("user_id"))


def _compute_aisle_shares(active_products: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each active product's `share` of its aisle's sales, with add-one smoothing."""
    sales = lines.groupBy(F.col("product_id").alias("substitute_id")).count()
    smoothed_sales = active_products.join(sales, "substitute_id", "left").withColumn(
        "count", F.expr("coalesce(count, 0) + 1")
    )
    aisle_totals = smoothed_sales.groupBy("aisle_id").agg(
        F.sum("count").alias("in_aisle")
    )
    return join_group_aggregates(smoothed_sales, aisle_totals, ["aisle_id"]).selectExpr(
        "aisle_id", "substitute_id", "count / in_aisle AS share"
    )


def _get_best_sellers(catalogue: DataFrame, shares: DataFrame, n: int) -> DataFrame:
    """Pair each product with the top `n` other products in its aisle by sales share."""
    order_by = [F.desc("share"), "substitute_id"]
    best_sellers = top_n_per_group(shares, ["aisle_id"], order_by, n + 1)
    pairs = join_group_aggregates(catalogue, best_sellers, ["aisle_id"]).where(
        "product_id != substitute_id"
    )
    return top_n_per_group(pairs, ["product_id"], order_by, n).select(_PAIR_KEYS)


def _build_candidates(
    swaps: DataFrame,
    similar_pairs: DataFrame,
    best_sellers: DataFrame,
    shares: DataFrame,
) -> DataFrame:
    """Build pairs with each signal, its product total `all_<signal>` and the substitute `share`."""
    signals = ["swaps", "fit_swaps", "likeness"]
    swap_counts = swaps.groupBy(_PAIR_KEYS).agg(
        F.count("*").alias("swaps"), F.expr("count_if(split = 'fit') AS fit_swaps")
    )
    pairs = combine_aggregates(
        [swap_counts, similar_pairs, best_sellers], _PAIR_KEYS
    ).fillna(0, signals)
    totals = pairs.groupBy("product_id").agg(
        *(F.sum(name).alias(f"all_{name}") for name in signals)
    )
    own_shares = shares.selectExpr("substitute_id AS product_id", "share AS own_share")
    product_stats = combine_aggregates([totals, own_shares], ["product_id"])
    return join_group_aggregates(
        pairs.join(shares, "substitute_id"), product_stats, ["product_id"]
    ).withColumn("share", F.expr("share / (1 - coalesce(own_share, 0))"))


def _prior_sql(similarity_weight: float) -> str:
    """Build SQL for a substitute's prior probability, a weighted mean of share and similarity."""
    similarity_sql = "coalesce(try_divide(likeness, all_likeness), share)"
    return (
        f"({1 - similarity_weight}D * share + {similarity_weight}D * {similarity_sql})"
    )


def _tune_prior_weights(candidates: DataFrame) -> tuple[int, float]:
    """Grid-search the prior and similarity weights for the best leave-one-out log-likelihood."""
    grid = list(itertools.product(PRIOR_WEIGHTS, SIMILARITY_WEIGHTS))
    leave_one_out_exprs = (
        f"(fit_swaps - 1 + {w} * {_prior_sql(s)}) / (all_fit_swaps - 1 + {w})"
        for w, s in grid
    )
    sum_exprs = [
        f"round(coalesce(sum(fit_swaps * ln({expr})), 0), 6)"
        for expr in leave_one_out_exprs
    ]
    log_likelihoods = list(
        candidates.where("fit_swaps > 0").selectExpr(sum_exprs).first()
    )
    return grid[log_likelihoods.index(max(log_likelihoods))]


def _compute_hit_rates(candidates: DataFrame, rankings: dict[str, DataFrame]) -> dict:
    """Compute each ranking's share of holdout swaps; `candidates` includes every swapped pair."""
    holdout_swaps_sql = "coalesce(sum(swaps - fit_swaps), 0)"
    total = candidates.selectExpr(holdout_swaps_sql).first()[0]
    hits = union_by_name(
        ranking.selectExpr(f"'{name}' list", holdout_swaps_sql)
        for name, ranking in rankings.items()
    )
    rates = {
        name: hit_count / total if total else None for name, hit_count in hits.collect()
    }
    return {"holdout_swaps": total, **rates}
