"""Predict which previously purchased products will be in a customer's next order."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.learning.store import ModelResult, holdout_split, linear_score
from cartlake.operators.joins import join_group_aggregates, with_hash_join_hint
from cartlake.plans.customers import customer_orders, purchase_history
from cartlake.scratch import materialize
from cartlake.session import run_concurrently
from cartlake.tables import Shop

FEATURES = {
    "order_share": "times_bought / baskets",
    "share_log_odds": "ln((times_bought + 0.5D) / (baskets - times_bought + 1.5D))",
    "buy_rate": "buy_rate",
    "log_baskets": "ln(baskets)",
    "log_baskets_since": "log1p(baskets_since)",
    "log_streak": "ln(longest_streak)",
    "product_log_odds": "ln((repeats + 1D) / (chances - repeats + 5D))",
}
_OUTPUT_COLUMNS = ["order_id", "product_id", "user_id", "split", "label", "probability"]


def build_reorder_examples(shop: Shop, next_lines: DataFrame) -> DataFrame:
    """Build features and a label per `train` or `test` order and previously purchased product."""
    orders = customer_orders(shop)
    is_target = F.expr("coalesce(eval_set IN ('train', 'test'), FALSE)")
    is_test = F.col("eval_set") == "test"
    history = materialize(purchase_history(orders.where(~is_target), shop.lines))
    product_stats = history.groupBy("product_id").agg(
        F.expr("sum(times_bought - 1) AS repeats"),
        F.expr("sum(baskets - first_basket) AS chances"),
    )
    next_purchases = next_lines.select(
        "order_id", "product_id", F.lit(1).alias("bought")
    ).distinct()
    candidates = history.join(orders.where(is_target), "user_id")
    labelled = candidates.join(next_purchases, ["order_id", "product_id"], "left")
    # Join the product statistics last to keep their columns out of earlier shuffles.
    product_stats = materialize(product_stats)
    return join_group_aggregates(
        labelled,
        with_hash_join_hint(product_stats, product_stats.count()),
        ["product_id"],
    ).select(
        "order_id",
        "product_id",
        "user_id",
        F.when(is_test, "test").otherwise(holdout_split("user_id")).alias("split"),
        F.when(~is_test, F.coalesce("bought", F.lit(0))).alias("label"),
        *(F.expr(formula).alias(name) for name, formula in FEATURES.items()),
    )


def score_reorders(model: PipelineModel, examples: DataFrame) -> DataFrame:
    return examples.withColumn("probability", 1 / (1 + F.exp(-linear_score(model))))


def predict_reorders(shop: Shop, next_lines: DataFrame) -> ModelResult:
    """Train a logistic regression on the `fit` split and score every example."""
    examples = materialize(build_reorder_examples(shop, next_lines))
    train = examples.where("split = 'fit'")
    num_labelled, num_positive = train.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < num_positive < num_labelled:
        base_rate = num_positive / num_labelled
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(regParam=1e-3, tol=1e-4),
        ]
        model = Pipeline(stages=stages).fit(train)
        scored = score_reorders(model, examples)
    else:
        # Training needs both classes, so fall back to the smoothed base rate.
        model = None
        base_rate = (num_positive + 1) / (num_labelled + 2)
        scored = examples.withColumn("probability", F.lit(base_rate))
    metrics = _holdout_metrics(scored.where("split = 'holdout'"), base_rate)
    return ModelResult(scored.select(_OUTPUT_COLUMNS), metrics, model)


def _holdout_metrics(holdout: DataFrame, base_rate: float) -> dict:
    """Compute log loss and AUC, with `base_rate` and `order_share` as the respective baselines."""

    def log_loss(probability: Column) -> Column:
        true_class_probability = F.when(F.col("label") == 1, probability).otherwise(
            1 - probability
        )
        return -F.avg(F.ln(F.greatest(true_class_probability, F.lit(1e-15))))

    losses = holdout.select(
        F.count("*").alias("holdout_rows"),
        log_loss(F.col("probability")).alias("log_loss"),
        log_loss(F.lit(base_rate)).alias("baseline_log_loss"),
    )
    metrics = losses.first().asDict()
    if not metrics["holdout_rows"]:
        return metrics

    def area_under_roc(score_column: str) -> float:
        return BinaryClassificationEvaluator(rawPredictionCol=score_column).evaluate(
            holdout
        )

    aucs = run_concurrently(
        holdout.sparkSession, area_under_roc, ["probability", "order_share"]
    )
    return {**metrics, "auc": aucs[0], "baseline_auc": aucs[1]}
