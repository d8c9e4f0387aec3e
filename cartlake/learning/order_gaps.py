"""Predict the number of days until a customer's next order."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.learning.store import ModelResult, holdout_split, linear_score
from cartlake.operators.ranking import top_n_per_group
from cartlake.plans.customers import ORDER_SORT_COLUMNS, sequenced_orders
from cartlake.scratch import materialize
from cartlake.tables import Shop

# The maximum gap between orders that the source system records.
MAX_GAP_DAYS = 30

# `doubt` is large for short histories, letting the model shrink them toward the global mean.
FEATURES = {
    "mean_gap": "mean_gap",
    "last_gap": "DOUBLE(last_gap)",
    "doubt": "1 / (earlier_orders + 1)",
    "doubted_mean_gap": "mean_gap / (earlier_orders + 1)",
}
_OUTPUT_COLUMNS = [
    "user_id",
    "order_id",
    "earlier_orders",
    "split",
    "actual_days",
    "predicted_days",
]


def build_gap_examples(shop: Shop) -> DataFrame:
    """Return each customer's latest gap as the label, with features from earlier gaps only."""
    valid_orders_df = sequenced_orders(shop).where(
        F.col("days_since_prior_order").between(0, MAX_GAP_DAYS)
    )
    gaps_df = valid_orders_df.selectExpr(
        "user_id", *ORDER_SORT_COLUMNS, "INT(days_since_prior_order) AS days"
    )
    latest_gaps_df = top_n_per_group(
        gaps_df, ["user_id"], [F.desc(name) for name in ORDER_SORT_COLUMNS], 1
    )
    labels_df = materialize(
        latest_gaps_df.selectExpr("user_id", "order_id", "days AS actual_days")
    )
    history_stats_df = (
        gaps_df.join(labels_df, "order_id", "left_anti")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("earlier_orders"),
            F.avg("days").alias("mean_gap"),
            F.max_by("days", F.struct(*ORDER_SORT_COLUMNS)).alias("last_gap"),
        )
    )
    features = {name: F.expr(sql_expr) for name, sql_expr in FEATURES.items()}
    return labels_df.join(history_stats_df, "user_id").withColumns(
        {"split": holdout_split("user_id"), **features}
    )


def score_gaps(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    clipped_days = F.least(
        F.greatest(linear_score(model), F.lit(0)), F.lit(MAX_GAP_DAYS)
    )
    return examples_df.withColumn("predicted_days", clipped_days)


def predict_gaps(shop: Shop) -> ModelResult:
    """Fit a linear regression on the latest gaps in the training split and score all customers."""
    examples_df = materialize(build_gap_examples(shop))
    train_df = examples_df.where("split = 'fit'")
    mean_days, has_label_variance = train_df.selectExpr(
        f"coalesce(avg(actual_days), {MAX_GAP_DAYS} / 2)",
        "min(actual_days) < max(actual_days)",
    ).first()
    if has_label_variance:
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LinearRegression(labelCol="actual_days", regParam=0.01, solver="normal"),
        ]
        model = Pipeline(stages=stages).fit(train_df)
        scored_df = score_gaps(model, examples_df)
    else:
        model = None
        scored_df = examples_df.withColumn("predicted_days", F.lit(mean_days))

    def compute_rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((prediction - F.col("actual_days")) ** 2))

    metrics_df = scored_df.where("split = 'holdout'").select(
        F.count("*").alias("holdout_rows"),
        compute_rmse(F.col("predicted_days")).alias("rmse"),
        compute_rmse(F.lit(mean_days)).alias("baseline_rmse"),
    )
    return ModelResult(
        scored_df.select(_OUTPUT_COLUMNS), metrics_df.first().asDict(), model
    )
