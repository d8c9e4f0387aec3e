"""ML jobs. Each fits a model, writes its output and metrics to gold, and returns the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.instants import epoch_ms
from cartlake.learning.anomalies import find_anomalies
from cartlake.learning.departments import predict_departments
from cartlake.learning.forecast import forecast_orders
from cartlake.learning.order_gaps import predict_gaps
from cartlake.learning.recommendations import (
    MIN_RULE_BASKETS,
    MIN_RULE_CONFIDENCE,
    recommend,
)
from cartlake.learning.reorders import predict_reorders
from cartlake.learning.segments import segment_customers
from cartlake.learning.store import publish
from cartlake.learning.substitutes import find_substitutes
from cartlake.sources.export import Export
from cartlake.sources.lake import Lake
from cartlake.tables import ORDERS, PRODUCTS


def reorder_prediction(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Predict which previously purchased products will be in a customer's next order."""
    export = Export(spark, data_dir)
    result = predict_reorders(export, export.next_order_lines)
    return publish(lake or Lake.scratch(spark), "reorder_prediction", result)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    n: int = 10,
    min_baskets: int = MIN_RULE_BASKETS,
    min_confidence: float = MIN_RULE_CONFIDENCE,
) -> DataFrame:
    """Recommend products that each customer has not purchased before."""
    export = Export(spark, data_dir)
    result = recommend(export, export.next_order_lines, n, min_baskets, min_confidence)
    return publish(lake or Lake.scratch(spark), "product_recommendations", result)


def customer_segments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, count: int = 8
) -> DataFrame:
    """Segment customers by their purchase mix across departments."""
    lake = lake or Lake.scratch(spark)
    assignments_df, profiles_df = segment_customers(Export(spark, data_dir), count)
    lake.table("gold", "segment_profiles").replace(profiles_df)
    return lake.table("gold", "customer_segments").replace(assignments_df)


def next_order_gap(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Predict the number of days until a customer's next order."""
    result = predict_gaps(Export(spark, data_dir))
    return publish(lake or Lake.scratch(spark), "next_order_gap", result)


def product_department_from_name(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Train a classifier on product names to predict missing departments."""
    result = predict_departments(Export(spark, data_dir))
    return publish(lake or Lake.scratch(spark), "product_department_from_name", result)


def hourly_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    week_from: str = "2025-03-23",
    history_weeks: int = 3,
) -> DataFrame:
    """Forecast new orders per hour for a week, from the commit times in the change log."""
    order_log_df = Export(spark, data_dir).change_log(ORDERS)
    result = forecast_orders(order_log_df, epoch_ms(week_from), history_weeks)
    return publish(lake or Lake.scratch(spark), "hourly_demand_forecast", result)


def product_substitutes(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, n: int = 5
) -> DataFrame:
    """Identify substitute products to offer as alternatives to deleted ones."""
    export = Export(spark, data_dir)
    result = find_substitutes(export, export.changes(PRODUCTS), n)
    return publish(lake or Lake.scratch(spark), "product_substitutes", result)


def change_feed_anomalies(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    threshold: float = 4.0,
    max_silent_hours: int = 72,
) -> DataFrame:
    """Flag hours that deviate from a feed's baseline volume, delete share or delay."""
    result = find_anomalies(
        Export(spark, data_dir).all_messages(), threshold, max_silent_hours
    )
    return publish(lake or Lake.scratch(spark), "change_feed_anomalies", result)
