"""Forecast new orders per hour for the coming week.

The forecast is the weekday's mean volume multiplied by the hour's share of daily orders. With only
a few weeks of history, these 31 parameters have much lower variance than 168 hour-of-week means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.instants import HOUR_MS
from cartlake.learning.store import ModelResult
from cartlake.operators.changes import get_inserts
from cartlake.scratch import materialize
from cartlake.tables import ORDERS

WEEK_HOURS = 7 * 24


def forecast_orders(
    order_log_df: DataFrame, from_ms: int, history_weeks: int
) -> ModelResult:
    """Forecast the week starting at `from_ms` from the preceding weeks and compare with actuals."""
    order_times_df = (
        get_inserts(order_log_df, ORDERS)
        .groupBy("order_id")
        .agg(F.min("committed_ms").alias("ms"))
    )
    counts_df = order_times_df.groupBy(
        F.floor((F.col("ms") - from_ms) / HOUR_MS).alias("hour")
    ).count()
    hour_spine_df = order_log_df.sparkSession.range(
        -history_weeks * WEEK_HOURS, WEEK_HOURS
    ).toDF("hour")
    hourly_df = materialize(
        hour_spine_df.join(counts_df, "hour", "left")
        .fillna(0)
        .selectExpr(
            "hour", "count AS actual_orders", "IF(hour < 0, count, NULL) AS known"
        )
    )

    epoch_hour = F.col("hour") + from_ms // HOUR_MS
    hour_window = Window.partitionBy(F.pmod(epoch_hour, F.lit(24)))
    weekday_window = Window.partitionBy(F.pmod(F.floor(epoch_hour / 24), F.lit(7)))
    overall_mean = hourly_df.select(F.avg("known")).first()[0]
    seasonal_forecast = (
        F.avg("known").over(hour_window)
        * F.avg("known").over(weekday_window)
        / (overall_mean or 1)
    )
    forecast_df = materialize(
        hourly_df.withColumn("forecast_orders", seasonal_forecast)
        .where("hour >= 0")
        .select(
            F.timestamp_millis(F.col("hour") * HOUR_MS + from_ms).alias("hour_start"),
            "actual_orders",
            "forecast_orders",
        )
    )
    actual = F.col("actual_orders")
    metrics_df = forecast_df.select(
        F.avg(F.abs(actual - F.col("forecast_orders"))).alias("mae"),
        F.avg(F.abs(actual - overall_mean)).alias("baseline_mae"),
    )
    return ModelResult(forecast_df, metrics_df.first().asDict())
