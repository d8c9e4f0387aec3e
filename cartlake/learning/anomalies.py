"""Detect anomalous hours in change feeds: volume spikes and drops, delete spikes and high delay.

Baselines come from each feed's own hourly history, using medians wherever incidents could skew
them. Each score is a robust z-score whose scale is floored at the level of sampling noise, so
that low-volume feeds do not produce false positives.
After the first aggregation there is one row per feed and hour, regardless of message volume.

A long inactivity gap ends a *period* of activity, and each period has its own baselines. A message
with an outlier timestamp therefore forms a one-hour period and does not affect other periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.instants import HOUR_MS
from cartlake.learning.store import ModelResult
from cartlake.operators.sequences import ChunkedWindow, previous_row, running_total
from cartlake.plans.feed_audit import (
    IS_ROW_CHANGE,
    MessagesByTable,
    extract_envelope_metadata,
)
from cartlake.scratch import materialize

# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
# Delays are compared in log space; this is the lower bound on their scale estimate.
_MIN_DELAY_SCALE = 0.5
# Minimum changes per hour to score delay; below this, routine late arrivals can skew the median.
_MIN_DELAY_SAMPLES = 3

_PERIOD_KEYS = ["feed", "period"]


def aggregate_hourly_activity(
    messages: MessagesByTable, max_silent_hours: int
) -> DataFrame:
    """Compute message, change and delete counts and median delay per feed, `period` and hour."""
    deduplicated_df = (
        extract_envelope_metadata(messages).drop("tx_id", "lsn").distinct()
    )
    hour = F.floor(F.unix_millis("msg_timestamp") / HOUR_MS).alias("hour")
    active_hours_df = materialize(
        deduplicated_df.groupBy("feed", hour).agg(
            F.count("*").alias("messages"),
            F.expr(f"count_if({IS_ROW_CHANGE}) AS changes"),
            F.expr("count_if(op = 'd') AS deletes"),
            F.expr(
                f"percentile_approx(lag_ms, 0.5, 1000) FILTER (WHERE {IS_ROW_CHANGE}) delay_ms"
            ),
        )
    )
    feed_window = ChunkedWindow(active_hours_df, ["feed"], ["hour"])
    gap_hours = F.col("hour") - F.col("before.hour") - 1
    hours_to_fill = F.when(gap_hours <= max_silent_hours, gap_hours)
    lagged_df = feed_window.scan(
        active_hours_df.select("feed", "hour"), before=previous_row("hour")
    )
    periods_df = feed_window.scan(
        lagged_df, period=running_total(hours_to_fill.isNull().cast("int"))
    )
    hour_range = F.sequence(F.col("hour") - F.coalesce(hours_to_fill, F.lit(0)), "hour")
    hour_spine_df = periods_df.select(
        *_PERIOD_KEYS, F.explode(hour_range).alias("hour")
    )
    hourly_df = hour_spine_df.join(active_hours_df, ["feed", "hour"], "left")
    return hourly_df.fillna(0, ["messages", "changes", "deletes"])


def _window_median(value: Column | str, *extra_partition_keys: Column) -> Column:
    return F.median(value).over(
        Window.partitionBy(*_PERIOD_KEYS, *extra_partition_keys)
    )


def _anscombe_residual(observed: str, expected: Column) -> Column:
    """Return the residual after Anscombe's transform, which stabilizes Poisson variance near 1."""
    return 2 * (F.sqrt(F.col(observed) + 0.375) - F.sqrt(expected + 0.375))


def _robust_z_score(residual_column: str, min_scale: float) -> Column:
    scale = _window_median(F.abs(residual_column)) / _NORMAL_MAD
    return F.col(residual_column) / F.greatest(scale, F.lit(min_scale))


def _add_baselines(hourly_df: DataFrame) -> DataFrame:
    hour_of_day = F.expr("pmod(hour, 24)")
    weekday = F.expr("pmod(floor(hour / 24), 7)")
    baseline_df = hourly_df.withColumns(
        {
            "typical": _window_median("messages", hour_of_day),
            "delete_share": F.try_divide("deletes", "changes"),
        }
    )
    weekday_factor = F.coalesce(
        _window_median(F.try_divide("messages", "typical"), weekday), F.lit(1.0)
    )
    return baseline_df.withColumns(
        {
            "expected_messages": F.col("typical") * weekday_factor,
            "expected_delete_share": F.avg("delete_share").over(
                Window.partitionBy(_PERIOD_KEYS)
            ),
            "expected_delay_ms": _window_median("delay_ms"),
        }
    )


def find_anomalies(
    messages: MessagesByTable, threshold: float, max_silent_hours: int
) -> ModelResult:
    """Compute anomaly scores per feed and hour, with the `reasons` for each flagged hour."""

    def log_delay(column: str) -> Column:
        return F.log1p(F.abs(column))

    expected_deletes = F.col("changes") * F.col("expected_delete_share")
    log_delay_ratio = log_delay("delay_ms") - log_delay("expected_delay_ms")
    hourly_df = aggregate_hourly_activity(messages, max_silent_hours).repartition(
        *_PERIOD_KEYS
    )
    residuals_df = _add_baselines(hourly_df).withColumns(
        {
            "volume": _anscombe_residual("messages", F.col("expected_messages")),
            "deleting": _anscombe_residual("deletes", expected_deletes),
            "delay": F.when(F.col("changes") >= _MIN_DELAY_SAMPLES, log_delay_ratio),
        }
    )
    scored_df = residuals_df.select(
        "feed",
        F.timestamp_millis(F.col("hour") * HOUR_MS).alias("window_start"),
        "messages",
        "expected_messages",
        _robust_z_score("volume", 1.0).alias("volume_score"),
        "delete_share",
        "expected_delete_share",
        _robust_z_score("deleting", 1.0).alias("delete_score"),
        "delay_ms",
        "expected_delay_ms",
        _robust_z_score("delay", _MIN_DELAY_SCALE).alias("delay_score"),
    )
    reasons = F.concat_ws(
        ",",
        F.when(F.col("volume_score") > threshold, "burst"),
        F.when(F.col("volume_score") < -threshold, "silence"),
        F.when(F.col("delete_score") > threshold, "deletes"),
        F.when(F.col("delay_score") > threshold, "delay"),
    )
    result_df = materialize(
        scored_df.withColumns({"is_anomaly": reasons != "", "reasons": reasons})
    )
    metrics_df = result_df.selectExpr(
        "count(*) AS hours", "count_if(is_anomaly) AS unusual_hours"
    )
    return ModelResult(result_df, metrics_df.first().asDict())
