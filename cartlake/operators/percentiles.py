"""Exact percentiles computed from histograms, without collecting each group's values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return each value's `frequency`, cumulative count (`at_most`) and group size (`all_rows`)."""
    group_window = Window.partitionBy(*group_cols)
    return (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("frequency"), *aggregates)
        .withColumn("at_most", F.sum("frequency").over(group_window.orderBy(value_col)))
        .withColumn("all_rows", F.sum("frequency").over(group_window))
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the nearest-rank percentile at `percent` (0-100)."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE 100 * at_most >= {percent} * all_rows)"
    )


def median(value_col: str) -> Column:
    """Aggregate a cumulative histogram to its median, averaging the two middle values if needed."""
    upper_median = F.expr(f"min({value_col}) FILTER (WHERE 2 * at_most > all_rows)")
    return (percentile(value_col, 50) + upper_median) / 2
