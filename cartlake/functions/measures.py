"""Rates and means, computed from sums and counts so that partial aggregates can be merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_TOTAL_COLUMNS = ("lines", "reorders", "flagged_lines")


def line_total_aggs() -> list[Column]:
    """Return order line aggregates: row count, and the sum and non-null count of `reordered`."""
    return [
        F.count("*").alias("lines"),
        F.sum("reordered").alias("reorders"),
        F.count("reordered").alias("flagged_lines"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum partial aggregates, preserving their column names."""
    return [F.sum(column).alias(column) for column in columns]


def _scaled_ratio(total: str, count: str) -> Column:
    """Round 10,000 * total / count to an integer, half away from zero; return null if count is 0.

    Integer arithmetic avoids floating-point errors when rounding exact ties.
    """
    return F.expr(
        f"(20000 * CAST({total} AS DECIMAL(30, 0)) + IF({total} < 0, -{count}, {count}))"
        f" DIV NULLIF(2 * {count}, 0)"
    )


def reorder_rate_pct() -> Column:
    """Compute the reorder percentage to two decimal places from the `line_total_aggs` columns."""
    return _scaled_ratio("reorders", "flagged_lines") / 100.0


def decimal_mean(total: str, count: str) -> Column:
    """Compute total / count, rounded to four decimal places."""
    return (_scaled_ratio(total, count).cast("decimal(20,0)") / 10000).cast(
        "decimal(14,4)"
    )
