"""Aggregates maintained incrementally from inserts, updates and deletes.

A state table holds the latest row per key. Each batch is compared with it to find the new rows
and the rows they replace, and only the delta is applied to the stored totals. State is written
last, so a replayed batch produces either the same delta or none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.measures import LINE_TOTAL_COLUMNS, reorder_rate_pct
from cartlake.operators.changes import (
    VERSION_COLUMNS,
    with_bulk_load_metadata,
    get_latest_per_key,
    live,
)
from cartlake.plans.marts import TIME_SLOT_COLUMNS, with_mean_gap
from cartlake.scratch import cached
from cartlake.sources.feeds import Feed
from cartlake.sources.lake import Lake
from cartlake.streaming.counters import CounterTable
from cartlake.streaming.views import LiveView
from cartlake.tables import ORDER_LINES, ORDERS, TableSpec

PRODUCT_SALES = LiveView(
    "live_product_sales",
    ["product_id"],
    "product_id bigint, lines bigint, reorders bigint, flagged_lines bigint,"
    " reordered_rate_pct double",
)
DEMAND_BY_TIME = LiveView(
    "live_demand_by_time",
    TIME_SLOT_COLUMNS,
    "order_dow int, order_hour_of_day int, total_orders bigint, active_customer bigint,"
    " gap_days bigint, gaps bigint, avg_days_since_previous_order decimal(14,4)",
)


def _start_row_delta_stream(
    lake: Lake,
    view: LiveView,
    spec: TableSpec,
    feed: Feed,
    apply_delta: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Call `apply_delta` with the rows that each batch adds (`sign` 1) and retracts (-1)."""
    job = view.job(lake)
    state = view.state(lake, "rows", spec.key)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with (
            cached(get_latest_per_key(batch_df, spec.key)) as latest_df,
            cached(
                state.matching(latest_df.select(*spec.key), latest_df.schema)
            ) as existing_df,
        ):
            merged_df = get_latest_per_key(existing_df.unionByName(latest_df), spec.key)
            retractions_df = live(existing_df).withColumn("sign", F.lit(-1))
            apply_delta(
                retractions_df.unionByName(
                    live(merged_df).withColumn("sign", F.lit(1))
                ),
                batch_id,
            )
            state.upsert(latest_df, VERSION_COLUMNS)

    return job.for_each_batch(job.read_changes(feed, spec), process_batch)


def _aggregate_line_deltas(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("product_id").agg(
        F.sum("sign").alias("lines"),
        F.expr("sum(sign * coalesce(reordered, 0L)) AS reorders"),
        F.expr("sum(IF(reordered IS NULL, 0, sign)) AS flagged_lines"),
    )


def _with_reorder_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("reordered_rate_pct", reorder_rate_pct())


def load_product_sales(lake: Lake, lines_df: DataFrame) -> None:
    """Bootstrap the product totals from bulk-loaded order lines, unless state already exists."""
    state = PRODUCT_SALES.state(lake, "rows", ORDER_LINES.key)
    if not state.exists():
        totals = _aggregate_line_deltas(lines_df.withColumn("sign", F.lit(1)))
        PRODUCT_SALES.table(lake).replace(_with_reorder_rate(totals))
        state.replace(with_bulk_load_metadata(lines_df))


def start_product_sales(lake: Lake, line_feed: Feed) -> StreamingQuery:
    """Maintain purchase and reorder counts per product in `gold.live_product_sales`."""
    totals_table = CounterTable(
        PRODUCT_SALES.table(lake), LINE_TOTAL_COLUMNS, _with_reorder_rate
    )

    def apply_delta(lines_df: DataFrame, batch_id: str) -> None:
        totals_table.add(_aggregate_line_deltas(lines_df), batch_id)

    return _start_row_delta_stream(
        lake, PRODUCT_SALES, ORDER_LINES, line_feed, apply_delta
    )


def read_product_sales(lake: Lake) -> DataFrame:
    return PRODUCT_SALES.read(lake).selectExpr(
        "product_id",
        "lines AS total_purchases",
        "IF(flagged_lines > 0, reorders, NULL) AS total_reorders",
        "reordered_rate_pct",
    )


def start_demand_by_time(lake: Lake, order_feed: Feed) -> StreamingQuery:
    """Maintain the demand mart in `gold.live_demand_by_time`.

    Results stay exact when orders move between time slots or are deleted.
    """
    counter_cols = ["total_orders", "active_customer", "gap_days", "gaps"]
    mart = CounterTable(DEMAND_BY_TIME.table(lake), counter_cols, with_mean_gap)
    customer_state = DEMAND_BY_TIME.state(
        lake, "customers", ["user_id", *TIME_SLOT_COLUMNS]
    )

    def apply_delta(orders_df: DataFrame, batch_id: str) -> None:
        delta_df = orders_df.selectExpr(
            *customer_state.key,
            "sign AS total_orders",
            "sign * coalesce(BIGINT(days_since_prior_order), 0) AS gap_days",
            "IF(days_since_prior_order IS NULL, 0, sign) AS gaps",
        )
        mart.add_with_distinct(delta_df, customer_state, "active_customer", batch_id)

    return _start_row_delta_stream(
        lake, DEMAND_BY_TIME, ORDERS, order_feed, apply_delta
    )


def read_demand_by_time(lake: Lake) -> DataFrame:
    return DEMAND_BY_TIME.read(lake).drop("gap_days", "gaps")
