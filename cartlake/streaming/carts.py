"""Cart activity streams based on the commit times of order and order line inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.instants import (
    HOUR_MS,
    MINUTE_MS,
    millis_to_timestamp,
    period_start,
)
from cartlake.scratch import cached
from cartlake.sources.feeds import Feed
from cartlake.sources.lake import Lake
from cartlake.sources.stored import ParquetTable
from cartlake.streaming.dedup import deduplicate_stream
from cartlake.streaming.runner import StreamJob
from cartlake.streaming.views import LiveView
from cartlake.tables import ORDER_LINES, ORDERS

# State is bucketed into periods of these durations, so changing one requires a state reset.
EARLY_LINES_WINDOW_MS = HOUR_MS
FIRST_LINE_TIMEOUT_MS = 30 * MINUTE_MS
SESSION_GAP_MS = 30 * MINUTE_MS

EARLY_ORDER_LINES = "early_order_lines"
CART_SESSIONS = LiveView(
    "live_cart_sessions",
    ["order_id", "session_start"],
    "order_id bigint, session_start timestamp, session_end timestamp, lines bigint",
)
EMPTY_ORDER_ALERTS = LiveView(
    "live_empty_order_alerts", ["order_id"], "order_id bigint, ordered_at timestamp"
)


def start_early_order_lines(
    lake: Lake, order_feed: Feed, line_feed: Feed
) -> StreamingQuery:
    """Join new orders to their first hour of lines and append to `silver.early_order_lines`.

    Both sides are buffered in the join state. The join key includes the line's hour and a salt
    (its product hash modulo `join_salts`); orders, the much smaller side, are replicated across
    all salts. This reduces skew from very large carts and only compares rows close in time.
    The state depends on `join_salts`, so the value is pinned on the first run.
    """
    job = StreamJob(lake, "silver", EARLY_ORDER_LINES)
    num_salts = job.remember("salts", lambda: lake.settings.join_salts)
    period = period_start(F.col("committed_ms"), EARLY_LINES_WINDOW_MS)
    orders_df = (
        deduplicate_stream(job.read_inserts(order_feed, ORDERS, keep=["user_id"]))
        .withColumn(
            "period", F.explode(F.array(period, period + EARLY_LINES_WINDOW_MS))
        )
        .withColumn("salt", F.explode(F.lit(list(range(num_salts)))))
        .withColumnRenamed("committed_ms", "ordered_ms")
    )
    lines_df = (
        deduplicate_stream(job.read_inserts(line_feed, ORDER_LINES))
        .withColumns(
            {"period": period, "salt": F.pmod(F.hash("product_id"), F.lit(num_salts))}
        )
        .withColumnRenamed("committed_ms", "added_ms")
    )
    joined_df = orders_df.join(lines_df, ["order_id", "period", "salt"]).select(
        "order_id",
        "user_id",
        millis_to_timestamp("ordered_ms").alias("ordered_at"),
        "product_id",
        millis_to_timestamp("added_ms").alias("added_at"),
        F.expr("added_ms - ordered_ms AS delay_ms"),
    )
    return job.append(
        joined_df.where(F.col("delay_ms").between(0, EARLY_LINES_WINDOW_MS))
    )


def start_cart_sessions(lake: Lake, line_feed: Feed) -> StreamingQuery:
    """Maintain each cart's sessions in `gold.live_cart_sessions`.

    Inserts are bucketed into periods as long as the session gap. All inserts in a period share
    a session, so only its first timestamp, last timestamp and count are stored. Each batch
    re-sessionizes the affected orders, so a late insert can extend a session or merge two.
    """
    job = CART_SESSIONS.job(lake)
    sessions_table = CART_SESSIONS.table(lake)
    period_state = CART_SESSIONS.state(lake, "periods", ["order_id", "period"])
    period_updates_df = (
        deduplicate_stream(job.read_inserts(line_feed, ORDER_LINES))
        .groupBy(
            "order_id",
            period_start(F.col("committed_ms"), SESSION_GAP_MS).alias("period"),
        )
        .agg(
            F.min("committed_ms").alias("first_ms"),
            F.max("committed_ms").alias("last_ms"),
            F.count("*").alias("lines"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            period_state.put(batch_df)
            order_ids_df = batch_df.select("order_id")
            sessions_table.put(
                _sessionize_periods(
                    period_state.matching(order_ids_df, batch_df.schema)
                ),
                order_ids_df,
            )

    return job.for_each_batch(period_updates_df, process_batch)


def _sessionize_periods(periods_df: DataFrame) -> DataFrame:
    order_window = Window.partitionBy("order_id").orderBy("period")
    exceeds_gap = (
        F.col("first_ms") - F.lag("last_ms").over(order_window) > SESSION_GAP_MS
    )
    return (
        periods_df.withColumn("after_pause", exceeds_gap)
        .withColumn("session", F.count_if("after_pause").over(order_window))
        .groupBy("order_id", "session")
        .agg(
            F.min(millis_to_timestamp("first_ms")).alias("session_start"),
            F.max(millis_to_timestamp("last_ms")).alias("session_end"),
            F.sum("lines").alias("lines"),
        )
        .drop("session")
    )


def start_empty_order_alerts(
    lake: Lake, order_feed: Feed, line_feed: Feed
) -> StreamingQuery:
    """Maintain `gold.live_empty_order_alerts`: new orders with no line within the timeout.

    An order stays open until a commit past its deadline is seen. Unlike a watermarked outer
    join, this can retract alerts: a line committed within the timeout clears the alert no matter
    how late it arrives.
    """
    job = EMPTY_ORDER_ALERTS.job(lake)
    alerts_table = EMPTY_ORDER_ALERTS.table(lake)
    period_state = EMPTY_ORDER_ALERTS.state(lake, "periods", ["order_id", "period"])
    open_order_state = _open_orders_table(lake)

    def merge_periods(df: DataFrame) -> DataFrame:
        return df.groupBy(period_state.key).agg(
            F.min("ordered_ms").alias("ordered_ms"),
            F.min("first_line_ms").alias("first_line_ms"),
            F.max("last_line_ms").alias("last_line_ms"),
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(merge_periods(batch_df)) as updates_df:
            batch_max_ms = updates_df.select(
                F.max(F.greatest("ordered_ms", "last_line_ms"))
            ).first()[0]
            if batch_max_ms is None:
                return
            max_event_ms = max(
                batch_max_ms, open_order_state.notes().get("clock_ms", batch_max_ms)
            )
            period_state.update(updates_df, merge_periods)
            open_orders_df = open_order_state.read(if_missing=EMPTY_ORDER_ALERTS.schema)
            order_ids_df = open_orders_df.select("order_id").union(
                updates_df.select("order_id")
            )
            is_overdue = (
                F.unix_millis("ordered_at") < max_event_ms - FIRST_LINE_TIMEOUT_MS
            )
            with cached(
                _find_orders_without_early_line(
                    period_state.matching(order_ids_df, updates_df.schema)
                )
            ) as empty_orders_df:
                alerts_table.put(empty_orders_df.where(is_overdue), order_ids_df)
                open_order_state.replace(
                    empty_orders_df.where(~is_overdue), clock_ms=max_event_ms
                )

    committed_ms = F.col("committed_ms")
    orders_df = job.read_inserts(order_feed, ORDERS).withColumn(
        "ordered_ms", committed_ms
    )
    lines_df = job.read_inserts(line_feed, ORDER_LINES).withColumns(
        {"first_line_ms": committed_ms, "last_line_ms": committed_ms}
    )
    events_df = orders_df.unionByName(lines_df, allowMissingColumns=True)
    return job.for_each_batch(
        events_df.withColumn(
            "period", period_start(committed_ms, FIRST_LINE_TIMEOUT_MS)
        ),
        process_batch,
    )


def flush_open_orders(lake: Lake) -> None:
    """Emit alerts for all remaining open orders. Call this once their feeds have ended."""
    open_orders_df = _open_orders_table(lake).read(if_missing=EMPTY_ORDER_ALERTS.schema)
    EMPTY_ORDER_ALERTS.table(lake).put(open_orders_df)


def _open_orders_table(lake: Lake) -> ParquetTable:
    return lake.table("state", f"{EMPTY_ORDER_ALERTS.name}_open")


def _find_orders_without_early_line(periods_df: DataFrame) -> DataFrame:
    """Return orders with no line committed within the timeout.

    It is enough to check the last line of the order's own period and the first of the next.
    """
    ordered_ms = F.min("ordered_ms").over(Window.partitionBy("order_id"))
    within_timeout = " OR ".join(
        f"{column} - ordered_ms BETWEEN 0 AND {FIRST_LINE_TIMEOUT_MS}"
        for column in ("first_line_ms", "last_line_ms")
    )
    return (
        periods_df.withColumn("ordered_ms", ordered_ms)
        .dropna(subset="ordered_ms")
        .groupBy("order_id", "ordered_ms")
        .agg(F.expr(f"count_if({within_timeout}) AS early_lines"))
        .where("early_lines = 0")
        .select("order_id", millis_to_timestamp("ordered_ms").alias("ordered_at"))
    )
