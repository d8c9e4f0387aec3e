"""Streaming jobs that monitor the CDC feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.instants import utc_hour
from cartlake.plans.feed_audit import extract_envelope_metadata
from cartlake.scratch import cached
from cartlake.sources.feeds import Feed
from cartlake.sources.lake import Lake
from cartlake.streaming.dedup import deduplicate_stream
from cartlake.streaming.runner import StreamJob
from cartlake.streaming.views import LiveView
from cartlake.tables import ORDER_LINES, TableSpec

_MESSAGE_TYPE_BY_OP = {"r": "snapshots", "c": "inserts", "u": "updates", "d": "deletes"}
_MESSAGE_TYPES = [*_MESSAGE_TYPE_BY_OP.values(), "tombstones", "others"]

CHANGE_RATES = LiveView(
    "live_change_rates",
    ["window_start", "feed"],
    "feed string, window_start timestamp, messages bigint, "
    + ", ".join(f"{message_type} bigint" for message_type in _MESSAGE_TYPES),
)

HOT_PRODUCTS = "hot_product_counters"
_COUNTER_SCHEMA = "product_id bigint, changes bigint"


def start_change_rates(lake: Lake, feeds: Mapping[TableSpec, Feed]) -> StreamingQuery:
    """Maintain message counts by feed, hour and message type in `gold.live_change_rates`.

    Offsets are dense, so seen messages are tracked in a bitmap with one 64-bit word per row.
    Setting a bit is idempotent, so duplicate rows and replayed batches do not affect the counts.
    """
    job = CHANGE_RATES.job(lake)
    rates_table = CHANGE_RATES.table(lake)
    offset_state = CHANGE_RATES.state(
        lake, "offsets", [*rates_table.key, "kind", "msg_partition", "word"]
    )

    message_type = F.when(F.col("is_tombstone"), "tombstones")
    for op, name in _MESSAGE_TYPE_BY_OP.items():
        message_type = message_type.when(F.col("op") == op, name)
    offsets_df = extract_envelope_metadata(
        {spec: job.read(feed) for spec, feed in feeds.items()}
    ).select(
        utc_hour("msg_timestamp").alias("window_start"),
        "feed",
        message_type.otherwise("others").alias("kind"),
        "msg_partition",
        F.expr("shiftright(msg_offset, 6) AS word"),
        F.expr("shiftleft(1L, INT(msg_offset & 63)) AS bits"),
    )

    def merge_bitmaps(df: DataFrame) -> DataFrame:
        return df.groupBy(offset_state.key).agg(F.bit_or("bits").alias("bits"))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(merge_bitmaps(batch_df)) as bitmaps_df:
            offset_state.update(bitmaps_df, merge_bitmaps)
            keys_df = bitmaps_df.select(rates_table.key)
            count_exprs = (
                f"sum(IF(kind = '{name}', bit_count(bits), 0)) AS {name}"
                for name in _MESSAGE_TYPES
            )
            counts_df = (
                offset_state.matching(keys_df, bitmaps_df.schema)
                .groupBy("feed", "window_start")
                .agg(
                    F.sum(F.bit_count("bits")).alias("messages"),
                    *map(F.expr, count_exprs),
                )
            )
            rates_table.put(counts_df, keys_df)

    return job.for_each_batch(offsets_df, process_batch)


def distinct_changes_table_name(spec: TableSpec) -> str:
    return f"{spec.name}_changes"


def start_distinct_changes(lake: Lake, spec: TableSpec, feed: Feed) -> StreamingQuery:
    """Append deduplicated changes to `silver.<table>_changes` as they first arrive."""
    job = StreamJob(lake, "silver", distinct_changes_table_name(spec))
    changes_df = job.read_changes(feed, spec, keep=["_op"]).selectExpr(
        *spec.columns, "_op AS op", "_connector_ts_ms AS ts_ms", "_source_lsn AS lsn"
    )
    return job.append(deduplicate_stream(changes_df))


def start_hot_products(
    lake: Lake, line_feed: Feed, counters: int = 1000
) -> StreamingQuery:
    """Track the products with the most line changes in a Misra-Gries summary of `counters` rows.

    Each batch's counts are merged into the summary, then the (counters + 1)-th largest count is
    subtracted from all counts (Agarwal et al., Mergeable Summaries, PODS 2012). After N changes,
    the undercount is at most N / (counters + 1), regardless of arrival order.
    """
    job = StreamJob(lake, "state", HOT_PRODUCTS)
    summary = lake.table("state", HOT_PRODUCTS)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        metadata = summary.notes()
        if metadata.get("batch") == batch_id:
            return
        with cached(
            batch_df.groupBy("product_id").agg(F.count("*").alias("changes"))
        ) as counts_df:
            batch_total = counts_df.select(F.sum("changes")).first()[0] or 0
            by_product = (
                summary.read(if_missing=_COUNTER_SCHEMA)
                .union(counts_df)
                .groupBy("product_id")
            )
            sorted_df = by_product.agg(F.sum("changes").alias("changes")).orderBy(
                F.desc("changes")
            )
            with cached(sorted_df.limit(counters + 1)) as top_df:
                decrement = top_df.selectExpr(
                    f"IF(count(*) > {counters}, min(changes), 0)"
                ).first()[0]
                summary.replace(
                    top_df.withColumn("changes", F.col("changes") - decrement).where(
                        "changes > 0"
                    ),
                    batch=batch_id,
                    total=metadata.get("total", 0) + batch_total,
                    undercount=metadata.get("undercount", 0) + decrement,
                )

    return job.for_each_batch(
        job.read_changes(line_feed, ORDER_LINES).select("product_id"), process_batch
    )


def read_hot_products(lake: Lake, min_share: float) -> DataFrame:
    """Return every product whose share of all changes so far may exceed `min_share`."""
    summary = lake.table("state", HOT_PRODUCTS)
    metadata = summary.notes()
    total = metadata.get("total", 0)
    undercount = metadata.get("undercount", 0)
    if undercount > min_share * total:
        raise ValueError(
            f"the summary has too few counters to find a share of {min_share}"
        )
    counters_df = summary.read(if_missing=_COUNTER_SCHEMA)
    return counters_df.where(F.col("changes") + undercount > min_share * total).select(
        "product_id",
        (F.col("changes") + undercount // 2).alias("estimated_changes"),
        F.lit(total).cast("bigint").alias("total_changes"),
    )
