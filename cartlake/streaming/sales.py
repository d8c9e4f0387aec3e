"""Live sales metrics from order line inserts. Duplicate inserts are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.instants import millis_to_timestamp, utc_hour
from cartlake.operators.ranking import top_n_per_group
from cartlake.plans.marts import with_product_columns
from cartlake.scratch import cached
from cartlake.sources.feeds import Feed
from cartlake.sources.lake import Lake
from cartlake.streaming.counters import CounterTable
from cartlake.streaming.dedup import deduplicate_stream
from cartlake.streaming.views import LiveView
from cartlake.tables import ORDER_LINES, Shop

DEPARTMENT_SALES = LiveView(
    "live_department_sales",
    ["window_start", "department_id"],
    "window_start timestamp, department_id bigint, department string, total_items bigint,"
    " distinct_orders bigint",
)
TRENDING_PRODUCTS = LiveView(
    "live_trending_products",
    ["window_start", "place"],
    "window_start timestamp, place int, product_id bigint, purchases bigint",
)


def start_department_sales(lake: Lake, line_feed: Feed, shop: Shop) -> StreamingQuery:
    """Keep items and orders per department and hour current in `gold.live_department_sales`.

    The catalogue is joined inside the batch, where a best seller's lines can be split over
    tasks; a join in the stream itself would send them all to one.
    """
    job = DEPARTMENT_SALES.job(lake)
    key_cols = DEPARTMENT_SALES.key
    counter_cols = ["total_items", "distinct_orders"]

    def with_department_name(df: DataFrame) -> DataFrame:
        joined_df = df.join(shop.departments, "department_id", "left")
        return joined_df.select(*key_cols, "department", *counter_cols)

    sales_table = CounterTable(
        DEPARTMENT_SALES.table(lake), counter_cols, with_department_name
    )
    order_state = DEPARTMENT_SALES.state(lake, "orders", ["order_id", *key_cols])

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        delta_df = with_product_columns(batch_df, shop, "department_id").withColumns(
            {
                "window_start": utc_hour(millis_to_timestamp("committed_ms")),
                "total_items": F.lit(1),
            }
        )
        sales_table.add_with_distinct(
            delta_df, order_state, "distinct_orders", batch_id
        )

    return job.for_each_batch(
        deduplicate_stream(job.read_inserts(line_feed, ORDER_LINES)), process_batch
    )


def start_trending_products(
    lake: Lake,
    line_feed: Feed,
    n: int = 10,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain the top `n` products per sliding window in `gold.live_trending_products`.

    Counts only increase, so the only candidates for a window are its previous top `n` and the
    products whose counts changed in the batch.
    """
    job = TRENDING_PRODUCTS.job(lake)
    ranking_table = TRENDING_PRODUCTS.table(lake)
    counts_df = (
        deduplicate_stream(job.read_inserts(line_feed, ORDER_LINES))
        .groupBy(
            F.window(millis_to_timestamp("committed_ms"), length, slide), "product_id"
        )
        .count()
        .selectExpr("window.start AS window_start", "product_id", "count AS purchases")
    )

    def get_top_products(df: DataFrame) -> DataFrame:
        top_df = top_n_per_group(
            df, ["window_start"], [F.desc("purchases"), "product_id"], n
        )
        return top_df.select("window_start", "place", "product_id", "purchases")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(get_top_products(batch_df)) as batch_top_df:
            windows_df = batch_top_df.select("window_start")
            candidates_df = (
                ranking_table.matching(windows_df, TRENDING_PRODUCTS.schema)
                .unionByName(batch_top_df)
                .groupBy("window_start", "product_id")
                .agg(F.max("purchases").alias("purchases"))
            )
            ranking_table.put(get_top_products(candidates_df), windows_df)

    return job.for_each_batch(counts_df, process_batch)
