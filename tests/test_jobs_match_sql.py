"""Compare every job that produces an exact result with its DuckDB reference query."""

import pytest

from cartlake.jobs import (
    audits,
    audits_sql,
    baskets,
    baskets_sql,
    customers,
    customers_sql,
    history,
    history_sql,
    layers,
    layers_sql,
    live,
    live_sql,
    loads,
    loads_sql,
    marts,
    marts_sql,
    sales,
    sales_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_JOB = {
    loads.csv_bulk_load: loads_sql.LOAD_REPORTS,
    loads.csv_load_products: loads_sql.LOADED_PRODUCTS,
    loads.csv_load_with_quarantine: loads_sql.ORDER_RECORD_STATUSES,
    loads.cdc_snapshot: loads_sql.SNAPSHOT_MESSAGES,
    loads.cdc_route_topics: loads_sql.ROUTED_TOPICS,
    loads.cdc_dead_letters: loads_sql.DEAD_LETTERS,
    layers.bronze_orders: layers_sql.BRONZE_ORDERS,
    layers.bronze_order_lines: layers_sql.BRONZE_ORDER_LINES,
    layers.bronze_products: layers_sql.BRONZE_PRODUCTS,
    layers.bronze_aisles: layers_sql.BRONZE_AISLES,
    layers.bronze_departments: layers_sql.BRONZE_DEPARTMENTS,
    layers.bronze_from_offsets: layers_sql.BRONZE_FROM_OFFSETS,
    layers.silver_orders: layers_sql.SILVER_ORDERS,
    layers.silver_order_lines: layers_sql.SILVER_ORDER_LINES,
    layers.silver_products: layers_sql.SILVER_PRODUCTS,
    layers.silver_aisles: layers_sql.SILVER_AISLES,
    layers.silver_departments: layers_sql.SILVER_DEPARTMENTS,
    layers.cdc_upsert: layers_sql.MERGED_ORDER_LINES,
    layers.cdc_snapshot_handover: layers_sql.SILVER_AFTER_HANDOVER,
    layers.layers_end_to_end: layers_sql.LEADERBOARD_FROM_FEEDS,
    layers.layers_from_bulk_load: layers_sql.LEADERBOARD_FROM_LOAD_AND_FEEDS,
    marts.gold_top_products: marts_sql.TOP_PRODUCTS,
    marts.gold_top_aisles: marts_sql.TOP_AISLES,
    marts.gold_department_reorders: marts_sql.DEPARTMENT_REORDERS,
    marts.gold_demand_by_time: marts_sql.DEMAND_BY_TIME,
    marts.gold_basket_size: marts_sql.BASKET_SIZE,
    marts.gold_including_deleted: marts_sql.GROSS_DEPARTMENT_REORDERS,
    marts.gold_publish: marts_sql.MART_TOTALS,
    marts.gold_sql_query: marts_sql.DEMAND_BESIDE_BASKETS,
    marts.serve_top_products: marts_sql.BEST_PRODUCTS,
    marts.serve_top_products_by_department: marts_sql.BEST_PRODUCTS_OF_DEPARTMENT,
    history.product_history: history_sql.PRODUCT_VERSIONS,
    history.orders_as_of: history_sql.ORDERS_AS_OF,
    history.cdc_net_changes: history_sql.NET_LINE_CHANGES,
    history.cdc_column_changes: history_sql.ORDER_COLUMN_CHANGES,
    history.lines_with_product_at_sale: history_sql.PRODUCT_AT_SALE,
    history.bronze_compaction: history_sql.COMPACTED_LINE_LOG,
    audits.cdc_transactions: audits_sql.TRANSACTIONS,
    audits.cdc_late_and_replayed: audits_sql.LINE_ARRIVAL_OUTCOMES,
    audits.cdc_offset_gaps: audits_sql.OFFSET_GAPS,
    audits.cdc_schema_drift: audits_sql.UNDECLARED_FIELDS,
    audits.source_silver_reconcile: audits_sql.PRODUCT_DIFFERENCES,
    audits.silver_orphan_lines: audits_sql.ORPHAN_LINES,
    audits.source_quality_report: audits_sql.QUALITY_REPORT,
    audits.reorder_flag_audit: audits_sql.WRONG_REORDER_FLAGS,
    sales.order_lines_enriched: sales_sql.ENRICHED_LINES,
    sales.top_products_per_department: sales_sql.TOP_PRODUCTS_PER_DEPARTMENT,
    sales.sales_rollup: sales_sql.SALES_ROLLUP,
    sales.department_demand_by_time: sales_sql.DEPARTMENT_DEMAND,
    sales.basket_size_distribution: sales_sql.BASKET_SIZE_DISTRIBUTION,
    sales.reorder_rate_curves: sales_sql.REORDER_RATE_CURVES,
    sales.product_abc_classes: sales_sql.ABC_CLASSES,
    sales.product_rank_movement: sales_sql.RANK_MOVEMENT,
    customers.customer_summary: customers_sql.CUSTOMER_SUMMARY,
    customers.customer_product_history: customers_sql.PURCHASE_HISTORY,
    customers.customer_retention: customers_sql.RETENTION,
    customers.product_repurchase_interval: customers_sql.REPURCHASE_INTERVALS,
    customers.basket_repeat_overlap: customers_sql.BASKET_OVERLAP,
    baskets.product_pair_affinity: baskets_sql.PAIR_AFFINITY,
    baskets.frequent_itemsets: baskets_sql.FREQUENT_BUNDLES,
    baskets.product_groups: baskets_sql.PRODUCT_GROUPS,
    baskets.product_cart_influence: baskets_sql.CART_INFLUENCE,
    baskets.approx_similar_products: baskets_sql.SIMILAR_AUDIENCES,
    live.stream_change_rates: live_sql.CHANGE_RATES,
    live.stream_dedup_changes: live_sql.DISTINCT_LINE_CHANGES,
    live.stream_demand_by_time: live_sql.DEMAND_BY_TIME,
    live.stream_product_sales: live_sql.PRODUCT_SALES,
    live.stream_department_sales: live_sql.DEPARTMENT_SALES,
    live.stream_trending_products: live_sql.TRENDING_PRODUCTS,
    live.stream_order_line_join: live_sql.EARLY_ORDER_LINES,
    live.stream_orders_without_lines: live_sql.EMPTY_ORDERS,
    live.stream_cart_sessions: live_sql.CART_SESSIONS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_hot_keys_split(
    spark, odd_export, short_stretches, job
):
    assert assert_matches_sql(job(spark, odd_export), SQL_BY_JOB[job], odd_export) > 0


@parametrize_jobs
def test_matches_sql_on_typical_export(spark, small_export, job):
    assert_matches_sql(job(spark, small_export), SQL_BY_JOB[job], small_export)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_export, job):
    assert_matches_sql(job(spark, empty_export), SQL_BY_JOB[job], empty_export)
