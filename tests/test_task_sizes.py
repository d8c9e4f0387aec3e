"""Task count scales with input size to bound rows per task, regardless of shuffle partitions."""

import uuid

import pytest

from cartlake.jobs import (
    audits,
    audits_sql,
    customers,
    customers_sql,
    history,
    history_sql,
    layers,
    layers_sql,
    marts,
    marts_sql,
)
from cartlake.learning import recommendations, segments, substitutes
from cartlake.operators.frames import TASK_ROWS_OPTION, with_sized_shuffles
from cartlake.operators.overlaps import find_overlapping_pairs
from cartlake.plans.customers import purchase_history
from cartlake.plans.marts import top_products, with_denormalized_lines
from cartlake.scratch import materialize
from cartlake.sources.export import Export
from cartlake.sources.stored import ParquetTable
from cartlake.tables import ORDER_LINES, PRODUCTS
from tests.builders import (
    min_shuffle_partitions,
    make_df,
    count_shuffled_rows,
    collect_sorted,
)
from tests.compare import assert_matches_sql, fetch_rows

NUM_TASKS = 20


@pytest.fixture
def widest_stage(spark):
    """Yield a function that returns the maximum task count across the test's stages so far."""
    spark_context = spark.sparkContext
    job_group = uuid.uuid4().hex
    tracker = spark_context.statusTracker()

    def get_max_task_count() -> int:
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            tracker.getStageInfo(stage_id)
            for job in jobs
            if job
            for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    spark_context.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_task_count
    spark_context.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def large_export(spark, small_export, set_option, monkeypatch):
    """Simulate a large export: order lines fill `NUM_TASKS` tasks and no table can be broadcast."""
    set_option(TASK_ROWS_OPTION, Export(spark, small_export).lines.count() // NUM_TASKS)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr("cartlake.operators.joins.MAX_BROADCAST_KEYS", 0)
    return small_export


def test_customer_summary_bounds_task_size(spark, large_export, widest_stage):
    result_df = customers.customer_summary(spark, large_export)
    assert_matches_sql(result_df, customers_sql.CUSTOMER_SUMMARY, large_export)
    assert widest_stage() >= NUM_TASKS


@pytest.mark.parametrize("tile_size", [16, 512])
def test_task_count_scales_with_pair_count(spark, set_option, widest_stage, tile_size):
    set_option(TASK_ROWS_OPTION, 200)
    set_option("spark.sql.shuffle.partitions", 2)
    members = make_df(
        spark, "group item", [(group, item) for group in (1, 2) for item in range(100)]
    )
    pairs = find_overlapping_pairs(members, 2, tile_size=tile_size)
    expected = [(a, b, 2) for a in range(100) for b in range(a + 1, 100)]
    assert collect_sorted(pairs, "item_a", "item_b", "shared") == expected
    assert widest_stage() >= NUM_TASKS


def test_chunked_recommendations_match_unchunked(
    spark, large_export, widest_stage, monkeypatch
):
    shop = Export(spark, large_export)
    unchunked = recommendations.recommend(shop, shop.next_order_lines, 10)
    assert widest_stage() >= NUM_TASKS
    monkeypatch.setattr(recommendations, "_PRODUCTS_PER_PART", 20)
    monkeypatch.setattr(recommendations, "MAX_BROADCAST_KEYS", 100)
    spark.conf.set(TASK_ROWS_OPTION, 1_000_000)
    chunked = recommendations.recommend(shop, shop.next_order_lines, 10)
    exprs = ("user_id", "place", "product_id", "round(score, 9)", "is_hit")
    assert collect_sorted(chunked.rows.selectExpr(*exprs)) == collect_sorted(
        unchunked.rows.selectExpr(*exprs)
    )
    assert chunked.metrics == unchunked.metrics


def test_product_ranking_bounds_task_size(spark, lake, large_export, widest_stage):
    result_df = marts.gold_top_products(spark, large_export, lake)
    assert_matches_sql(result_df, marts_sql.TOP_PRODUCTS, large_export)
    assert widest_stage() >= NUM_TASKS


def test_first_top_products_request_bounds_task_size(
    spark, lake, large_export, widest_stage
):
    result_df = marts.serve_top_products(spark, large_export, lake)
    assert_matches_sql(result_df, marts_sql.BEST_PRODUCTS, large_export)
    assert widest_stage() >= NUM_TASKS


def test_top_products_by_department_bounds_task_size(
    spark, lake, large_export, widest_stage
):
    result_df = marts.serve_top_products_by_department(spark, large_export, lake)
    assert_matches_sql(result_df, marts_sql.BEST_PRODUCTS_OF_DEPARTMENT, large_export)
    assert widest_stage() >= NUM_TASKS


def test_swap_detection_bounds_task_size(spark, large_export, widest_stage):
    shop = Export(spark, large_export)
    catalogue = substitutes.get_current_catalogue(
        shop.products, shop.changes(PRODUCTS)
    ).dropna()
    swaps = collect_sorted(substitutes._find_swaps(shop, catalogue))
    assert swaps and widest_stage() >= 2 * NUM_TASKS
    spark.conf.set(TASK_ROWS_OPTION, 1_000_000)
    assert collect_sorted(substitutes._find_swaps(shop, catalogue)) == swaps


def test_reorder_flag_audit_bounds_task_size(spark, large_export, widest_stage):
    result_df = audits.reorder_flag_audit(spark, large_export)
    assert_matches_sql(result_df, audits_sql.WRONG_REORDER_FLAGS, large_export)
    assert widest_stage() >= NUM_TASKS


def test_build_department_profiles_bounds_task_size(spark, large_export, widest_stage):
    profiles = segments.build_department_profiles(Export(spark, large_export))
    expected_sql = """
        SELECT user_id, count(*) FROM source_order_lines
        JOIN source_orders USING (order_id) JOIN source_products USING (product_id)
        WHERE user_id IS NOT NULL AND department_id IS NOT NULL GROUP BY 1 ORDER BY 1"""
    assert collect_sorted(profiles, "user_id", "total_items") == fetch_rows(
        large_export, expected_sql
    )
    assert widest_stage() >= NUM_TASKS


def test_purchase_history_hot_key_adds_no_shuffle_for_other_keys(
    spark, short_stretches
):
    hot_key_orders = [(order, 0, order) for order in range(60)]
    other_orders = [(order, order, 1) for order in range(60, 560)]
    orders = make_df(
        spark, "order_id user_id order_number", hot_key_orders + other_orders
    )
    other_lines = [
        (order, product) for order, _, _ in other_orders for product in range(4)
    ]
    lines = make_df(
        spark, "order_id product_id", [(order, 0) for order in range(60)] + other_lines
    )
    history_df = purchase_history(orders, lines)
    single_purchases = [
        (user, product, 1, 1, 1, 0, 1, 1.0, 1) for user, product in other_lines
    ]
    assert collect_sorted(history_df) == [
        (0, 0, 60, 1, 60, 0, 60, 1.0, 60),
        *single_purchases,
    ]
    assert count_shuffled_rows(history_df) < 1.2 * len(other_lines)


def test_aisle_ranking_bounds_task_size(spark, lake, large_export, widest_stage):
    result_df = marts.gold_top_aisles(spark, large_export, lake)
    assert_matches_sql(result_df, marts_sql.TOP_AISLES, large_export)
    assert widest_stage() >= NUM_TASKS


def test_denormalized_lines_have_bounded_partition_size(spark, large_export):
    shop = Export(spark, large_export)
    lines = with_denormalized_lines(shop).lines
    assert (
        lines.count() == shop.lines.count()
        and lines.rdd.getNumPartitions() >= NUM_TASKS
    )


def test_log_compaction_bounds_task_size(spark, lake, large_export, widest_stage):
    spark.conf.set(
        TASK_ROWS_OPTION, Export(spark, large_export).messages(ORDER_LINES).count() // 3
    )
    result_df = history.bronze_compaction(spark, large_export, lake)
    assert_matches_sql(result_df, history_sql.COMPACTED_LINE_LOG, large_export)
    assert widest_stage() >= NUM_TASKS


@pytest.fixture
def ranked_totals(monkeypatch):
    """Record the minimum shuffle partition count in the plan of each aggregate being ranked."""
    partition_counts = []

    def materialize_spy(totals):
        partition_counts.append(min_shuffle_partitions(totals))
        return materialize(totals)

    monkeypatch.setattr("cartlake.operators.ranking.materialize", materialize_spy)
    return partition_counts


def test_customer_count_per_product_bounds_task_size(
    spark, lake, large_export, ranked_totals
):
    result_df = marts.serve_top_products(spark, large_export, lake)
    assert_matches_sql(result_df, marts_sql.BEST_PRODUCTS, large_export)
    assert min(ranked_totals) >= NUM_TASKS
    assert top_products(Export(spark, large_export)).sparkSession is spark


def test_sized_shuffles_preaggregate_hot_key_and_preserve_session_config(
    spark, set_option
):
    set_option(TASK_ROWS_OPTION, 100)
    set_option("spark.sql.shuffle.partitions", 2)
    set_option("spark.sql.session.timeZone", "Asia/Tokyo")
    hours = spark.range(0, 100 * NUM_TASKS, 1, 4).selectExpr(
        "hour(timestamp_seconds(id)) AS hour"
    )
    counts = with_sized_shuffles(hours.groupBy("hour").count(), 100 * NUM_TASKS)
    assert min_shuffle_partitions(counts) == NUM_TASKS
    assert (
        collect_sorted(counts) == [(9, 100 * NUM_TASKS)]
        and count_shuffled_rows(counts) == 4
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


@pytest.fixture
def written_tables(monkeypatch):
    """Record the minimum shuffle partition count in each write's plan, keyed by table name."""
    original_write = ParquetTable._write
    partition_counts = {}

    def write_spy(table, rows, after):
        partition_counts[table.name] = min_shuffle_partitions(rows)
        return original_write(table, rows, after)

    monkeypatch.setattr(ParquetTable, "_write", write_spy)
    return partition_counts


def test_product_rank_and_department_enrichment_bounds_task_size(
    spark, lake, large_export, written_tables
):
    result_df = marts.serve_top_products_by_department(spark, large_export, lake)
    assert_matches_sql(result_df, marts_sql.BEST_PRODUCTS_OF_DEPARTMENT, large_export)
    assert written_tables["gold.top_products_clean"] >= NUM_TASKS


def test_refresh_bounds_task_size_when_merging_and_aggregating_lines(
    spark, lake, large_export, ranked_totals, written_tables
):
    spark.conf.set(
        TASK_ROWS_OPTION, Export(spark, large_export).changes(ORDER_LINES).count() // 8
    )
    result_df = layers.layers_end_to_end(spark, large_export, lake)
    assert_matches_sql(result_df, layers_sql.LEADERBOARD_FROM_FEEDS, large_export)
    assert written_tables[f"silver.{ORDER_LINES.silver_name}"] >= 8
    assert written_tables["gold.average_basket_size_clean"] >= 4
    assert len(ranked_totals) == 3 and min(ranked_totals) >= 4
