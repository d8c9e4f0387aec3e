"""Test the jobs' physical plans when no table is small enough to broadcast."""

import re

import pytest

from cartlake.jobs import audits, customers, loads, sales
from cartlake.operators.changes import get_latest_per_key
from cartlake.operators.joins import join_group_aggregates
from cartlake.plans import marts
from cartlake.sources.export import Export
from cartlake.sources.feeds import PARSE_TASKS_OPTION
from cartlake.tables import ORDERS
from tests.builders import physical_plan, write_export


@pytest.fixture(scope="module")
def skewed_export(spark, tmp_path_factory):
    """Write an export where product 1 has half the lines and customer 1 two thirds of orders."""
    export_dir = tmp_path_factory.mktemp("skewed")
    ids_df = spark.range(2, 30_000, numPartitions=8)
    ids_df.selectExpr(
        "id AS order_id",
        "explode(array(1, id)) AS product_id",
        "id AS add_to_cart_order",
        "0 AS reordered",
    ).write.parquet(f"{export_dir}/source_order_lines.parquet")
    ids_df.selectExpr(
        "id AS order_id", "IF(id % 3 > 0, 1, id) AS user_id", "INT(id) AS order_number"
    ).write.parquet(f"{export_dir}/source_orders.parquet")
    ids_df.selectExpr("id - 1 AS product_id", "id % 9 AS department_id").write.parquet(
        f"{export_dir}/source_products.parquet"
    )
    return write_export(export_dir)


@pytest.fixture
def large_cluster(set_option):
    """Use Spark's default optimizer rules, with size thresholds scaled down for the test data."""
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    set_option("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    set_option("spark.sql.shuffle.partitions", 32)


def get_executed_plan(df):
    df.collect()
    return physical_plan(df)


@pytest.mark.parametrize(
    "job",
    [
        sales.order_lines_enriched,
        sales.sales_rollup,
        sales.department_demand_by_time,
        audits.reorder_flag_audit,
        audits.silver_orphan_lines,
    ],
    ids=lambda job: job.__name__,
)
def test_skewed_join_partition_is_split(
    spark, skewed_export, large_cluster, monkeypatch, job
):
    monkeypatch.setattr(
        "cartlake.sources.stored.ParquetTable.replace", lambda table, df: df
    )
    plan = get_executed_plan(job(spark, skewed_export))
    assert "skew=true" in plan and "BroadcastExchange" not in plan


def test_join_group_aggregates_splits_skewed_partition(
    spark, skewed_export, large_cluster
):
    lines_df = Export(spark, skewed_export).lines
    joined_df = join_group_aggregates(
        lines_df, lines_df.groupBy("product_id").count(), ["product_id"]
    )
    assert "skew=true" in get_executed_plan(joined_df)


def test_latest_per_key_applies_partial_group_limit_before_shuffle(spark, odd_export):
    plan = physical_plan(
        get_latest_per_key(Export(spark, odd_export).changes(ORDERS), ORDERS.key)
    )
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    "plan_of",
    [
        lambda shop: marts.category_totals(shop, ["aisle_id", "department_id"]),
        marts.basket_size,
        marts.demand_by_time,
    ],
)
def test_marts_prune_unused_columns_and_avoid_expand(spark, odd_export, plan_of):
    plan = physical_plan(plan_of(Export(spark, odd_export)))
    assert not re.search("Expand|product_name|eval_set|add_to_cart_order", plan)


def test_filters_are_pushed_down_to_scan(spark, odd_export):
    plan = physical_plan(customers.customer_summary(spark, odd_export))
    assert "PushedFilters: [IsNotNull(user_id)]" in plan


def test_rollup_levels_share_two_order_line_scans(spark, odd_export, large_cluster):
    plan = physical_plan(sales.sales_rollup(spark, odd_export))
    assert plan.count("FileScan") == 5 and plan.count("Exchange") <= 12


def test_marts_reuse_denormalized_lines_without_rejoining(spark, odd_export):
    shop = marts.with_denormalized_lines(Export(spark, odd_export))
    for mart_df in (
        marts.category_totals(shop, ["department_id"]),
        marts.basket_size(shop),
    ):
        assert not re.search("Join|FileScan", physical_plan(mart_df))


def test_messages_are_repartitioned_only_for_parsing(
    spark, lake, odd_export, set_option
):
    set_option(PARSE_TASKS_OPTION, 4)
    assert "Exchange" in physical_plan(Export(spark, odd_export).change_log(ORDERS))
    assert "Exchange" not in physical_plan(loads.cdc_snapshot(spark, odd_export, lake))
