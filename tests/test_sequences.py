import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlake.operators import sequences
from cartlake.operators.ranking import with_dense_rank
from cartlake.operators.sequences import (
    CHUNK_ROWS_OPTION,
    ChunkedWindow,
    running_row_number,
    with_running_aggregates,
)
from cartlake.scratch import materialize
from tests.builders import make_df, physical_plan, collect_sorted


@pytest.fixture(scope="module")
def events(spark):
    """Build events with two hot keys (one null) and many ties and nulls in the first sort key."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([1, 1, None, rng.randrange(2, 60)]),
            rng.choice([None, -4, 7, 7, 7, rng.randrange(50)]),
            serial,
            rng.choice([None, rng.randrange(-9, 9)]),
        )
        for serial in range(900)
    ]
    return materialize(make_df(spark, "key step serial value", rows))


@pytest.mark.parametrize("key", [["key"], []])
@pytest.mark.parametrize("stretch_rows", [1, 20, 10**6])
def test_running_aggregates_match_native_window(set_option, events, key, stretch_rows):
    set_option(CHUNK_ROWS_OPTION, stretch_rows)
    actual_df = with_running_aggregates(
        events,
        key,
        ["step", "serial"],
        place=running_row_number(),
        total=sequences.running_total("value"),
        first=sequences.running_first("serial"),
        peak=sequences.preceding_max("value"),
        before=sequences.previous_row("value"),
    )
    window = Window.partitionBy(*key).orderBy("step", "serial")
    expected_df = events.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.first("serial").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lag(F.struct("value")).over(window),
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_chunk_boundaries_sampled_from_other_rows_give_same_result(
    short_stretches, events
):
    subset_df = events.where("serial % 17 = 0")
    actual_df = ChunkedWindow(events, ["key"], ["serial"]).scan(
        subset_df, place=running_row_number()
    )
    expected_df = subset_df.select(
        "*", F.row_number().over(Window.partitionBy("key").orderBy("serial"))
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_single_hot_key_is_distributed_across_partitions(spark, set_option):
    set_option(CHUNK_ROWS_OPTION, 2)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(40_000).selectExpr("id DIV 40000 AS key", "id")
    numbered_df = with_running_aggregates(
        skewed_df, ["key"], ["id"], place=running_row_number()
    )
    partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.expr("count_if(place != id + 1)")
    )
    assert all(
        size < 8_000 and mismatches == 0
        for _, size, mismatches in partition_stats_df.collect()
    )


def test_plan_without_hot_keys_has_one_shuffle_and_no_join(events):
    plan = physical_plan(
        with_running_aggregates(events, ["key"], ["serial"], place=running_row_number())
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_dense_rank_ranks_ties_equally_and_nulls_last(short_stretches, events):
    window = Window.orderBy(F.desc_nulls_last("step"), F.desc_nulls_last("value"))
    expected_df = events.select("*", F.dense_rank().over(window))
    assert collect_sorted(
        with_dense_rank(events, ["step", "value"], "rank")
    ) == collect_sorted(expected_df)
