"""Bronze and silver tests for batching, restarts and failures, plus end-to-end pipeline tests."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartlake import gold, refresh
from cartlake.jobs import layers
from cartlake.loading import write_snapshot
from cartlake.operators.changes import get_applicable_changes, get_latest_per_key
from cartlake.operators.envelopes import change_log
from cartlake.refresh import refresh_lake, bootstrap_cdc
from cartlake.scratch import remove_if_scratch
from cartlake.sources.export import Export
from cartlake.sources.feeds import (
    PARSE_TASKS_OPTION,
    FileFeed,
    KafkaFeed,
    from_kafka_records,
)
from cartlake.sources.lake import Lake
from cartlake.streaming.bronze import (
    compact_bronze,
    routed_feed,
    start_bronze,
    start_routing,
)
from cartlake.streaming.runner import await_all
from cartlake.streaming.silver import (
    add_columns,
    load_silver,
    merge_changes,
    restore_silver,
    start_silver,
)
from cartlake.tables import (
    AISLES,
    ALL_TABLES,
    DEPARTMENTS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Shop,
)
from tests.builders import (
    MESSAGE_COLUMNS,
    START_MS,
    Inbox,
    envelope,
    make_df,
    messages,
    collect_sorted,
    write_export,
)

STATE_COLUMNS = ["aisle_id", "aisle", "is_deleted"]


def aisle(op, after=None, before=None, **kwargs):
    return envelope(AISLES, op, after, before, **kwargs)


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path, AISLES)


def run_silver_stream(lake, inbox, **options):
    await_all(start_bronze(lake, inbox.spec, inbox.feed))
    await_all(
        start_silver(lake.with_settings(max_files_per_batch=1), inbox.spec, **options)
    )


def test_silver_orders_changes_by_version_not_arrival(spark, lake, inbox):
    inbox.deliver(
        aisle("r", (1, "a")),
        aisle("c", (2, "b"), at=100),
        aisle("u", (2, "b2"), at=200),
        aisle("c", (3, "c"), at=1100),
        aisle("c", (4, "d"), at=1200),
        aisle("c", (5, "e"), at=1300),
    )
    inbox.deliver(
        aisle("u", (3, "same second"), at=1900),
        aisle("u", (4, None), (4, "d"), at=3000),
        aisle("d", before=(5, None), at=4000),
        aisle("u", (6, "same millisecond"), at=5000, lsn=2),
        aisle("c", (6, "f"), at=5000, lsn=1),
        aisle("d", before=(1, None), at=6000),
        aisle("d", before=(7, None), at=6000),
    )
    inbox.deliver(
        aisle("c", (2, "b"), at=100),
        aisle("u", (5, "late"), at=3999),
        aisle("c", (1, "revived"), at=7000),
    )
    run_silver_stream(lake, inbox)
    silver_df = spark.table("silver.aisles_clean")
    assert collect_sorted(
        silver_df, *STATE_COLUMNS, F.unix_millis("updated_at") - START_MS
    ) == [
        (1, "revived", False, 7000),
        (2, "b2", False, 200),
        (3, "same second", False, 1900),
        (4, None, False, 3000),
        (5, None, True, 4000),
        (6, "same millisecond", False, 5000),
        (7, None, True, 6000),
    ]
    joined_df = silver_df.join(spark.table("bronze.aisles"), "_offset")
    assert joined_df.where("ingested_at = _ingested_at").count() == 7


changes = st.tuples(
    st.integers(0, 3),
    st.none() | st.integers(0, 2),
    st.none() | st.integers(0, 1),
    st.booleans(),
)


@settings(max_examples=6, deadline=None, database=None)
@given(st.lists(changes, min_size=12, max_size=30), st.randoms(use_true_random=False))
def test_silver_is_invariant_to_order_duplicates_and_batching(spark, events, rng):
    payloads, latest_by_key = [], {}
    for offset, (key, event_ms, lsn, is_delete) in enumerate(events):
        payloads.append(
            aisle("d" if is_delete else "u", (key, str(offset)), at=event_ms, lsn=lsn)
        )
        version = (
            -1 if event_ms is None else event_ms,
            -1 if lsn is None else lsn,
            offset,
            is_delete,
        )
        latest_by_key[key] = max(latest_by_key.get(key, version), version)
    message_rows = messages(AISLES, payloads) * 2
    rng.shuffle(message_rows)

    lake = Lake.scratch(spark)
    split_index = rng.randrange(len(message_rows))
    for batch in (message_rows[:split_index], message_rows[split_index:]):
        log_df = change_log(make_df(spark, MESSAGE_COLUMNS, batch), AISLES)
        merge_changes(lake, AISLES, get_applicable_changes(log_df, AISLES))
    expected = [
        (key, str(version[2]), version[3])
        for key, version in sorted(latest_by_key.items())
    ]
    assert collect_sorted(lake.silver_rows(AISLES), *STATE_COLUMNS) == expected


def test_batch_without_valid_changes_does_not_create_silver_table(lake, inbox):
    # The truncated JSON payload is synthetic test data.
    inbox.deliver(None, "{oops", aisle("c", (None, "no key")))
    run_silver_stream(lake, inbox)
    assert lake.bronze(AISLES).read().count() == 3 and not lake.silver(AISLES).exists()


def test_silver_keeps_product_with_null_aisle(lake, tmp_path):
    inbox = Inbox(tmp_path, PRODUCTS)
    inbox.deliver(envelope(PRODUCTS, "c", (1, "loose", None, None)))
    run_silver_stream(lake, inbox)
    assert collect_sorted(lake.shop().products) == [(1, "loose", None, None)]


def test_silver_can_start_before_bronze_and_after_bulk_load(spark, lake, inbox):
    bulk_df = make_df(spark, AISLES.columns, [(1, "loaded"), (2, "loaded")])
    load_silver(lake, AISLES, bulk_df)
    await_all(start_silver(lake, AISLES))
    inbox.deliver(aisle("u", (1, "undated"), at=None, lsn=None))
    run_silver_stream(lake, inbox)
    load_silver(lake, AISLES, bulk_df)
    assert collect_sorted(lake.shop().aisles) == [(1, "undated"), (2, "loaded")]


def test_restart_replays_only_uncommitted_batch_and_is_idempotent(lake, inbox):
    batch_ids = []

    def fail_on_second_batch(batch_id):
        batch_ids.append(batch_id)
        assert len(batch_ids) != 2

    inbox.deliver(aisle("c", (1, "a")))
    inbox.deliver(aisle("u", (1, "b"), at=1), aisle("c", (2, "c")))
    with pytest.raises(StreamingQueryException):
        run_silver_stream(lake, inbox, after_batch=fail_on_second_batch)
    rows_before_restart = collect_sorted(lake.silver_rows(AISLES))
    run_silver_stream(lake, inbox, after_batch=fail_on_second_batch)
    assert (
        len(batch_ids) == 3
        and batch_ids[0] != batch_ids[1] == batch_ids[2]
        and "None" not in batch_ids[0]
    )
    assert collect_sorted(lake.silver_rows(AISLES)) == rows_before_restart
    assert collect_sorted(lake.shop().aisles) == [(1, "b"), (2, "c")]


def test_streams_with_processing_time_trigger_keep_running(spark, lake, inbox):
    lake = lake.with_settings(trigger="100 milliseconds")
    queries = [start_bronze(lake, AISLES, inbox.feed), start_silver(lake, AISLES)]
    try:
        for aisle_id in (1, 2):
            inbox.deliver(aisle("c", (aisle_id, "a")))
            for query in queries:
                query.processAllAvailable()
            assert spark.table("silver.aisles_clean").count() == aisle_id
    finally:
        for query in queries:
            query.stop()


def test_uncommitted_bronze_files_are_not_visible(spark, lake, inbox):
    bronze = lake.bronze(AISLES)
    await_all(start_silver(lake, AISLES))
    make_df(spark, AISLES.columns, [(9, "uncommitted")]).write.mode("append").parquet(
        bronze.path
    )
    assert bronze.read().isEmpty()
    inbox.deliver(aisle("c", (1, "a")))
    run_silver_stream(lake, inbox)
    for table_name in ("bronze.aisles", "silver.aisles_clean"):
        assert collect_sorted(spark.table(table_name), "aisle") == [("a",)]


def test_added_columns_are_backfilled_and_populated_for_new_changes(spark, lake, inbox):
    inbox.deliver(aisle("u", (1, "a"), at=9, floor=2), aisle("c", (1, "a"), floor=1))
    run_silver_stream(lake, inbox)
    add_columns(lake, AISLES, {"floor": "int"})
    inbox.deliver(aisle("c", (2, "b"), floor=3), aisle("c", (3, "c")))
    batch_ids = []
    run_silver_stream(lake, inbox, after_batch=batch_ids.append)
    rows = collect_sorted(spark.table("silver.aisles_clean"), "aisle", "floor")
    assert rows == [("a", 2), ("b", 3), ("c", None)] and len(batch_ids) == 1


@pytest.mark.parametrize(
    "start_from, first_offset",
    [("latest", 4), ('{"0": 1}', 1), ("2025-03-02T00:00:00.002", 2)],
)
def test_start_position_applies_only_to_first_run(
    lake, inbox, start_from, first_offset
):
    for start_position in (start_from, "earliest", "latest"):
        inbox.deliver(*[None] * 4)
        await_all(
            start_bronze(
                lake, AISLES, FileFeed(inbox.feed.path, start_from=start_position)
            )
        )
    assert collect_sorted(lake.bronze(AISLES).read(), "_offset") == [
        (n,) for n in range(first_offset, 12)
    ]


def test_kafka_options_and_column_mapping(spark):
    assert KafkaFeed("host:1", ["a", "b"], max_offsets_per_batch=5).options() == {
        "kafka.bootstrap.servers": "host:1",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    starting_offsets = KafkaFeed("host:1", ["a"], '{"0": 7}').options()[
        "startingOffsets"
    ]
    assert json.loads(starting_offsets) == {"a": {"0": 7}}
    assert KafkaFeed("host:1", ["a"], "2025-03-02").options()[
        "startingTimestamp"
    ] == str(START_MS)
    messages_df = make_df(spark, MESSAGE_COLUMNS, messages(AISLES, ["{}"]))
    kafka_df = messages_df.toDF(
        *(name.removeprefix("msg_") for name in messages_df.columns)
    )
    assert collect_sorted(
        from_kafka_records(kafka_df), *messages_df.columns
    ) == collect_sorted(messages_df)


def test_routing_resumes_and_feeds_bronze(spark, lake, inbox):
    for offset in (0, 1):
        multi_topic_rows = [
            messages(spec, [aisle("c", (offset, "a"))], offset)[0]
            for spec in ALL_TABLES
        ]
        inbox.deliver_rows(multi_topic_rows)
        await_all(start_routing(lake, inbox.feed, ["aisles", "departments"]))
        await_all(start_bronze(lake, AISLES, routed_feed(lake, "aisles")))
    topic_counts = dict(
        routed_feed(lake).read(spark).groupBy("topic").count().collect()
    )
    assert topic_counts == {"shop.source.aisles": 2, "shop.source.departments": 2}
    assert collect_sorted(lake.bronze(AISLES).read(), "aisle_id") == [(0,), (1,)]


@pytest.mark.parametrize("tasks", [0, 4])
def test_silver_job_processes_backlog_in_multiple_batches(
    spark, lake, small_export, set_option, tasks
):
    set_option(PARSE_TASKS_OPTION, tasks)
    layers.silver_departments(spark, small_export, lake)
    assert lake.silver(DEPARTMENTS).versions.latest().number == layers.BACKLOG_BATCHES


def test_large_single_file_is_batched_like_small_file(spark, lake, tmp_path):
    rng = random.Random(3)
    payloads = (aisle("c", (n, rng.randbytes(800).hex())) for n in range(10_000))
    export = write_export(
        tmp_path / "export", aisle_messages=messages(AISLES, payloads)
    )
    assert (tmp_path / "export/aisle_messages.parquet").stat().st_size > 15_000_000
    assert layers.silver_aisles(spark, export, lake).count() == 10_000
    assert lake.silver(AISLES).versions.latest().number == layers.BACKLOG_BATCHES


def get_bronze_batch_sizes(lake):
    return [
        n
        for _, n in collect_sorted(
            lake.bronze(AISLES).read().groupBy("_ingested_at").count()
        )
    ]


def test_max_offsets_per_batch_splits_single_file_and_applies_after_restart(
    lake, inbox
):
    def run(**limits):
        await_all(start_bronze(lake, AISLES, FileFeed(inbox.feed.path, **limits)))

    inbox.deliver(*[None] * 25)
    run(max_offsets_per_batch=10, rows_per_file=5)
    inbox.deliver(*[None] * 12)
    run(max_offsets_per_batch=10)
    assert (
        get_bronze_batch_sizes(lake)[:3] == [10, 10, 5]
        and max(get_bronze_batch_sizes(lake)) == 10
    )
    inbox.deliver(*[None] * 20)
    run()
    assert collect_sorted(lake.bronze(AISLES).read(), "_offset") == [
        (n,) for n in range(57)
    ]
    with pytest.raises(ValueError, match="over 4 messages"):
        run(max_offsets_per_batch=4)


def test_max_offsets_per_batch_applies_with_processing_time_trigger(spark, lake, inbox):
    feed = FileFeed(inbox.feed.path, max_offsets_per_batch=2)
    query = start_bronze(lake.with_settings(trigger="100 milliseconds"), AISLES, feed)
    try:
        inbox.deliver(*[None] * 4)
        query.processAllAvailable()
    finally:
        query.stop()
    assert get_bronze_batch_sizes(lake) == [2, 2] and not spark.streams.active


def test_compaction_preserves_silver_state_and_is_idempotent(spark, lake, odd_export):
    log_df = layers.ingest(Export(spark, odd_export), lake, ORDER_LINES)
    retention_cutoff_ms = START_MS + 10**9
    compacted_df = compact_bronze(lake, ORDER_LINES, retention_cutoff_ms)
    assert (
        compacted_df.count() < log_df.count() and log_df.columns == compacted_df.columns
    )
    restore_silver(lake, ORDER_LINES)
    expected_df = get_latest_per_key(
        get_applicable_changes(log_df, ORDER_LINES), ORDER_LINES.key
    )
    assert collect_sorted(lake.silver_rows(ORDER_LINES)) == collect_sorted(expected_df)
    assert collect_sorted(
        compact_bronze(lake, ORDER_LINES, retention_cutoff_ms)
    ) == collect_sorted(compacted_df)


def test_compaction_shrinks_log_and_streams_resume_after_file_cleanup(spark, inbox):
    lake = Lake.scratch(spark)
    inbox.deliver(aisle("c", (1, "a")), aisle("u", (1, "b"), at=1), None)
    run_silver_stream(lake, inbox)
    inbox.deliver(aisle("c", (2, "not in silver yet")))
    await_all(start_bronze(lake, AISLES, inbox.feed))

    with pytest.raises(Exception, match="lost on purpose"):
        lake.bronze(AISLES).rewrite(
            lambda df: df.where(F.raise_error("lost on purpose").isNull())
        )
    assert (
        spark.table("bronze.aisles").count() == lake.bronze(AISLES).read().count() == 4
    )

    compact_bronze(lake, AISLES, START_MS + 10**9)
    unused_folders = lake.unused_folders(keep_versions=1)
    assert sum("_batch_ms=" in folder for folder in unused_folders) == 2
    assert not remove_if_scratch(spark, unused_folders)
    inbox.deliver(aisle("c", (3, "later")))
    run_silver_stream(lake, inbox)
    assert collect_sorted(spark.table("bronze.aisles"), "_offset") == [(1,), (3,), (4,)]
    assert collect_sorted(lake.shop().aisles) == [
        (1, "b"),
        (2, "not in silver yet"),
        (3, "later"),
    ]


def test_cdc_from_offset_zero_after_snapshot_has_no_data_loss(spark, lake, inbox):
    source = Shop(
        lambda spec: make_df(spark, AISLES.columns, [(1, "a"), (2, "b")]).coalesce(1)
    )
    inbox.deliver(
        aisle("u", (1, "same instant"), lsn=None), aisle("c", (3, "new"), at=5)
    )
    for _ in range(2):
        bootstrap_cdc(lake, source, START_MS, {AISLES: inbox.feed})
    expected = [(1, "same instant"), (2, "b"), (3, "new")]
    assert collect_sorted(lake.shop().aisles) == expected and get_bronze_batch_sizes(
        lake
    ) == [2, 2]

    assert compact_bronze(lake, AISLES, START_MS).count() == 4
    restored_lake = lake.with_settings(silver_path=lake.path("state", "restored"))
    restore_silver(restored_lake, AISLES)
    assert collect_sorted(restored_lake.shop().aisles) == expected

    write_snapshot(lake, source, START_MS + 9, [AISLES])
    bootstrap_cdc(lake, source, START_MS, {AISLES: inbox.feed})
    assert compact_bronze(lake, AISLES, START_MS).count() == 6
    lake.fold_tables()
    assert collect_sorted(lake.shop().aisles) == [(1, "a"), (2, "b"), (3, "new")]


def test_invalid_silver_path_raises_and_leaves_gold_unchanged(spark, lake, odd_export):
    feeds = {ORDERS: Export(spark, odd_export).feed(ORDERS)}
    refresh.run_incremental_load(lake, feeds)
    gold.publish_marts(lake, lake.shop(), [gold.DEMAND_BY_TIME])
    published_rows = collect_sorted(spark.table("gold.order_demand_by_time"))

    misconfigured_lake = lake.with_settings(silver_path=f"{lake.settings.root}/sliver")
    with pytest.raises(FileNotFoundError, match="sliver"):
        gold.publish_marts(
            misconfigured_lake, misconfigured_lake.shop(), [gold.DEMAND_BY_TIME]
        )
    with pytest.raises(FileNotFoundError, match="sliver"):
        refresh.run_incremental_load(misconfigured_lake, feeds)
    assert (
        collect_sorted(spark.table("gold.order_demand_by_time")) == published_rows != []
    )


def test_end_to_end_snapshot_load_matches_marts_built_from_source(
    spark, lake, odd_export
):
    source = Export(spark, odd_export)
    snapshot = write_snapshot(lake, source, START_MS)
    feeds = {
        spec: FileFeed(snapshot.path, [f"shop.source.{spec.name}"])
        for spec in ALL_TABLES
    }
    for _ in range(2):
        refresh_lake(lake, feeds)
    for spec in ALL_TABLES:
        bronze_df = spark.table(f"bronze.{spec.name}")
        assert collect_sorted(bronze_df, *spec.columns) == collect_sorted(
            source.table(spec)
        )
        assert lake.silver(spec).versions.latest().number == 1
    for mart in gold.ALL_MARTS:
        published_df = spark.table(f"gold.{mart.name}")
        assert published_df.columns[-1] == "gold_created_at"
        assert collect_sorted(published_df.drop("gold_created_at")) == collect_sorted(
            mart.build(source)
        )
