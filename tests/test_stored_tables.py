from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cartlake.operators.changes import VERSION_COLUMNS
from cartlake.scratch import get_checkpoint_folder
from cartlake.settings import Settings
from cartlake.sources.lake import Lake
from cartlake.sources.stored import MergeTable, merge_conditions
from cartlake.sources.versions import VersionLog
from tests.builders import make_df, physical_plan, count_shuffled_rows, collect_sorted


def failing(rows):
    return rows.withColumn("value", F.raise_error("lost on purpose").cast("bigint"))


def test_replace_overwrites_data_and_schema_without_affecting_open_readers(spark, lake):
    table = lake.table("gold", "example")
    snapshot_df = table.replace(make_df(spark, "key value", [(1, 2)]))
    table.replace(make_df(spark, "key value", [(3, 4)]))
    assert collect_sorted(spark.table("gold.example")) == [(3, 4)]
    table.replace(make_df(spark, "other", [(5,)]))
    assert spark.table("gold.example").first().asDict() == {"other": 5}
    assert collect_sorted(snapshot_df) == [(1, 2)]


def test_failed_writes_leave_table_unchanged(spark, lake):
    table = lake.keyed("silver", "example", ["key"])
    table.replace(make_df(spark, "key value", [(1, 2)]))
    changes = make_df(spark, "key value", [(1, 3)])
    for write in (
        lambda: table.replace(failing(changes)),
        lambda: table.update(changes, failing),
    ):
        with pytest.raises(Exception, match="lost on purpose"):
            write()
        assert (
            collect_sorted(table.read())
            == collect_sorted(spark.table("silver.example"))
            == [(1, 2)]
        )


def test_upsert_writes_only_changes_without_shuffling_existing_rows(
    spark, lake, set_option
):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    table = lake.keyed("silver", "example", ["key"])
    base_files = table.replace(
        spark.range(500_000).selectExpr("id * 9973 AS key", "0 AS age")
    ).inputFiles()
    table.upsert(
        spark.range(1000).selectExpr("id * 500 * 9973 AS key", "1 AS age"), ["age"]
    )

    new_files = set(table.read().inputFiles()) - set(base_files)
    assert spark.read.parquet(*new_files).count() == 1000
    for df in (table.read(), spark.table("silver.example")):
        totals = df.selectExpr("count(*)", "sum(age)")
        assert (
            collect_sorted(totals) == [(500_000, 1000)]
            and count_shuffled_rows(totals) < 2100
        )


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, lake):
    table = lake.keyed("silver", "example", ["key"])
    for batch in ([(1, 0, 5), (2, 0, 5)], [(1, 1, 4), (3, 1, 1)], [(2, 2, 6)]):
        table.upsert(make_df(spark, "key value age", batch), ["age"])
    lake.fold_tables()
    expected = [(1, 0, 5), (2, 2, 6), (3, 1, 1)]
    assert collect_sorted(spark.read.parquet(*table.read().inputFiles())) == expected
    assert collect_sorted(spark.table("silver.example")) == expected
    assert "Join" not in physical_plan(table.read())
    assert len(table.unused_folders(keep_versions=1)) == 3 and not table.unused_folders(
        2
    )


def test_compaction_preserves_concurrent_upserts(spark, lake, monkeypatch):
    table, concurrent_writer = (
        lake.keyed("state", "example", ["key"]) for _ in range(2)
    )
    for version in (0, 1):
        concurrent_writer.upsert(
            make_df(spark, "key age", [(1, version), (2, version)]), ["age"]
        )

    def write_with_concurrent_upsert(rows, after, original_write=table._write):
        concurrent_writer.upsert(make_df(spark, "key age", [(2, 2)]), ["age"])
        return original_write(rows, after)

    monkeypatch.setattr(table, "_write", write_with_concurrent_upsert)
    table.fold()
    assert (
        collect_sorted(table.read()) == [(1, 1), (2, 2)]
        and len(table.versions.latest().folders) == 2
    )


def test_upsert_keeps_existing_row_unless_change_is_newer(spark, lake):
    table = lake.keyed("state", "example", ["key"])
    table.upsert(
        make_df(spark, "key value age", [(1, 0, 5), (2, 0, 5), (None, 0, None)]),
        ["age"],
    )
    table.upsert(
        make_df(spark, "key value age", [(1, 1, 4), (2, 1, 5), (None, 1, 0)]), ["age"]
    )
    assert collect_sorted(table.read(), "key", "value") == [(None, 1), (1, 0), (2, 0)]


@pytest.mark.parametrize("by_version", [True, False])
def test_small_changes_are_compacted_without_rewriting_base(
    spark, lake, monkeypatch, by_version
):
    monkeypatch.setattr("cartlake.sources.keyed.MAX_CHANGE_FOLDERS", 2)
    table = lake.keyed("state", "example", ["key"])
    expected = {}
    for version, key in enumerate([1, None, 1, 2, None, 3]):
        df = make_df(spark, "key age", [(key, version)])
        table.upsert(df, ["age"]) if by_version else table.put(df, df.select("key"))
        expected[key] = version
    base_folder, *change_folders = table.versions.latest().folders
    assert (
        dict(collect_sorted(table.read())) == expected
        and base_folder.startswith("v1-")
        and len(change_folders) <= 2
    )
    lookup_keys = make_df(spark, "key", [(None,), (1,), (7,)])
    assert collect_sorted(table.matching(lookup_keys, "key bigint, age bigint")) == [
        (None, 4),
        (1, 2),
    ]


def test_put_with_empty_dataframe_deletes_group_rows(spark, lake):
    table = lake.keyed("gold", "example", ["a", "b"])
    df = make_df(spark, "a b", [(1, 1), (1, 2)])
    table.put(df)
    table.put(df.limit(0), groups=df.select("a"))
    assert table.read().isEmpty() and spark.table("gold.example").isEmpty()
    assert spark.table("gold.example").columns == ["a", "b"]


def test_version_log_rejects_conflicting_commit(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    for version_number in range(12):
        read_version = log.latest()
        assert read_version.number == version_number
        log.publish(read_version, ["first"])
    with pytest.raises(FileExistsError):
        log.publish(read_version, ["second"])
    assert log.latest().folders == ["first"]


def test_paths_support_spaces_and_quotes(spark, tmp_path):
    lake = Lake(spark, Settings(root=str(tmp_path / "the shop's lake")))
    df = spark.range(2)
    lake.table("gold", "example").replace(df)
    lake.keyed("silver", "example", ["id"]).put(df)
    lake.register_tables()
    assert (
        spark.table("gold.example").count()
        == spark.table("silver.example").count()
        == 2
    )


def test_replace_does_not_drop_managed_table_with_same_name(spark, lake):
    table = lake.table("gold", "owned_elsewhere")
    spark.range(3).write.saveAsTable("gold.owned_elsewhere")
    with pytest.raises(ValueError, match="managed"):
        table.replace(spark.range(1))
    assert spark.table("gold.owned_elsewhere").count() == 3


def test_merge_table_is_created_on_first_non_empty_upsert(spark, lake):
    lake.create_namespaces()
    table = MergeTable(
        spark, lake.path("silver", "in_orc"), "silver.in_orc", "orc", ["id"]
    )
    table.upsert(spark.range(0), ["id"])
    assert not table.exists() and table.read(if_missing="id bigint").isEmpty()
    table.upsert(spark.range(2), ["id"])
    assert collect_sorted(table.read()) == [(0,), (1,)]

    spark.sql("DROP TABLE silver.in_orc")
    assert table.exists()
    table.register()
    assert collect_sorted(spark.table("silver.in_orc")) == [(0,), (1,)]


def test_merge_condition_orders_versions_with_nulls_first(spark):
    versions = [
        (None,) * 4,
        (None, 9, 0, 0),
        (1, None, 5, 0),
        (1, 2, 3, 0),
        (1, 2, 3, 1),
    ]
    ranked_rows = [(rank, 1, *version) for rank, version in enumerate(versions)]
    df = make_df(spark, f"age key {' '.join(VERSION_COLUMNS)}", ranked_rows)
    keys_match, is_newer = merge_conditions(
        "stored", "incoming", ["key"], VERSION_COLUMNS
    )
    matched_df = (
        df.alias("stored").join(df.alias("incoming"), keys_match).where(is_newer)
    )
    expected = [(old, new) for old in range(5) for new in range(old + 1, 5)]
    assert collect_sorted(matched_df, "stored.age", "incoming.age") == expected


def test_intermediate_results_use_configured_checkpoint_folder(spark):
    assert get_checkpoint_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert Lake.scratch(spark).settings.root.startswith(get_checkpoint_folder(spark))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
