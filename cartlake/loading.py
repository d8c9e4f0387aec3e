"""Bulk-load CSV records into the source tables, and export those tables as snapshot messages.

`records` has the columns `file_name`, `record_no` and `record_text`. Record 1 of each file is
its header, and fields are mapped to columns by position.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.csv_fields import field_text, split_record, try_cast_field
from cartlake.functions.nulls import all_not_null
from cartlake.operators.envelopes import build_snapshot_messages
from cartlake.operators.frames import create_empty_df
from cartlake.operators.joins import join_group_aggregates
from cartlake.scratch import materialize
from cartlake.session import run_concurrently
from cartlake.sources.feeds import FileFeed
from cartlake.sources.files import PARQUET_COMPRESSION_OPTIONS
from cartlake.sources.lake import Lake
from cartlake.tables import ALL_TABLES, Shop, TableSpec, to_ddl

LOAD_REPORT_SCHEMA = (
    "table_name string, records bigint, bad_records bigint, repeated_keys bigint,"
    " status string, rows_after bigint"
)


class LoadReport(NamedTuple):
    table_name: str
    records: int
    bad_records: int
    repeated_keys: int
    status: str
    rows_after: int


def parse_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse non-header records into the table's typed columns plus `fault` (null if valid)."""
    fields = split_record(F.col("record_text"), len(spec.columns))
    parsed = records.where("record_no != 1").select(
        "file_name",
        "record_no",
        "record_text",
        F.transform(fields, field_text).alias("texts"),
    )
    typed_columns, cast_failed = {}, F.lit(False)
    for index, (name, sql_type) in enumerate(spec.columns.items()):
        text = F.col("texts")[index]
        typed_columns[name] = try_cast_field(text, sql_type)
        cast_failed |= text.isNotNull() & F.isnull(name)
    error_reason = (
        F.when(F.isnull("texts") | ~F.is_valid_utf8("record_text"), "malformed")
        .when(cast_failed, "bad_value")
        .when(~all_not_null(*spec.key), "null_key")
    )
    return (
        parsed.withColumns(typed_columns)
        .withColumn("fault", error_reason)
        .drop("texts")
    )


def load_table(lake: Lake, spec: TableSpec, records: DataFrame) -> LoadReport:
    """Atomically overwrite a source table with `records`.

    Any invalid record or duplicate key, or an input with no files, rejects the load and keeps the
    existing rows. In that case a table that does not exist yet is created empty.
    """
    table = lake.source(spec)
    parsed = materialize(parse_records(records, spec).select(*spec.columns, "fault"))
    key_counts = parsed.groupBy(*spec.key).agg(
        F.count("*").alias("records"), F.count("fault").alias("bad")
    )
    total, bad_count, duplicate_key_count = key_counts.selectExpr(
        "coalesce(sum(records), 0)",
        "coalesce(sum(bad), 0)",
        "count_if(records - bad > 1)",
    ).first()

    if not (bad_count or duplicate_key_count) and (total or not records.isEmpty()):
        table.replace(parsed.drop("fault"))
        return LoadReport(
            spec.name, total, bad_count, duplicate_key_count, "loaded", total
        )
    if not table.exists():
        table.replace(create_empty_df(lake.spark, to_ddl(spec.columns)))
    return LoadReport(
        spec.name,
        total,
        bad_count,
        duplicate_key_count,
        "rejected",
        table.read().count(),
    )


def load_with_quarantine(lake: Lake, spec: TableSpec, records: DataFrame) -> DataFrame:
    """Overwrite a source table with the valid records, and its quarantine table with the rest.

    Valid records are deduplicated by key, keeping the first by file name and record number.
    Returns every record with its `status` and, if it was loaded, its values.
    """
    parsed = materialize(parse_records(records, spec))
    position = F.struct("file_name", "record_no")
    duplicate_keys = (
        parsed.where("fault IS NULL")
        .groupBy(*spec.key)
        .agg(F.min(position).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    status = F.coalesce(
        "fault", F.when(position > F.col("first"), "repeated_key"), F.lit("loaded")
    )
    joined = join_group_aggregates(parsed, duplicate_keys, spec.key, "left")
    classified = materialize(joined.withColumn("status", status))

    is_loaded = F.col("status") == "loaded"
    quarantined = classified.where(~is_loaded).selectExpr(
        "file_name",
        "record_no",
        "make_valid_utf8(record_text) AS record_text",
        "status AS reason",
    )
    lake.table("quarantine", spec.name).replace(quarantined)
    lake.source(spec).replace(classified.where(is_loaded).select(*spec.columns))
    values = (F.when(is_loaded, F.col(name)).alias(name) for name in spec.columns)
    return classified.select("file_name", "record_no", "status", *values)


def write_snapshot(
    lake: Lake,
    shop: Shop,
    taken_at_ms: int,
    specs: Sequence[TableSpec] = ALL_TABLES,
    db_schema: str = "source",
) -> FileFeed:
    """Write every row as a snapshot message, in one folder per topic, for bronze ingestion.

    Each topic is written separately, because a partitioned write would first sort all messages.
    """
    prefix = lake.settings.topic_prefix
    snapshots = lake.snapshots()
    latest = snapshots.latest()
    folder = snapshots.new_folder(latest)
    tables = {spec: shop.table(spec) for spec in specs}

    def write_topic(spec: TableSpec) -> None:
        messages = build_snapshot_messages(
            tables[spec], spec, taken_at_ms, prefix, db_schema, latest.number
        )
        options = {
            "maxRecordsPerFile": lake.settings.rows_per_file,
            **PARQUET_COMPRESSION_OPTIONS,
        }
        writer = messages.drop("topic").write.options(**options)
        writer.parquet(f"{snapshots.path}/{folder}/topic={prefix}{spec.name}")

    run_concurrently(lake.spark, write_topic, specs)
    snapshots.publish(latest, [*latest.folders, folder], taken_at_ms=taken_at_ms)
    return FileFeed(f"{snapshots.path}/{folder}")
