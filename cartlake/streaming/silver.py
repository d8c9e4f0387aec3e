"""Silver layer: the latest state and version history of every row.

The table is the only state. Each row stores the version of the change that wrote it, and
deleted rows are kept as tombstones, so the result is unaffected by late changes, duplicates or
batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.changes import (
    CHANGE_COLUMNS,
    VERSION_COLUMNS,
    get_applicable_changes,
    with_bulk_load_metadata,
    get_latest_per_key,
    tombstone_changes_before_dump,
)
from cartlake.operators.envelopes import IS_SNAPSHOT, change_log, with_image
from cartlake.operators.frames import (
    create_empty_df,
    with_sized_shuffles,
    estimate_num_partitions,
)
from cartlake.operators.sieves import KeySet
from cartlake.plans.history import version_history
from cartlake.scratch import cached, materialize
from cartlake.sources.feeds import MESSAGE_SCHEMA, Feed
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.lake import Lake
from cartlake.streaming.runner import StreamJob
from cartlake.tables import TableSpec, to_ddl

# Silver table metadata keys. Each value is a timestamp in epoch milliseconds.
PURGED_BEFORE = "purged_before_ms"
RESYNCED_AT = "resynced_at_ms"
_BRONZE_HIGH_WATER_MARK = "read_bronze_up_to_ms"


def load_silver(lake: Lake, spec: TableSpec, df: DataFrame) -> bool:
    """Bootstrap a silver table from a bulk load instead of snapshot messages.

    Return False without writing if the table exists, since it may already hold newer changes.
    """
    table = lake.silver(spec)
    if table.exists():
        return False
    table.replace(with_bulk_load_metadata(df))
    return True


def merge_changes(
    lake: Lake,
    spec: TableSpec,
    changes: DataFrame,
    keys_are_unique: bool = False,
    row_count: int = 0,
    **notes,
) -> None:
    """Atomically upsert changes into `silver.<table>_clean`.

    The first changes create the table, and empty input writes nothing. Changes that predate a
    purge or resync cannot undo it. If `keys_are_unique`, the deduplication shuffle is skipped.
    Otherwise `row_count`, if known, is used to bound the size of the shuffle partitions.
    """
    table = lake.silver(spec)
    metadata = table.notes()
    if PURGED_BEFORE in metadata:
        changes = _filter_stale_changes(lake, spec, changes, metadata[PURGED_BEFORE])
    if RESYNCED_AT in metadata:
        changes = tombstone_changes_before_dump(
            changes, spec.key, metadata[RESYNCED_AT]
        )
    if not keys_are_unique:
        changes = with_sized_shuffles(get_latest_per_key(changes, spec.key), row_count)
    table.upsert(changes, VERSION_COLUMNS, **notes)


def _has_unique_keys(snapshot_df: DataFrame, spec: TableSpec, row_count: int) -> bool:
    """Check key uniqueness. Shuffling only keys is much cheaper than deduplicating full rows."""
    keys_df = snapshot_df.select(*spec.key)
    repartitioned_df = keys_df.repartition(
        estimate_num_partitions(keys_df.sparkSession, row_count), spec.key[0]
    )
    return repartitioned_df.distinct().count() == row_count


def rejected_changes_table(lake: Lake, spec: TableSpec) -> KeyedTable:
    """Return the quarantine table of changes that could resurrect purged rows, keyed by message."""
    return lake.keyed(
        "quarantine", spec.silver_name, [*spec.key, "_partition", "_offset"]
    )


def _filter_stale_changes(
    lake: Lake, spec: TableSpec, changes: DataFrame, cutoff_ms: int
) -> DataFrame:
    is_recent = (F.col("_connector_ts_ms") >= cutoff_ms).eqNullSafe(True)
    key_cols = list(spec.key)
    stale_df = materialize(changes.where(~is_recent))
    if stale_df.isEmpty():
        return changes
    existing_keys_df = lake.silver(spec).folded_rows().select(key_cols)
    matched_keys_df = materialize(
        KeySet(stale_df.select(key_cols)).matching(existing_keys_df)
    )
    quarantine = rejected_changes_table(lake, spec)
    quarantine.put(
        stale_df.join(matched_keys_df, key_cols, "left_anti").dropDuplicates(
            quarantine.key
        )
    )
    return changes.where(is_recent).unionByName(
        stale_df.join(matched_keys_df, key_cols, "left_semi")
    )


def restore_silver(lake: Lake, spec: TableSpec) -> None:
    """Replay all of bronze into silver, restoring missing rows without overwriting newer ones."""
    merge_changes(
        lake, spec, _prepare_silver_changes(lake, spec, lake.bronze(spec).read())
    )


def _merge_compacted_batches(lake: Lake, spec: TableSpec) -> None:
    """Merge the rows retained from bronze batches that were compacted before silver read them."""
    bronze = lake.bronze(spec)
    high_water_mark_ms = lake.silver(spec).notes().get(_BRONZE_HIGH_WATER_MARK, 1)
    if high_water_mark_ms <= (compacted_through_ms := bronze.rewritten_through_ms()):
        unread_df = bronze.kept.read().where(
            F.unix_millis("_ingested_at") >= high_water_mark_ms
        )
        progress = {_BRONZE_HIGH_WATER_MARK: compacted_through_ms + 1}
        merge_changes(
            lake, spec, _prepare_silver_changes(lake, spec, unread_df), **progress
        )


def start_silver(
    lake: Lake, spec: TableSpec, after_batch: Callable[[str], None] | None = None
) -> StreamingQuery:
    """Incrementally merge new bronze rows into the silver table.

    `after_batch` is called with the batch ID after each merge, for example to notify a consumer.
    If it raises, the stream stops and replays the batch on restart.
    """

    def process_batch(changes: DataFrame, batch_id: str) -> None:
        max_ingested_ms, row_count, is_snapshot = changes.selectExpr(
            "max(unix_millis(ingested_at))", "count(*)", f"every({IS_SNAPSHOT})"
        ).first()
        if max_ingested_ms:
            keys_are_unique = is_snapshot and _has_unique_keys(changes, spec, row_count)
            progress = {_BRONZE_HIGH_WATER_MARK: max_ingested_ms}
            merge_changes(lake, spec, changes, keys_are_unique, row_count, **progress)
        if after_batch:
            after_batch(batch_id)

    job = StreamJob(lake, "silver", spec.silver_name)
    table = lake.silver(spec)
    if (
        original_path := job.remember("table", lambda: table.path)
    ) != table.path and not table.exists():
        raise FileNotFoundError(
            f"this checkpoint has filled {original_path}, and {table.path} is missing"
        )
    bronze = lake.bronze(spec)
    if not bronze.exists():
        bronze.create(
            change_log(create_empty_df(lake.spark, MESSAGE_SCHEMA), spec).schema
        )
    bronze_df = bronze.read_stream(lake.settings.max_files_per_batch)
    _merge_compacted_batches(lake, spec)
    return job.for_each_batch(
        _prepare_silver_changes(lake, spec, bronze_df), process_batch
    )


def add_columns(lake: Lake, spec: TableSpec, columns: Mapping[str, str]) -> None:
    """Add new source columns to a silver table. The table's stream must be stopped.

    Each row is backfilled from the raw payload of the message that last wrote it. On restart,
    the stream picks up the new schema from the table and resumes from its checkpoint.
    """
    silver_df = lake.silver_rows(spec)
    new_cols = {
        name: sql_type
        for name, sql_type in columns.items()
        if name not in silver_df.columns
    }
    if not new_cols:
        return
    join_keys = [*spec.key, "_partition", "_offset"]
    new_values_df = _with_image_fields(lake.bronze(spec).read(), new_cols).select(
        *join_keys, *new_cols
    )
    backfilled_df = silver_df.join(
        new_values_df.dropDuplicates(join_keys), join_keys, "left"
    )
    lake.silver(spec).replace(backfilled_df.select(*silver_df.columns, *new_cols))


def _prepare_silver_changes(
    lake: Lake, spec: TableSpec, bronze_df: DataFrame
) -> DataFrame:
    """Extract changes from bronze rows, including any columns added to the silver table."""
    declared_cols = {**spec.columns, **CHANGE_COLUMNS}
    silver_dtypes = lake.silver(spec).read(if_missing=to_ddl(declared_cols)).dtypes
    added_cols = {
        name: sql_type for name, sql_type in silver_dtypes if name not in declared_cols
    }
    return get_applicable_changes(
        _with_image_fields(bronze_df, added_cols), spec.widened(added_cols)
    )


def _with_image_fields(bronze_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add row image fields missing from the bronze schema by parsing the raw payload."""
    if not columns:
        return bronze_df
    parsed_df = with_image(
        bronze_df.withColumn("msg_value", F.col("_raw_value")), columns
    )
    return parsed_df.select(*bronze_df.columns, "image.*")


def _history_table(lake: Lake, spec: TableSpec) -> KeyedTable:
    return lake.keyed("silver", f"{spec.name}_history", [*spec.key, "version_no"])


def read_history(lake: Lake, spec: TableSpec) -> DataFrame:
    key_cols = {name: spec.columns[name] for name in spec.key}
    validity_cols = {
        "is_deleted": "boolean",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    }
    columns = {**key_cols, "version_no": "int", **spec.columns, **validity_cols}
    return _history_table(lake, spec).read(if_missing=to_ddl(columns))


def start_history(lake: Lake, spec: TableSpec, feed: Feed) -> StreamingQuery:
    """Maintain the SCD Type 2 history of every row in `silver.<table>_history`.

    A late change can split a validity interval or turn an earlier no-op into a real change, so
    all changes are retained and each batch recomputes the history of the affected keys.
    """
    job = StreamJob(lake, "silver", f"{spec.name}_history")
    change_state = lake.keyed("state", f"{spec.name}_changes", spec.key)
    history = _history_table(lake, spec)

    def process_batch(changes: DataFrame, batch_id: str) -> None:
        with cached(changes), cached(changes.select(*spec.key).distinct()) as keys_df:
            existing_df = change_state.matching(keys_df, changes.schema)
            with cached(existing_df.unionByName(changes).distinct()) as all_changes_df:
                change_state.put(all_changes_df, keys_df)
                history.put(version_history(all_changes_df, spec), keys_df)

    return job.for_each_batch(
        job.read_changes(feed, spec).drop("ingested_at"), process_batch
    )
