"""Derive table state from a change log, in both batch jobs and streaming micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.instants import millis_to_timestamp
from cartlake.functions.nulls import all_not_null
from cartlake.operators.ranking import top_n_per_group
from cartlake.scratch import materialize
from cartlake.tables import TableSpec

# Changes to a key sort ascending by these columns, nulls first. A bulk-loaded row has null in
# all four, and is therefore older than every change.
VERSION_COLUMNS = ("_connector_ts_ms", "_source_lsn", "_offset", "_partition")

# CDC metadata columns that follow the table's own columns in changes and silver rows.
CHANGE_COLUMNS = {
    "updated_at": "timestamp",
    "ingested_at": "timestamp",
    "is_deleted": "boolean",
    "_connector_ts_ms": "bigint",
    "_source_lsn": "bigint",
    "_offset": "bigint",
    "_partition": "int",
}


def get_applicable_changes(
    change_log: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the changes with no null key column, as silver rows plus the `keep` columns."""
    return change_log.where(all_not_null(*spec.key)).select(
        *spec.columns,
        millis_to_timestamp("_connector_ts_ms").alias("updated_at"),
        F.col("_ingested_at").alias("ingested_at"),
        F.col("_op").eqNullSafe("d").alias("is_deleted"),
        *VERSION_COLUMNS,
        *keep,
    )


def with_bulk_load_metadata(df: DataFrame) -> DataFrame:
    """Convert source rows to non-deleted silver rows that any change supersedes."""
    null_columns = {
        name: F.lit(None).cast(sql_type) for name, sql_type in CHANGE_COLUMNS.items()
    }
    return df.withColumns({**null_columns, "is_deleted": F.lit(False)})


def dump_metadata_columns(taken_at_ms: int) -> dict[str, Column]:
    """Return a dump row's timestamps and a version that supersedes changes up to the dump time."""
    version = dict(zip(VERSION_COLUMNS, (taken_at_ms, 2**63 - 1, 2**63 - 1, 2**31 - 1)))
    return {
        "updated_at": F.timestamp_millis(F.lit(taken_at_ms)),
        "ingested_at": F.lit(None).cast("timestamp"),
        **{
            name: F.lit(value).cast(CHANGE_COLUMNS[name])
            for name, value in version.items()
        },
    }


def tombstone_changes_before_dump(
    changes: DataFrame, key_cols: Sequence[str], taken_at_ms: int
) -> DataFrame:
    """Replace each change at or before the dump time with a tombstone at the dump's version.

    If the dump stored a row for the key, the versions tie and the tombstone is a no-op.
    """
    is_after_dump = F.col("_connector_ts_ms") > taken_at_ms
    tombstone = {**dump_metadata_columns(taken_at_ms), "is_deleted": F.lit(True)}
    non_key_cols = (name for name in changes.columns if name not in key_cols)
    return changes.withColumns(
        {
            name: F.when(is_after_dump, F.col(name)).otherwise(tombstone.get(name))
            for name in non_key_cols
        }
    )


def get_latest_per_key(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest change for each key. Rows are reduced map-side before the shuffle."""
    newest_first = [F.desc_nulls_last(name) for name in VERSION_COLUMNS]
    return top_n_per_group(changes, key_cols, newest_first, 1).drop("place")


def live(df: DataFrame) -> DataFrame:
    return df.where(~F.col("is_deleted"))


def apply_changes(base_df: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert the latest change for each key into a bulk-loaded table, including soft deletes.

    The base rows only go through an anti join, so they are not shuffled if the change set is small.
    """
    output_cols = [*spec.columns, "updated_at", "is_deleted"]
    latest = materialize(get_latest_per_key(changes, spec.key).select(output_cols))
    unchanged = base_df.join(latest, list(spec.key), "left_anti")
    return with_bulk_load_metadata(unchanged).select(output_cols).unionByName(latest)


def get_inserts(
    change_log: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each insert's key, `keep` columns and `committed_ms`, without deduplicating."""
    return (
        change_log.where("_op = 'c' AND after_json IS NOT NULL")
        .select(*spec.key, *keep, F.col("_source_ts_ms").alias("committed_ms"))
        .where(all_not_null(*spec.key, "committed_ms"))
    )
