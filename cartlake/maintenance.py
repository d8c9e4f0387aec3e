"""Maintenance jobs for a silver table, to be run while its stream is stopped.

Each job overwrites the table atomically and commits metadata that the stream uses to prevent
late-arriving changes from undoing the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.changes import (
    CHANGE_COLUMNS,
    VERSION_COLUMNS,
    dump_metadata_columns,
)
from cartlake.scratch import materialize
from cartlake.sources.lake import Lake
from cartlake.streaming.silver import PURGED_BEFORE, RESYNCED_AT
from cartlake.tables import TableSpec


class ResyncReport(NamedTuple):
    table_name: str
    corrected: int
    added: int
    soft_deleted: int


def purge_deleted(lake: Lake, spec: TableSpec, cutoff_ms: int) -> None:
    """Compact the accumulated changes and drop the rows soft-deleted before the cutoff.

    Without its tombstone, a deleted row could be resurrected by an older change. After a purge,
    changes that predate the cutoff or have no timestamp are therefore quarantined unless their key
    exists in the table. The cutoff never decreases.
    """
    table = lake.silver(spec)
    cutoff_ms = max(cutoff_ms, table.notes().get(PURGED_BEFORE, cutoff_ms))
    is_purged = F.col("is_deleted") & (F.unix_millis("updated_at") < cutoff_ms)
    retained = lake.silver_rows(spec).where(~is_purged.eqNullSafe(True))
    table.replace(retained, **{PURGED_BEFORE: cutoff_ms})


def _fields(row: Column | dict[str, Column], names: Sequence[str]) -> Column:
    return F.struct(*(row[name].alias(name) for name in names))


def resync(
    lake: Lake, spec: TableSpec, dump: DataFrame, taken_at_ms: int
) -> ResyncReport:
    """Reconcile a silver table with a full dump of its source to recover from lost changes.

    Rows changed since the dump are kept. All others are upserted from the dump, or soft-deleted
    if missing from it, with the dump's timestamp as their update time. Bronze is not read.
    """
    table = lake.silver(spec)
    existing = lake.silver_rows(spec)
    properties = table.notes()
    if any(
        taken_at_ms < properties.get(prop, taken_at_ms)
        for prop in (RESYNCED_AT, PURGED_BEFORE)
    ):
        raise ValueError(
            "a dump from before the last resync or purge would revive deleted rows"
        )

    key_cols = list(spec.key)
    value_cols = [
        name for name in existing.columns if name not in (*key_cols, *CHANGE_COLUMNS)
    ]
    dump = (
        existing.select(*key_cols, *value_cols)
        .limit(0)
        .unionByName(dump, allowMissingColumns=True)
    )
    old = F.col("old")
    new = F.col("new")
    dump_metadata = dump_metadata_columns(taken_at_ms)
    is_current = _fields(old, VERSION_COLUMNS) >= _fields(
        dump_metadata, VERSION_COLUMNS
    )
    matches_dump = ~old.is_deleted & _fields(old, value_cols).eqNullSafe(new)
    outcome = (
        F.when(is_current, "current")
        .when(old.isNull(), "added")
        .when(new.isNull(), F.when(~old.is_deleted, "soft_deleted"))
        .when(~matches_dump, "corrected")
    )
    updates = {
        **{name: new[name] for name in value_cols},
        **dump_metadata,
        "is_deleted": new.isNull(),
    }
    reconciled = materialize(
        existing.select(*key_cols, F.struct("*").alias("old"))
        .join(
            dump.select(*key_cols, F.struct(*value_cols).alias("new")), key_cols, "full"
        )
        .select(
            *key_cols,
            *(
                F.when(is_current, old[name]).otherwise(updates[name]).alias(name)
                for name in updates
            ),
            outcome.alias("_outcome"),
        )
    )
    counts = dict(reconciled.groupBy("_outcome").count().collect())
    report = ResyncReport(
        spec.name, *(counts.get(name, 0) for name in ResyncReport._fields[1:])
    )
    if set(counts) - {"current"} or properties.get(RESYNCED_AT) != taken_at_ms:
        new_properties = {RESYNCED_AT: taken_at_ms, "resync_report": report._asdict()}
        table.replace(reconciled.select(existing.columns), **new_properties)
    return report
