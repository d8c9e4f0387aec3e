"""Keyed merge-on-read Parquet tables whose update cost scales with the changes, not table size.

The first directory of a version is the *base*. Each update adds a small change directory without
modifying existing ones. Reads anti-join the base with the changed keys and resolve conflicts only
for those keys. If there are too many keys to broadcast, a Bloom filter (a bitmap of key hashes)
is used instead. `fold` compacts the merged result into a new base.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.operators.frames import create_empty_df, union_by_name
from cartlake.operators.joins import MAX_BROADCAST_KEYS, join_group_aggregates
from cartlake.operators.sieves import BITMAP_WORDS, bloom_filter_sql
from cartlake.scratch import cached
from cartlake.sources import catalog
from cartlake.sources.stored import ParquetTable
from cartlake.sources.versions import Version

# Once this many change directories exist, the next update compacts them into its own change
# directory. The base is not rewritten.
MAX_CHANGE_FOLDERS = 30
# Maximum number of rows in the Bloom filter bitmap of changed keys.
_BITMAP_WORDS = BITMAP_WORDS


def _column_list_sql(columns: Sequence[str], suffix: str = "") -> str:
    return ", ".join(f"`{name}`{suffix}" for name in columns)


class _MergePolicy(NamedTuple):
    """Conflict resolution rules for merging changes into the base.

    Changes replace all rows with the same merge key (`unit`). The highest `version` wins, or the
    last write if there are no version columns. The rules are expressed in SQL because the catalog
    view must apply the same logic.
    """

    unit: list[str]
    version: list[str]

    @property
    def _same_unit(self) -> str:
        return " AND ".join(f"own.`{name}` <=> changed.`{name}`" for name in self.unit)

    @property
    def _place(self) -> str:
        newest_first = f"{_column_list_sql(self.version, ' DESC NULLS LAST')}, _commit"
        return f"row_number() OVER (PARTITION BY {_column_list_sql(self.unit)} ORDER BY {newest_first})"

    def winners(self, rows: str) -> str:
        merge_key = _column_list_sql(self.unit)
        if self.version:
            ranked = f"(SELECT *, {self._place} AS _place FROM {rows})"
            return f"SELECT * EXCEPT (_place) FROM {ranked} WHERE _place = 1"
        latest = f"(SELECT {merge_key}, max(_commit) AS _commit FROM {rows} GROUP BY {merge_key})"
        is_latest = f"{self._same_unit} AND own._commit = changed._commit"
        return (
            f"SELECT * FROM {rows} own LEFT SEMI JOIN {latest} changed ON {is_latest}"
        )

    def current_rows(
        self, columns: str, base: str, changes: str, use_broadcast: bool
    ) -> str:
        """Build the merge-on-read query, shuffling only base rows that changes may replace."""
        if use_broadcast:
            return self._joined(columns, base, changes, use_broadcast)

        def filter_base(join_type: str) -> str:
            filtered = bloom_filter_sql(
                base, changes, self.unit, join_type, _BITMAP_WORDS
            )
            return f"SELECT {columns} FROM ({filtered})"

        build_merge_sql = self._ranked if self.version else self._joined
        candidates = f"({filter_base('SEMI')})"
        return f"{filter_base('ANTI')} UNION ALL {build_merge_sql(columns, candidates, changes)}"

    def _ranked(self, columns: str, base: str, changes: str) -> str:
        """Build a single-shuffle merge query. Unchanged merge keys keep all their rows."""
        last_commit = f"max(_commit) OVER (PARTITION BY {_column_list_sql(self.unit)})"
        candidates = self.rivals(base, changes)
        ranked = f"(SELECT *, {self._place} AS _place, {last_commit} AS _last FROM {candidates})"
        return f"SELECT {columns} FROM {ranked} WHERE (_place = 1 OR _last = 0) AND NOT _removed"

    def _joined(
        self, columns: str, base: str, changes: str, use_broadcast: bool = False
    ) -> str:
        def filter_base(join_type: str) -> str:
            hint = "/*+ BROADCAST(changed) */" if use_broadcast else ""
            joined = f"{base} own LEFT {join_type} JOIN {changes} changed ON {self._same_unit}"
            return f"SELECT {hint} {columns} FROM {joined}"

        candidates = (
            self.rivals(f"({filter_base('SEMI')})", changes)
            if self.version
            else changes
        )
        resolved = (
            f"SELECT {columns} FROM ({self.winners(candidates)}) WHERE NOT _removed"
        )
        return f"{filter_base('ANTI')} UNION ALL {resolved}"

    @staticmethod
    def rivals(base: str, changes: str) -> str:
        return f"(SELECT * FROM {changes} UNION ALL SELECT *, FALSE, 0L FROM {base})"


class KeyedTable(ParquetTable):
    """A single-writer, merge-on-read table. Compaction (`fold`) may run alongside the writer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        name: str | None = None,
    ):
        super().__init__(spark, path, name)
        self.key = list(key)

    def _changes(self, version: Version, folders: list[str]) -> DataFrame:
        schema = self._schema(version).add("_removed", "boolean").add("_commit", "long")
        return self._read(folders, schema)

    def _base(self, version: Version) -> DataFrame:
        return self._read(version.folders[:1], self._schema(version))

    def _current_rows_sql(self, version: Version, base: str, changes: str) -> str:
        use_broadcast = (
            sum(version.details["change_rows"].values()) <= MAX_BROADCAST_KEYS
        )
        policy = _MergePolicy(*version.details["precedence"])
        return policy.current_rows(
            _column_list_sql(self._schema(version).names), base, changes, use_broadcast
        )

    def rows_of(self, version: Version) -> DataFrame:
        base_df = self._base(version)
        change_folders = version.folders[1:]
        if not change_folders:
            return base_df
        query = self._current_rows_sql(version, "{base}", "{changes}")
        return self.spark.sql(
            query, base=base_df, changes=self._changes(version, change_folders)
        )

    def _register(self, version: Version) -> None:
        base_folders = version.folders[:1]
        change_folders = version.folders[1:]
        if not change_folders:
            return super()._register(version)
        # Spark reads a Parquet footer per path reference, so use CTEs to reference each path once.
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {catalog.parquet_relation_sql(self.path, folders)})"
            for name, folders in (("base", base_folders), ("pending", change_folders))
        )
        query = self._current_rows_sql(version, "base", "pending")
        catalog.register_view(self.spark, self.name, f"WITH {ctes} {query}")

    def folded_rows(self) -> DataFrame:
        """Return the table as of its last compaction or overwrite."""
        return self._base(self.versions.latest())

    def pending_rows(self) -> int:
        """Return the number of change rows not yet compacted into the base."""
        return sum(self._change_rows(self.versions.latest(), without=[]).values())

    def matching(self, keys: DataFrame, if_missing: StructType | str) -> DataFrame:
        """Return the stored rows matching `keys`, whose columns are a prefix of the table key.

        Scans the base once, with a range filter on the leading ID column for Parquet data skipping.
        """
        version = self.versions.latest()
        if not version.number:
            return create_empty_df(self.spark, if_missing)
        id_col = (
            F.col(self.key[0])
            if dict(keys.dtypes)[self.key[0]] == "bigint"
            else F.lit(0)
        )
        key_count, min_id, max_id = keys.select(
            F.count("*"), F.min(id_col), F.max(id_col)
        ).first()
        lookup_keys = F.broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            in_range_df = rows.where(id_col.between(min_id, max_id) | id_col.isNull())
            return join_group_aggregates(
                in_range_df, lookup_keys, keys.columns, "left_semi"
            )

        base_df = filter_by_keys(self._base(version))
        change_folders = version.folders[1:]
        if not change_folders:
            return base_df
        policy = _MergePolicy(*version.details["precedence"])
        if policy.version:
            query = policy.winners(policy.rivals("{base}", "{changes}"))
        else:
            query = self._current_rows_sql(version, "{base}", "{changes}")
        changes = filter_by_keys(self._changes(version, change_folders))
        return self.spark.sql(query, base=base_df, changes=changes).select(
            base_df.columns
        )

    def upsert(self, changes: DataFrame, version: Sequence[str], **notes) -> None:
        """Insert new keys and update existing keys when the change has a higher `version`.

        `changes` must have one row per key. Existing rows are not read.
        """
        self._add(changes, None, _MergePolicy(self.key, list(version)), notes)

    def put(self, rows: DataFrame, groups: DataFrame | None = None, **notes) -> None:
        """Write `rows`, replacing existing rows with the same key, or all rows in `groups`.

        The columns of `groups` must be a prefix of the table key, and it must include every group
        present in `rows`.
        """
        merge_key = self.key if groups is None else groups.columns
        self._add(rows, groups, _MergePolicy(merge_key, []), notes)

    def update(
        self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], **notes
    ) -> None:
        """Update each changed key by applying `combine` to its stored rows and single change."""
        with cached(changes):
            keys = changes.select(self.key)
            self.put(
                combine(union_by_name([self.matching(keys, changes.schema), changes])),
                keys,
                **notes,
            )

    def fold(self) -> None:
        """Compact pending changes into a new base so that reads become a plain scan."""
        snapshot = self.versions.latest()
        if len(snapshot.folders) < 2:
            return
        base = self._write(self.rows_of(snapshot), snapshot)
        latest = self.versions.latest()
        if latest.folders[0] != snapshot.folders[0]:
            raise FileExistsError(f"{self.path} was replaced while it was being folded")
        self._publish_changes(
            latest, base, self._change_rows(latest, without=snapshot.folders), {}
        )

    def _add(
        self,
        rows: DataFrame,
        delete_keys: DataFrame | None,
        policy: _MergePolicy,
        notes: dict,
    ) -> None:
        current = self.versions.latest()
        if not current.number:
            for base in self._write_if_any(rows, current):
                self._publish(current, [base], notes, schema=rows.schema.jsonValue())
            return
        if current.folders[1:] and current.details["precedence"] != list(policy):
            self.fold()
            current = self.versions.latest()

        casts = (
            f"CAST(`{f.name}` AS {f.dataType.simpleString()})"
            for f in self._schema(current)
        )
        changes = rows.selectExpr(*casts, "FALSE AS _removed")
        if delete_keys is not None:
            changes = union_by_name(
                [changes, delete_keys.distinct().withColumn("_removed", F.lit(True))]
            )
        changes = changes.withColumn("_commit", F.lit(current.number).cast("bigint"))
        folders_to_merge = (
            current.folders[1:] if len(current.folders) > MAX_CHANGE_FOLDERS else []
        )
        if folders_to_merge:
            prior_changes = self._changes(current, folders_to_merge)
            changes = changes.union(
                self.spark.sql(policy.winners("{rows}"), rows=prior_changes)
            )
        if written_counts := self._write_if_any(changes, current):
            latest = self.versions.latest()
            row_counts = (
                self._change_rows(latest, without=folders_to_merge) | written_counts
            )
            self._publish_changes(
                latest, latest.folders[0], row_counts, notes, precedence=policy
            )

    def _write_if_any(self, rows: DataFrame, after: Version) -> dict[str, int]:
        """Write `rows` and return `{folder: row_count}`. If empty, clean up and return `{}`."""
        folder = self._write(rows, after)
        if row_count := self._read([folder], rows.schema).count():
            return {folder: row_count}
        self.versions.files.remove(f"{self.path}/{folder}")
        return {}

    @staticmethod
    def _change_rows(version: Version, without: list[str]) -> dict[str, int]:
        change_folders = (
            folder for folder in version.folders[1:] if folder not in without
        )
        return {
            folder: version.details["change_rows"][folder] for folder in change_folders
        }

    def _publish_changes(
        self,
        after: Version,
        base: str,
        row_counts: dict[str, int],
        notes: dict,
        **details,
    ) -> None:
        self._publish(
            after, [base, *row_counts], notes, change_rows=row_counts, **details
        )
