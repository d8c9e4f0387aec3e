"""Tables with atomic overwrites, stored as versioned Parquet or in a transactional table format."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.operators.frames import create_empty_df
from cartlake.scratch import cached, materialize
from cartlake.sources import catalog
from cartlake.sources.files import PARQUET_COMPRESSION_OPTIONS
from cartlake.sources.versions import Version, VersionLog

DataFrameValidator = Callable[[DataFrame], None]


class ParquetTable:
    """A versioned Parquet table whose data and schema are overwritten atomically."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark, self.name = spark, name
        self.versions = VersionLog(spark, path)
        self.path = self.versions.path

    def exists(self) -> bool:
        return self.versions.latest().number > 0

    def read(self, if_missing: str | None = None) -> DataFrame:
        """Read the latest version.

        Before the first write, return an empty DataFrame with the `if_missing` schema, if given.
        """
        version = self.versions.latest()
        if if_missing and not version.number:
            return create_empty_df(self.spark, if_missing)
        return self.rows_of(version)

    def rows_of(self, version: Version) -> DataFrame:
        return self._read(version.folders, self._schema(version))

    def notes(self) -> dict:
        """Return the commit metadata recorded by writers, such as the last applied micro-batch."""
        return self.versions.latest().notes

    def replace(
        self, rows: DataFrame, check: DataFrameValidator | None = None, **notes
    ) -> DataFrame:
        """Overwrite the table and return the written rows. Commit nothing if `check` raises."""
        current = self.versions.latest()
        folders = [self._write(rows, current)]
        written_df = self._read(folders, rows.schema)
        if check:
            check(written_df)
        self._publish(current, folders, notes, schema=rows.schema.jsonValue())
        return written_df

    def unused_folders(self, keep_versions: int) -> list[str]:
        return self.versions.unused_folders(keep_versions)

    def register(self) -> None:
        self._register(self.versions.latest())

    def _register(self, version: Version) -> None:
        schema = self._schema(version)
        catalog.register_folder(
            self.spark, self.name, self.path, version.folders[0], schema
        )

    def _write(self, rows: DataFrame, after: Version) -> str:
        folder = self.versions.new_folder(after)
        rows.write.options(**PARQUET_COMPRESSION_OPTIONS).parquet(
            f"{self.path}/{folder}"
        )
        return folder

    def _publish(
        self, after: Version, folders: list[str], notes: dict, **details
    ) -> None:
        details = after.details | details | {"notes": after.notes | notes}
        self.versions.publish(after, folders, **details)
        if self.name:
            self._register(Version(after.number + 1, folders, details))

    def _schema(self, version: Version) -> StructType:
        if not version.number:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return StructType.fromJson(version.details["schema"])

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )


class MergeTable:
    """A table in a format with native transaction and MERGE support, such as Delta Lake."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        table_format: str,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.name = name
        self.format, self.key = table_format, list(key)
        # Commit metadata is written after the data. A job that fails in between can be rerun.
        self._notes = VersionLog(spark, f"{path}.notes")

    def exists(self) -> bool:
        """Check storage for a commit, since a new session's catalog may not have the table yet."""
        commit_marker = "_delta_log/*.json" if self.format == "delta" else "_SUCCESS"
        return bool(self._notes.files.matching(f"{self.path}/{commit_marker}"))

    def register(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self.path}")
        catalog.register_table_if_missing(self.spark, self.name, self.path, self.format)

    def read(self, if_missing: str | None = None) -> DataFrame:
        if if_missing and not self.exists():
            return create_empty_df(self.spark, if_missing)
        return self.spark.read.load(self.path, self.format)

    def folded_rows(self) -> DataFrame:
        return self.read()

    def pending_rows(self) -> int:
        return 0

    def fold(self) -> None:
        """No-op: MERGE leaves no pending changes to compact."""

    def unused_folders(self, keep_versions: int) -> list[str]:
        """Return an empty list: the format's own VACUUM removes superseded files."""
        return []

    def notes(self) -> dict:
        return self._notes.latest().notes

    def _record(self, notes: dict) -> None:
        if notes:
            latest = self._notes.latest()
            self._notes.publish(latest, [], notes=latest.notes | notes)

    def replace(
        self, rows: DataFrame, check: DataFrameValidator | None = None, **notes
    ) -> DataFrame:
        if check:
            rows = materialize(rows)
            check(rows)
        rows.write.save(self.path, self.format, "overwrite", overwriteSchema=True)
        self.register()
        self._record(notes)
        return self.read()

    def upsert(self, changes: DataFrame, version: Sequence[str], **notes) -> None:
        with cached(changes):
            if changes.isEmpty():
                return
            if not self.exists():
                self.replace(changes, **notes)
                return
            self.register()
            keys_match, is_newer = merge_conditions(
                self.name, "incoming", self.key, version
            )
            merge = changes.alias("incoming").mergeInto(self.name, keys_match)
            merge.whenMatched(is_newer).updateAll().whenNotMatched().insertAll().merge()
            self._record(notes)


def merge_conditions(
    target: str, source: str, key: Sequence[str], version: Sequence[str]
) -> tuple[Column, Column]:
    """Return the MERGE match condition (equal keys) and update condition (newer source version)."""

    def build_version_struct(table: str) -> Column:
        return F.struct(*(f"{table}.{name}" for name in version))

    keys_match = F.expr(
        " AND ".join(f"{target}.{name} = {source}.{name}" for name in key)
    )
    return keys_match, build_version_struct(source) > build_version_struct(target)
