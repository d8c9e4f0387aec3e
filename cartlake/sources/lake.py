"""Data lake layout: the single source of truth for table paths, names and checkpoint locations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.changes import CHANGE_COLUMNS, get_applicable_changes, live
from cartlake.operators.envelopes import extract_broker_messages
from cartlake.scratch import new_scratch_folder
from cartlake.settings import Settings
from cartlake.sources import catalog
from cartlake.sources.files import HadoopFileSystem
from cartlake.sources.keyed import KeyedTable
from cartlake.sources.logs import AppendLog, ChangeLog
from cartlake.sources.stored import MergeTable, ParquetTable
from cartlake.sources.versions import VersionLog
from cartlake.tables import ALL_TABLES, TABLES_BY_NAME, Shop, TableSpec, to_ddl

LAYERS = ("bronze", "silver", "gold")
AREAS = (*LAYERS, "source", "quarantine", "feeds", "state", "models", "outbox")
_KEYED_AREAS = ("silver", "gold", "state", "quarantine")


class Lake:
    """Entry point to lake tables. Only bronze, silver and gold are registered in the catalog."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark, self.settings = spark, settings
        self._namespaces: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, Settings(root=new_scratch_folder(spark, "lake")))

    def with_settings(self, **overrides) -> Lake:
        return Lake(self.spark, replace(self.settings, **overrides))

    def path(self, area: str, table: str) -> str:
        return f"{self.settings.area_path(area)}/{table}"

    def checkpoint(self, area: str, table: str) -> str:
        return self.path("checkpoint", f"{area}/{table}")

    def create_namespaces(self, layers: Sequence[str] = LAYERS) -> None:
        for layer in set(layers) - self._namespaces:
            path = self.settings.area_path(layer)
            catalog.create_namespace(
                self.spark, layer, HadoopFileSystem(self.spark, path).qualified(path)
            )
            self._namespaces.add(layer)

    def _sql_name(self, area: str, table: str) -> str | None:
        if area not in LAYERS:
            return None
        self.create_namespaces([area])
        return f"{area}.{table}"

    def log(self, layer: str, table: str) -> AppendLog:
        log_class = (
            ChangeLog if layer == "bronze" and table in TABLES_BY_NAME else AppendLog
        )
        name = self._sql_name(layer, table)
        return log_class(
            self.spark, self.path(layer, table), name, self.settings.table_format
        )

    def table(self, area: str, table: str) -> ParquetTable:
        return ParquetTable(
            self.spark, self.path(area, table), self._sql_name(area, table)
        )

    def keyed(self, area: str, table: str, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(area, table), key, self._sql_name(area, table)
        )

    def _in_table_format(
        self, layer: str, table: str, key: Sequence[str] = ()
    ) -> MergeTable:
        name = self._sql_name(layer, table)
        table_format = self.settings.table_format
        return MergeTable(self.spark, self.path(layer, table), name, table_format, key)

    def source(self, spec: TableSpec) -> ParquetTable:
        """Return the bulk-loaded copy of a source database table."""
        return self.table("source", spec.name)

    def bronze(self, spec: TableSpec) -> ChangeLog:
        return self.log("bronze", spec.name)

    def snapshots(self) -> VersionLog:
        """Return the snapshot version log, which has one message directory per snapshot."""
        return VersionLog(self.spark, self.path("feeds", "snapshot"))

    def silver(self, spec: TableSpec) -> KeyedTable | MergeTable:
        if self.settings.table_format == "parquet":
            return self.keyed("silver", spec.silver_name, spec.key)
        return self._in_table_format("silver", spec.silver_name, spec.key)

    def gold(self, mart: str) -> ParquetTable | MergeTable:
        if self.settings.table_format == "parquet":
            return self.table("gold", mart)
        return self._in_table_format("gold", mart)

    def silver_rows(self, spec: TableSpec) -> DataFrame:
        """Read a silver table. Raise if it is missing, unless bronze has no applicable changes.

        The bronze table must exist in that case. Without this check, a misconfigured path would
        read as empty tables and cause empty marts to be published.
        """
        table = self.silver(spec)
        if not table.exists():
            log = self.bronze(spec)
            if not (
                log.exists() and get_applicable_changes(log.read(), spec).isEmpty()
            ):
                raise FileNotFoundError(
                    f"no silver table in {table.path}; has its stream run?"
                )
        return table.read(if_missing=to_ddl({**spec.columns, **CHANGE_COLUMNS}))

    def shop(self, include_deleted: bool = False) -> Shop:
        """Return the silver tables as a `Shop`, the input to marts and reports."""

        def read_current_rows(spec: TableSpec) -> DataFrame:
            silver_df = self.silver_rows(spec)
            return (silver_df if include_deleted else live(silver_df)).select(
                *spec.columns
            )

        return Shop(read_current_rows, lambda spec: self.silver(spec).pending_rows())

    def all_messages(self) -> dict[TableSpec, DataFrame]:
        """Return the broker messages from each existing bronze table, for the feed audits."""
        logs = {spec: self.bronze(spec) for spec in ALL_TABLES}
        return {
            spec: extract_broker_messages(log.read())
            for spec, log in logs.items()
            if log.exists()
        }

    def register_tables(self) -> None:
        """Register all stored bronze, silver and gold tables in the session catalog."""
        self.create_namespaces()
        for layer in LAYERS:
            log_names = [
                table.removesuffix(".schema") for table in self._find(layer, "*.schema")
            ]
            merge_table_names = set(self._find(layer, "*/_delta_log")) - set(log_names)
            for table in (
                *(self.log(layer, name) for name in log_names),
                *(self._in_table_format(layer, name) for name in merge_table_names),
                *self._versioned_tables(layer),
            ):
                table.register()

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List directories not referenced by any table's last `keep_versions` versions."""
        tables = [table for area in AREAS for table in self._versioned_tables(area)]
        tables += map(self.bronze, ALL_TABLES)
        return [
            path for table in tables for path in table.unused_folders(keep_versions)
        ]

    def fold_tables(self) -> None:
        """Compact the pending changes of the silver and live tables into their bases."""
        for area in _KEYED_AREAS:
            for table in self._versioned_tables(area):
                table.fold()

    def _versioned_tables(self, area: str) -> list[KeyedTable]:
        """Open an area's versioned tables for reads and maintenance, which need no key.

        Names containing a dot are skipped because they are part of another table.
        """
        names = self._find(area, "*/_versions")
        return [self.keyed(area, name, key=()) for name in names if "." not in name]

    def _find(self, area: str, pattern: str) -> list[str]:
        """Return the top-level entry name for each path in `area` matching the glob `pattern`."""
        area_path = self.settings.area_path(area)
        fs = HadoopFileSystem(self.spark, area_path)
        prefix = f"{fs.qualified(area_path)}/"
        matched_paths = fs.matching(prefix + pattern)
        return [path.removeprefix(prefix).split("/")[0] for path in matched_paths]
