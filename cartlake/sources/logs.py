"""Append-only tables written by streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartlake.sources import catalog
from cartlake.sources.files import (
    PARQUET_COMPRESSION_OPTIONS,
    HadoopFileSystem,
    file_stream_options,
)
from cartlake.sources.stored import ParquetTable
from cartlake.sources.versions import Version

_BATCH_COLUMN = "_batch_ms"


class AppendLog:
    """An append-only table with one streaming writer. Uncommitted batches are never visible."""

    def __init__(
        self, spark: SparkSession, path: str, name: str, table_format: str = "parquet"
    ):
        self.spark = spark
        self.name = name
        self.format = table_format
        self._files = HadoopFileSystem(spark, path)
        self.path = self._files.qualified(path)

    def exists(self) -> bool:
        return self._files.exists(self._schema_file)

    @property
    def _schema_file(self) -> str:
        return f"{self.path}.schema"

    def _schema(self) -> StructType:
        return StructType.fromDDL(self._files.read_text(self._schema_file))

    def create(self, schema: StructType) -> None:
        """Persist the schema and register the table so readers can start before data arrives."""
        if not self.exists():
            # Once the sink's metadata log exists, readers use it instead of listing files.
            metadata_suffix = "/_spark_metadata" if self.format == "parquet" else ""
            self._files.make_folder(self.path + metadata_suffix)
            # The writer and a reader may race to create the schema file.
            with suppress(FileExistsError):
                self._files.write_once(self._schema_file, schema.simpleString())
        self.register()

    def register(self) -> None:
        catalog.register_table(
            self.spark, self.name, self.path, self._schema(), self.format
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        self.create(df.schema)
        return self._sink(df)

    def _sink(self, df: DataFrame) -> DataStreamWriter:
        compression_options = (
            PARQUET_COMPRESSION_OPTIONS if self.format == "parquet" else {}
        )
        writer = df.writeStream.format(self.format).outputMode("append")
        return writer.options(path=self.path, **compression_options)

    def _load(self, reader) -> DataFrame:
        if self.format == "parquet":
            reader = reader.schema(self._schema())
        return reader.load(self.path, format=self.format)

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        return self._load(
            self.spark.readStream.options(**file_stream_options(max_files_per_batch))
        )


class ChangeLog(AppendLog):
    """A bronze change log whose history can be compacted while its streams keep running.

    Each micro-batch is written to a partition derived from its `_ingested_at`. A rewrite stores
    the retained rows in a sidecar table (`kept`), with the ingestion time of the last batch it
    covers. Reads then union the retained rows with later batches and skip the earlier partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, name: str, table_format: str = "parquet"
    ):
        super().__init__(spark, path, name, table_format)
        self.kept = ParquetTable(spark, f"{self.path}.kept")

    def _schema(self) -> StructType:
        return super()._schema().add(_BATCH_COLUMN, "long")

    def _sink(self, df: DataFrame) -> DataStreamWriter:
        output_df = df.withColumn(_BATCH_COLUMN, F.unix_millis("_ingested_at"))
        return super()._sink(output_df).partitionBy(_BATCH_COLUMN)

    def rewritten_through_ms(self, version: Version | None = None) -> int:
        """Return the ingestion time of the last rewritten batch, or 0 if there is none."""
        return (version or self.kept.versions.latest()).notes.get("through_ms", 0)

    def _register_batches(self, name: str) -> None:
        # A table created directly over partitioned Parquet files loses its declared schema, and
        # Spark would infer it from a file that may since have been deleted.
        empty_dir = f"{self.path}/_empty" if self.format == "parquet" else None
        if empty_dir:
            self._files.make_folder(empty_dir)
        catalog.register_table(
            self.spark, name, self.path, self._schema(), self.format, empty_dir
        )

    def register(self) -> None:
        version = self.kept.versions.latest()
        if not version.number:
            return self._register_batches(self.name)
        append_table = f"{self.name}_appended"
        self._register_batches(append_table)
        retained_sql = catalog.parquet_relation_sql(self.kept.path, version.folders)
        catalog.register_view(
            self.spark,
            self.name,
            f"SELECT *, unix_millis(_ingested_at) AS {_BATCH_COLUMN} FROM {retained_sql} UNION ALL"
            f" SELECT * FROM {append_table} WHERE {_BATCH_COLUMN} > {self.rewritten_through_ms(version)}",
        )
        # Creating the view caches the table's file listing in the session, so invalidate it.
        self.spark.catalog.refreshTable(append_table)

    def _since(self, version: Version, df: DataFrame) -> DataFrame:
        return df.where(F.col(_BATCH_COLUMN) > self.rewritten_through_ms(version)).drop(
            _BATCH_COLUMN
        )

    def read(self) -> DataFrame:
        version = self.kept.versions.latest()
        recent_df = self._since(version, super().read())
        return (
            self.kept.rows_of(version).unionByName(recent_df)
            if version.number
            else recent_df
        )

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream batches since the last rewrite. Readers further behind must also read `kept`."""
        return self._since(
            self.kept.versions.latest(), super().read_stream(max_files_per_batch)
        )

    def rewrite(self, filter_rows: Callable[[DataFrame], DataFrame], **notes) -> None:
        """Atomically replace the rows ingested so far with those returned by `filter_rows`."""
        df = self.read()
        ingested_ms = F.unix_millis("_ingested_at")
        max_ingested_ms = df.select(F.max(ingested_ms)).first()[0] or 0
        cutoff_ms = max(max_ingested_ms, self.rewritten_through_ms())
        retained_df = filter_rows(df.where(ingested_ms <= cutoff_ms))
        self.kept.replace(retained_df.select(df.columns), through_ms=cutoff_ms, **notes)
        self.register()

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List directories that were already obsolete `keep_versions - 1` rewrites ago."""
        versions = self.kept.versions
        cutoff_ms = self.rewritten_through_ms(versions.recent(keep_versions)[0])
        if self.format != "parquet":
            # Transactional formats track their files in their own log and handle their own cleanup.
            return versions.unused_folders(keep_versions)
        partitions = self._files.matching(f"{self.path}/{_BATCH_COLUMN}=*")
        superseded = [
            path for path in partitions if int(path.rpartition("=")[2]) <= cutoff_ms
        ]
        return superseded + versions.unused_folders(keep_versions)
