"""Reader for a shop export: a directory of source tables, CDC messages and CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.changes import get_applicable_changes
from cartlake.operators.envelopes import TIMING_FIELDS, change_log
from cartlake.sources.feeds import FileFeed, repartition_for_parsing
from cartlake.sources.files import build_glob_path
from cartlake.tables import ALL_TABLES, ORDER_LINES, Shop, TableSpec, to_ddl

CSV_RECORD_SCHEMA = (
    "file_name string, record_no bigint, target_table string, record_text string"
)
FILE_BLOCK_SCHEMA = "file_id bigint, block_no bigint, content binary"


class Export(Shop):
    """Reads `source_<entity>s.parquet` and `<entity>_messages.parquet` files or directories."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            lambda spec: self._read(f"source_{spec.entity}s", to_ddl(spec.columns))
        )
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def next_order_lines(self) -> DataFrame:
        """Order lines from the customers' `train` orders, used as model labels."""
        return self._read("train_order_lines", to_ddl(ORDER_LINES.columns))

    def csv_records(self, spec: TableSpec) -> DataFrame:
        """Return the CSV records delivered for the given table."""
        records = self._read("csv_records", CSV_RECORD_SCHEMA)
        return records.where(records.target_table == spec.name)

    @property
    def product_file_blocks(self) -> DataFrame:
        """Raw bytes of the delivered product CSV files, split into numbered blocks."""
        return self._read("product_file_blocks", FILE_BLOCK_SCHEMA)

    def feed(self, *specs: TableSpec) -> FileFeed:
        """Return a single feed of the CDC messages for one or more tables."""
        return FileFeed(
            build_glob_path(self.folder, [f"{spec.feed}.parquet" for spec in specs])
        )

    def feeds(self) -> dict[TableSpec, FileFeed]:
        return {spec: self.feed(spec) for spec in ALL_TABLES}

    def messages(self, spec: TableSpec) -> DataFrame:
        return repartition_for_parsing(self.feed(spec).read(self.spark))

    def all_messages(self) -> dict[TableSpec, DataFrame]:
        return {spec: self.messages(spec) for spec in ALL_TABLES}

    def change_log(self, spec: TableSpec) -> DataFrame:
        """Parse a table's messages into bronze rows with only the lineage fields reports use."""
        return change_log(self.messages(spec), spec, TIMING_FIELDS)

    def changes(self, spec: TableSpec) -> DataFrame:
        return get_applicable_changes(self.change_log(spec), spec)
