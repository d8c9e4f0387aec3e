"""Test data builders for small tables, CDC messages and exports."""

from __future__ import annotations

import json
import re
import os
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.instants import epoch_ms
from cartlake.sources.feeds import FileFeed
from cartlake.tables import ALL_TABLES, ORDER_LINES, TableSpec

START_MS = epoch_ms("2025-03-02")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "decimal(10,0)": pa.decimal128(10, 0),
    "timestamp": pa.timestamp("ms", "UTC"),
}
MESSAGE_COLUMNS = {
    "msg_offset": "bigint",
    "msg_partition": "int",
    "topic": "string",
    "msg_timestamp": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}
EXPORT_TABLES = {
    **{f"source_{spec.entity}s": spec.columns for spec in ALL_TABLES},
    **{spec.feed: MESSAGE_COLUMNS for spec in ALL_TABLES},
    "train_order_lines": ORDER_LINES.columns,
    "csv_records": {
        "file_name": "string",
        "record_no": "bigint",
        "target_table": "string",
        "record_text": "string",
    },
    "product_file_blocks": {
        "file_id": "bigint",
        "block_no": "bigint",
        "content": "binary",
    },
}


class Message(NamedTuple):
    offset: int
    partition: int
    topic: str
    arrival_ms: int
    key: bytes | None
    value: bytes | None


def envelope(
    spec: TableSpec,
    op: str | None,
    after=None,
    before=None,
    at: int | None = 0,
    lsn=1,
    **extra,
) -> str:
    """Build a CDC envelope timestamped `at` ms after `START_MS`. `extra` extends the after image."""
    event_time_ms = None if at is None else START_MS + at
    return json.dumps(
        {
            "before": before and dict(zip(spec.columns, before)),
            "after": after and {**dict(zip(spec.columns, after)), **extra},
            "source": {
                "table": spec.name,
                "ts_ms": event_time_ms,
                "lsn": lsn,
                "txId": lsn,
            },
            "op": op,
            "ts_ms": event_time_ms,
        }
    )


def messages(
    spec: TableSpec, payloads: Iterable[str | None], first_offset: int = 0
) -> list[Message]:
    return [
        Message(
            offset,
            0,
            f"shop.source.{spec.name}",
            START_MS + offset,
            None,
            text and text.encode(),
        )
        for offset, text in enumerate(payloads, first_offset)
    ]


def make_arrow_table(columns: dict[str, str], rows: Sequence[Sequence]) -> pa.Table:
    arrays = {}
    for index, (name, sql_type) in enumerate(columns.items()):
        values = [row[index] for row in rows]
        if sql_type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        arrays[name] = pa.array(values, _ARROW_TYPES[sql_type])
    return pa.table(arrays)


def make_df(
    spark: SparkSession, columns: dict[str, str] | str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame. `columns` maps names to types, or lists space-separated bigint columns."""
    if isinstance(columns, str):
        columns = dict.fromkeys(columns.split(), "bigint")
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_export(export_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write a Parquet export. Tables not passed in or backed by an `Inbox` are written empty."""
    assert set(tables) <= set(EXPORT_TABLES)
    export_dir.mkdir(exist_ok=True)
    for name, columns in EXPORT_TABLES.items():
        path = export_dir / f"{name}.parquet"
        if not path.is_dir():
            pq.write_table(make_arrow_table(columns, tables.get(name, [])), path)
    return str(export_dir)


def collect_sorted(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written by a DataFrame that has already been collected."""

    def count_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_subtree(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return written + sum(
            count_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_subtree(df._jdf.queryExecution().executedPlan())


def min_shuffle_partitions(df: DataFrame) -> int:
    """Return the smallest partition count among the plan's hash-partitioned shuffles."""
    counts = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", physical_plan(df))
    return min(map(int, counts))


class Inbox:
    """A file-based streaming source in which each message file becomes one micro-batch."""

    def __init__(self, parent_dir: Path, spec: TableSpec):
        self.folder = parent_dir / f"{spec.feed}.parquet"
        self.spec = spec
        self.folder.mkdir()
        self.feed = FileFeed(str(self.folder), max_files_per_batch=1)
        self._deliveries = self._next_offset = 0

    def deliver_rows(self, rows: Sequence[Message]) -> None:
        staging_path = self.folder / "_draft"
        pq.write_table(make_arrow_table(MESSAGE_COLUMNS, rows), staging_path)
        mtime = START_MS // 1000 + self._deliveries
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(self.folder / f"{self._deliveries}.parquet")
        self._deliveries += 1

    def deliver(self, *payloads: str | None) -> None:
        self.deliver_rows(messages(self.spec, payloads, self._next_offset))
        self._next_offset += len(payloads)
