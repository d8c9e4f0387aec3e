"""CDC feed audits for missing offsets, late or replayed events, and schema drift.

A message is identified by its partition and offset; rows that share both are duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.instants import utc_date
from cartlake.functions.nulls import all_not_null
from cartlake.operators.envelopes import with_envelope
from cartlake.operators.frames import union_by_name
from cartlake.operators.sequences import (
    ChunkedWindow,
    preceding_max,
    running_row_number,
    previous_row,
)
from cartlake.scratch import materialize
from cartlake.tables import TableSpec

MessagesByTable = Mapping[TableSpec, DataFrame]

IS_ROW_CHANGE = "op IN ('c', 'u', 'd')"


def union_feeds(messages: MessagesByTable) -> DataFrame:
    """Union the messages of all given tables, tagging each row with its `feed` name."""
    return union_by_name(
        df.withColumn("feed", F.lit(spec.feed)) for spec, df in messages.items()
    )


def extract_envelope_metadata(messages: MessagesByTable) -> DataFrame:
    """Extract envelope metadata common to all tables: operation, transaction, LSN and lag."""
    fields = {
        "op": "string",
        "source": dict.fromkeys(("ts_ms", "txId", "lsn"), "bigint"),
    }
    return with_envelope(union_feeds(messages), fields).selectExpr(
        "feed",
        "msg_partition",
        "msg_offset",
        "msg_timestamp",
        "msg_value IS NULL AS is_tombstone",
        "envelope.op",
        "envelope.source.txId AS tx_id",
        "envelope.source.lsn",
        "try_subtract(unix_millis(msg_timestamp), envelope.source.ts_ms) AS lag_ms",
    )


def transactions(messages: MessagesByTable) -> DataFrame:
    """Summarize each source transaction's size and arrival time range, deduplicating replays."""
    events = (
        extract_envelope_metadata(messages)
        .where(f"{IS_ROW_CHANGE} AND tx_id IS NOT NULL")
        .groupBy("feed", "tx_id", "lsn", "op")
        .agg(F.min("msg_timestamp").alias("arrival"))
    )
    table_flags = (F.max((F.col("feed") == spec.feed).cast("int")) for spec in messages)
    return events.groupBy("tx_id").agg(
        sum(table_flags).alias("tables_touched"),
        F.expr("count_if(op = 'c') AS inserts"),
        F.expr("count_if(op = 'u') AS updates"),
        F.expr("count_if(op = 'd') AS deletes"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )


def classify_arrivals(change_log: DataFrame, spec: TableSpec) -> DataFrame:
    """Classify each change as first, newer, late or replayed against its key's prior arrivals."""
    version_cols = ["_connector_ts_ms", "_source_lsn"]
    arrival_cols = ["_kafka_timestamp", "_partition", "_offset"]
    changes = change_log.where(all_not_null(*spec.key)).select(
        *spec.key, *version_cols, *arrival_cols
    )
    changes = materialize(changes.distinct())
    key_window = ChunkedWindow(changes, spec.key, arrival_cols)
    version_window = ChunkedWindow(changes, [*spec.key, *version_cols], arrival_cols)
    with_history = version_window.scan(
        key_window.scan(changes, newest=preceding_max(F.struct(*version_cols))),
        copy=running_row_number(),
    )
    outcome = (
        F.when(F.isnull("newest"), "first")
        .when(F.col("copy") > 1, "replayed")
        .when(F.col("newest") < F.struct(*version_cols), "newer")
        .otherwise("late")
    )
    return with_history.withColumn("outcome", outcome).selectExpr(
        "_partition AS msg_partition",
        "_offset AS msg_offset",
        *spec.key,
        "outcome",
        "IF(outcome = 'newer', NULL, newest._connector_ts_ms - _connector_ts_ms) AS behind_ms",
    )


def offset_gaps(messages: MessagesByTable) -> DataFrame:
    """Find missing offset ranges per partition, with the arrival times of the adjacent messages."""
    partition_cols = ["feed", "msg_partition"]
    offsets = union_feeds(messages).select(
        *partition_cols, "msg_offset", "msg_timestamp"
    )
    with_previous = ChunkedWindow(offsets, partition_cols, ["msg_offset"]).scan(
        offsets.distinct(), before=previous_row("msg_offset", "msg_timestamp")
    )
    return with_previous.where("msg_offset - 1 > before.msg_offset").selectExpr(
        *partition_cols,
        "before.msg_offset + 1 AS gap_start",
        "msg_offset - 1 AS gap_end",
        "msg_offset - before.msg_offset - 1 AS missing",
        "before.msg_timestamp AS time_before",
        "msg_timestamp AS time_after",
    )


def schema_drift(messages: MessagesByTable) -> DataFrame:
    """Report after-image fields missing from the declared schemas, with counts and time range."""
    with_declared_cols = {
        spec: df.withColumn("declared", F.lit(list(spec.columns)))
        for spec, df in messages.items()
    }
    parsed = with_envelope(
        union_feeds(with_declared_cols), {"after": "map<string,string>"}
    )
    undeclared_fields = parsed.selectExpr(
        "feed",
        "msg_partition",
        "msg_offset",
        "msg_timestamp",
        "reverse(filter(map_entries(envelope.after), f -> NOT array_contains(declared, f.key)))"
        " AS last_first",
    )
    # JSON allows duplicate keys; keep the last value.
    field_occurrences = (
        undeclared_fields.selectExpr("*", "posexplode(last_first) AS (index, field)")
        .where("array_position(last_first.key, field.key) = index + 1")
        .selectExpr(
            "feed",
            "msg_partition",
            "msg_offset",
            "msg_timestamp",
            "field.key AS field_name",
            "field.value IS NOT NULL AS is_filled",
        )
        .distinct()
    )
    return field_occurrences.groupBy("feed", "field_name").agg(
        F.count("*").alias("messages"),
        F.count_if("is_filled").alias("filled"),
        F.min("msg_timestamp").alias("first_seen"),
        F.max("msg_timestamp").alias("last_seen"),
    )


def capture_lag(messages: MessagesByTable, accuracy: int = 1000) -> DataFrame:
    """Compute daily commit-to-arrival lag percentiles, with relative rank error 1 / `accuracy`."""
    percentiles = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    daily = (
        extract_envelope_metadata(messages)
        .where(f"{IS_ROW_CHANGE} AND lag_ms IS NOT NULL")
        .groupBy("feed", utc_date("msg_timestamp").alias("arrival_date"))
    )
    return daily.agg(
        F.count("*").alias("messages"),
        F.max("lag_ms").alias("max_lag_ms"),
        percentiles[0].alias("p50_lag_ms"),
        percentiles[1].alias("p95_lag_ms"),
        percentiles[2].alias("p99_lag_ms"),
    )
