"""CDC envelopes: parse JSON messages into typed rows, and serialize rows as snapshot messages."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.tables import TableSpec, to_ddl

# The `source` block of a Debezium envelope for PostgreSQL, and the connector's timestamps.
SOURCE_FIELDS = {
    "version": "string",
    "connector": "string",
    "name": "string",
    "ts_ms": "bigint",
    "ts_us": "bigint",
    "ts_ns": "bigint",
    "snapshot": "string",
    "db": "string",
    "sequence": "string",
    "schema": "string",
    "table": "string",
    "txId": "bigint",
    "lsn": "bigint",
    "xmin": "bigint",
}
CONNECTOR_FIELDS = {"ts_ms": "bigint", "ts_us": "bigint", "ts_ns": "bigint"}

# The source fields that order a change in time: commit timestamp and log sequence number.
TIMING_FIELDS = ("ts_ms", "lsn")

# Maps JSON field names to SQL types. Nested objects are nested mappings.
Fields = Mapping[str, "str | Fields"]

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_SNAPSHOT_PREFIX = '{"before":null,"after":'
# Brokers never use negative partitions or offsets. Each snapshot has its own offset range.
_FIRST_SNAPSHOT_OFFSET = -(2**62)
_OFFSETS_PER_SNAPSHOT = 2**33
# SQL predicate matching bronze rows and changes that come from lake-generated snapshots.
IS_SNAPSHOT = f"((_partition < 0 AND _offset < {_FIRST_SNAPSHOT_OFFSET // 2}) IS TRUE)"


def _json_parse_type(dtype: str | Fields) -> str:
    """Return the type to parse as. Decimals use string, as Spark's reader parses "7,5" as 75."""
    if isinstance(dtype, Mapping):
        return f"struct<{to_ddl({name: _json_parse_type(field_type) for name, field_type in dtype.items()})}>"
    return "string" if dtype.startswith("decimal") else dtype


def _is_nested_sql(text: str, path: tuple[str, ...]) -> str:
    """Build a SQL predicate that detects a JSON object or array that Spark parsed as a string.

    The checks short-circuit, cheapest first: few strings start with a bracket, fewer messages have
    a bracket after the field name or a Unicode escape, and only those are parsed again.
    """
    bracket_after_name = rf'"\Q{path[-1]}\E"\s*:\s*[\[{{]'
    json_path = "$" + "".join(f'["{name}"]' for name in path)
    variant_sql = f"try_variant_get(try_parse_json(STRING(msg_value)), '{json_path}')"
    return rf"""
        ascii({text}) IN (ascii('{{'), ascii('['))
        AND (STRING(msg_value) RLIKE r'{bracket_after_name}'
             OR contains(msg_value, BINARY(r'\u00')))
        AND schema_of_variant({variant_sql}) != 'STRING'"""


def _safe_cast_sql(value: str, dtype: str | Fields, path: tuple[str, ...] = ()) -> str:
    """Build SQL that casts a parsed `value` to its declared type, or null on a type mismatch."""
    if isinstance(dtype, Mapping):
        struct_fields = (
            f"'{name}', {_safe_cast_sql(f'{value}.`{name}`', field_type, (*path, name))}"
            for name, field_type in dtype.items()
        )
        return f"IF({value} IS NULL, NULL, named_struct({', '.join(struct_fields)}))"
    if dtype == "string":
        return f"IF({_is_nested_sql(value, path)}, NULL, {value})"
    return f"TRY_CAST({value} AS {dtype})" if dtype.startswith("decimal") else value


def with_envelope(messages: DataFrame, fields: Fields) -> DataFrame:
    """Add `envelope`: the `fields` parsed from `msg_value`, or null unless it is one JSON object.

    A field of the wrong type becomes null without affecting the others. Spark ignores trailing
    text after a JSON value, so the payload is parsed in an array between two sentinels. They hold
    the payload's hash, so a payload that closes or reopens the array cannot forge them. Spark also
    reports both type mismatches and syntax errors as corrupt records, so those few payloads get a
    second, syntax-only pass.
    """
    sentinel = """'{"_seal":', xxhash64(msg_value), '}'"""
    wrapped = f"""concat(
        '{{"value":[', {sentinel}, ',', STRING(msg_value), ',', {sentinel}, '],"complete":true}}')"""
    element_type = _json_parse_type({**fields, "_seal": "bigint"})
    parsed = f"""from_json(
        {wrapped}, 'value array<{element_type}>, complete boolean, fault string',
        map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'fault'))"""
    syntax_check = (
        f"from_json(w.fault, 'complete boolean', map({_STRICT_JSON_OPTIONS}))"
    )
    is_valid = f"""
        w.complete AND size(w.value) = 3
        AND get(w.value, 0)._seal = xxhash64(msg_value)
        AND get(w.value, 2)._seal = xxhash64(msg_value)
        AND (w.fault IS NULL OR {syntax_check}.complete)
    """
    validated = f"transform(array({parsed}), w -> IF({is_valid}, w.value[1], NULL))"
    # A generator blocks predicate pushdown. With a projection, each filter would repeat the parse.
    envelope = (
        f"explode(transform({validated}, raw -> {_safe_cast_sql('raw', fields)}))"
    )
    return messages.withColumn("envelope", F.expr(envelope))


def with_image(
    messages: DataFrame, columns: Mapping[str, str], **fields: str | Fields
) -> DataFrame:
    """Add `envelope` and `image`: the whole after image, or the before image if there is none."""
    parsed = with_envelope(messages, {"before": columns, "after": columns, **fields})
    return parsed.withColumn("image", F.coalesce("envelope.after", "envelope.before"))


def change_log(
    messages: DataFrame,
    spec: TableSpec,
    lineage_fields: Sequence[str] = tuple(SOURCE_FIELDS),
) -> DataFrame:
    """Build one bronze row per message: row image, before/after images, lineage and raw payload.

    No rows are filtered. `_raw_value` preserves fields that `spec` does not declare yet, so that
    columns added later can be backfilled. `lineage_fields` lists the source fields to parse,
    because Spark cannot prune the unused ones.
    """
    source = {name: SOURCE_FIELDS[name] for name in lineage_fields}
    parsed = with_image(
        messages, spec.columns, source=source, op="string", **CONNECTOR_FIELDS
    )
    return parsed.selectExpr(
        "image.*",
        "to_json(envelope.before) AS before_json",
        "to_json(envelope.after) AS after_json",
        *(f"envelope.source.`{name}` AS _source_{name}" for name in lineage_fields),
        "envelope.op AS _op",
        *(f"envelope.{name} AS _connector_{name}" for name in CONNECTOR_FIELDS),
        "msg_timestamp AS _kafka_timestamp",
        "topic AS _topic",
        "msg_partition AS _partition",
        "msg_offset AS _offset",
        "IF(envelope IS NULL, make_valid_utf8(STRING(msg_value)), NULL) AS _corrupt_record",
        "msg_key AS _raw_key",
        "msg_value AS _raw_value",
        "current_timestamp() AS _ingested_at",
    )


def extract_broker_messages(change_log_df: DataFrame) -> DataFrame:
    """Recover the original broker messages from a change log, excluding lake-generated snapshots."""
    return change_log_df.where("_partition >= 0").selectExpr(
        "_offset AS msg_offset",
        "_partition AS msg_partition",
        "_kafka_timestamp AS msg_timestamp",
        "_raw_key AS msg_key",
        "_raw_value AS msg_value",
        "_topic AS topic",
    )


def build_snapshot_messages(
    df: DataFrame,
    spec: TableSpec,
    taken_at_ms: int,
    topic_prefix: str,
    db_schema: str,
    snapshot_no: int = 0,
) -> DataFrame:
    """Build one message per row, in the format of the connector's initial snapshot.

    Each scan partition acts as a broker partition, so offsets are contiguous without a shuffle.
    Partitions and offsets are negative, so no live message is mistaken for a duplicate and any
    change with the same timestamp takes precedence.
    """

    def encode_field(name: str, sql_type: str) -> Column:
        wire_type = "string" if sql_type.startswith("decimal") else sql_type
        return F.col(name).cast(wire_type).alias(name)

    timestamps = {
        "ts_ms": taken_at_ms,
        "ts_us": taken_at_ms * 10**3,
        "ts_ns": taken_at_ms * 10**6,
    }
    source = {"snapshot": "true", "schema": db_schema, "table": spec.name, **timestamps}
    metadata_json = json.dumps(
        {"source": source, "op": "r", **timestamps}, separators=(",", ":")
    )
    image = F.struct(*(encode_field(*column) for column in spec.columns.items()))
    envelope = F.concat(
        F.lit(_SNAPSHOT_PREFIX),
        F.to_json(image, _KEEP_NULLS_OPTIONS),
        F.lit(f",{metadata_json[1:]}"),
    )
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(
        _OFFSETS_PER_SNAPSHOT - 1
    )
    first_offset = _FIRST_SNAPSHOT_OFFSET + snapshot_no * _OFFSETS_PER_SNAPSHOT
    return df.select(
        (row_in_partition + first_offset).alias("msg_offset"),
        (-1 - F.spark_partition_id()).alias("msg_partition"),
        F.timestamp_millis(F.lit(taken_at_ms)).alias("msg_timestamp"),
        F.to_json(F.struct(*spec.key)).cast("binary").alias("msg_key"),
        envelope.cast("binary").alias("msg_value"),
        F.lit(topic_prefix + spec.name).alias("topic"),
    )


def extract_snapshot_fields(messages: DataFrame) -> DataFrame:
    """Extract topic, key, operation, timestamp and image from `build_snapshot_messages` output.

    Uses substrings, because parsing and re-serializing an image would not preserve its exact text.
    """
    with_suffix = messages.selectExpr(
        "topic",
        "STRING(msg_key) AS msg_key",
        "msg_value",
        """substring_index(STRING(msg_value), ',"source":', -1) AS closing""",
    )
    start = len(_SNAPSHOT_PREFIX) + 1
    end = F.octet_length("msg_value") - F.octet_length("closing") - len(',"source":')

    def extract_last_value(name: str) -> Column:
        return F.substring_index(F.substring_index("closing", f'"{name}":', -1), ",", 1)

    return with_suffix.select(
        "topic",
        "msg_key",
        F.btrim(extract_last_value("op"), F.lit('"')).alias("op"),
        extract_last_value("ts_ms").cast("bigint").alias("ts_ms"),
        F.substring("msg_value", start, end - start + 1)
        .cast("string")
        .alias("after_json"),
    )
