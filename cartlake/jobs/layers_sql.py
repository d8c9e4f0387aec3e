"""DuckDB reference queries for the `layers` jobs."""

from __future__ import annotations

from cartlake.jobs.marts_sql import product_leaderboard_sql
from cartlake.jobs.shared_sql import (
    NEWEST_FIRST,
    changes,
    json_field_sql,
    latest,
    live,
    merged_table_sql,
    messages,
    denormalized_lines_sql,
)
from cartlake.operators.envelopes import CONNECTOR_FIELDS, SOURCE_FIELDS
from cartlake.tables import (
    AISLES,
    ALL_TABLES,
    DEPARTMENTS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    TableSpec,
)


def _bronze_sql(spec: TableSpec) -> str:
    def json_member_sql(image: str, name: str, dtype: str) -> str:
        cast_type = "VARCHAR" if dtype == "string" else "BIGINT"
        return f"""'"{name}":' || to_json({json_field_sql(image, name, dtype)}::{cast_type})"""

    def image_json_sql(image: str) -> str:
        members = (json_member_sql(image, *column) for column in spec.columns.items())
        return f"if({image} IS NULL, NULL, '{{' || concat_ws(',', {', '.join(members)}) || '}}')"

    source_cols = (
        f"{json_field_sql('envelope', f'source.{name}', dtype)} AS _source_{name}"
        for name, dtype in SOURCE_FIELDS.items()
    )
    connector_cols = (
        f"{json_field_sql('envelope', name)} AS _connector_{name}"
        for name in CONNECTOR_FIELDS
    )
    return f"""
    SELECT {", ".join(spec.columns)},
           {image_json_sql("before")} AS before_json, {image_json_sql("after")} AS after_json,
           {", ".join(source_cols)}, op AS _op, {", ".join(connector_cols)},
           arrival AS _kafka_timestamp, topic AS _topic, msg_partition AS _partition,
           msg_offset AS _offset, if(envelope IS NULL, body, NULL) AS _corrupt_record
    FROM {messages(spec)}"""


def _after_handover_sql(spec: TableSpec) -> str:
    def json_object_sql(names) -> str:
        dtypes = {
            name: "VARCHAR" if spec.columns[name] == "string" else "BIGINT"
            for name in names
        }
        members = (
            f"""'"{name}":' || to_json({name}::{dtype})"""
            for name, dtype in dtypes.items()
        )
        return f"'{{' || concat_ws(',', {', '.join(members)}) || '}}'"

    columns = ", ".join(spec.columns)
    key = ", ".join(spec.key)
    return f"""(
    SELECT '{spec.name}' AS table_name, {json_object_sql(spec.key)} AS row_key,
           {json_object_sql(spec.columns)} AS row_json, epoch_ms(ts_ms) AS updated_at, is_deleted,
           count(*) OVER (PARTITION BY {key}) AS changes
    FROM (
        SELECT {columns}, is_deleted, ts_ms, lsn, msg_offset, msg_partition FROM {changes(spec)}
        UNION ALL
        SELECT {columns}, FALSE, 1740873600000, NULL, NULL, NULL FROM source_{spec.entity}s)
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {NEWEST_FIRST}) = 1)"""


SILVER_AFTER_HANDOVER = " UNION ALL ".join(map(_after_handover_sql, ALL_TABLES))

BRONZE_ORDERS = _bronze_sql(ORDERS)
BRONZE_ORDER_LINES = _bronze_sql(ORDER_LINES)
BRONZE_PRODUCTS = _bronze_sql(PRODUCTS)
BRONZE_AISLES = _bronze_sql(AISLES)
BRONZE_DEPARTMENTS = _bronze_sql(DEPARTMENTS)

BRONZE_FROM_OFFSETS = f"""
SELECT msg_partition AS _partition, msg_offset AS _offset, arrival AS _kafka_timestamp,
       op AS _op, order_id
FROM {messages(ORDERS)}
QUALIFY msg_offset >= min(msg_offset) FILTER (arrival >= TIMESTAMP '2025-03-09')
                      OVER (PARTITION BY msg_partition)
"""

SILVER_ORDERS = f"SELECT * FROM {latest(ORDERS)}"
SILVER_ORDER_LINES = f"SELECT * FROM {latest(ORDER_LINES)}"
SILVER_PRODUCTS = f"SELECT * FROM {latest(PRODUCTS)}"
SILVER_AISLES = f"SELECT * FROM {latest(AISLES)}"
SILVER_DEPARTMENTS = f"SELECT * FROM {latest(DEPARTMENTS)}"

MERGED_ORDER_LINES = f"SELECT * FROM {merged_table_sql(ORDER_LINES)}"

LEADERBOARD_FROM_FEEDS = product_leaderboard_sql(
    denormalized_lines_sql(*(live(latest(spec)) for spec in ALL_TABLES))
)

LEADERBOARD_FROM_LOAD_AND_FEEDS = product_leaderboard_sql(
    denormalized_lines_sql(*(live(merged_table_sql(spec)) for spec in ALL_TABLES))
)
