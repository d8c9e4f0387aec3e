"""DuckDB SQL fragments shared by the `*_sql` modules. Table names match those in the export.

The queries favour readability and follow the definitions directly. They share no logic with
the Spark jobs that they validate.
"""

from __future__ import annotations

from cartlake.tables import ALL_TABLES, ORDER_LINES, ORDERS, TableSpec

OLDEST_FIRST = "ts_ms NULLS FIRST, lsn NULLS FIRST, msg_offset, msg_partition"
NEWEST_FIRST = (
    "ts_ms DESC NULLS LAST, lsn DESC NULLS LAST, msg_offset DESC, msg_partition DESC"
)


def json_field_sql(json_column: str, path: str, sql_type: str = "bigint") -> str:
    """Build SQL to extract a typed JSON field, or null if it is missing or has the wrong type."""
    text_expr = f"({json_column} ->> '$.{path}')"
    if sql_type == "string":
        is_scalar = f"json_type({json_column}, '$.{path}') NOT IN ('OBJECT', 'ARRAY')"
        return f"CASE WHEN {is_scalar} THEN {text_expr} END"
    if sql_type.startswith("decimal"):
        return f"TRY_CAST({text_expr} AS {sql_type})"
    is_integer = f"json_type({json_column}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({text_expr} AS {sql_type}) END"


def envelopes_sql(spec: TableSpec) -> str:
    """Build SQL to parse each message's CDC envelope, row images and common metadata fields."""
    return f"""(
    SELECT *, coalesce(after, before) AS image FROM (
        SELECT *, '{spec.feed}' AS feed, make_timestamp(epoch_us(msg_timestamp)) AS arrival,
               CASE WHEN json_type(envelope, '$.before') = 'OBJECT'
                    THEN json_extract(envelope, '$.before') END AS before,
               CASE WHEN json_type(envelope, '$.after') = 'OBJECT'
                    THEN json_extract(envelope, '$.after') END AS after,
               {json_field_sql("envelope", "op", "string")} AS op,
               {json_field_sql("envelope", "ts_ms")} AS ts_ms,
               {json_field_sql("envelope", "source.lsn")} AS lsn,
               {json_field_sql("envelope", "source.txId")} AS tx_id,
               {json_field_sql("envelope", "source.ts_ms")} AS committed_ms
        FROM (
            SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{{]')
                           THEN body END AS envelope
            FROM (SELECT *, decode(msg_value) AS body FROM {spec.feed}))))"""


def messages(spec: TableSpec) -> str:
    """Extend `envelopes_sql` with the typed columns of the row image."""
    columns = (
        f"{json_field_sql('image', name, sql_type)} AS {name}"
        for name, sql_type in spec.columns.items()
    )
    return f"(SELECT *, {', '.join(columns)} FROM {envelopes_sql(spec)})"


def changes(spec: TableSpec) -> str:
    """Build SQL to deduplicate messages and drop those with a null key column."""
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in spec.key)
    return f"""(
    SELECT DISTINCT *, epoch_ms(ts_ms) AS updated_at, op IS NOT DISTINCT FROM 'd' AS is_deleted
    FROM {messages(spec)} WHERE {has_key})"""


def latest(spec: TableSpec, condition: str = "TRUE") -> str:
    """Build SQL to select the latest change per key among those matching `condition`."""
    return f"""(
    SELECT {", ".join(spec.columns)}, updated_at, is_deleted FROM {changes(spec)} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY {", ".join(spec.key)} ORDER BY {NEWEST_FIRST}) = 1)"""


def merged_table_sql(spec: TableSpec, condition: str = "TRUE") -> str:
    """Build SQL for the source table with `latest` upserted, keeping soft-deleted rows."""
    return f"""(
    WITH changed AS {latest(spec, condition)}
    SELECT * FROM changed
    UNION ALL
    SELECT *, NULL, FALSE
    FROM source_{spec.entity}s ANTI JOIN changed USING ({", ".join(spec.key)}))"""


def live(relation: str) -> str:
    return f"(SELECT * EXCLUDE (updated_at, is_deleted) FROM {relation} WHERE NOT is_deleted)"


def scaled_mean_sql(column: str) -> str:
    """Build SQL for a column's mean times 10,000, rounded half away from zero to an integer."""
    total = f"sum({column})::HUGEINT"
    count = f"count({column})"
    return f"(sign({total}) * ((20000 * abs({total}) + {count}) // nullif(2 * {count}, 0)))"


REORDER_RATE = f"{scaled_mean_sql('reordered')}::DOUBLE / 100"

ALL_ENVELOPES = f"({' UNION ALL '.join(envelopes_sql(spec) for spec in ALL_TABLES)})"

LINE_INSERTS = f"""(
    SELECT DISTINCT order_id, product_id, committed_ms, epoch_ms(committed_ms) AS committed_at
    FROM {changes(ORDER_LINES)}
    WHERE op = 'c' AND after IS NOT NULL AND committed_ms IS NOT NULL)"""

ORDER_INSERTS = f"""(
    SELECT DISTINCT order_id, user_id, committed_ms, epoch_ms(committed_ms) AS committed_at
    FROM {changes(ORDERS)}
    WHERE op = 'c' AND after IS NOT NULL AND committed_ms IS NOT NULL)"""


def denormalized_lines_sql(
    lines: str, orders: str, products: str, aisles: str, departments: str
) -> str:
    return f"""(
    SELECT * FROM {lines} AS l
    LEFT JOIN {orders} AS o USING (order_id)
    LEFT JOIN {products} AS p USING (product_id)
    LEFT JOIN {aisles} AS a USING (aisle_id)
    LEFT JOIN {departments} AS d USING (department_id))"""


DENORMALIZED_LINES = denormalized_lines_sql(
    *(f"source_{spec.entity}s" for spec in ALL_TABLES)
)
