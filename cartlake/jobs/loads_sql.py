"""DuckDB reference queries for the `loads` jobs."""

from __future__ import annotations

from cartlake.jobs.shared_sql import messages
from cartlake.tables import ALL_TABLES, ORDERS, PRODUCTS, TableSpec

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_NUMERIC_PATTERNS = {
    "int": "[0-9]+",
    "bigint": "[0-9]+",
    "decimal(10,0)": "[0-9]+([.][0-9]+)?",
}


def _parsed_records_sql(spec: TableSpec) -> str:
    pattern = f"^{','.join([_FIELD_PATTERN] * len(spec.columns))}$"
    text_exprs, value_exprs = [], []
    for index, (name, dtype) in enumerate(spec.columns.items(), start=1):
        raw_field = f"regexp_extract(record_text, '{pattern}', {index})"
        text_col = f"{name}_text"
        text_exprs.append(
            f"""CASE WHEN {raw_field} LIKE '"%' THEN replace({raw_field}[2:-2], '""', '"')
                     ELSE nullif({raw_field}, '') END AS {text_col}"""
        )
        if dtype == "string":
            value_exprs.append(f"{text_col} AS {name}")
        else:
            value_exprs.append(
                f"""CASE WHEN regexp_full_match({text_col}, ' *[+-]?{_NUMERIC_PATTERNS[dtype]} *')
                         THEN TRY_CAST(trim({text_col}) AS {dtype}) END AS {name}"""
            )
    cast_failed = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in spec.columns
    )
    return f"""(
    SELECT *, CASE WHEN NOT regexp_matches(record_text, '{pattern}') THEN 'malformed'
                   WHEN {cast_failed} THEN 'bad_value'
                   WHEN {" OR ".join(f"{name} IS NULL" for name in spec.key)} THEN 'null_key'
              END AS fault
    FROM (SELECT *, {", ".join(value_exprs)}
          FROM (SELECT *, {", ".join(text_exprs)} FROM csv_records
                WHERE target_table = '{spec.name}' AND record_no <> 1)))"""


def _load_report_sql(spec: TableSpec) -> str:
    return f"""(
    WITH parsed AS {_parsed_records_sql(spec)},
    repeated AS (
        SELECT 1 FROM parsed WHERE fault IS NULL
        GROUP BY {", ".join(spec.key)} HAVING count(*) > 1),
    counted AS (
        SELECT count(*) AS records, count(fault) AS bad_records,
               (SELECT count(*) FROM repeated) AS repeated_keys
        FROM parsed),
    judged AS (
        SELECT *, CASE WHEN bad_records + repeated_keys = 0
                        AND EXISTS (FROM csv_records WHERE target_table = '{spec.name}')
                       THEN 'loaded' ELSE 'rejected' END AS status
        FROM counted)
    SELECT '{spec.name}' AS table_name, *,
           if(status = 'loaded', records, (SELECT count(*) FROM source_{spec.entity}s))
               AS rows_after
    FROM judged)"""


def _snapshot_sql(spec: TableSpec) -> str:
    def json_object_sql(names) -> str:
        value_exprs = {
            n: f"{n}::VARCHAR" if "decimal" in spec.columns[n] else n for n in names
        }
        members = ", ".join(f"'{name}', {value}" for name, value in value_exprs.items())
        return f"json_object({members})::VARCHAR"

    return f"""
    SELECT 'shop.source.{spec.name}' AS topic, {json_object_sql(spec.key)} AS msg_key, 'r' AS op,
           1740873600000 AS ts_ms, {json_object_sql(spec.columns)} AS after_json
    FROM source_{spec.entity}s"""


def _dead_letters_sql(spec: TableSpec) -> str:
    return f"""
    SELECT DISTINCT feed, msg_partition, msg_offset,
           CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN envelope IS NULL THEN 'unreadable'
                WHEN image IS NULL THEN 'no_image' ELSE 'null_key' END AS reason,
           decode(msg_key) AS key_text, body AS value_text
    FROM {messages(spec)} WHERE {" OR ".join(f"{name} IS NULL" for name in spec.key)}"""


LOAD_REPORTS = " UNION ALL ".join(map(_load_report_sql, ALL_TABLES))

LOADED_PRODUCTS = f"""
WITH report AS {_load_report_sql(PRODUCTS)}
SELECT product_id, product_name, aisle_id, department_id FROM {_parsed_records_sql(PRODUCTS)}
WHERE (SELECT status FROM report) = 'loaded'
UNION ALL
SELECT * FROM source_products WHERE (SELECT status FROM report) = 'rejected'
"""

ORDER_RECORD_STATUSES = f"""
SELECT file_name, record_no, status,
       {", ".join(f"if(status = 'loaded', {name}, NULL) AS {name}" for name in ORDERS.columns)}
FROM (
    SELECT *, coalesce(fault, if(
        row_number() OVER (PARTITION BY fault, order_id ORDER BY file_name, record_no) = 1,
        'loaded', 'repeated_key')) AS status
    FROM {_parsed_records_sql(ORDERS)})
"""

SNAPSHOT_MESSAGES = " UNION ALL ".join(map(_snapshot_sql, ALL_TABLES))

ROUTED_TOPICS = f"""
SELECT topic, msg_partition, any_value(allowed.name) AS target_table, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM ({" UNION ALL ".join(f"FROM {spec.feed}" for spec in ALL_TABLES)})
LEFT JOIN (VALUES ('orders'), ('products'), ('aisles'), ('departments')) AS allowed (name)
    ON topic = 'shop.source.' || allowed.name
GROUP BY topic, msg_partition
"""

DEAD_LETTERS = " UNION ALL ".join(map(_dead_letters_sql, ALL_TABLES))
