"""Customer data erasure for bronze and silver, which otherwise retain all data."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.envelopes import with_envelope
from cartlake.operators.frames import union_by_name
from cartlake.operators.sieves import KeySet
from cartlake.scratch import materialize, remove_if_scratch
from cartlake.session import run_concurrently
from cartlake.sources.lake import Lake
from cartlake.tables import ORDER_LINES, ORDERS, TableSpec

_ID_COLUMN_TYPES = {"order_id": "bigint", "user_id": "bigint"}
_MESSAGE_ID_COLUMNS = ["_partition", "_offset"]


class ErasureReport(NamedTuple):
    """A table's cumulative erased row count and the folders that may still contain erased rows."""

    table_name: str
    erased_rows: int
    folders_to_remove: list[str]


def _parse_id_parts(bronze_df: DataFrame) -> DataFrame:
    values = bronze_df.selectExpr(
        *_MESSAGE_ID_COLUMNS, "_raw_key", "_raw_value AS msg_value"
    )
    images = with_envelope(
        values, {"before": _ID_COLUMN_TYPES, "after": _ID_COLUMN_TYPES}
    )
    keys = with_envelope(
        images.selectExpr(*_MESSAGE_ID_COLUMNS, "envelope.*", "_raw_key AS msg_value"),
        _ID_COLUMN_TYPES,
    )
    return keys.withColumnRenamed("envelope", "key")


def extract_referenced_ids(bronze_df: DataFrame) -> DataFrame:
    """Extract `order_id` and `user_id` from each `part` of a bronze row: before, after and key."""
    stack_expr = "stack(3, 'before', before, 'after', after, 'key', key) AS (part, ids)"
    return (
        _parse_id_parts(bronze_df)
        .selectExpr(*_MESSAGE_ID_COLUMNS, stack_expr)
        .select(*_MESSAGE_ID_COLUMNS, "part", "ids.*")
    )


def drop_erased_orders(lake: Lake, spec: TableSpec, bronze_df: DataFrame) -> DataFrame:
    """Filter out messages for erased orders so broker redelivery cannot restore them to bronze."""
    erased_table = (
        lake.table("state", "erased_order_ids") if lake.settings.root else None
    )
    if spec not in (ORDERS, ORDER_LINES) or not (
        erased_table and erased_table.exists()
    ):
        return bronze_df
    key_order_id = F.from_json(
        F.col("_raw_key").cast("string"), "order_id bigint"
    ).order_id
    ids = erased_table.read().toDF("erased_id")
    return bronze_df.join(
        ids, F.coalesce("order_id", key_order_id) == F.col("erased_id"), "left_anti"
    )


def _record_erased_ids(lake: Lake, column: str, ids: DataFrame) -> KeySet:
    """Add `ids` to the state table of erased IDs and return the full set."""
    table = lake.table("state", f"erased_{column}s")
    new_ids = ids.select(F.col(column).cast("bigint"))
    all_ids = table.read(if_missing=f"{column} bigint").union(new_ids)
    return KeySet(table.replace(all_ids.dropna().distinct()))


def _erase_bronze(
    lake: Lake, spec: TableSpec, users: KeySet, orders: KeySet
) -> ErasureReport:
    table = lake.bronze(spec)
    bronze_df = table.read()
    distinct_ids_expr = (
        "inline(array_distinct(array_compact(array(before, after, key))))"
    )
    referenced_ids = materialize(
        _parse_id_parts(bronze_df).selectExpr(*_MESSAGE_ID_COLUMNS, distinct_ids_expr)
    )
    matched_df = union_by_name(
        ids.matching(referenced_ids).select(_MESSAGE_ID_COLUMNS)
        for ids in (users, orders)
    )
    keys_to_erase = KeySet(materialize(matched_df.distinct()))
    erased_count = table.kept.notes().get("erased_rows", 0)
    if match_count := keys_to_erase.matching(bronze_df).count():
        erased_count += match_count
        table.rewrite(keys_to_erase.others, erased_rows=erased_count)
    table.register()
    return ErasureReport(
        table.name, erased_count, remove_if_scratch(lake.spark, table.unused_folders(1))
    )


def _erase_silver(lake: Lake, spec: TableSpec, orders: KeySet) -> ErasureReport:
    table = lake.silver(spec)
    silver_df = lake.silver_rows(spec)
    erased_count = table.notes().get("erased_rows", 0)
    if match_count := orders.matching(silver_df).count():
        erased_count += match_count
        table.replace(orders.others(silver_df), erased_rows=erased_count)
    elif erased_count:
        table.register()
    return ErasureReport(
        table.name, erased_count, remove_if_scratch(lake.spark, table.unused_folders(1))
    )


def erase_customers(
    lake: Lake, customers: DataFrame, loaded_orders: DataFrame | None = None
) -> list[ErasureReport]:
    """Erase the orders and order lines of each `user_id` in `customers`. Streams must be stopped.

    An order is erased if silver, any bronze row image or the bulk load (`loaded_orders`) ever
    linked it to one of these customers. A bronze row is erased if its images or key reference
    such an order or customer. The IDs are persisted first, so an interrupted run can be retried
    after the linking rows are deleted. Each table is fully rewritten, and only if rows match.

    Superseded folders are deleted only in a scratch lake created by this run. In any other lake
    they are reported, and the erasure is not complete until the lake's owner deletes them.
    """
    users = _record_erased_ids(lake, "user_id", customers)
    images = extract_referenced_ids(lake.bronze(ORDERS).read()).where("part != 'key'")
    order_sources = [lake.silver_rows(ORDERS), images]
    if loaded_orders is not None:
        order_sources.append(loaded_orders)
    user_orders = users.matching(
        union_by_name(df.select(*_ID_COLUMN_TYPES) for df in order_sources)
    )
    orders = _record_erased_ids(lake, "order_id", user_orders)

    def erase_orders_and_lines(
        erase: Callable[[TableSpec], ErasureReport],
    ) -> list[ErasureReport]:
        return run_concurrently(lake.spark, erase, (ORDERS, ORDER_LINES))

    bronze_reports = erase_orders_and_lines(
        lambda spec: _erase_bronze(lake, spec, users, orders)
    )
    return bronze_reports + erase_orders_and_lines(
        lambda spec: _erase_silver(lake, spec, orders)
    )


def count_rows_per_order(lake: Lake) -> DataFrame:
    """Count rows per `order_id` in the bronze and silver tables for orders and order lines."""
    tables = {
        "bronze_order_rows": lake.bronze(ORDERS).read(),
        "bronze_line_rows": lake.bronze(ORDER_LINES).read(),
        "silver_order_rows": lake.silver_rows(ORDERS),
        "silver_line_rows": lake.silver_rows(ORDER_LINES),
    }
    ids = union_by_name(
        df.select("order_id", F.lit(name).alias("of")) for name, df in tables.items()
    )
    return ids.groupBy("order_id").agg(
        *(F.count_if(ids.of == name).alias(name) for name in tables)
    )
