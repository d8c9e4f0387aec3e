"""Specs for the five shop database tables. Every layer derives its schemas and names from these."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cache

from pyspark.sql import DataFrame

from cartlake.operators.frames import with_sized_shuffles, estimate_num_partitions


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A source table definition: table name, entity name, primary key and column SQL types."""

    name: str
    entity: str
    key: tuple[str, ...]
    columns: Mapping[str, str] = field(hash=False)

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]

    @property
    def feed(self) -> str:
        """The name of the table's change feed in exports and reports."""
        return f"{self.entity}_messages"

    @property
    def silver_name(self) -> str:
        return f"{self.name}_clean"

    def widened(self, new_columns: Mapping[str, str]) -> TableSpec:
        return replace(self, columns={**self.columns, **new_columns})


DEPARTMENTS = TableSpec(
    name="departments",
    entity="department",
    key=("department_id",),
    columns={"department_id": "bigint", "department": "string"},
)
AISLES = TableSpec(
    name="aisles",
    entity="aisle",
    key=("aisle_id",),
    columns={"aisle_id": "bigint", "aisle": "string"},
)
PRODUCTS = TableSpec(
    name="products",
    entity="product",
    key=("product_id",),
    columns={
        "product_id": "bigint",
        "product_name": "string",
        "aisle_id": "bigint",
        "department_id": "bigint",
    },
)
ORDERS = TableSpec(
    name="orders",
    entity="order",
    key=("order_id",),
    columns={
        "order_id": "bigint",
        "user_id": "bigint",
        "eval_set": "string",
        "order_number": "int",
        "order_dow": "int",
        "order_hour_of_day": "int",
        "days_since_prior_order": "decimal(10,0)",
    },
)
ORDER_LINES = TableSpec(
    name="order_products_prior",
    entity="order_line",
    key=("order_id", "product_id"),
    columns={
        "order_id": "bigint",
        "product_id": "bigint",
        "add_to_cart_order": "bigint",
        "reordered": "int",
    },
)

ALL_TABLES = (ORDER_LINES, ORDERS, PRODUCTS, AISLES, DEPARTMENTS)
TABLES_BY_NAME = {spec.name: spec for spec in ALL_TABLES}


class Shop:
    """The current state of the five tables, each unique on its primary key and loaded lazily.

    `pending_rows` returns the number of pending changes that each read of a table must merge.
    """

    def __init__(
        self,
        read_table: Callable[[TableSpec], DataFrame],
        pending_rows: Callable[[TableSpec], int] = lambda spec: 0,
    ):
        self.table = cache(read_table)
        self.row_count = cache(
            lambda spec: with_sized_shuffles(
                self.table(spec), pending_rows(spec)
            ).count()
        )

    def in_tasks(self, df: DataFrame, *key: str, per_line: int = 1) -> DataFrame:
        """Repartition into bounded-size partitions, assuming up to `per_line` rows per order line.

        Spark neither coalesces nor splits these partitions, so `key` must not be skewed.
        """
        num_partitions = estimate_num_partitions(
            df.sparkSession, per_line * self.row_count(ORDER_LINES)
        )
        return df.repartition(num_partitions, *key)

    @property
    def lines(self) -> DataFrame:
        return self.table(ORDER_LINES)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def aisles(self) -> DataFrame:
        return self.table(AISLES)

    @property
    def departments(self) -> DataFrame:
        return self.table(DEPARTMENTS)
