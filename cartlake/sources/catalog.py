"""SQL catalog registration. Tables are external, so catalog changes never modify data files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cartlake.sources.files import build_glob_path


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return EXTERNAL, VIEW, or None if `name` does not exist. Raise for a managed table."""
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table, and replacing it would delete its files"
        )
    return table_type


def create_namespace(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(path)}")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    table_format: str = "parquet",
    initial_location: str | None = None,
) -> None:
    """Register `name` as an external table at `path`, atomically unless its schema changes.

    If `initial_location` is given, a new table is created there and then pointed at `path`.
    """
    table_type = _get_table_type(spark, name)
    needs_create = not (
        table_type == "EXTERNAL"
        and _columns_ddl(spark.table(name).schema) == _columns_ddl(schema)
    )
    if needs_create:
        if table_type:
            spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
        table_ddl = f"{name} ({_columns_ddl(schema)}) USING {table_format}"
        spark.sql(
            f"CREATE TABLE {table_ddl} LOCATION {_quote_literal(initial_location or path)}"
        )
    if initial_location or not needs_create:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(path)}")


def register_folder(
    spark: SparkSession, name: str, root: str, folder: str, schema: StructType
) -> None:
    """Like `register_table`, but replace an existing view in place so its name always resolves."""
    if _get_table_type(spark, name) == "VIEW":
        register_view(
            spark, name, f"SELECT * FROM {parquet_relation_sql(root, [folder])}"
        )
    else:
        register_table(spark, name, f"{root}/{folder}", schema)


def register_table_if_missing(
    spark: SparkSession, name: str, path: str, table_format: str
) -> None:
    """Register a table that stores its own schema, unless it is already in the catalog."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} USING {table_format} LOCATION {_quote_literal(path)}"
    )
    spark.catalog.refreshTable(name)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view over `query`, switching all of its inputs atomically."""
    if _get_table_type(spark, name) == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def parquet_relation_sql(root: str, folders: list[str]) -> str:
    """Return a single SQL relation that reads the given Parquet folders under `root`."""
    return f"parquet.`{build_glob_path(root, folders)}`"
