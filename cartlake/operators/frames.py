"""Helpers for creating, unioning and repartitioning DataFrames."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from contextlib import suppress
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TASK_ROWS_OPTION = "spark.cartlake.taskRows"
# Sorting and grouping this many narrow rows (a few ids each) takes about 200 MB.
DEFAULT_TASK_ROWS = 1_000_000
# Approximate minimum size of such a row in a compressed shuffle.
_SHUFFLED_ROW_BYTES = 8


def empty_relation_sql(schema: StructType) -> str:
    nulls = (f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
    return f"SELECT {', '.join(nulls)} WHERE FALSE"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(
        empty_relation_sql(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[NamedTuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few named tuples, avoiding `createDataFrame`'s Python workers."""
    rows_json = F.lit(json.dumps([row._asdict() for row in rows]))
    return spark.sql("SELECT 1").select(
        F.inline(F.from_json(rows_json, f"array<struct<{schema}>>"))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_fully(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition to the full shuffle partition count, for small but compute-heavy data."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(shuffle_partitions, *columns)


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_OPTION, str(DEFAULT_TASK_ROWS)))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that bounds the narrow rows per task and keeps all cores busy.

    Spark sizes tasks by compressed bytes, which for a row of ids is a tenth of the memory needed
    to sort or group it.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return max(math.ceil(row_count / _get_rows_per_task(spark)), min_partitions)


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind `df` to `spark`, so that it executes with that session's configuration."""
    return (
        df if df.sparkSession is spark else create_empty_df(spark, df.schema).union(df)
    )


def with_sized_shuffles(df: DataFrame, row_count: int) -> DataFrame:
    """Return `df` with every shuffle in its plan sized for `row_count` narrow rows.

    Unlike a repartition, this preserves map-side aggregation, so it tolerates hot keys. Threads
    share a session, so the settings are applied to a cloned session, to which the result is bound.
    """
    spark = df.sparkSession
    num_partitions = estimate_num_partitions(spark, row_count)
    if num_partitions == estimate_num_partitions(spark, 0):
        return df
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Application-level configs cannot be set, and already apply to the new session.
        with suppress(AnalysisException):
            new_session.conf.set(name, value)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    task_bytes = _get_rows_per_task(spark) * _SHUFFLED_ROW_BYTES
    new_session.conf.set(
        "spark.sql.shuffle.partitions", max(num_partitions, shuffle_partitions)
    )
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", task_bytes)
    return rebind_to_session(new_session, df)
