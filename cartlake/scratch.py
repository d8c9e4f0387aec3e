"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartlake.session import run_concurrently
from cartlake.sources.files import HadoopFileSystem

_created_scratch_folders: list[str] = []


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cartlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _created_scratch_folders.append(HadoopFileSystem(spark, folder).qualified(folder))
    return folder


def remove_if_scratch(spark: SparkSession, folders: list[str]) -> list[str]:
    """Delete any of `folders` inside this run's scratch folders, and return the rest."""
    scratch_prefixes = tuple(f"{folder}/" for folder in _created_scratch_folders)
    for folder in folders:
        if folder.startswith(scratch_prefixes):
            HadoopFileSystem(spark, folder).remove(folder)
    return [folder for folder in folders if not folder.startswith(scratch_prefixes)]


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and truncate its lineage so that it can be reused without recomputation."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    get_checkpoint_folder(spark)
    return run_concurrently(spark, materialize, dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Once it is read, the optimizer uses its actual size."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
