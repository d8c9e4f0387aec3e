"""Read corpus tables and sample training data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Corpus:
    """Reads `documents.parquet`, `labels.parquet` and `benchmark.parquet`, as files or folders."""

    spark: SparkSession
    folder: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{table}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Documents with `doc_id`, `text`, `lang`, `source` and `n_chars` columns."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """`quality` and `toxic` labels (0 or 1) by `doc_id`, for a subset of the documents."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items (`item_id`, `text`) that must be excluded from training data."""
        return self._read("benchmark")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` is in the given fold. The split is reproducible in other engines."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Deterministically sample up to `max_rows` documents with `doc_id`, `text` and `label`.

    IDs are sampled and broadcast, so only sampled text is shuffled. Rows with a null ID or a label
    other than 0 or 1 are dropped. IDs are deduplicated by taking the maximum label and text.
    """
    sampled_labels = (
        labels.select(
            F.col("doc_id").alias("chosen_id"),
            F.col(label_column).cast("int").alias("label"),
        )
        .where("chosen_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("chosen_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("chosen_id"), "chosen_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), F.expr("doc_id = chosen_id"))
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
