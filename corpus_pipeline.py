"""Build a training mix from raw documents in five stages, persisting each stage's output.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the corpus directory containing the labelled examples and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import decontamination, mixing, near_duplicates, quality, secrets
from cartlake.llm.corpus import Corpus
from cartlake.llm.jobs import SOURCE_WEIGHTS
from cartlake.scratch import new_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    corpus = Corpus(spark, sf_dir)
    return quality.drop_low_quality(
        docs, quality.fit_quality(corpus.documents, corpus.labels)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder and recompute `n_chars`. No documents are dropped."""
    redacted_df = secrets.redact_secrets(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: document text chunks, to be read in `slot` and `offset` order."""
    doc_sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(doc_sizes, weights).texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the persisted training mix.

    Each stage writes to a new directory, `<output_dir>/<stage name>`, which the next stage reads.
    `output_dir` defaults to a scratch directory on the cluster's shared storage.
    """
    output_dir = output_dir or new_scratch_folder(spark, "corpus")
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
