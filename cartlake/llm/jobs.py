"""Job entry points. Each takes `(spark, data_dir)` and runs one operator on a corpus directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import mixing
from cartlake.llm.corpus import Corpus, in_fold
from cartlake.llm.decontamination import find_contamination
from cartlake.llm.fingerprints import fingerprint
from cartlake.llm.languages import fit_languages, identify_languages
from cartlake.llm.license_templates import PHRASES
from cartlake.llm.licenses import find_licenses
from cartlake.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from cartlake.llm.quality import fit_quality, score_quality
from cartlake.llm.secrets import PATTERNS, find_secrets
from cartlake.llm.tokens import Vocabulary, count_tokens
from cartlake.llm.toxicity import fit_toxicity, score_toxicity

SOURCE_WEIGHTS = (3, 1, 2)


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None, limit: int = 1024
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context `limit` in tokens."""
    path = vocabulary or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(Corpus(spark, data_dir).documents, Vocabulary.load(path))
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets.

    Returns counts and a digest of the pattern matches, plus all spans formatted as kind:start:end.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    kinds = [pattern.kind for pattern in PATTERNS]
    return find_secrets(Corpus(spark, data_dir).documents).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _select_predictions(
    scores: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one of five folds held out, then score every document."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity(corpus.documents, corpus.labels.where(~held_out))
    return _select_predictions(score_toxicity(corpus.documents, model), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with one of three folds held out, then score every document."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_quality(corpus.documents, corpus.labels.where(~held_out))
    return _select_predictions(
        score_quality(corpus.documents, model), held_out, "weakest"
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier with one of four folds held out, then label every document."""
    docs = Corpus(spark, data_dir).documents
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per document, to be stored for comparison with its next version."""
    docs = Corpus(spark, data_dir).documents
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count, and best match with its position."""
    corpus = Corpus(spark, data_dir)
    best_match = F.get(
        "matches", F.expr("int(array_position(matches.similarity, similarity)) - 1")
    )
    return (
        find_contamination(corpus.documents, corpus.benchmark)
        .withColumn(
            "similarity", F.coalesce(F.array_max("matches.similarity"), F.lit(0.0))
        )
        .select(
            "doc_id",
            (F.size("matches") > 0).alias("contaminated"),
            F.size("matches").cast("bigint").alias("n_items"),
            "similarity",
            best_match.item_id.alias("item_id"),
            best_match.first_word.cast("bigint").alias("first_word"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a data mix 1.5x the corpus size, capped at two epochs."""
    doc_sizes = mixing.compute_document_sizes(Corpus(spark, data_dir).documents)
    mix = mixing.plan_mix(
        doc_sizes, mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a similarity threshold of 0.85 and flag one to keep per group."""
    return find_near_duplicates(
        Corpus(spark, data_dir).documents, NearDuplicateConfig(min_similarity=0.85)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license text.

    Returns match positions for the three base phrases, all labels, and the highest similarity.
    """

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    phrase_names = [phrase.name for phrase in PHRASES]
    return (
        find_licenses(Corpus(spark, data_dir).documents)
        .withColumn(
            "base", F.filter("spans", lambda span: span.template.isin(phrase_names))
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("bigint").alias("n_base"),
            F.array_min("base.first_word").cast("bigint").alias("first_word"),
            F.array_max("base.first_word").cast("bigint").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("spans").alias("labels"),
            F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
        )
    )
