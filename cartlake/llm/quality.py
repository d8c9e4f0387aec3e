"""An interpretable text quality classifier backed by lookup tables.

An additive model with pairwise interactions uses sixteen document-level features. They capture
formatting and repetition and need no word list. Features are extracted on the executors, the model
is fitted on a bounded sample, and scoring takes one pass without a shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cartlake.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from cartlake.llm.batches import list_array, apply_text_udf, struct_array
from cartlake.llm.corpus import sample_labelled_docs
from cartlake.llm.hashing import WHITE_SPACE, Hashes, TextBytes, byte_class
from cartlake.llm.logistic import sigmoid

_BYTE_RATIO_CLASSES = {
    "capitals": byte_class(string.ascii_uppercase.encode()),
    "digits": byte_class(string.digits.encode()),
    "stops_and_commas": byte_class(b".,;:"),
    "exclamations": byte_class(b"!?"),
    "symbols": byte_class(b"#$%&*+/<=>@[\\]^_`{|}~"),
    "beyond_ascii": byte_class(bytes(range(128, 256))),
}
_SENTENCE_END = byte_class(b".!?\"'")

QUALITY_FEATURES = (
    *_BYTE_RATIO_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "commonest_word",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "words_per_line",
    "finished_lines",
)


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `QUALITY_FEATURES` per text. Ratios with a zero denominator are 0."""
    batch, n_texts = TextBytes(texts), len(texts)
    word_starts, word_lengths = batch.runs(~WHITE_SPACE)
    line_starts, line_lengths = batch.lines()
    words = batch.hash_spans(word_starts, word_lengths)
    lines = batch.hash_spans(line_starts, line_lengths)
    n_words = words.counts(n_texts)

    def mean(items: Hashes, values: np.ndarray) -> np.ndarray:
        return np.bincount(items.owners, values, n_texts) / np.maximum(
            items.counts(n_texts), 1
        )

    def duplicate_ratio(items: Hashes) -> np.ndarray:
        return mean(items, items.sorted().earlier_copies() > 0)

    def byte_ratio(byte_mask: np.ndarray) -> np.ndarray:
        cumulative_counts = np.searchsorted(
            np.flatnonzero(byte_mask.take(batch.data)), batch.offsets
        )
        return np.diff(cumulative_counts) / np.diff(batch.offsets)

    prior_occurrences = words.sorted().earlier_copies()
    top_word_counts = np.zeros(n_texts, int)
    np.maximum.at(top_word_counts, words.owners, prior_occurrences + 1)
    features = {
        **{
            name: byte_ratio(byte_mask)
            for name, byte_mask in _BYTE_RATIO_CLASSES.items()
        },
        "words": n_words,
        "word_length": mean(words, word_lengths),
        "short_words": mean(words, word_lengths <= 3),
        "long_words": mean(words, word_lengths >= 20),
        "commonest_word": top_word_counts / np.maximum(n_words, 1),
        "repeated_words": mean(words, prior_occurrences > 0),
        "repeated_triples": duplicate_ratio(words.shingles(3)),
        "repeated_lines": duplicate_ratio(lines),
        "words_per_line": n_words / np.maximum(lines.counts(n_texts), 1),
        "finished_lines": mean(
            lines, _SENTENCE_END[batch.data[line_starts + line_lengths - 1]]
        ),
    }
    return np.column_stack([features[name] for name in QUALITY_FEATURES])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model on up to `max_rows` documents whose `doc_id` has `quality` 0 or 1 in `labels`.

    See `sample_labelled_docs` for null and duplicate handling. With no training examples, every
    score is 0.5.
    """

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return list_array(
            extract_quality_features(texts).ravel(),
            np.full(len(texts), len(QUALITY_FEATURES)),
        )

    examples = (
        sample_labelled_docs(docs, labels, "quality", max_rows)
        .select(
            "doc_id",
            "label",
            apply_text_udf(featurize_batch, "array<double>", "text").alias("measures"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(QUALITY_FEATURES))
    )
    return fit_additive_model(features, examples["label"].to_numpy(), boosting)


def _predict_quality(model: AdditiveModel) -> Column:
    term_names = pa.array(
        [
            " x ".join(QUALITY_FEATURES[feature] for feature in term)
            for term in model.tables
        ]
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        contributions = model.contributions(extract_quality_features(texts))
        return struct_array(
            score=sigmoid(model.intercept + contributions.sum(axis=0)),
            weakest=term_names.take(contributions.argmin(axis=0)),
        )

    return apply_text_udf(predict_batch, "struct<score double, weakest string>", "text")


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace the `score` (probability of good quality) and `weakest` columns.

    `weakest` names the feature or feature pair with the lowest contribution, taking the first on
    ties. All rows are preserved and scored independently. Null text is scored as an empty string,
    whose features are all 0.
    """
    prediction = _predict_quality(model)
    return docs.withColumns({name: prediction[name] for name in ("score", "weakest")})


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows that score at least `min_score`, preserving all columns."""
    return docs.where(_predict_quality(model)["score"] >= min_score)
