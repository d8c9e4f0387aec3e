"""A toxicity classifier trained to avoid bias against mentions of identity groups.

Abusive text often names its target, so a naive classifier learns that identity terms are toxic.
This module trains a sparse logistic regression over unigrams, stems and bigrams with counterfactual
logit pairing (Garg et al., AIES 2019): the identity terms of each labelled sentence are swapped,
and the squared logit difference is added to the loss.

Spark counts and selects the features and builds the sentence pairs. Only the selected features
of a bounded sample are collected for the solver. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.batches import list_array, apply_text_udf
from cartlake.llm.corpus import sample_labelled_docs
from cartlake.llm.hashing import Hashes, TextBytes, byte_class
from cartlake.llm.identity_terms import IDENTITY_TERMS, TermSwapper
from cartlake.llm.logistic import prior_logit, sigmoid
from cartlake.scratch import materialize

_WORD_BYTES = byte_class(
    b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(128, 256))
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
# Prefixes of longer words are hashed like words, which generalizes to unseen inflections.
_STEM_BYTES = (5, 7)


@dataclass(frozen=True)
class ToxicityTraining:
    """Training settings. The three `max_` limits bound solver memory for any corpus size.

    A feature needs a G-test statistic of at least `min_evidence`; 8 is roughly p = 0.005.
    `pairing` is the weight of the counterfactual penalty, and 0 disables it.
    """

    max_rows: int = 20_000
    max_features: int = 2048
    max_distinct_pairs: int = 100_000
    min_evidence: float = 8.0
    pairing: float = 1.0
    l1: float = 0.05
    l2: float = 0.05
    sweeps: int = 25
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


def _extract_features(texts: pa.Array) -> Hashes:
    """Return the distinct unigram, bigram and stem hashes of each lowercased text."""
    batch = TextBytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " ")
    )
    starts, lengths = batch.runs(_WORD_BYTES)
    words = batch.hash_spans(starts, lengths)
    feature_groups = [words, words.shingles(2)]
    for stem_length in _STEM_BYTES:
        stem_starts = starts[lengths > stem_length]
        feature_groups.append(
            batch.hash_spans(stem_starts, np.full(len(stem_starts), stem_length))
        )
    features = Hashes(*map(np.concatenate, zip(*feature_groups)))
    return features.where(np.argsort(features.owners, kind="stable")).distinct()


def _lookup_features(texts: pa.Array, vocabulary: np.ndarray) -> Hashes:
    """Map each text's features to indices in the sorted `vocabulary`, dropping unknown ones."""
    features = _extract_features(texts)
    indices = np.searchsorted(vocabulary, features.values)
    is_known = indices < len(vocabulary)
    is_known[is_known] = vocabulary[indices[is_known]] == features.values[is_known]
    return Hashes(features.owners, indices).where(is_known)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, indices = _lookup_features(texts, self.vocabulary)
        return pa.array(
            sigmoid(self.bias + np.bincount(rows, self.weights[indices], len(texts)))
        )


def _select_features(sample: DataFrame, config: ToxicityTraining) -> np.ndarray:
    """Return the sorted hashes of the features with the highest G-test statistics."""

    def hash_features(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        return list_array(features.values.view(np.int64), features.counts(len(texts)))

    def g_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    toxic_rate = sample.select(F.avg("label")).first()[0] or 0.0
    total, toxic = F.count("*"), F.sum("label")
    g_stat = 2 * (
        g_term(toxic, total * toxic_rate)
        + g_term(total - toxic, total * (1 - toxic_rate))
    )
    selected = (
        sample.select(
            "label",
            F.explode(apply_text_udf(hash_features, "array<bigint>", "text")).alias(
                "hash"
            ),
        )
        .groupBy("hash")
        .agg(g_stat.alias("evidence"))
        .where(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "hash")
        .limit(config.max_features)
        .collect()
    )
    return np.sort(np.array([row.hash for row in selected], np.int64).view(np.uint64))


def _feature_indices(text: Column | str, vocabulary: np.ndarray) -> Column:
    def lookup_indices(texts: pa.Array) -> pa.Array:
        features = _lookup_features(texts, vocabulary)
        return list_array(features.values.astype(np.int32), features.counts(len(texts)))

    return apply_text_udf(lookup_indices, "array<int>", text)


def _compute_swap_deltas(
    sample: DataFrame, vocabulary: np.ndarray, config: ToxicityTraining
) -> pa.Table:
    """Return the features removed and added by identity term swaps, with a `count` per delta."""
    swapper = TermSwapper(config.identity_terms)

    def build_pairs(texts: pa.Array) -> pa.Array:
        pairs = [list(swapper.counterfactuals(text)) for text in texts.to_pylist()]
        return pa.array(pairs, pa.list_(pa.list_(pa.string())))

    sentence_pairs = materialize(
        sample.select(
            F.explode(
                apply_text_udf(build_pairs, "array<array<string>>", "text")
            ).alias("pair")
        )
    )
    before, after = (
        _feature_indices(F.col("pair")[side], vocabulary) for side in (0, 1)
    )
    return (
        sentence_pairs.select(
            F.array_except(before, after).alias("lost"),
            F.array_except(after, before).alias("gained"),
        )
        .groupBy("lost", "gained")
        .count()
        .orderBy(F.desc("count"), "lost", "gained")
        .limit(config.max_distinct_pairs)
        .toArrow()
    )


def _build_inverted_index(
    feature_lists: pa.ChunkedArray, n_features: int
) -> list[np.ndarray]:
    """Return, for each feature, the indices of the rows that contain it."""
    feature_lists = feature_lists.combine_chunks()
    features = feature_lists.flatten().to_numpy()
    rows = feature_lists.value_parent_indices().to_numpy()
    end_offsets = np.cumsum(np.bincount(features, minlength=n_features))
    return np.split(rows[np.argsort(features, kind="stable")], end_offsets)[:-1]


def _fit_logistic_regression(
    examples: pa.Table, swaps: pa.Table, n_features: int, config: ToxicityTraining
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus elastic net and pairing penalties by coordinate-wise Newton steps."""
    labels = examples["label"].to_numpy()
    pair_weights = config.pairing * swaps["count"].to_numpy()
    columns = (examples["places"], swaps["lost"], swaps["gained"])
    inverted_index = list(
        zip(*(_build_inverted_index(column, n_features) for column in columns))
    )

    weights = np.zeros(n_features)
    bias = prior_logit(labels)
    logits = np.full(len(labels), bias)
    deltas = np.zeros(len(swaps))
    for _ in range(config.sweeps):
        for feature, (rows, lost_idx, gained_idx) in enumerate(inverted_index):
            predicted = sigmoid(logits[rows])
            weight = weights[feature]
            gradient = (predicted - labels[rows]).sum() + config.l2 * weight
            gradient += (
                pair_weights[gained_idx] @ deltas[gained_idx]
                - pair_weights[lost_idx] @ deltas[lost_idx]
            )
            hessian = predicted @ (1 - predicted) + config.l2
            hessian += pair_weights[gained_idx].sum() + pair_weights[lost_idx].sum()
            newton_weight = weight - gradient / hessian
            thresholded = np.sign(newton_weight) * max(
                abs(newton_weight) - config.l1 / hessian, 0
            )
            step = min(max(thresholded - weight, -1), 1)
            weights[feature] += step
            logits[rows] += step
            deltas[gained_idx] += step
            deltas[lost_idx] -= step
        predicted = sigmoid(logits)
        step = (labels - predicted).sum() / (predicted @ (1 - predicted) + 1)
        bias += step
        logits += step
    return weights, float(bias)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityTraining = ToxicityTraining()
) -> ToxicityModel:
    """Train on the `docs` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    See `sample_labelled_docs` for null and duplicate handling. With no examples, all scores are 0.5.
    """
    sample = materialize(sample_labelled_docs(docs, labels, "toxic", config.max_rows))
    vocabulary = _select_features(sample, config)
    examples = sample.select(
        "doc_id", "label", _feature_indices("text", vocabulary).alias("places")
    )
    swaps = _compute_swap_deltas(sample, vocabulary, config)
    weights, bias = _fit_logistic_regression(
        examples.toArrow().sort_by("doc_id"), swaps, len(vocabulary), config
    )
    return ToxicityModel(vocabulary[weights != 0], weights[weights != 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the probability that the whole text is toxic. No rows are dropped.

    Features are binary and position-independent, so text length does not dilute the score. Null
    and empty texts get the same score as any text without known features.
    """
    return docs.withColumn("score", apply_text_udf(model.scores, "double", "text"))
