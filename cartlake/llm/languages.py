"""Language identification using a byte-level bidirectional GRU over UTF-8 text.

Texts are split into consecutive fixed-size segments for both training and inference, so each array
operation can process about a thousand segments regardless of document length. The model predicts
language probabilities for every byte, which are mean-pooled per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.batches import apply_text_udf, positions_in_runs, struct_array
from cartlake.llm.gru import PADDING, BidirectionalGRU, train
from cartlake.llm.hashing import TextBytes

UNDETERMINED = "und"
SEGMENT_BYTES = 64
_LETTER_PATTERN = r"\p{L}"
# Sized so that the gate activations for one time step fit in the CPU cache.
_SEGMENT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling limits and hyperparameters for training the language classifier.

    At most `max_segments` segments are sampled in total, from up to `documents_per_language`
    documents in each language.
    """

    documents_per_language: int = 1000
    max_segments: int = 20_000
    hidden: int = 16
    steps: int = 200
    batch_segments: int = 96
    learning_rate: float = 0.03
    seed: int = 0


def _iter_segment_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, byte tokens) batches in text order, one token column per segment."""
    text_bytes = TextBytes(texts)
    starts = text_bytes.offsets[:-1]
    ends = text_bytes.offsets[1:] - 1
    segment_counts = -((starts - ends) // SEGMENT_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), segment_counts)
    segment_starts = (
        starts[text_indices] + positions_in_runs(segment_counts) * SEGMENT_BYTES
    )
    for batch_start in range(0, len(text_indices), _SEGMENT_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SEGMENT_BATCH_SIZE)
        positions = segment_starts[batch_slice] + np.arange(SEGMENT_BYTES)[:, None]
        tokens = text_bytes.data.take(positions, mode="clip").astype(np.intp)
        tokens[positions >= ends[text_indices[batch_slice]]] = PADDING
        yield text_indices[batch_slice], tokens


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: BidirectionalGRU

    def byte_probabilities(self, text: str) -> np.ndarray:
        """Return a (UTF-8 bytes, languages) probability matrix for locating language switches."""
        rows = [np.empty((0, len(self.languages)))]
        for _, tokens in _iter_segment_batches(pa.array([text])):
            rows.append(self.network.probabilities(tokens).T[tokens.T != PADDING])
        return np.concatenate(rows)

    def identify(self, texts: pa.Array) -> pa.Array:
        scores, byte_shares = np.zeros((2, len(texts), len(self.languages)))
        for text_indices, tokens in _iter_segment_batches(texts):
            probabilities = self.network.probabilities(tokens)
            is_byte = tokens != PADDING
            is_top_language = (probabilities == probabilities.max(axis=0)) & is_byte
            probabilities *= is_byte
            np.add.at(scores, text_indices, probabilities.sum(axis=1).T)
            np.add.at(
                byte_shares, text_indices, is_top_language.sum(axis=1, dtype=np.uint8).T
            )
        for sums in (scores, byte_shares):
            sums /= np.maximum(sums.sum(axis=1, keepdims=True), 0.5)

        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        names = pa.array(self.languages)
        is_detected = (byte_shares > 0) & has_letter[:, None]
        offsets = np.r_[0, np.cumsum(is_detected.sum(axis=1))].astype(np.int32)
        return struct_array(
            lang_pred=pc.if_else(
                has_letter, names.take(scores.argmax(axis=1)), UNDETERMINED
            ),
            score=scores.max(axis=1) * has_letter,
            lang_shares=pa.MapArray.from_arrays(
                offsets,
                names.take(is_detected.nonzero()[1]),
                pa.array(byte_shares[is_detected]),
            ),
        )


def _sample_segments(docs: DataFrame, config: LanguageTrainingConfig) -> pa.Table:
    """Sample `lang` and `segment` rows round-robin so that long documents do not dominate."""
    labelled_df = docs.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"),
        "text",
        F.xxhash64(F.lit(config.seed), "doc_id").alias("lot"),
    )
    # Keep one document per hash bucket to avoid sorting all of a common language in one task.
    bucket = F.pmod("lot", F.lit(config.documents_per_language))
    sampled_keys_df = (
        labelled_df.groupBy("lang", bucket)
        .agg(F.min("lot").alias("lot"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .orderBy("place", "lang")
        .limit(config.max_segments)
    )
    starts = F.sequence(F.lit(1), F.length("bytes"), F.lit(SEGMENT_BYTES))
    hashed_segments = F.transform(
        starts,
        lambda start: F.struct(
            F.xxhash64("lot", start),
            F.substring("bytes", start, SEGMENT_BYTES).alias("segment"),
        ),
    )
    exploded_segments = F.posexplode(F.sort_array(hashed_segments).segment).alias(
        "turn", "segment"
    )
    return (
        labelled_df.join(F.broadcast(sampled_keys_df), ["lang", "lot"])
        .groupBy("lang", "lot", "place")
        .agg(F.max("text").alias("text"))
        .where(F.col("text").rlike(_LETTER_PATTERN))
        .withColumn("bytes", F.col("text").cast("binary"))
        .select("lang", "place", exploded_segments)
        .orderBy("turn", "place", "lang")
        .limit(config.max_segments)
        .toArrow()
    )


def fit_languages(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, using class-balanced sampling.

    `doc_id` is used only for sampling, and duplicate ids count once. Rows with a null language or
    no letters are excluded. With no training examples, the model predicts only `und`.
    """
    sample = _sample_segments(docs, config)
    rng = np.random.default_rng(config.seed)
    if not sample.num_rows:
        return LanguageModel(
            [UNDETERMINED], BidirectionalGRU.random(config.hidden, 1, rng)
        )

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    tokens = np.hstack(
        [
            batch
            for _, batch in _iter_segment_batches(sample["segment"].combine_chunks())
        ]
    )
    sample_probs = 1 / (np.bincount(labels)[labels] * len(languages))
    batch_indices = rng.choice(
        len(labels), (config.steps, config.batch_segments), p=sample_probs
    )
    network = BidirectionalGRU.random(config.hidden, len(languages), rng)
    learning_rates = np.linspace(
        config.learning_rate, 0, config.steps, endpoint=False
    ).tolist()
    train(
        network,
        ((tokens[:, idx], labels[idx]) for idx in batch_indices),
        learning_rates,
    )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, its mean-pooled probability `score`, and `lang_shares`.

    `lang_shares` maps each language to the fraction of bytes assigned to it, which helps detect
    mixed-language texts. Null texts and texts without letters get `und`, a score of 0 and an empty
    map. Ties between languages are broken alphabetically. No rows are dropped.
    """
    fields = "lang_pred string, score double, lang_shares map<string, double>"
    result = apply_text_udf(model.identify, f"struct<{fields}>", "text")
    return docs.withColumns(
        {name: result[name] for name in ("lang_pred", "score", "lang_shares")}
    )
