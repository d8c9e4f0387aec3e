import random

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import jobs
from cartlake.llm.additive_model import BoostingConfig, fit_additive_model
from cartlake.llm.quality import (
    QUALITY_FEATURES,
    drop_low_quality,
    fit_quality,
    score_quality,
    extract_quality_features,
)
from tests.builders import make_df
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    collect_column_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(21).uniform(-1, 1, (6000, 4))
    labels = ((features[:, 1] > 0.1) ^ (features[:, 3] > 0.1)).astype(int)

    def accuracy(model) -> float:
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    main_effects_model = fit_additive_model(
        features[:4000], labels[:4000], BoostingConfig(pairs=0)
    )
    interaction_model = fit_additive_model(
        features[:4000], labels[:4000], BoostingConfig(pairs=1)
    )
    assert list(interaction_model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert accuracy(main_effects_model) < 0.7 and accuracy(interaction_model) > 0.95


def test_features_match_hand_computed_values():
    features, empty_features = extract_quality_features(
        pa.array(["Go go go.\n\nGo go go.\n42 | é!", ""])
    )
    expected = {
        "capitals": 2 / 30,
        "digits": 2 / 30,
        "stops_and_commas": 2 / 30,
        "exclamations": 1 / 30,
        "symbols": 1 / 30,
        "beyond_ascii": 2 / 30,
        "words": 9,
        "word_length": 20 / 9,
        "short_words": 1,
        "long_words": 0,
        "commonest_word": 2 / 9,
        "repeated_words": 3 / 9,
        "repeated_triples": 1 / 7,
        "repeated_lines": 1 / 3,
        "words_per_line": 3,
        "finished_lines": 1,
    }
    assert (
        dict(zip(QUALITY_FEATURES, features)) == pytest.approx(expected)
        and not empty_features.any()
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(22)

    def make_text(is_high_quality: int, n_words: int) -> str:
        return generate_prose(rng, n_words).replace(
            " ", " " if is_high_quality else "### "
        )

    rows = [(n, make_text(n % 3, 20 + n)) for n in range(150)]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (None, 0),
        (1, None),
        (2, 1),
        (500, 0),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [*rows, rows[0], (None, "x"), (500, None)])
    )
    model = fit_quality(docs_df, make_df(spark, LABELS_SCHEMA, labels))

    texts = [
        None,
        "",
        make_text(1, 200_000),
        make_text(0, 200_000),
        *[make_text(1, 50)] * 2,
    ]
    unseen_df = with_conflicting_columns(documents(spark, texts))
    scores = collect_column_by_doc_id(score_quality(unseen_df, model), "score")
    assert (
        scores[0] == scores[1]
        and scores[2] > 0.5 > scores[3]
        and scores[4] == scores[5] > 0.5
    )
    filtered_df = drop_low_quality(unseen_df, model)
    assert (
        filtered_df.columns == unseen_df.columns
        and filtered_df.first().score == "other"
    )
    assert collect_column_by_doc_id(filtered_df, "doc_id") == [
        n for n, score in enumerate(scores) if score >= 0.5
    ]


@pytest.mark.parametrize("labels, low, high", [([], 0.5, 0.5), ([(0, 1)], 0.75, 1)])
def test_handles_empty_or_single_class_training_set(spark, labels, low, high):
    docs_df = documents(spark, ["one text"])
    model = fit_quality(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert low <= score_quality(docs_df, model).first().score <= high
    assert score_quality(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, medium_export):
    labels_df = spark.read.parquet(f"{medium_export}/labels.parquet")
    held_out_df = jobs.quality_scores(spark, medium_export).where("held_out")
    results = held_out_df.join(labels_df, "doc_id").toPandas()
    assert all(
        np.mean(results.predicted[results.quality == label] == label) > 0.9
        for label in (0, 1)
    )
