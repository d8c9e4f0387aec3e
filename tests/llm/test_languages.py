import random

import numpy as np
import pytest

from cartlake.llm import jobs
from cartlake.llm.gru import PADDING, BidirectionalGRU
from cartlake.llm.languages import (
    LanguageTrainingConfig,
    fit_languages,
    identify_languages,
)
from tests.builders import make_df
from tests.llm.texts import documents, generate_prose, with_conflicting_columns

LABELLED_DOCUMENT_COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string"}
_TO_GREEK_VOWELS = str.maketrans("aeiou", "αεηου")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(23)
    network = BidirectionalGRU(
        *(weights.astype(np.float64) for weights in BidirectionalGRU.random(3, 2, rng))
    )
    symbols = rng.integers(0, 4, (7, 3))
    labels = np.array([0, 1, 1])
    symbols[4:, 1] = PADDING

    def compute_loss() -> float:
        true_class_probs = network.probabilities(symbols)[labels, :, np.arange(3)].T
        return -np.log(true_class_probs[symbols != PADDING]).mean()

    for weights, gradient in zip(network, network.gradients(symbols, labels)):
        for _ in range(5):
            step = rng.normal(0, 1e-6, weights.shape)
            weights += step
            loss_plus = compute_loss()
            weights -= 2 * step
            assert (loss_plus - compute_loss()) / 2 == pytest.approx(
                (gradient * step).sum(), rel=1e-4
            )
            weights += step


def test_gru_uses_bidirectional_context_and_ignores_padding():
    network = BidirectionalGRU.random(4, 2, np.random.default_rng(24))

    def predict_middle(*symbols: int) -> float:
        return network.probabilities(np.array(symbols)[:, None])[0, 1, 0]

    assert predict_middle(1, 2, 3) == pytest.approx(
        predict_middle(1, 2, 3, PADDING, PADDING)
    )
    assert (
        len({predict_middle(1, 2, 3), predict_middle(9, 2, 3), predict_middle(1, 2, 9)})
        == 3
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(25)
    rows = [(generate_prose(rng, 60), "aa") for _ in range(60)]
    rows += [
        (generate_prose(rng, 60).translate(_TO_GREEK_VOWELS), "bb") for _ in range(5)
    ]
    rows += [(None, "cc"), ("123", "cc"), ("unlabelled", None), rows[0]]
    docs = with_conflicting_columns(
        make_df(
            spark,
            LABELLED_DOCUMENT_COLUMNS,
            [(n or None, *r) for n, r in enumerate(rows)],
        )
    )
    return fit_languages(docs, LanguageTrainingConfig(steps=60, batch_segments=32))


def test_byte_predictions_are_pooled_over_full_document(spark, model):
    rng = random.Random(26)
    first = generate_prose(rng, 60_000)
    second = generate_prose(rng, 140_000).translate(_TO_GREEK_VOWELS)
    probabilities = model.byte_probabilities(first + second)
    assert len(probabilities) == len((first + second).encode())
    assert (
        probabilities[: len(first), 0].mean()
        > 0.95
        < probabilities[len(first) :, 1].mean()
    )

    prediction = identify_languages(documents(spark, [first + second]), model).first()
    assert (prediction.lang_pred, prediction.score) == (
        "bb",
        pytest.approx(probabilities[:, 1].mean()),
    )
    assert prediction.lang_shares["aa"] == pytest.approx(
        len(first) / len(probabilities), abs=0.01
    )


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 ?! ٣ 🍐",
        "lomu nape",
        "lomu nape",
        "lomu nape".translate(_TO_GREEK_VOWELS),
    ]
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, texts)), model
    )
    rows = result_df.orderBy("doc_id").collect()
    assert model.languages == ["aa", "bb"]
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "aa", "aa", "bb"]
    assert all((row.score, row.lang_shares) == (0, {}) for row in rows[:3])
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    model = fit_languages(make_df(spark, LABELLED_DOCUMENT_COLUMNS, []))
    assert (
        identify_languages(documents(spark, ["words"]), model).first().lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, small_export):
    docs = spark.read.parquet(f"{small_export}/documents.parquet")
    held_out_df = jobs.language_labels(spark, small_export).where("held_out")
    results = held_out_df.join(docs, "doc_id").toPandas()
    assert (
        np.mean(results.lang_pred == results.lang) > 0.97
        and results.score.between(0, 1).all()
    )
