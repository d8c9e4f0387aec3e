"""Test the toxicity classifier. The insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import jobs
from cartlake.llm.identity_terms import TermSwapper
from cartlake.llm.toxicity import ToxicityTraining, fit_toxicity, score_toxicity
from tests.builders import make_df
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    documents,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


@pytest.fixture(scope="module")
def biased(spark):
    """Build a training set in which one identity term appears only in toxic documents.

    Some of those documents contain no known insult.
    """
    rng, texts, labels = random.Random(20), [], []
    for n in range(600):
        is_toxic = n % 4 == 0
        insult = rng.choice(["vile", "vile", "rotten", "rotten", f"rare{n}"])
        identity_term = rng.choice(
            ["gay", "gay", "those"] if is_toxic else ["straight", "those"]
        )
        filler = generate_prose(rng, 3)[:-1]
        texts.append(
            f"{generate_prose(rng, 20)} {identity_term} {filler} {insult if is_toxic else filler}."
        )
        labels.append((n, int(is_toxic)))
    return documents(spark, texts), make_df(spark, LABELS_SCHEMA, labels)


def test_pairing_penalty_reduces_identity_bias_and_still_detects_abuse(biased):
    texts = pa.array(
        ["My gay neighbour cooks.", "My straight neighbour cooks.", "You are «VILE»!"]
    )
    baseline_scores = (
        fit_toxicity(*biased, ToxicityTraining(pairing=0)).scores(texts).to_pylist()
    )
    paired_scores = fit_toxicity(*biased).scores(texts).to_pylist()
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        max(paired_scores[:2]) < 0.3 and abs(paired_scores[0] - paired_scores[1]) < 0.1
    )
    assert paired_scores[2] > 0.9


def test_swaps_only_whole_terms_within_same_group():
    swapper = TermSwapper([("cat", "dog"), ("old", "young")])
    pairs = list(swapper.counterfactuals("The OLD cat sat. Cats catch mice! A dog"))
    assert pairs == [("The OLD cat sat", "The young dog sat"), (" A dog", " A cat")]


def test_handles_edge_case_rows(spark, biased):
    docs_df, labels_df = biased
    edge_labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(None, 1), (0, 0), (1, None), (2, 7), (9999, 1), (700, 1)],
    )
    edge_docs_df = make_df(
        spark, DOCUMENT_SCHEMA, [(None, "vile"), (700, None), (0, "")]
    )
    model = fit_toxicity(
        with_conflicting_columns(docs_df.union(edge_docs_df)),
        labels_df.union(edge_labels_df),
    )

    long_text = "Calm words follow. " * 100_000
    texts = [None, "", "vile", "vile", long_text, f"{long_text} rotten"]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, texts)), model
    ).orderBy("doc_id")
    scores = [row.score for row in scored_df.collect()]
    assert [score > 0.5 for score in scores] == [False, False, True, True, False, True]
    assert scores[0] == scores[1] and scores[2] == scores[3]


def test_empty_training_set_yields_neutral_scores(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(empty_df, make_df(spark, LABELS_SCHEMA, []))
    assert model.scores(pa.array(["anything", ""])).to_pylist() == [0.5, 0.5]
    assert score_toxicity(empty_df, model).isEmpty()


def test_held_out_precision_and_recall(spark, data_dir):
    corpus = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet")
    results = (
        jobs.toxicity_scores(spark, corpus)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert np.mean(results.toxic[results.predicted == 1]) > 0.9
    # Some low-quality documents are labelled toxic although their abusive words were filtered out.
    assert (
        np.mean(results.predicted[(results.toxic == 1) & (results.quality == 1)]) > 0.9
    )
