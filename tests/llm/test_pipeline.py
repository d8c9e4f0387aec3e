"""Test the pipeline stages on a corpus with injected test cases. The credential is fake."""

import random
import zlib

import pytest

import corpus_pipeline
from cartlake.llm import jobs
from tests.builders import collect_sorted
from tests.llm.texts import (
    CORPUS_SCHEMAS,
    collect_column_by_doc_id,
    apply_random_edits,
    generate_prose,
    read_table,
    write_corpus,
)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = random.Random(27)
    benchmark_text, texts = generate_prose(rng, 30), [
        generate_prose(rng, 100 + n) for n in range(80)
    ]
    low_quality_ids = set(range(60, 80))
    texts = [
        text.replace(" ", "### ") if n in low_quality_ids else text
        for n, text in enumerate(texts)
    ]
    texts[11], texts[12] = texts[10], apply_random_edits(rng, texts[10], 1)
    texts[20] += f" {benchmark_text}"
    texts[30] = f"Its password=hunter2hunter2 {texts[30]}"
    corpus = write_corpus(
        tmp_path,
        documents=[
            (n, text, None, [None, "a", "b"][n % 3], len(text))
            for n, text in enumerate(texts)
        ],
        labels=[(n, int(n not in low_quality_ids), None) for n in range(80)],
        benchmark=[(0, benchmark_text)],
    )
    mix_df = corpus_pipeline.run(spark, corpus, str(tmp_path / "stages"))

    expected_ids = set(range(80))
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, (low_quality_ids, {11, 12}, {20}, set())
    ):
        stage_df, expected_ids = (
            spark.read.parquet(str(tmp_path / "stages" / name)),
            expected_ids - dropped_ids,
        )
        assert stage_df.dtypes == list(CORPUS_SCHEMAS["documents"].items())
        assert collect_column_by_doc_id(stage_df, "doc_id") == sorted(expected_ids)
    (redacted,) = (row for row in stage_df.collect() if row.text != texts[row.doc_id])
    assert redacted.text.startswith("Its [REDACTED] ") and redacted.n_chars == len(
        redacted.text
    )

    chunks = mix_df.collect()
    total_words = sum(
        len(text.split()) for text in collect_column_by_doc_id(stage_df, "text")
    )
    assert {chunk.doc_id for chunk in chunks} <= expected_ids
    assert sum(len(chunk.text.split()) for chunk in chunks) == pytest.approx(
        1.5 * total_words, abs=2
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, None, None, None, None), (1, "", None, None, None)]]
)
def test_corpus_without_words_returns_empty_mix(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows)).isEmpty()


@pytest.mark.parametrize(
    "job, fold, folds",
    [
        (jobs.toxicity_scores, 0, 5),
        (jobs.quality_scores, 1, 3),
        (jobs.language_labels, 2, 4),
    ],
)
def test_held_out_rows_do_not_leak_into_training(
    spark, small_export, tmp_path, job, fold, folds
):
    def corrupt_held_out_rows(table: str, **overrides) -> list[tuple]:
        rows = read_table(small_export, table)
        held_out_mask = (
            zlib.crc32(str(row["doc_id"]).encode()) % folds == fold for row in rows
        )
        return [
            tuple((row | overrides if is_held_out else row).values())
            for row, is_held_out in zip(rows, held_out_mask)
        ]

    corpus = write_corpus(
        tmp_path,
        documents=corrupt_held_out_rows("documents", lang="xx", source="other"),
        labels=corrupt_held_out_rows("labels", quality=0, toxic=1),
    )
    assert collect_sorted(job(spark, corpus)) == collect_sorted(
        job(spark, small_export)
    )
