import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartlake.llm import jobs
from cartlake.llm.tokens import Vocabulary, count_tokens, split_at_boundaries
from tests.builders import physical_plan
from tests.llm.texts import (
    collect_column_by_doc_id,
    documents,
    generate_prose,
    read_table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"ab7 .,;/'_é中文。\n\t\x1c\xa0🍐▁",
    "  ",
    "'s",
    "'ll",
    "the",
    " of",
    "\r\n",
    "<|endoftext|>",
]


def get_vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def count_reference_tokens(path: Path, texts: list[str | None]) -> list[int]:
    texts = [text or "" for text in texts]
    if path.suffix == ".model":
        return list(
            map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
        )
    tokenizer = Tokenizer.from_file(str(path))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_at_safe_boundaries_preserves_token_counts(spark, name):
    rng = random.Random(1)
    path = get_vocabulary_path(name)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 90)) for n in range(1500)]
    for chunk_chars in (1, 20):
        counts_df = count_tokens(
            documents(spark, texts), Vocabulary.load(path), chunk_chars, 200
        )
        assert collect_column_by_doc_id(
            counts_df, "n_tokens"
        ) == count_reference_tokens(path, texts)


def test_splits_long_texts_with_or_without_spaces():
    boundary = Vocabulary.load(
        get_vocabulary_path("byte_bpe_50k.json")
    ).encoder.boundary
    for text in (generate_prose(random.Random(2), 5000), "中文句子。" * 5000):
        chunks = list(split_at_boundaries(text, boundary, 1000))
        assert "".join(chunks) == text and max(map(len, chunks)) < 1020


def test_handles_edge_case_rows(spark):
    path = get_vocabulary_path("byte_bpe_50k.json")
    texts = [
        None,
        "",
        "é",
        "é",
        generate_prose(random.Random(3), 200_000),
        "x" * 30_000,
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts)), Vocabulary.load(path)
    )
    assert collect_column_by_doc_id(counts_df, "n_tokens") == count_reference_tokens(
        path, texts
    )
    assert (
        collect_column_by_doc_id(counts_df, "n_bytes")[:4] == [0, 0, 2, 2]
        and counts_df.first().score == "other"
    )
    assert count_tokens(documents(spark, []), Vocabulary.load(path)).isEmpty()


def test_invalid_utf8_counts_as_replacement_character(spark):
    path = get_vocabulary_path("byte_bpe_50k.json")
    counts_df = count_tokens(
        spark.sql("SELECT STRING(X'61FF') AS text"), Vocabulary.load(path)
    )
    assert [counts_df.select("n_tokens").first()[0]] == count_reference_tokens(
        path, ["a�"]
    )


def test_rejects_unsupported_vocabulary_formats():
    with pytest.raises(ValueError, match=".json or .model"):
        Vocabulary.load(get_vocabulary_path("byte_bpe_50k.tiktoken"))


def test_job_counts_corpus_tokens_without_shuffle(spark, small_export):
    counts_df = jobs.token_counts(spark, small_export)
    texts = [row["text"] for row in read_table(small_export, "documents")]
    expected = count_reference_tokens(get_vocabulary_path("byte_bpe_50k.json"), texts)
    assert collect_column_by_doc_id(counts_df, "n_tokens") == expected
    assert collect_column_by_doc_id(counts_df, "over_limit") == [
        n > 1024 for n in expected
    ]
    assert "Exchange" not in physical_plan(counts_df)
