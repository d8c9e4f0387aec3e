"""Synthetic text generators and helpers for the edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_arrow_table, make_df, physical_plan

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
CORPUS_SCHEMAS = {
    "documents": {
        **DOCUMENT_SCHEMA,
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}
# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMNS = (
    "block bucket count digest fingerprint group id kept label lang_pred lot matches n_tokens"
    " n_words place row score secrets size sketch spans text_hash weight words"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    tokens = words(rng, n_words)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for index, word in zip(
        rng.sample(range(len(tokens)), n_edits), words(rng, n_edits)
    ):
        tokens[index] = f"q{word}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_column_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_table(corpus_dir: str, name: str) -> list[dict]:
    table: pa.Table = pq.read_table(f"{corpus_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    return any(node in physical_plan(df) for node in ("Python", "Pandas", "InArrow"))
