"""Exact token counts using `tokenizers` (.json) and `sentencepiece` (.model) vocabularies.

Texts are encoded in batches of similar byte size, and the Arrow UDF returns only the counts. Long
texts are first split at boundaries that no token can span, so memory scales with the batch size
rather than the longest document. The same boundaries make a text's token count the sum of its
words' counts, so each task caches counts per word and encodes only cache misses.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartlake.llm.batches import balanced_ranges, apply_text_udf
from cartlake.llm.columns import null_to_empty

# Byte-level BPE pre-tokenizes text into runs of letters, digits, symbols and whitespace, so it is
# safe to split before whitespace, and between a letter or digit and these punctuation marks.
_PRETOKEN_BOUNDARY = re.compile(
    r"(?<=[\w!-~])(?=[ \n])|(?<=[A-Za-z0-9一-龥])(?=[,.;/。，、])"
)
# SentencePiece prepends a space to each input, which replaces the one removed by the split.
_SPACE_BETWEEN_WORDS = re.compile(r"(?<=[^\W_]) (?=[^\W_])")

# Each task clears its token count cache once it reaches roughly this size.
_MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_CACHE_ENTRY = 100


class _JsonEncoder:
    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.boundary = (
            _PRETOKEN_BOUNDARY if self._splits_into_runs(json.loads(content)) else None
        )

    @staticmethod
    def _splits_into_runs(config: dict) -> bool:
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and config.get("normalizer") is None
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or _PRETOKEN_BOUNDARY.search(token["content"])
                for token in config.get("added_tokens", [])
            )
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class _SentencePieceEncoder:
    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        spans_words = any("▁" in piece.lstrip("▁") for piece in pieces)
        adds_prefix_space = self._model.encode("a", out_type=str)[0].startswith("▁")
        self.boundary = (
            _SPACE_BETWEEN_WORDS if adds_prefix_space and not spans_words else None
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._model.encode(texts, num_threads=1)))


@dataclass
class Vocabulary:
    """An in-memory copy of a vocabulary file, so only the submitting machine needs the file."""

    suffix: str
    content: bytes

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"expected a .json or .model vocabulary, not {path.name}")
        return cls(path.suffix, path.read_bytes())

    @cached_property
    def encoder(self) -> _JsonEncoder | _SentencePieceEncoder:
        return (_JsonEncoder if self.suffix == ".json" else _SentencePieceEncoder)(
            self.content
        )

    def __reduce__(self):
        return type(self), (self.suffix, self.content)


def split_at_boundaries(
    text: str, boundary: re.Pattern | None, chunk_chars: int
) -> Iterator[str]:
    """Yield chunks of `text`, split only at the first boundary after each `chunk_chars` characters."""
    start = 0
    while boundary and (match := boundary.search(text, start + chunk_chars)):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


class _BatchTokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._memo = {}
        self._memo_bytes = 0

    def lengths(self, chunks: list[str]) -> list[int]:
        encoder = self._vocabulary.encoder
        if not encoder.boundary:
            return encoder.lengths(chunks)
        if self._memo_bytes > _MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        words_by_chunk = list(map(encoder.boundary.split, chunks))
        uncached = list(set().union(*words_by_chunk).difference(self._memo))
        self._memo.update(zip(uncached, encoder.lengths(uncached)))
        self._memo_bytes += sum(map(len, uncached)) + _BYTES_PER_CACHE_ENTRY * len(
            uncached
        )
        return [sum(map(self._memo.__getitem__, words)) for words in words_by_chunk]


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 8192,
    batch_bytes: int = 1 << 17,
) -> DataFrame:
    """Add or replace the `n_bytes` (UTF-8) and `n_tokens` columns.

    Counts cover the full text, without added special tokens, truncation or padding. Both are 0 for
    null or empty text. Each row is counted independently, including duplicates. If the vocabulary
    or the text has no known safe split point, the text is encoded whole.
    """
    counter = _BatchTokenCounter(vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        row_indices, chunks = [], []
        for row_idx, text in enumerate(texts.to_pylist()):
            for chunk in split_at_boundaries(
                text, vocabulary.encoder.boundary, chunk_chars
            ):
                row_indices.append(row_idx)
                chunks.append(chunk)
        totals = np.zeros(len(texts), np.int64)
        sizes = np.array([len(chunk.encode()) for chunk in chunks])
        for start, stop in balanced_ranges(sizes, batch_bytes):
            np.add.at(
                totals, row_indices[start:stop], counter.lengths(chunks[start:stop])
            )
        return pa.array(totals)

    return docs.withColumns(
        {
            "n_bytes": F.octet_length(null_to_empty("text")).cast("bigint"),
            "n_tokens": apply_text_udf(count_batch, "bigint", "text"),
        }
    )
