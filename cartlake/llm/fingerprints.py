"""Document fingerprints that support paragraph-level diffs between versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
text's paragraph digests. Subtracting two tables cancels any number of shared paragraphs. The
difference is decoded by peeling: recover the digest from a pure cell (one with a single entry),
then remove it from its other cells, which may become pure in turn. If too many paragraphs differ,
decoding fails and is retried with tables twice as large.

A paragraph is a non-empty line. Paragraphs form a multiset: order is ignored, duplicates count.
"""

from __future__ import annotations

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from cartlake.llm.batches import list_array, apply_text_udf
from cartlake.llm.hashing import GOLDEN_GAMMA, Hashes, TextBytes, mix64

# Each digest maps to one cell in each of three subtables. With 8 cells per subtable, diffs of
# up to about 12 paragraphs can usually be decoded from the fingerprints alone.
NUM_SUBTABLES = 3
DEFAULT_WIDTH = 8

_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_SALTS = np.arange(1, NUM_SUBTABLES + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
_DIFF_SCHEMA = (
    "struct<likeness double, removed array<bigint>, added array<bigint>, cells bigint>"
)


def _hash_paragraphs(texts: pa.Array) -> Hashes:
    """Return paragraph digests in text order, salted by occurrence to keep duplicates distinct."""
    batch = TextBytes(texts)
    line_hashes = batch.hash_spans(*batch.lines())
    order = np.lexsort((line_hashes.values, line_hashes.owners))
    occurrences = np.empty(len(order), np.uint64)
    occurrences[order] = line_hashes.where(order).earlier_copies()
    return Hashes(
        line_hashes.owners, mix64(line_hashes.values + occurrences * GOLDEN_GAMMA)
    )


def _checksum(digests: np.ndarray) -> np.ndarray:
    return mix64(~digests).astype(np.uint32)


class _InvertibleBloomTables(NamedTuple):
    """A batch of IBLTs, one per text. Each array is indexed by (text, subtable, bucket)."""

    counts: np.ndarray
    digests: np.ndarray
    checks: np.ndarray

    @classmethod
    def of(cls, paragraphs: Hashes, n_texts: int, width: int) -> _InvertibleBloomTables:
        tables = cls(
            *(
                np.zeros((n_texts, NUM_SUBTABLES, width), _CELL_DTYPE[name])
                for name in _CELL_DTYPE.names
            )
        )
        tables.add(paragraphs, np.ones(len(paragraphs.values), np.int32))
        return tables

    @classmethod
    def decode(cls, fingerprints: list[str], width: int) -> _InvertibleBloomTables:
        raw_bytes = b"".join(map(base64.b64decode, fingerprints))
        cells = np.frombuffer(raw_bytes, _CELL_DTYPE).reshape(
            len(fingerprints), NUM_SUBTABLES, width
        )
        return cls(*(cells[name].copy() for name in _CELL_DTYPE.names))

    def encode(self) -> list[str]:
        cells = np.rec.fromarrays(self, _CELL_DTYPE).view(np.ndarray)
        return [base64.b64encode(table.tobytes()).decode() for table in cells]

    def add(self, paragraphs: Hashes, signs: np.ndarray) -> None:
        text_indices, digests = paragraphs
        width = self.counts.shape[-1]
        for subtable, buckets in enumerate(mix64(digests + _SALTS) % np.uint64(width)):
            cell_indices = (
                text_indices * NUM_SUBTABLES + subtable
            ) * width + buckets.astype(int)
            np.add.at(self.counts.reshape(-1), cell_indices, signs)
            np.bitwise_xor.at(self.digests.reshape(-1), cell_indices, digests)
            np.bitwise_xor.at(self.checks.reshape(-1), cell_indices, _checksum(digests))

    def minus(self, other: _InvertibleBloomTables) -> _InvertibleBloomTables:
        counts = self.counts - other.counts
        return _InvertibleBloomTables(
            counts, self.digests ^ other.digests, self.checks ^ other.checks
        )

    def peel(self) -> tuple[Hashes, np.ndarray]:
        """Remove all recoverable digests in place and return them with their signs."""
        recovered, idle_steps = [], 0
        # A table has fewer recoverable digests than cells, and every full pass but the last
        # recovers at least one, which bounds the loop.
        for step in range(NUM_SUBTABLES * NUM_SUBTABLES * self.counts.shape[-1]):
            counts, digests, checksums = (
                cells[:, step % NUM_SUBTABLES] for cells in self
            )
            is_pure = (np.abs(counts) == 1) & (checksums == _checksum(digests))
            entries = Hashes(is_pure.nonzero()[0], digests[is_pure])
            signs = counts[is_pure]
            self.add(entries, -signs)
            recovered.append((*entries, signs))
            idle_steps = 0 if len(signs) else idle_steps + 1
            if idle_steps == NUM_SUBTABLES:
                break
        text_indices, digests, signs = map(np.concatenate, zip(*recovered))
        order = np.lexsort((digests.view(np.int64), text_indices))
        return Hashes(text_indices, digests).where(order), signs[order]

    def are_empty(self) -> np.ndarray:
        return ~np.any([cells.any(axis=(1, 2)) for cells in self], axis=0)


def _changes(
    old: _InvertibleBloomTables, new: _InvertibleBloomTables
) -> pa.StructArray:
    """Return the diff for each pair of tables, or null where decoding fails."""
    n_texts = len(old.counts)
    difference = old.minus(new)
    peeled, signs = difference.peel()
    removed = peeled.where(signs > 0)
    added = peeled.where(signs < 0)
    n_old = old.counts[:, 0].sum(axis=1)
    n_shared = n_old - removed.counts(n_texts)
    n_union = n_old + added.counts(n_texts)
    fields = {
        "likeness": np.where(n_union > 0, n_shared / np.maximum(n_union, 1), 1.0),
        "removed": list_array(removed.values.view(np.int64), removed.counts(n_texts)),
        "added": list_array(added.values.view(np.int64), added.counts(n_texts)),
        "cells": np.full(n_texts, NUM_SUBTABLES * old.counts.shape[-1]),
    }
    decode_failed = pa.array(~difference.are_empty())
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=decode_failed
    )


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Return the text's IBLT as a fixed-length base64 string. Null is treated as empty text."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _InvertibleBloomTables.of(
                _hash_paragraphs(texts), len(texts), width
            ).encode()
        )

    return apply_text_udf(fingerprint_batch, "string", text)


def paragraph_digests(text: Column | str) -> Column:
    """Return paragraph digests in text order, for mapping a diff back to its paragraphs."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        paragraphs = _hash_paragraphs(texts)
        return list_array(
            paragraphs.values.view(np.int64), paragraphs.counts(len(texts))
        )

    return apply_text_udf(hash_batch, "array<bigint>", text)


def compare_versions(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Diff two texts by paragraph, doubling the IBLT width until decoding succeeds.

    Returns a non-null struct with the `removed` and `added` digests in ascending order, `likeness`
    (Jaccard similarity of the paragraphs) and the number of `cells` required. Null is treated as
    empty text, and two texts with no paragraphs have a `likeness` of 1. This is a column
    expression, so existing rows and columns are unaffected.
    """

    def diff_batch(
        old_texts: pa.Array, new_texts: pa.Array, width: int = width
    ) -> pa.Array:
        diffs = _changes(
            *(
                _InvertibleBloomTables.of(_hash_paragraphs(t), len(t), width)
                for t in (old_texts, new_texts)
            )
        )
        if not diffs.null_count:
            return diffs
        failed_rows = np.flatnonzero(diffs.is_null())
        retried = diff_batch(
            old_texts.take(failed_rows), new_texts.take(failed_rows), width * 2
        )
        indices = np.arange(len(diffs))
        indices[failed_rows] = len(diffs) + np.arange(len(failed_rows))
        return pa.concat_arrays([diffs, retried]).take(indices)

    return apply_text_udf(diff_batch, _DIFF_SCHEMA, old, new)


def compare_fingerprints(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Compute the same diff as `compare_versions` using only stored fingerprints.

    Returns null if either fingerprint is null or was built with a different `width`, or if too
    many paragraphs differ to decode.
    """
    encoded_length = len(
        base64.b64encode(bytes(NUM_SUBTABLES * width * _CELL_DTYPE.itemsize))
    )

    def diff_batch(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        pairs = zip(old_batch.to_pylist(), new_batch.to_pylist())
        is_valid = np.array(
            [len(left) == len(right) == encoded_length for left, right in pairs]
        )
        tables = (
            _InvertibleBloomTables.decode(batch.filter(is_valid).to_pylist(), width)
            for batch in (old_batch, new_batch)
        )
        diffs = _changes(*tables)
        return diffs.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return apply_text_udf(diff_batch, _DIFF_SCHEMA, old, new)
