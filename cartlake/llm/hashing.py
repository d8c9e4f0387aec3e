"""Vectorized 64-bit hashing of the words, lines and shingles in a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.batches import positions_in_runs

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_class(b" \t\n\x0b\x0c\r")
_LINE_END = byte_class(b"\n\r")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class Hashes(NamedTuple):
    """Hash `values` in text order. `owners` holds the index of each hash's source text."""

    owners: np.ndarray
    values: np.ndarray

    def counts(self, n_texts: int) -> np.ndarray:
        return np.bincount(self.owners, minlength=n_texts)

    def where(self, selector: np.ndarray) -> Hashes:
        return Hashes(self.owners[selector], self.values[selector])

    def shingles(self, shingle_size: int, keep_short: bool = False) -> Hashes:
        """Combine each sliding window of `shingle_size` hashes into one shingle hash.

        With `keep_short`, a non-empty text shorter than the window yields a single shingle.
        """
        counts = np.bincount(self.owners)
        lengths = np.repeat(counts, counts)
        positions = positions_in_runs(counts)
        remaining = lengths - positions
        padded = np.r_[self.values, np.zeros(shingle_size, np.uint64)]
        combined = self.values
        for step in range(1, shingle_size):
            combined = mix64(combined) + padded[step : step + len(positions)] * (
                remaining > step
            )
        return Hashes(self.owners, combined).where(
            (remaining >= shingle_size) | (keep_short & (positions == 0))
        )

    def sorted(self) -> Hashes:
        """Return the hashes sorted in ascending order within each text."""
        values = self.values.copy()
        for text_hashes in np.split(values, np.flatnonzero(np.diff(self.owners)) + 1):
            text_hashes.sort()
        return Hashes(self.owners, values)

    def _differs_from_previous(self) -> np.ndarray:
        differs = np.ones(len(self.values), bool)
        differs[1:] = (np.diff(self.values) != 0) | (np.diff(self.owners) != 0)
        return differs

    def earlier_copies(self) -> np.ndarray:
        """Return each hash's zero-based occurrence index within its text. Hashes must be sorted."""
        run_starts = np.flatnonzero(self._differs_from_previous())
        return positions_in_runs(np.diff(run_starts, append=len(self.values)))

    def distinct(self) -> Hashes:
        """Return the distinct hashes of each text in ascending order."""
        sorted_hashes = self.sorted()
        return sorted_hashes.where(sorted_hashes._differs_from_previous())


class TextBytes:
    """A contiguous UTF-8 buffer of non-null texts, each terminated by a line feed."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        self.n_texts = len(texts)
        self.offsets = np.frombuffer(terminated.buffers()[1], np.int32)[
            : len(texts) + 1
        ].astype(int)
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8)[: self.offsets[-1]]

    def runs(self, byte_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and lengths of maximal runs of bytes selected by `byte_mask`.

        The mask must exclude the line feed, which separates texts.
        """
        edges = np.flatnonzero(np.diff(byte_mask.take(self.data), prepend=False))
        return edges[0::2], edges[1::2] - edges[0::2]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and lengths of non-empty lines."""
        return self.runs(~_LINE_END)

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> Hashes:
        """Hash spans in 8-byte chunks. Spans must be non-empty and sorted by start offset."""
        n_chunks = (lengths + 7) // 8
        chunk_offsets = positions_in_runs(n_chunks) * 8
        padded = np.r_[self.data, np.zeros(8, np.uint8)]
        strided_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunks = strided_view[np.repeat(starts, n_chunks) + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(lengths, n_chunks) - chunk_offsets, 8)
        ]
        chunk_hashes = mix64(
            mix64(chunks) + (chunk_offsets + 1).astype(np.uint64) * GOLDEN_GAMMA
        )
        sums = np.add.reduceat(chunk_hashes, np.cumsum(n_chunks) - n_chunks)
        spans_per_text = np.diff(np.searchsorted(starts, self.offsets))
        text_indices = np.repeat(np.arange(self.n_texts), spans_per_text)
        return Hashes(text_indices, mix64(sums + lengths.astype(np.uint64)))

    def words(self, byte_mask: np.ndarray = ~WHITE_SPACE) -> Hashes:
        return self.hash_spans(*self.runs(byte_mask))
