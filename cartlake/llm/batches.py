"""Run NumPy code over text columns in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Limits worker memory: intermediate arrays take tens of bytes per byte of text.
SLICE_BYTES = 1 << 20
# Per-row memory overhead, incurred even when the text is empty.
_ROW_BYTES = 256


def balanced_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges of similar size, at most `target_size` plus one item."""
    end_offsets = np.cumsum(sizes)
    total = int(end_offsets[-1]) if len(end_offsets) else 0
    num_ranges = max(1, -(-total // target_size))
    boundaries = (
        np.searchsorted(end_offsets, np.arange(1, num_ranges) * (total / num_ranges))
        + 1
    )
    return pairwise(np.unique([0, *boundaries, len(sizes)]).tolist())


def apply_text_udf(
    func: Callable[..., pa.Array], result_type: str, *texts: Column | str
) -> Column:
    """Apply `func` to text columns as an Arrow UDF, in slices balanced by byte size.

    `func` receives one Arrow array per column and returns one value per row. Nulls are converted to
    empty strings and invalid UTF-8 bytes to the replacement character beforehand.
    """

    @F.arrow_udf(result_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        sizes = sum(
            pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
        )
        results = [
            func(*(column[start:stop] for column in columns))
            for start, stop in balanced_ranges(sizes + _ROW_BYTES, SLICE_BYTES)
        ]
        return pa.concat_arrays(results)

    return process_batch(
        *(F.make_valid_utf8(F.coalesce(text, F.lit(""))) for text in texts)
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return zero-based positions within consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
