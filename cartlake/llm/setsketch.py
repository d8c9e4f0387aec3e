"""SetSketch (Ertl, VLDB 2021): a MinHash variant that quantizes each minimum to one byte.

Each register stores its minimum on a negated log scale with base `BASE`, rounded down. Sketches
merge by element-wise maximum, and the register collision rate approximates Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from cartlake.llm.hashing import GOLDEN_GAMMA, Hashes, mix64

NUM_REGISTERS = 384
# With these parameters, one byte covers cardinalities from 1 to about 10^9.
BASE = 1.125
_RATE = 20.0


def build_sketches(sets: Hashes, n_sets: int) -> np.ndarray:
    """Return one row of registers per set. An empty set has all-zero registers.

    Each element seeds a stream of exponentially spaced points assigned to random registers, which
    gives it an independent exponential value per register. A stream stops once it exceeds all of
    its set's minima, so a large set costs one point per element rather than one per register.
    """
    minima = np.full((n_sets, NUM_REGISTERS), np.inf)
    last_points = np.zeros(len(sets.values))
    n_drawn = 0
    while len(last_points):
        counters = np.arange(n_drawn, n_drawn + 1 + n_drawn // 4, dtype=np.uint64) + 1
        random_bits = mix64(sets.values + counters[:, None] * GOLDEN_GAMMA)
        gaps = -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32)
        points = last_points + gaps.cumsum(axis=0)
        register_idx = ((random_bits & 0xFFFFFFFF) * NUM_REGISTERS >> 32).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (sets.owners * NUM_REGISTERS + register_idx).ravel(),
            points.ravel(),
        )
        is_active = points[-1] < minima.max(axis=1)[sets.owners]
        sets = sets.where(is_active)
        last_points = points[-1][is_active]
        n_drawn += len(counters)
    levels = 1 - np.log(minima / (NUM_REGISTERS * _RATE)) / np.log(BASE)
    return np.clip(levels, 0, 255).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sketched sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum likelihood Jaccard estimate for each row's pair of non-empty sets.

    The likelihood models the counts of greater, smaller and equal registers, given both set sizes.
    The log-likelihood is concave, so its maximum is found by bisection.
    """
    n_greater = (left > right).sum(axis=1)
    n_less = (left < right).sum(axis=1)
    left_fraction = left_sizes / (left_sizes + right_sizes)
    right_fraction = 1 - left_fraction

    def exceedance_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        p_greater = exceedance_probability(left_fraction - right_fraction * similarity)
        p_less = exceedance_probability(right_fraction - left_fraction * similarity)
        n_equal = NUM_REGISTERS - n_greater - n_less
        return (
            n_greater * np.log(p_greater)
            + n_less * np.log(p_less)
            + n_equal * np.log1p(-p_greater - p_less)
        )

    step = (
        np.minimum(left_fraction / right_fraction, right_fraction / left_fraction) / 2
    )
    estimate = step
    for _ in range(10):
        step = step / 2
        is_increasing = log_likelihood(estimate + step / 64) > log_likelihood(estimate)
        estimate = estimate + np.where(is_increasing, step, -step)
    return estimate


def band_width(similarity: float, max_miss: float) -> int:
    """Return the largest LSH band width whose false negative rate at `similarity` is within `max_miss`.

    The width is capped at 8 registers and falls back to 1.
    """
    for width in range(8, 1, -1):
        if (1 - similarity**width) ** (NUM_REGISTERS // width) <= max_miss:
            return width
    return 1


def pack_bands(registers: np.ndarray, width: int) -> np.ndarray:
    """Pack each band of up to eight registers into a uint64, with shape (bands, sketches)."""
    n_bands = NUM_REGISTERS // width
    packed = np.zeros((len(registers), n_bands, 8), np.uint8)
    packed[:, :, :width] = registers[:, : n_bands * width].reshape(-1, n_bands, width)
    return packed.view(np.uint64)[:, :, 0].T.copy()
