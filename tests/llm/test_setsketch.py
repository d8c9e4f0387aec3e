import numpy as np
import pytest

from cartlake.llm import setsketch
from cartlake.llm.hashing import Hashes, mix64


def sketches(*ranges: range) -> np.ndarray:
    set_indices = np.repeat(np.arange(len(ranges)), list(map(len, ranges)))
    values = mix64(np.array([n for numbers in ranges for n in numbers], np.uint64))
    return setsketch.build_sketches(Hashes(set_indices, values), len(ranges))


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = sketches(
        range(900), range(600, 5000), range(5000), range(0)
    )
    assert (setsketch.merge(left, right) == union).all() and not empty.any()
    assert (sketches(*(range(n, n + 1) for n in range(900))).max(axis=0) == left).all()


@pytest.mark.parametrize(
    "size, start, end", [(20, 2, 22), (1000, 80, 1080), (1000, 0, 300), (50, 50, 99)]
)
def test_jaccard_estimate_is_no_worse_than_counting_equal_registers(size, start, end):
    offsets = range(0, 200 * 10_000, 10_000)
    left = sketches(*(range(offset, offset + size) for offset in offsets))
    right = sketches(*(range(offset + start, offset + end) for offset in offsets))
    true_jaccard = (min(size, end) - start) / max(size, end)
    estimates = setsketch.estimate_jaccard(
        left, right, np.full(200, size), np.full(200, end - start)
    )
    # Truncation also causes occasional register collisions between different minima.
    collision_prob = true_jaccard + (1 - true_jaccard) ** 2 * np.log(setsketch.BASE) / 4
    standard_error = (
        collision_prob * (1 - collision_prob) / setsketch.NUM_REGISTERS
    ) ** 0.5
    assert np.sqrt(np.mean((estimates - true_jaccard) ** 2)) < 1.15 * standard_error


def test_band_collision_rate_matches_expected_probability():
    offsets = range(0, 300 * 1000, 1000)
    left = sketches(*(range(offset, offset + 90) for offset in offsets))
    right = sketches(*(range(offset + 10, offset + 100) for offset in offsets))
    width = setsketch.band_width(0.8, max_miss=5e-6)
    collisions = setsketch.pack_bands(left, width) == setsketch.pack_bands(right, width)
    assert collisions.any(axis=0).all() and collisions.mean() == pytest.approx(
        0.8**width, rel=0.1
    )
