import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cartlake.llm.batches import balanced_ranges
from cartlake.llm.hashing import TextBytes

pieces = st.sampled_from(
    ["a", "b", "abcdefgh", "é", "\0", " ", " ", "\n", "\x0b", "\xa0"]
)
texts = st.lists(st.lists(pieces, max_size=30).map("".join), min_size=1, max_size=6)


@given(texts, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(batch, width):
    expected = []
    for row, text in enumerate(batch):
        words = text.encode().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        expected += [(row, tuple(words[start : start + width])) for start in starts]
    actual = (
        TextBytes(pa.array(["skipped", *batch])[1:])
        .words()
        .shingles(width, keep_short=True)
    )
    assert actual.owners.tolist() == [row for row, _ in expected]
    shingles = [shingle for _, shingle in expected]
    assert (
        len(set(zip(shingles, actual.values)))
        == len(set(shingles))
        == len(set(actual.values))
    )
    assert len(actual.distinct().values) == len(set(expected))


@given(st.lists(st.integers(0, 300), min_size=1, max_size=40), st.integers(1, 500))
def test_balanced_ranges_cover_all_items_within_budget(sizes, budget):
    ranges = list(balanced_ranges(np.array(sizes), budget))
    assert [i for start, stop in ranges for i in range(start, stop)] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[start : stop - 1]) <= budget for start, stop in ranges)
