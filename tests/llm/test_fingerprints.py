import random
from collections import Counter

import pytest

from cartlake.llm.fingerprints import (
    DEFAULT_WIDTH,
    NUM_SUBTABLES,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from tests.builders import make_df
from tests.llm.texts import with_conflicting_columns

TEXT_PAIR_COLUMNS = {"old": "string", "new": "string"}


def make_numbered_paragraphs(*ranges: range) -> str:
    return "\n".join(f"Paragraph {n} é" for numbers in ranges for n in numbers)


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = random.Random(19)

    def generate_text() -> str:
        pool = range(rng.choice([3, 30, 400]))
        return make_numbered_paragraphs(
            rng.choices(pool, k=rng.choice([0, 1, 5, 20, 300]))
        )

    result_df = make_df(
        spark,
        TEXT_PAIR_COLUMNS,
        [(generate_text(), generate_text()) for _ in range(300)],
    ).select(
        "old",
        "new",
        paragraph_digests("old"),
        paragraph_digests("new"),
        compare_versions("old", "new"),
    )
    cell_counts = set()
    for old, new, old_digests, new_digests, diff in result_df.collect():
        paragraph_by_digest = dict(
            zip(old_digests + new_digests, old.splitlines() + new.splitlines())
        )
        before = Counter(old.splitlines())
        after = Counter(new.splitlines())
        assert Counter(map(paragraph_by_digest.get, diff.removed)) == before - after
        assert Counter(map(paragraph_by_digest.get, diff.added)) == after - before
        union_size = (before | after).total()
        assert diff.likeness == pytest.approx(
            (before & after).total() / union_size if union_size else 1
        )
        cell_counts.add(diff.cells)
    assert min(cell_counts) == NUM_SUBTABLES * DEFAULT_WIDTH and len(cell_counts) > 3


def test_stored_fingerprints_recover_small_diff_in_long_text(spark):
    base = make_numbered_paragraphs(range(100_000))
    pairs = [
        (base, make_numbered_paragraphs(range(2, 100_001))),
        (base, make_numbered_paragraphs(range(500, 100_000))),
    ]
    stored = (
        make_df(spark, TEXT_PAIR_COLUMNS, pairs)
        .select(*(fingerprint(name) for name in TEXT_PAIR_COLUMNS))
        .collect()
    )
    assert {len(value) for row in stored for value in row} == {512}

    df = make_df(
        spark,
        TEXT_PAIR_COLUMNS,
        [*stored, (None, stored[0][0]), ("too short", stored[0][0])],
    )
    diff, *undecodable = (
        row[0] for row in df.select(compare_fingerprints("old", "new")).collect()
    )
    assert (len(diff.removed), len(diff.added), diff.likeness) == (
        2,
        1,
        99_998 / 100_001,
    )
    assert undecodable == [None] * 3


def test_handles_edge_case_rows(spark):
    pairs = [
        (None, ""),
        ("", "\n\n"),
        ("a\nb", "b\r\n\r\na"),
        ("a", "a\na"),
        (None, "x" * 3_000_000),
    ]
    result_df = with_conflicting_columns(
        make_df(spark, TEXT_PAIR_COLUMNS, pairs * 2)
    ).select(
        fingerprint("old") == fingerprint("new"),
        compare_versions("old", "new").likeness,
    )
    assert (
        list(map(tuple, result_df.collect()))
        == [*[(True, 1)] * 3, (False, 0.5), (False, 0)] * 2
    )
    assert (
        make_df(spark, TEXT_PAIR_COLUMNS, [])
        .select(compare_versions("old", "new"))
        .collect()
        == []
    )
