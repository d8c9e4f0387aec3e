import random
from collections import defaultdict
from itertools import combinations

import pytest

from cartlake.llm import jobs, near_duplicates, setsketch
from cartlake.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.builders import make_df, collect_sorted
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    documents,
    apply_random_edits,
    generate_prose,
    read_table,
    with_conflicting_columns,
    words,
)


def brute_force_duplicate_groups(
    texts: list[str], threshold_percent: int
) -> list[tuple]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    for n, text in enumerate(texts):
        tokens = text.encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[i : i + 5])
                for i in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(n)
    groups = list(range(len(texts)))
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= threshold_percent * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, group == n) for n, group in enumerate(groups)
    ]


def make_near_duplicate_texts() -> list[str]:
    """Build copies near the similarity threshold, a transitive chain, and texts sharing a passage."""
    rng = random.Random(16)
    base = generate_prose(rng, 200)
    passage = generate_prose(rng, 80)
    chain_words = words(rng, 400)
    texts = [apply_random_edits(rng, base, rng.randrange(8)) for _ in range(90)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:40]]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 9)]
    texts += [f"{passage} {generate_prose(rng, rng.randrange(30))}" for _ in range(60)]
    texts += [generate_prose(rng, n) for n in range(30)] + [base.upper(), "a b", "A\tb"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, block_documents", [(80, 512), (85, 8)])
def test_duplicate_groups_match_brute_force(
    spark, nothing_broadcast, percent, block_documents
):
    config = NearDuplicateConfig(
        min_similarity=percent / 100, block_documents=block_documents
    )
    result_df = find_near_duplicates(
        documents(spark, make_near_duplicate_texts()), config
    )
    assert collect_sorted(result_df) == brute_force_duplicate_groups(
        make_near_duplicate_texts(), percent
    )


def test_similarity_threshold_is_inclusive(spark):
    first, second = (
        " ".join(f"{letter}{n}" for n in range(104)).split() for letter in "ab"
    )
    texts = map(" ".join, (first, first[:89], second, second[:88]))
    result_df = find_near_duplicates(
        documents(spark, texts), NearDuplicateConfig(min_similarity=0.85)
    )
    assert collect_sorted(result_df, "doc_id", "n_shingles", "component_id") == [
        (0, 100, 0),
        (1, 85, 0),
        (2, 100, 2),
        (3, 84, 3),
    ]


@pytest.fixture
def seats_taken(monkeypatch):
    """Record the number of documents in each comparison task."""
    original_compare = near_duplicates._compare
    task_sizes = []

    def compare_spy(assignments_df, *args):
        task_sizes.extend(
            row["count"] for row in assignments_df.groupBy("meeting").count().collect()
        )
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    return task_sizes


def test_large_near_duplicate_group_scales_linearly(spark, seats_taken):
    rng = random.Random(17)
    base = generate_prose(rng, 300)
    docs_df = documents(
        spark, [base, *(apply_random_edits(rng, base, 1) for _ in range(1999))]
    )
    result_df = find_near_duplicates(docs_df, NearDuplicateConfig(block_documents=50))
    assert collect_sorted(result_df.groupBy("component_id").count()) == [(0, 2000)]
    assert sum(seats_taken) < 10 * 2000 and max(seats_taken) < 100


def test_shared_passage_scales_linearly_without_missing_duplicates(spark, seats_taken):
    """Any two texts have 0.77 similarity and share bands. Only the last ten are near-duplicates."""
    passage = generate_prose(random.Random(28), 104)
    texts = [
        f"{passage} {' '.join(f'own{n}x{i}' for i in range(15))}" for n in range(2000)
    ]
    texts += [f"{text} more" for text in texts[:10]]
    result_df = find_near_duplicates(
        documents(spark, texts), NearDuplicateConfig(block_documents=20)
    )
    dropped = collect_sorted(result_df.where("NOT kept"), "doc_id", "component_id")
    assert dropped == [(2000 + n, n) for n in range(10)]
    # A text can be in one candidate group per band. Comparing it against all 100 blocks of a
    # single group would exceed this bound.
    assert sum(seats_taken) < len(texts) * (
        setsketch.NUM_REGISTERS // NearDuplicateConfig().band_width
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(18)
    long_text = generate_prose(rng, 200_000)
    rows = [
        (None, "a b"),
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (5, "A B"),
    ]
    rows += [(-(2**62), long_text), (2**62, long_text + " more")]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    assert collect_sorted(
        find_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (-(2**62), -(2**62), True),
        *((n, n, True) for n in (1, 2, 3, 4, 4)),
        (5, 4, False),
        (2**62, -(2**62), False),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (n,) for n in (None, -(2**62), 1, 2, 3, 4)
    ]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_drops_duplicate_when_another_row_with_same_id_is_kept(spark):
    rows = [
        (1, "a b"),
        (2, "A B"),
        (2, "c d"),
        (2, None),
        (2, None),
        (None, "e"),
        (None, "e"),
    ]
    deduplicated_df = drop_near_duplicates(make_df(spark, DOCUMENT_SCHEMA, rows))
    assert collect_sorted(deduplicated_df) == [
        (None, "e"),
        (1, "a b"),
        (2, None),
        (2, "c d"),
    ]


def test_job_matches_brute_force(spark, medium_export):
    texts = [row["text"] for row in read_table(medium_export, "documents")]
    assert collect_sorted(
        jobs.near_duplicate_groups(spark, medium_export)
    ) == brute_force_duplicate_groups(texts, 85)
