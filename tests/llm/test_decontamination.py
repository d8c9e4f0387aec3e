import math
import random
import re
from collections import Counter

import pytest

from cartlake.llm import jobs
from cartlake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from cartlake.llm.hamming import join_within_radius
from tests.builders import make_df, collect_sorted
from tests.llm.texts import (
    CORPUS_SCHEMAS,
    DOCUMENT_SCHEMA,
    collect_column_by_doc_id,
    documents,
    apply_random_edits,
    generate_prose,
    read_table,
    with_conflicting_columns,
)


def make_benchmark(spark, texts):
    return make_df(spark, CORPUS_SCHEMAS["benchmark"], list(enumerate(texts)))


def get_shingles(text: str, width: int) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]


def brute_force_matches(
    texts: list[str], items: list[str], config: MatchConfig
) -> dict:
    """Return the best window for each (document, item) pair that meets the similarity threshold."""
    item_shingles = [
        Counter(get_shingles(item, config.shingle_words)) for item in items
    ]
    item_freq = Counter(shingle for shingles in item_shingles for shingle in shingles)

    def sum_weights(shingles: Counter) -> int:
        return sum(
            n * max(7 - int(math.log2(item_freq[s] or 1)), 1)
            for s, n in shingles.items()
        )

    best = {}
    for doc_id, text in enumerate(texts):
        doc_shingles = get_shingles(text, config.shingle_words)
        for item_id, item in enumerate(item_shingles):
            for start in range(
                max(len(doc_shingles) - item.total(), 0) + 1
                if item.keys() & doc_shingles
                else 0
            ):
                window = Counter(doc_shingles[start : start + item.total()])
                similarity = sum_weights(window & item) / sum_weights(window | item)
                if similarity > best.get((doc_id, item_id), (0, 0))[1]:
                    best[doc_id, item_id] = (start, similarity)
    return {
        pair: match for pair, match in best.items() if match[1] >= config.min_similarity
    }


def collect_matches(spark, texts, items, config) -> dict:
    rows = find_contamination(
        documents(spark, texts), make_benchmark(spark, items), config
    ).collect()
    return {
        (r.doc_id, m.item_id): (m.first_word, m.similarity)
        for r in rows
        for m in r.matches
    }


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(11)
    items = [generate_prose(rng, n) for n in (12, 20, 35, 35, 60, 90)]
    items += [
        f"Which of the following is the best {generate_prose(rng, 25)}"
        for _ in range(4)
    ]
    items += ["again and again " * 8]
    texts = [generate_prose(rng, 150) for _ in range(10)] + [
        items[4][:-12],
        items[5][:200],
    ]
    for n in range(110):
        passage = apply_random_edits(rng, items[n % len(items)], n % 4)
        texts.append(
            f"{generate_prose(rng, rng.randrange(200))} {passage} {generate_prose(rng, n % 3 * 40)}"
        )
    return texts, items


@pytest.mark.parametrize("width, threshold", [(5, 0.8), (2, 0.6)])
def test_large_radius_matches_brute_force(
    spark, planted, nothing_broadcast, width, threshold
):
    config = MatchConfig(width, threshold, radius=31, blocks=16)
    expected = brute_force_matches(*planted, config)
    assert collect_matches(spark, *planted, config) == expected
    assert (
        5 < sum(similarity < 1 for _, similarity in expected.values()) < len(expected)
    )


def test_default_radius_finds_all_exact_and_most_fuzzy_matches(spark, planted):
    expected = brute_force_matches(*planted, MatchConfig())
    actual = collect_matches(spark, *planted, MatchConfig())
    assert set(actual) <= set(expected) and len(actual) >= 0.95 * len(expected)
    assert all(
        actual[pair] == match for pair, match in expected.items() if match[1] == 1
    )


@pytest.mark.parametrize("radius, blocks", [(3, 4), (13, 7), (14, 5)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, blocks):
    rng = random.Random(12)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 18)) for n in range(900)
    )
    probes = [rng.choice(indexed) ^ mask for mask in flip_masks]

    def make_fingerprint_df(id_col, values):
        rows = [(n, 0, value - (value >> 63 << 64)) for n, value in enumerate(values)]
        return make_df(spark, f"{id_col} kind fingerprint", rows)

    joined_df = join_within_radius(
        make_fingerprint_df("a", probes),
        make_fingerprint_df("b", indexed),
        ["kind"],
        radius,
        blocks,
    )
    pairs = (
        (a, b, (x ^ y).bit_count())
        for a, x in enumerate(probes)
        for b, y in enumerate(indexed)
    )
    assert collect_sorted(joined_df, "a", "b", "distance") == [
        pair for pair in pairs if pair[2] <= radius
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(13)
    item = generate_prose(rng, 30)
    benchmark = make_benchmark(spark, [item, item, None, "", "Yes, sir"])
    rows = [
        (None, item.upper().replace(" ", ",\n")),
        (1, None),
        (2, ""),
        (3, "yes sir"),
        (4, "yes sir it is so and more"),
        *[(5, f"{generate_prose(rng, 200_000)} {item}")] * 2,
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    result_df = find_contamination(docs, benchmark).select(
        "doc_id", "matches.item_id", "matches.first_word"
    )
    assert collect_sorted(result_df) == [
        (None, [0], [0]),
        (1, [], []),
        (2, [], []),
        (3, [4], [0]),
        (4, [], []),
        *[(5, [0], [200_000])] * 2,
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and collect_column_by_doc_id(
        clean_df, "doc_id"
    ) == [1, 2, 4]


def test_handles_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark(spark, ["a b"])
    ).isEmpty()
    assert (
        drop_contaminated(documents(spark, ["a b"]), make_benchmark(spark, [])).count()
        == 1
    )


def test_job_flags_contaminated_documents(spark, medium_export):
    items = [row["text"] for row in read_table(medium_export, "benchmark")]
    texts = [row["text"] for row in read_table(medium_export, "documents")]
    contaminated_ids = {
        doc_id for doc_id, _ in brute_force_matches(texts, items, MatchConfig())
    }
    actual = collect_column_by_doc_id(
        jobs.benchmark_contamination(spark, medium_export), "contaminated"
    )
    assert contaminated_ids and actual == [
        n in contaminated_ids for n in range(len(texts))
    ]
