import math
import random
from collections import Counter, defaultdict

import pytest

from cartlake.llm import jobs, mixing
from tests.builders import make_df, collect_sorted
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)

SOURCE_DOCUMENT_COLUMNS = {**DOCUMENT_SCHEMA, "source": "string"}
WEIGHT_COLUMNS = {"source": "string", "weight": "bigint"}


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float = 1.5, epochs: int = 2
) -> dict:
    """Targets by sharing the excess again and again."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: remaining * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            s: epochs * sizes[s]
            for s, target in targets.items()
            if target > epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_job_meets_targets_regardless_of_partitioning(
    spark, tmp_path, short_stretches, set_option
):
    rng = random.Random(14)
    sources = ["Z", *["big"] * 8, "a", "b", "c", "é", "", None]
    rows = [
        (n, generate_prose(rng, n % 90), None, rng.choice(sources), None)
        for n in range(300)
    ]
    rows += [
        (300, None, None, "wordless", None),
        (301, generate_prose(rng, 9000), None, "b", None),
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows)
    actual = collect_sorted(jobs.source_mix(spark, corpus_dir))

    sizes, sampled_words = Counter(), Counter()
    for (_, text, _, source, _), row in zip(rows, actual, strict=True):
        assert row[1] == len((text or "").split()) and 0 <= row[4] <= 2 * row[1]
        sizes[source] += row[1]
        sampled_words[source] += row[4]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)))
    assert {row[5]: row[2] for row in actual} == sizes
    assert {row[5]: row[3] for row in actual} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=0.51)

    set_option("spark.sql.shuffle.partitions", 3)
    assert collect_sorted(jobs.source_mix(spark, corpus_dir)) == actual


def test_schedule_follows_van_der_corput_sequence_with_balanced_prefixes(spark):
    quotas = {"a": 1500, "b": 1, "c": 700, "d": 99}
    block_sources = [source for source, blocks in quotas.items() for _ in range(blocks)]
    expected, scheduled = [], Counter()
    for i in range(4096):
        if (block_index := int(f"{i:012b}"[::-1], 2)) < len(block_sources):
            expected.append(
                (
                    len(expected),
                    block_sources[block_index],
                    scheduled[block_sources[block_index]],
                )
            )
            scheduled[block_sources[block_index]] += 1
            ideal_counts = {
                source: blocks * len(expected) / len(block_sources)
                for source, blocks in quotas.items()
            }
            assert all(
                abs(scheduled[source] - ideal_counts[source]) < 4 for source in quotas
            )
    quotas_df = make_df(
        spark, {"source": "string", "n_blocks": "bigint"}, list(quotas.items())
    )
    assert collect_sorted(mixing.build_block_schedule(quotas_df)) == expected


def test_blocks_are_fully_packed_and_chunks_reconstruct_documents(spark):
    rng = random.Random(15)
    rows = [(n, generate_prose(rng, 1 + n * 7 % 120), "ab"[n % 2]) for n in range(60)]
    docs = make_df(spark, SOURCE_DOCUMENT_COLUMNS, rows)
    weights = make_df(spark, WEIGHT_COLUMNS, [("a", 3), ("b", 2)])
    mix = mixing.plan_mix(mixing.compute_document_sizes(docs), weights, block_words=50)

    block_sizes = Counter()
    reconstructed = defaultdict(str)
    epochs = defaultdict(list)
    for chunk in mix.texts(docs).orderBy("slot", "offset").collect():
        assert (chunk.offset, chunk.n_words) == (
            block_sizes[chunk.slot],
            len(chunk.text.split()),
        )
        block_sizes[chunk.slot] += chunk.n_words
        reconstructed[chunk.doc_id, chunk.epoch] += chunk.text
        epochs[chunk.source].append(chunk.epoch)
    assert list(block_sizes) == list(
        range(sum(math.ceil(s.target / 50) for s in mix.sources.collect()))
    )
    assert (
        sum(size < 50 for size in block_sizes.values()) <= 2
        and max(block_sizes.values()) == 50
    )
    assert all(reconstructed[doc_id, 0] == text for doc_id, text, _ in rows)
    assert all(order == sorted(order) and order[-1] == 1 for order in epochs.values())
    assert list(reconstructed)[:20] != sorted(list(reconstructed)[:20])


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b", None),
        (1, "c d", "x"),
        (1, "c d", "x"),
        (2, None, "x"),
        (3, "e", "unlisted"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, SOURCE_DOCUMENT_COLUMNS, [*rows, (4, "long " * 300_000, "x")])
    )
    weights = make_df(
        spark,
        WEIGHT_COLUMNS,
        [(None, 1), ("x", 1), ("x", 1), ("absent", 5), ("x", None)],
    )
    mix = mixing.plan_mix(mixing.compute_document_sizes(docs), weights, budget=10)
    expected_usage = [(None, 4), (1, 4), (1, 4), (2, 0), (3, 0), (4, 600_000)]
    assert collect_sorted(mix.usage(), "doc_id", "taken") == expected_usage
    assert collect_sorted(
        mix.texts(docs).where("doc_id IS NULL OR doc_id < 4"), "text"
    ) == [
        *[("a b",)] * 2,
        *[("c d",)] * 4,
    ]
    empty_df = make_df(spark, SOURCE_DOCUMENT_COLUMNS, [])
    assert (
        mixing.plan_mix(mixing.compute_document_sizes(empty_df), weights)
        .texts(empty_df)
        .isEmpty()
    )
