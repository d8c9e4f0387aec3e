"""Test the overlap, itemset and graph operators against brute-force implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from cartlake.operators import graphs, overlaps
from cartlake.operators.itemsets import find_frequent_itemsets
from cartlake.operators.overlaps import find_overlapping_pairs
from tests.builders import make_df, collect_sorted


def make_random_groups(seed, sizes, items):
    rng = random.Random(seed)
    weights = [1 / (rank + 1) for rank in range(len(items))]
    return [sorted(set(rng.choices(items, weights, k=size))) for size in sizes]


def make_group_items_df(spark, groups):
    return make_df(
        spark,
        "group item",
        [(n, item) for n, items in enumerate(groups) for item in items],
    )


@pytest.mark.parametrize("tile_size", [3, 12, 1000])
@pytest.mark.parametrize("min_shared, similarity", [(1, 0), (4, 0), (2, 0.3)])
def test_overlapping_pairs(spark, monkeypatch, tile_size, min_shared, similarity):
    monkeypatch.setattr(overlaps, "_GROUPS_PER_TASK", 25)
    sizes = [1, 2, 3, 5, 9] * 18 + [30, 30, 60, 500, 500]
    groups = make_random_groups(2, sizes, [2**40, *range(-3, 36)])
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
        and Fraction(n, item_counts[a] + item_counts[b] - n)
        >= Fraction(str(similarity))
    )
    pairs_df = find_overlapping_pairs(
        make_group_items_df(spark, groups), min_shared, similarity, tile_size
    )
    assert collect_sorted(pairs_df) == expected != []


def test_large_group_is_counted_without_materializing_all_pairs(spark):
    large_group_df = spark.range(100_000).selectExpr("-1L AS group", "id AS item")
    small_groups_df = spark.range(100_000).selectExpr("id DIV 2 AS group", "id AS item")
    pairs_df = find_overlapping_pairs(
        large_group_df.union(small_groups_df), min_shared=2
    )
    assert collect_sorted(
        pairs_df.groupBy("shared", pairs_df.item_b - pairs_df.item_a).count()
    ) == [(2, 1, 50_000)]


def test_frequent_itemsets(spark):
    groups = (
        make_random_groups(3, [1, 3, 6, 10] * 15, range(-2, 12))
        + [list(range(20, 27))] * 4
    )
    support_counts = Counter(
        subset
        for group in groups
        for size in range(1, len(group) + 1)
        for subset in combinations(group, size)
    )
    expected = sorted(
        (list(subset), n) for subset, n in support_counts.items() if n >= 4
    )
    assert (
        collect_sorted(find_frequent_itemsets(make_group_items_df(spark, groups), 4))
        == expected
    )


def test_connected_components_with_long_chain_star_and_duplicate_edges(spark):
    chain = random.Random(4).sample(range(1000), 300)
    star = [(5000, leaf) for leaf in range(2000, 2100)]
    edges = [*zip(chain, chain[1:]), *star, (-1, -2), (-2, -1), (7000, 7000)]
    expected = [(-1, -2), *((node, min(chain)) for node in sorted(chain)[1:])]
    expected += [(node, 2000) for node in [*range(2001, 2100), 5000]]
    assert (
        collect_sorted(graphs.connected_components(make_df(spark, "a b", edges)))
        == expected
    )


@pytest.mark.parametrize("max_broadcast_nodes", [0, 100])
def test_page_rank(spark, monkeypatch, max_broadcast_nodes):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", max_broadcast_nodes)
    monkeypatch.setattr(graphs, "_EDGES_PER_PART", 2)
    nodes = range(9)
    edges = [
        *((0, target, target) for target in range(1, 7)),
        (1, 0, 2),
        (2, 1, 1),
        (7, 2, 5),
    ]
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / 9)
    for _ in range(3):
        contributions = defaultdict(float)
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        scores = {
            node: 0.15 / 9 + 0.85 * (contributions[node] + dangling_mass / 9)
            for node in nodes
        }

    ranks_df = graphs.page_rank(
        spark.range(9).toDF("node"),
        make_df(spark, "source target weight", edges),
        3,
        0.85,
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores)
