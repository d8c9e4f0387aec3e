"""Find item pairs that co-occur in many groups, such as products that share baskets or customers.

Counts are exact, but per-group pairs are never shuffled, and the pairs of a very large group are
never enumerated:

- Items below the minimum group count are filtered out first.
- Pairs are counted with the stripes pattern: each group emits one stripe per item, listing the
  group's more frequent items. Stripes are aggregated by item, and pairs that cannot qualify are
  pruned. The most frequent item has no partners to count, and other hot items are salted.
- A prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006) prunes large groups. An item that needs
  k shared groups can skip its k - 1 largest and still co-occur with every qualifying partner in a
  smaller one, so a guest account that has bought everything emits no stripes. Candidate pairs are
  then verified against the skipped groups.
- The remaining members of a large group are split into tiles to bound array and stripe sizes.
- Partition counts scale with the number of members and pairs, so task size stays bounded.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.operators.frames import repartition_fully, estimate_num_partitions
from cartlake.operators.joins import join_group_aggregates, with_hash_join_hint
from cartlake.scratch import materialize, materialize_all

TILE_SIZE = 512
_GROUPS_PER_TASK = 50_000
# Duplicate pairs are aggregated, so this many pairs count as one row when sizing partitions.
_PAIRS_PER_ROW = 2


@dataclass(frozen=True)
class OverlapThreshold:
    """Minimum number of `shared` groups and minimum Jaccard `similarity` for a pair to qualify."""

    shared: int
    similarity: Fraction

    def is_met(self, shared: Column, groups_a: Column, groups_b: Column) -> Column:
        union_size = groups_a + groups_b - shared
        is_similar = (
            shared * self.similarity.denominator
            >= union_size * self.similarity.numerator
        )
        return (shared >= self.shared) & is_similar


def find_overlapping_pairs(
    members: DataFrame,
    min_shared: int,
    min_similarity: Fraction | float = 0,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return qualifying pairs `item_a` < `item_b` with counts `shared`, `groups_a` and `groups_b`.

    `members` must have the columns `group` and `item`, with no nulls or duplicate rows.
    `min_similarity` is a Jaccard similarity and is compared exactly.
    """
    threshold = OverlapThreshold(max(min_shared, 1), Fraction(str(min_similarity)))
    item_stats = members.groupBy("item").agg(F.count("*").alias("groups"))
    group_sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    item_stats, group_sizes = materialize_all(
        item_stats.where(F.col("groups") >= threshold.shared), group_sizes
    )
    if group_sizes.where(F.col("size") > tile_size).isEmpty():
        frequent_members = members.join(
            with_hash_join_hint(item_stats, item_stats.count()), "item"
        )
        member_tasks, pair_tasks = _estimate_task_counts(
            group_sizes.selectExpr("size AS members", "size")
        )
        tiles = _build_tiles(
            frequent_members.withColumn("large", F.lit(0)), member_tasks
        )
        pairs = _with_item_stats(
            _count_cooccurrences(
                _build_single_tile_stripes(tiles), threshold, pair_tasks
            ),
            item_stats,
        )
    else:
        pairs = _count_pairs_with_skew(
            members, item_stats, group_sizes, threshold, tile_size
        )
    meets_threshold = threshold.is_met(
        F.col("shared"), F.col("groups_a"), F.col("groups_b")
    )
    return pairs.where(meets_threshold).select(
        "item_a", "item_b", "shared", "groups_a", "groups_b"
    )


def _estimate_task_counts(member_counts: DataFrame) -> tuple[int, int]:
    """Estimate task counts for tiling and pair counting from `members` and group `size`."""
    num_members, num_pairs = member_counts.selectExpr(
        "sum(members)", "sum(members * (size - 1) / 2)"
    ).first()
    spark = member_counts.sparkSession
    return estimate_num_partitions(spark, num_members or 0), estimate_num_partitions(
        spark, int(num_pairs or 0) // _PAIRS_PER_ROW
    )


def _count_pairs_with_skew(
    members: DataFrame,
    item_stats: DataFrame,
    group_sizes: DataFrame,
    threshold: OverlapThreshold,
    tile_size: int,
) -> DataFrame:
    is_large = F.col("size") > tile_size
    item_count = item_stats.count()
    large_groups = with_hash_join_hint(
        group_sizes.where(is_large), group_sizes.where(is_large).count()
    )
    large_group_members = members.join(large_groups, "group").join(
        with_hash_join_hint(item_stats, item_count), "item"
    )
    large_group_members = materialize(large_group_members)
    item_stats = item_stats.join(
        _find_skippable_groups(large_group_members, threshold), "item", "left"
    )
    item_stats = materialize(item_stats.fillna(0, ["large", "skipped"]))

    small_group_members = members.join(large_groups, "group", "left_anti")
    small_group_members = small_group_members.join(
        with_hash_join_hint(item_stats, item_count), "item"
    )
    with_skip_stats = large_group_members.join(item_stats, ["item", "groups"])
    is_skipped = F.expr("skipped > 0 AND size >= skips_from")
    tile_count = F.ceil(F.col("size") / tile_size)
    tiled_members = with_skip_stats.where(~is_skipped).withColumns(
        {"tiles": tile_count, "tile": F.pmod(F.xxhash64("item"), tile_count)}
    )
    member_counts = group_sizes.where(~is_large).selectExpr("size AS members", "size")
    member_tasks, pair_tasks = _estimate_task_counts(
        member_counts.union(tiled_members.selectExpr("1L", "size"))
    )
    stripes = _build_single_tile_stripes(
        _build_tiles(small_group_members, member_tasks)
    ).union(
        _build_multi_tile_stripes(
            _build_tiles(tiled_members, member_tasks, "tile", "tiles")
        )
    )

    shared_upper_bound = F.col("shared") + F.least(
        "large_a", "large_b", F.greatest("skipped_a", "skipped_b")
    )
    candidates = _with_item_stats(
        _count_cooccurrences(stripes, threshold, pair_tasks), item_stats
    )
    candidates = materialize(
        candidates.where(
            threshold.is_met(shared_upper_bound, F.col("groups_a"), F.col("groups_b"))
        )
    )
    skipped_overlaps = _count_skipped_overlaps(
        candidates, with_skip_stats.where(is_skipped), large_group_members
    )
    pair_counts = candidates.join(skipped_overlaps, ["item_a", "item_b"], "left")
    return pair_counts.withColumn("shared", F.expr("shared + coalesce(uncounted, 0)"))


def _find_skippable_groups(
    large_group_members: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Return each item's `large` and `skipped` group counts and its size cutoff, `skips_from`."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("item").orderBy(F.desc("size"))
    )
    counts_by_size = large_group_members.groupBy("item", "groups", "size").count()
    return (
        counts_by_size.withColumn(
            "skip",
            ~threshold.is_met(cumulative_count, F.col("groups"), cumulative_count),
        )
        .groupBy("item")
        .agg(
            F.sum("count").alias("large"),
            F.expr("sum(count) FILTER (WHERE skip) AS skipped"),
            F.expr("min(size) FILTER (WHERE skip) AS skips_from"),
        )
    )


def _count_skipped_overlaps(
    candidates: DataFrame, skipped_members: DataFrame, large_group_members: DataFrame
) -> DataFrame:
    """Count each candidate pair's shared groups that the prefix filter skipped.

    The item with the lower size cutoff skipped all of them, so only its skipped groups are checked.
    """
    lower_cutoff_item = (
        "IF(skips_from_a = least(skips_from_a, skips_from_b), item_a, item_b) AS item"
    )
    return (
        candidates.where("large_a > 0 AND large_b > 0")
        .selectExpr("item_a", "item_b", lower_cutoff_item)
        .join(skipped_members, "item")
        .withColumn("item", F.expr("IF(item = item_a, item_b, item_a)"))
        .join(large_group_members, ["group", "item"], "left_semi")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("uncounted"))
    )


def _build_tiles(members: DataFrame, num_partitions: int, *tile: str) -> DataFrame:
    """Collect the items of each group and tile into `entries`, sorted by ascending frequency."""
    entries = F.sort_array(F.collect_list(F.struct("groups", "item", "large"))).alias(
        "entries"
    )
    return (
        members.repartition(num_partitions, "group", *tile)
        .groupBy("group", *tile)
        .agg(entries)
    )


def _build_single_tile_stripes(tiles: DataFrame) -> DataFrame:
    """Build one stripe per item for groups that fit in a single tile."""
    exploded = tiles.selectExpr("*", "posexplode(entries) AS (index, own)")
    return exploded.selectExpr(
        "group", "own.*", "slice(entries, index + 2, size(entries)) AS partners"
    )


def _build_multi_tile_stripes(tiles: DataFrame) -> DataFrame:
    """Build one stripe per item and tile for groups that span multiple tiles."""
    other_tiles = tiles.selectExpr("group", "tile AS other_tile", "entries AS others")
    tile_pairs = tiles.selectExpr("*", "explode(sequence(0, tiles - 1)) AS other_tile")
    joined = repartition_fully(
        join_group_aggregates(tile_pairs, other_tiles, ["group", "other_tile"]),
        "group",
        "tile",
    )
    exploded = joined.selectExpr("group", "others", "explode(entries) AS own")
    return exploded.selectExpr(
        "group", "own.*", "filter(others, other -> other > own) AS partners"
    )


def _count_cooccurrences(
    stripes: DataFrame, threshold: OverlapThreshold, num_partitions: int
) -> DataFrame:
    """Return candidate pairs with their co-occurrence count across stripes as `shared`."""
    group_count = F.col("groups")
    min_similarity = threshold.similarity
    if min_similarity:
        # Length filter: a much more frequent partner cannot qualify, even with full overlap.
        length_filter = f"other.groups * {min_similarity.numerator} <= groups * {min_similarity.denominator}"
        stripes = stripes.withColumn(
            "partners", F.expr(f"filter(partners, other -> {length_filter})")
        )
    salt = F.pmod(F.xxhash64("group"), F.ceil(group_count / _GROUPS_PER_TASK)).alias(
        "part"
    )
    salted_stripes = stripes.select(
        "item", "groups", "large", salt, F.col("partners.item").alias("partners")
    )
    partial_counts = (
        salted_stripes.repartition(num_partitions, "item", "part")
        .withColumn("partner", F.explode("partners"))
        .groupBy("item", "part", "groups", "large", "partner")
        .count()
    )
    is_partial = group_count > _GROUPS_PER_TASK
    may_qualify = threshold.is_met(
        F.col("count") + F.col("large"), group_count, group_count
    )
    return (
        partial_counts.where(is_partial | may_qualify)
        .selectExpr(
            "least(item, partner) AS item_a",
            "greatest(item, partner) AS item_b",
            "count",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("shared"))
    )


def _with_item_stats(pairs: DataFrame, item_stats: DataFrame) -> DataFrame:
    for side in "ab":
        suffixed = item_stats.toDF(*(f"{name}_{side}" for name in item_stats.columns))
        pairs = pairs.join(suffixed, f"item_{side}")
    return pairs
