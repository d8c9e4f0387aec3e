"""Near-duplicate detection using LSH banding over SetSketch registers and exact verification.

1. Sketch each document's shingle set in one pass. Deduplicate equal sets to one representative.
2. Bucket the representatives by LSH band. Each bucket's most central member is its leader, and
   buckets with the same leader form a *candidate cluster*. Every candidate pair falls within a
   cluster, so pairs are never materialized.
3. Split each cluster into blocks of bounded size. Compare each block's members with the leader and
   with each other: by band, then by estimated Jaccard similarity, and finally on the full sets.
   Tasks emit only the edges that merge two components.
4. In multi-block clusters, compare members outside the leader's component with the other blocks.
   An exact upper bound on similarity first prunes members with too many rare shingles.

Cost is therefore linear for large groups of near duplicates or of texts sharing one passage, with
no cap on group size. Only texts that recombine common passages and fall just below the threshold
cost more.

Texts are scanned twice and never shuffled. Full shingle sets are shuffled only for cluster members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm import setsketch
from cartlake.llm.batches import list_array, apply_text_udf, struct_array
from cartlake.llm.hashing import TextBytes, mix64
from cartlake.llm.lookups import materialize_lookup
from cartlake.operators.frames import repartition_fully, union_by_name
from cartlake.operators.graphs import connected_components
from cartlake.operators.joins import join_group_aggregates
from cartlake.scratch import materialize

_ESTIMATE_BATCH_SIZE = 16_384
# A shingle is rare in a cluster if the leader lacks it and at most this many members contain it.
_RARE_SHINGLE_THRESHOLD = 64


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least `min_similarity`.

    There are no false positives. A pair exactly at the threshold misses all bands with probability
    at most `max_miss`, and more similar pairs are missed far less often. `block_documents` and
    `block_shingles` bound the memory per comparison task and do not affect results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_miss: float = 5e-6
    block_documents: int = 512
    block_shingles: int = 1 << 20

    @property
    def band_width(self) -> int:
        return setsketch.band_width(self.min_similarity, self.max_miss)

    @property
    def min_estimate(self) -> float:
        """Cutoff for estimates: the threshold minus six standard errors and the search tolerance."""
        variance = (
            self.min_similarity * (1 - self.min_similarity) / setsketch.NUM_REGISTERS
        )
        return self.min_similarity - 6 * math.sqrt(variance) - 0.002

    def load(self, n_shingles: Column) -> Column:
        """Return the fraction of a block's capacity that a document uses."""
        return F.greatest(
            n_shingles / self.block_shingles, F.lit(1 / self.block_documents)
        )


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix[0].nbytes)
    buffer = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(row_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def _sketch_documents(
    docs: DataFrame, linking: NearDuplicateConfig, with_sets: bool
) -> DataFrame:
    """Sketch each document's shingle set, returning `doc_id`, `text_hash`, `n_shingles`, a 128-bit
    `digest` of the set, `registers` and, if `with_sets` is true, `shingles`.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        words = TextBytes(pc.ascii_lower(texts)).words()
        sets = words.shingles(linking.shingle_words, keep_short=True).distinct()
        sizes = sets.counts(len(texts))
        digests = np.zeros((2, len(texts)), np.uint64)
        np.add.at(digests[0], sets.owners, mix64(sets.values))
        np.add.at(digests[1], sets.owners, mix64(~sets.values))
        return struct_array(
            n_shingles=sizes,
            digest=_to_binary_array(digests.T),
            registers=_to_binary_array(setsketch.build_sketches(sets, len(texts))),
            **(
                {"shingles": list_array(sets.values.view(np.int64), sizes)}
                if with_sets
                else {}
            ),
        )

    fields = "n_shingles bigint, digest binary, registers binary"
    fields += ", shingles array<bigint>" if with_sets else ""
    sketch = apply_text_udf(sketch_batch, f"struct<{fields}>", "text").alias("sketch")
    key_cols = F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash")
    return docs.select(*key_cols, sketch).select("doc_id", "text_hash", "sketch.*")


def _build_candidate_clusters(
    representatives: DataFrame, linking: NearDuplicateConfig
) -> DataFrame:
    """Return `leader`, `doc_id` and `load` for every cluster member, including the leaders."""
    width = linking.band_width
    band_keys = (
        F.xxhash64(F.lit(start), F.substring("registers", start + 1, width))
        for start in range(0, setsketch.NUM_REGISTERS - width + 1, width)
    )
    doc_buckets = representatives.select(
        "doc_id", F.explode(F.array(*band_keys)).alias("bucket")
    )
    shared_buckets = materialize_lookup(
        doc_buckets.groupBy("bucket").count().where("count > 1")
    )
    members = materialize(doc_buckets.join(shared_buckets, "bucket"))
    # Among similar texts, the one with the most bucket collisions is closest to their shared content.
    # It is the leader of nearly all their buckets and matches most of them.
    centrality = members.groupBy("doc_id").agg(F.sum("count").alias("mates"))
    leaders = (
        members.join(centrality, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("mates", "doc_id")).doc_id.alias("leader"))
    )
    loads = representatives.select(
        "doc_id", linking.load(F.col("n_shingles")).alias("load")
    )
    clusters = (
        join_group_aggregates(members, leaders, ["bucket"])
        .select("leader", "doc_id")
        .distinct()
    )
    return materialize(clusters.join(loads, "doc_id"))


def _find_candidate_pairs(
    rows: pa.Table, linking: NearDuplicateConfig
) -> Iterator[tuple[int, int]]:
    """Yield row index pairs from different groups that share a band and reach `min_estimate`.

    Given one block, pair rows within it. Given two blocks, yield only cross-block pairs.
    """
    blocks, groups, sizes = (
        rows[name].to_numpy() for name in ("block", "group", "n_shingles")
    )
    register_bytes = b"".join(rows["registers"].to_pylist())
    registers = np.frombuffer(register_bytes, np.uint8).reshape(len(rows), -1)
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    is_candidate = np.zeros((len(left), len(right)), bool)
    for band in setsketch.pack_bands(registers, linking.band_width):
        is_candidate |= band[left, None] == band[right]
    is_candidate &= groups[left, None] != groups[right]
    left_idx, right_idx = (
        np.triu(is_candidate) if blocks.min() == blocks.max() else is_candidate
    ).nonzero()
    for start in range(0, len(left_idx), _ESTIMATE_BATCH_SIZE):
        batch = slice(start, start + _ESTIMATE_BATCH_SIZE)
        a = left[left_idx[batch]]
        b = right[right_idx[batch]]
        estimates = setsketch.estimate_jaccard(
            registers[a], registers[b], sizes[a], sizes[b]
        )
        is_likely = estimates >= linking.min_estimate
        yield from zip(a[is_likely].tolist(), b[is_likely].tolist())


def _find_spanning_edges(rows: pa.Table, linking: NearDuplicateConfig) -> pa.Table:
    """Return verified edges between the `group`s in `rows`, omitting transitively implied ones."""
    sets = [shingles.values.to_numpy().view(np.uint64) for shingles in rows["shingles"]]
    groups = rows["group"].to_numpy().copy()
    edges = []
    numerator, denominator = Fraction(str(linking.min_similarity)).as_integer_ratio()
    for a, b in _find_candidate_pairs(rows, linking):
        if groups[a] != groups[b]:
            found = sets[b].take(sets[b].searchsorted(sets[a]), mode="clip")
            n_shared = int(np.count_nonzero(found == sets[a]))
            if (
                n_shared * denominator
                >= (len(sets[a]) + len(sets[b]) - n_shared) * numerator
            ):
                low, high = sorted((groups[a], groups[b]))
                edges.append((high, low))
                groups[groups == high] = low
    # Point each group at its root (minimum ID) to save connected-components iterations later.
    roots = dict(zip(rows["group"].to_pylist(), groups))
    endpoints = {
        "group": [high for high, _ in edges],
        "least": [roots[high] for high, _ in edges],
    }
    return pa.table(
        {name: pa.array(ids, pa.int64()) for name, ids in endpoints.items()}
    )


def _compare(
    seats: DataFrame, sets: DataFrame, linking: NearDuplicateConfig
) -> DataFrame:
    """Return the verified edges found by each comparison task.

    `seats` assigns documents to tasks (the `meeting` column), along with their `block` and `group`.
    """
    task_rows = seats.select("meeting", "block", "group", "doc_id").join(sets, "doc_id")

    def find_edges(rows: pa.Table) -> pa.Table:
        return _find_spanning_edges(rows, linking)

    tasks = repartition_fully(task_rows, "meeting").groupBy("meeting")
    return tasks.applyInArrow(find_edges, "group bigint, least bigint")


def _block_id(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("leader", "doc_id"), n_blocks)


def _assign_within_block_tasks(clusters: DataFrame) -> DataFrame:
    """Create one comparison task per block, replicating the cluster's leader to every block."""
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    hashed_block = F.array(_block_id("n_blocks"))
    assigned_blocks = F.when(F.col("doc_id") == F.col("leader"), all_blocks).otherwise(
        hashed_block
    )
    return clusters.withColumn("block", F.explode(assigned_blocks)).withColumns(
        {"meeting": F.concat_ws(" ", "leader", "block"), "group": F.col("doc_id")}
    )


def _refine_clusters(
    clusters: DataFrame, sets: DataFrame, linking: NearDuplicateConfig
) -> DataFrame:
    """Return smaller clusters covering every pair of non-leader members that could still match.

    Members that share a rare shingle form their own cluster. For any other pair, rare shingles add
    to the union but not the intersection, which rules out most members regardless of the pairing.
    """
    leaders = (
        clusters.where("doc_id = leader")
        .join(sets, "doc_id")
        .dropDuplicates(["leader"])
    )
    leaders = materialize_lookup(
        leaders.selectExpr("leader", "shingles AS led"), F.size("led") * 8 + 64
    )
    members = clusters.where("doc_id != leader").join(sets, "doc_id")
    member_keys = ["leader", "doc_id", "digest", "load"]
    extra_shingles = F.array_except("shingles", "led")
    members = materialize(
        members.join(leaders, "leader").select(
            *member_keys, "n_shingles", extra_shingles.alias("own")
        )
    )
    postings = members.select(*member_keys, F.explode("own").alias("shingle"))
    doc_freqs = postings.groupBy("leader", "shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first")
    )
    shared = materialize(
        postings.join(
            materialize_lookup(doc_freqs.where("holders > 1")), ["leader", "shingle"]
        )
    )

    common_counts = (
        shared.where(F.col("holders") > _RARE_SHINGLE_THRESHOLD)
        .groupBy(member_keys)
        .count()
    )
    n_rare = F.expr("size(own) - coalesce(count, 0) AS rare")
    rare_counts = materialize(
        members.join(common_counts, member_keys, "left").select(
            *member_keys, "n_shingles", n_rare
        )
    )
    min_rare_counts = materialize_lookup(
        rare_counts.groupBy("leader").agg(F.min("rare").alias("fewest"))
    )
    upper_bound = F.expr("(n_shingles - rare) / (n_shingles + fewest)")
    candidates = rare_counts.join(min_rare_counts, "leader").where(
        upper_bound >= linking.min_similarity
    )
    rare_clusters = shared.where(
        F.col("holders") <= _RARE_SHINGLE_THRESHOLD
    ).withColumn("leader", F.col("first"))
    return union_by_name(
        df.select("leader", "doc_id", "load") for df in (candidates, rare_clusters)
    ).distinct()


def _assign_cross_block_tasks(clusters: DataFrame, groups: DataFrame) -> DataFrame:
    """Create tasks that compare each block of unmatched members with every block in its cluster.

    A member is unmatched if it is not in the leader's group.
    """

    def with_group(rows: DataFrame, id_col: str, group_col: str) -> DataFrame:
        joined = rows.join(groups.toDF(id_col, group_col), id_col, "left")
        return joined.withColumn(group_col, F.coalesce(group_col, id_col))

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0)))

    members = materialize(
        with_group(with_group(clusters, "doc_id", "group"), "leader", "led_group")
    )
    is_unmatched = F.col("group") != F.col("led_group")
    block_counts = members.groupBy("leader").agg(
        count_blocks(is_unmatched).alias("outer"),
        count_blocks(~is_unmatched).alias("inner"),
    )
    n_unmatched_blocks = F.col("outer")
    n_matched_blocks = F.col("inner")
    block = F.when(is_unmatched, _block_id(n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + _block_id(n_matched_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_unmatched, n_unmatched_blocks + n_matched_blocks).otherwise(
            n_unmatched_blocks
        )
        - 1,
    )
    block_pair = F.least("block", "partner"), F.greatest("block", "partner")
    return (
        members.join(
            materialize_lookup(block_counts.where(n_unmatched_blocks > 0)), "leader"
        )
        .withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
        .withColumn("meeting", F.concat_ws(" ", "leader", *block_pair))
    )


def _find_duplicate_components(
    docs: DataFrame, representatives: DataFrame, linking: NearDuplicateConfig
) -> DataFrame:
    """Map each matched representative to its component's root (minimum ID), omitting the roots."""
    clusters = _build_candidate_clusters(representatives, linking)
    candidate_ids = materialize_lookup(clusters.select("doc_id").distinct())
    texts = docs.select("doc_id", "text").join(candidate_ids, "doc_id", "left_semi")
    sets = _sketch_documents(texts, linking, with_sets=True)
    sets = materialize(sets.dropDuplicates(["doc_id", "digest"]))

    block_counts = materialize_lookup(
        clusters.groupBy("leader").agg(F.ceil(F.sum("load")).alias("n_blocks"))
    )
    clusters = clusters.join(block_counts, "leader")
    groups = connected_components(
        _compare(_assign_within_block_tasks(clusters), sets, linking)
    )
    if block_counts.where("n_blocks > 1").isEmpty():
        return groups
    large_clusters = clusters.where("n_blocks > 1")
    sets = materialize(
        sets.join(
            materialize_lookup(large_clusters.select("doc_id")), "doc_id", "left_semi"
        )
    )
    cross_block_edges = _compare(
        _assign_cross_block_tasks(
            _refine_clusters(large_clusters, sets, linking), groups
        ),
        sets,
        linking,
    )
    return connected_components(
        union_by_name([groups, cross_block_edges.toDF(*groups.columns)])
    )


def _flag_near_duplicates(docs: DataFrame, linking: NearDuplicateConfig) -> DataFrame:
    """Return the `find_near_duplicates` result plus `text_hash` to distinguish rows sharing an ID."""
    sketches = materialize(_sketch_documents(docs, linking, with_sets=False))
    representatives = materialize(
        sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    components = _find_duplicate_components(docs, representatives, linking).toDF(
        "doc_id", "component"
    )
    digest_components = representatives.join(components, "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component")
    )
    component = F.when(F.isnotnull("doc_id"), F.coalesce("component", "doc_id"))
    return join_group_aggregates(
        sketches, digest_components, ["digest"], "left"
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame, linking: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (minimum reachable ID) and `kept` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle. Null texts and texts without words match nothing. Rows with a duplicate ID
    each get a result, and the ID takes the edges of every text it represents. Rows with a null ID
    have no component and are kept. Other columns are ignored.
    """
    return _flag_near_duplicates(docs, linking).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, linking: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Filter `docs` to the rows that `find_near_duplicates` marks as kept, preserving all columns.

    Rows that share an ID are evaluated individually. Rows with the same text and ID (including a
    null ID) are deduplicated to one row.
    """
    duplicate_keys = materialize_lookup(
        _flag_near_duplicates(docs, linking)
        .groupBy(F.col("doc_id").alias("id"), "text_hash")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .where("NOT kept OR rows > 1"),
        row_bytes=80,
    )
    join_condition = [
        docs["doc_id"].eqNullSafe(duplicate_keys["id"]),
        F.xxhash64(docs["text"]) == duplicate_keys["text_hash"],
    ]
    unique_docs = docs.join(duplicate_keys, join_condition, "left_anti")
    retained_keys = duplicate_keys.where("kept")
    if retained_keys.isEmpty():
        return unique_docs
    exact_duplicates = docs.join(retained_keys, join_condition, "left_semi")
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))
