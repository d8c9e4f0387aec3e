"""Detect benchmark contamination in documents using SimHash and only DataFrame operations.

1. Build features from the benchmark's word shingles, down-weighting those shared by several items.
   Look up every document shingle in this vocabulary. Out-of-vocabulary (OOV) shingles do not
   contribute to the SimHash, but count against the similarity at full weight.
2. Slide a window of each item size over the document, one word at a time, and compute its weighted
   SimHash. Prune windows with too little feature weight to reach the threshold for any item.
   Pruning does not affect the results and eliminates nearly all windows in a clean corpus.
3. Use multi-index hashing to join each window to all same-size items within the Hamming radius.
4. Verify candidates with the exact weighted Jaccard similarity of the two shingle multisets.

Document text is never shuffled, and very few OOV shingles are, even if the benchmark is too large
to broadcast. Duplicate texts are searched once, and long texts are split into independent tiles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import (
    ngram_words,
    let,
    null_to_empty,
    prefix_sums,
    text_digest,
    word_ngrams,
)
from cartlake.llm.hamming import join_within_radius
from cartlake.llm.lookups import materialize_lookup, join_selective_lookup
from cartlake.operators.frames import repartition_fully
from cartlake.operators.joins import join_group_aggregates
from cartlake.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Weight of a shingle that occurs in at most one item. It drops by one each time the item count
# doubles. A feature is a shingle hash with the weight packed into its low bits.
MAX_WEIGHT = 7


@dataclass(frozen=True)
class MatchConfig:
    """Match settings: a window must be within `radius` bits of an item and reach `min_similarity`.

    An exact copy has Hamming distance 0. At a similarity of 0.8 the distance is about 7 bits, and
    at most 13 in 99% of cases. `blocks` only trades off index size against selectivity.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 13
    blocks: int = 7


def _extract_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Explode texts into rows of `digest`, `n_shingles`, `place` and `shingle`.

    A text with fewer than `shingle_size` words yields a single shingle.
    """
    words = F.regexp_extract_all(F.lower(null_to_empty("text")), F.lit(WORD_PATTERN), 0)
    return (
        texts.select(text_digest("text").alias("digest"), words.alias("words"))
        .select(
            "digest",
            F.greatest(F.size("words") - shingle_size + 1, F.lit(1)).alias(
                "n_shingles"
            ),
            word_ngrams(F.col("words"), shingle_size).alias("grams"),
        )
        # With an inner explode, Spark would infer a filter that tokenizes every text again.
        .select(
            "digest", "n_shingles", F.posexplode_outer("grams").alias("place", "gram")
        )
        .where("place < n_shingles")
        .withColumn("shingle", F.xxhash64(*ngram_words("gram", shingle_size)))
        .drop("gram")
    )


def _pack_feature(shingle: Column, weight: Column) -> Column:
    return shingle.bitwiseAND(~MAX_WEIGHT).bitwiseOR(weight)


def _unpack_weight(feature: Column) -> Column:
    return feature.bitwiseAND(MAX_WEIGHT).cast("int")


def _total_weight(features: Column) -> Column:
    return F.aggregate(
        features, F.lit(0), lambda acc, feature: acc + _unpack_weight(feature)
    )


def _bit_votes(feature: Column) -> Column:
    """Return a feature's 64 SimHash votes: +weight for set hash bits, -weight for unset bits."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda bit: (F.bit_get(F.xxhash64(feature), bit) * 2 - 1)
        * _unpack_weight(feature),
    )


def _zero_votes() -> Column:
    return F.array_repeat(F.lit(0), 64)


def _add_votes(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def _simhash(start_votes: Column, end_votes: Column) -> Column:
    """Compute the SimHash of a feature range from the vote prefix sums at its boundaries."""
    return F.aggregate(
        F.zip_with(
            start_votes, end_votes, lambda start_sum, end_sum: end_sum > start_sum
        ),
        F.lit(0).cast("bigint"),
        lambda acc, is_set: F.shiftleft(acc, 1).bitwiseOR(is_set.cast("bigint")),
    )


def _number_duplicates(features: Column) -> Column:
    """Rehash duplicate features by occurrence so set intersection has multiset semantics."""

    def number_occurrences(sorted_features: Column) -> Column:
        def rehash_if_duplicate(feature: Column, i: Column) -> Column:
            occurrence = i - F.array_position(sorted_features, feature)
            rehashed = _pack_feature(
                F.xxhash64(feature, occurrence), _unpack_weight(feature)
            )
            return F.when(F.get(sorted_features, i - 1) == feature, rehashed).otherwise(
                feature
            )

        return F.transform(sorted_features, rehash_if_duplicate)

    return let(F.sort_array(features), number_occurrences)


def _index_benchmark(
    benchmark: DataFrame, shingle_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle-to-feature lookup and distinct items with fingerprints and features."""
    texts = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    shingles = materialize(_extract_shingles(texts, shingle_size))
    log_frequency = F.floor(F.log2(F.count_distinct("digest") + 0.5))
    weight = F.greatest(MAX_WEIGHT - log_frequency, F.lit(1))
    vocabulary = materialize_lookup(
        shingles.groupBy("shingle").agg(
            _pack_feature(F.col("shingle"), weight).alias("feature")
        )
    )
    features = F.col("features")
    votes = F.aggregate(F.transform(features, _bit_votes), _zero_votes(), _add_votes)
    items = (
        join_group_aggregates(shingles, vocabulary, ["shingle"])
        .groupBy("digest")
        .agg(F.collect_list("feature").alias("features"))
        .join(texts.select(text_digest("text").alias("digest"), "item_id"), "digest")
        .select(
            F.col("digest").alias("item"),
            "item_id",
            F.size(features).alias("size"),
            _simhash(_zero_votes(), votes).alias("fingerprint"),
            _number_duplicates(features).alias("item_features"),
        )
    )
    return vocabulary, materialize(items)


def _build_tiles(
    docs: DataFrame, vocabulary: DataFrame, shingle_size: int, tile_size: int
) -> DataFrame:
    """Group features by tile, including those of the next tile because a window can span both."""
    tile_start = F.col("place") - F.col("place") % tile_size
    hit = F.struct((F.col("place") - F.col("tile")).alias("place"), "feature")
    return (
        join_selective_lookup(
            _extract_shingles(docs, shingle_size), vocabulary, "shingle"
        )
        .withColumn("tile", F.explode(F.array(tile_start, tile_start - tile_size)))
        .where("tile >= 0")
        .groupBy("digest", "n_shingles", "tile")
        .agg(F.sort_array(F.collect_set(hit)).alias("hits"))
    )


def _fingerprint_windows(
    tiles: DataFrame, sizes: list[int], min_similarity: float
) -> DataFrame:
    """Fingerprint sliding windows of each size. A shorter text counts as one such window."""
    tile_size = max(sizes)
    features = F.col("hits.feature")
    length = F.least("size", "n_shingles")

    def rank(position: Column) -> Column:
        """Count the tile's features that precede `position`."""
        return F.coalesce(F.get("ranks", position), F.size("hits"))

    def repeat_rank(hit: Column, i: Column) -> Column:
        return F.array_repeat(
            i, hit.place - F.coalesce(F.get("hits", i - 1).place, F.lit(-1))
        )

    def oov_weight(start: Column) -> Column:
        return (length - rank(start + length) + rank(start)) * MAX_WEIGHT

    def can_reach_threshold(start: Column) -> Column:
        hit_weight = (
            F.col("weights")[rank(start + length)] - F.col("weights")[rank(start)]
        )
        return hit_weight / (hit_weight + oov_weight(start)) >= min_similarity

    def build_window(start: Column) -> Column:
        start_idx = rank(start)
        end_idx = rank(start + length)
        return F.struct(
            (F.col("tile") + start).alias("first_word"),
            start_idx.alias("first"),
            end_idx.alias("stop"),
            oov_weight(start).alias("unknown_weight"),
            _simhash(F.col("votes")[start_idx], F.col("votes")[end_idx]).alias(
                "fingerprint"
            ),
        )

    def has_enough_features(size: Column) -> Column:
        return F.size("hits") / F.least(size, F.col("n_shingles")) >= min_similarity

    weight_sums = prefix_sums(F.transform(features, _unpack_weight))
    vote_sums = prefix_sums(F.transform(features, _bit_votes), _add_votes)
    last_start = F.least(
        F.col("n_shingles") - length - F.col("tile"), F.lit(tile_size - 1)
    )
    starts = F.filter(F.sequence(F.lit(0), last_start), can_reach_threshold)
    return (
        repartition_fully(
            tiles.where(has_enough_features(F.lit(min(sizes)))), "digest", "tile"
        )
        .withColumns(
            {
                "ranks": F.flatten(F.transform("hits", repeat_rank)),
                "weights": F.array_prepend(weight_sums, 0),
                "votes": F.array_prepend(vote_sums, _zero_votes()),
            }
        )
        .withColumn("size", F.explode(F.filter(F.lit(sizes), has_enough_features)))
        .where(last_start >= 0)
        .withColumns(
            {"features": features, "windows": F.transform(starts, build_window)}
        )
        .select("digest", "size", "features", F.inline_outer("windows"))
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return `digest` and `matches` for each contaminated text."""
    shingle_size = config.shingle_words
    vocabulary, items = _index_benchmark(benchmark, shingle_size)
    # Safe to collect: the number of distinct sizes is bounded by the longest item's word count.
    sizes = sorted(items.select(F.collect_set("size")).first()[0]) or [1]
    tiles = _build_tiles(docs, vocabulary, shingle_size, max(sizes))
    candidates = join_within_radius(
        _fingerprint_windows(tiles, sizes, config.min_similarity),
        items.select("item", "size", "fingerprint"),
        ["size"],
        config.radius,
        config.blocks,
    )
    item_lookup = materialize_lookup(
        items.select("item", "item_id", "item_features"),
        F.size("item_features") * 8 + 96,
    )
    window_features = F.slice(
        "features", F.col("first") + 1, F.col("stop") - F.col("first")
    )
    total_weight = (
        _total_weight(window_features)
        + F.col("unknown_weight")
        + _total_weight(F.col("item_features"))
    )
    shared_weight = _total_weight(
        F.array_intersect(_number_duplicates(window_features), "item_features")
    )
    best_window = F.max(
        F.struct("similarity", (-F.col("first_word")).alias("earliness"), "distance")
    )
    match = F.struct(
        (-F.col("best.earliness")).alias("first_word"),
        "item_id",
        "best.similarity",
        "best.distance",
    )
    return (
        candidates.join(item_lookup, "item")
        .withColumn(
            "similarity",
            let(shared_weight, lambda weight: weight / (total_weight - weight)),
        )
        .groupBy("digest", "item", "item_id")
        .agg(best_window.alias("best"))
        .where(F.col("best.similarity") >= config.min_similarity)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id` and `matches` for every row of `docs`. Clean documents get an empty array.

    Each match describes the window most similar to an item, with ties broken by earliest position.
    It contains `first_word` (zero-based), `item_id`, `similarity`, and the Hamming `distance`
    between the fingerprints. Words are case-insensitive runs of letters and digits.

    An item shorter than one shingle only matches a text consisting of exactly the same words.
    Null and empty texts and items never match. Items are deduplicated by text, keeping the
    smallest ID. IDs may be null or duplicated. Other columns are ignored.
    """
    matches = materialize_lookup(
        _find_matches(docs, benchmark, config), F.size("matches") * 48 + 96
    )
    return (
        docs.select("doc_id", text_digest("text").alias("digest"))
        .join(matches, "digest", "left")
        .select("doc_id", F.coalesce("matches", F.array()).alias("matches"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would flag, preserving all columns."""
    contaminated = materialize_lookup(
        _find_matches(docs, benchmark, config).select("digest"), row_bytes=96
    )
    return docs.join(
        contaminated, text_digest(docs["text"]) == contaminated["digest"], "left_anti"
    )
