"""Interleave sources so that every prefix of the output approximates the target weights.

Each source's documents are randomly reordered per epoch, concatenated and split into fixed-size
blocks. The mix is a sequence of slots. Slot i is assigned to the source whose cumulative weight
range contains the i-th van der Corput point, and a source's n-th slot holds its n-th block.
Planning shuffles only ids and sizes, and no source has to be processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.columns import let, null_to_empty
from cartlake.llm.lookups import materialize_lookup
from cartlake.operators.joins import join_group_aggregates
from cartlake.operators.sequences import (
    running_row_number,
    running_total,
    with_running_aggregates,
)
from cartlake.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"

# Bin size used to turn the range join between points and sources into an equi-join.
_CELL_SIZE = 1024


@dataclass(frozen=True)
class MixPlan:
    """Source targets and document placement for a data mix.

    `sources` has `source`, `weight`, `source_size` and `target`. `documents` has `row`, `doc_id`,
    `text_hash`, `source` and `size`. `pieces` has one row per document chunk, with the document
    columns, its word range (`first_word`, `n_words`), its output position (`slot`, `offset` within
    the block) and its `epoch`.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its source statistics and words `taken`, including repeats."""
        word_counts_df = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        usage_df = self.documents.join(word_counts_df, "row", "left").fillna(0, "taken")
        return join_group_aggregates(usage_df, self.sources, ["source"]).drop(
            "row", "text_hash"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return each piece with its `text`, extracted from the `docs` used to build the plan.

        Sort the result by `slot` and `offset` to read it in mix order.
        """
        # The join keys are never null, so deduplication and the join share one shuffle of the text.
        join_keys = ["id_hash", "text_hash"]
        id_hash = F.xxhash64("doc_id").alias("id_hash")
        piece = F.struct("slot", "offset", "source", "epoch", "first_word", "n_words")
        by_document = self.pieces.groupBy("row", "doc_id", id_hash, "text_hash")
        doc_pieces_df = by_document.agg(F.collect_list(piece).alias("pieces"))
        texts_df = docs.select(id_hash, _text_hash(), "text").dropDuplicates(join_keys)

        def extract_pieces(words: Column) -> Column:
            def with_text(p: Column) -> Column:
                piece_words = F.slice(
                    words, (p.first_word + 1).cast("int"), p.n_words.cast("int")
                )
                return p.withField("text", F.array_join(piece_words, ""))

            return F.transform("pieces", with_text)

        pieces = let(
            F.regexp_extract_all("text", F.lit(_WORD_AND_SPACE_PATTERN), 0),
            extract_pieces,
        )
        return doc_pieces_df.join(texts_df, join_keys).select(
            "doc_id", F.inline(pieces)
        )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize a `row` id, `doc_id`, `text_hash`, `source` and `size` (in words) in one scan."""
    size = (
        F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    return materialize(docs.select(row_id, "doc_id", _text_hash(), "source", size))


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign `weights` round-robin to sources sorted by code point, nulls last."""
    sources_df = materialize(
        documents.select(F.isnull("source").alias("is_last"), "source").distinct()
    )
    ranked_df = with_running_aggregates(
        sources_df, [], ["is_last", "source"], place=running_row_number()
    )
    weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
    return ranked_df.select(
        "source", F.lit(list(map(float, weights)))[weight_idx].alias("weight")
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a `target` word count for each source, based on its `weight` and `source_size`.

    Allocates `budget` times the total size in proportion to weight. Each source is capped at
    `max_epochs` times its own size, and the excess is redistributed (water-filling). No iteration
    is needed: sort sources by the level at which they reach their cap, and for each one compute
    the target per unit of weight assuming all earlier sources are capped. The maximum of these is
    the correct level.
    """
    limit = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    sources = materialize(
        sources.withColumns({"limit": limit, "full_at": F.try_divide(limit, "weight")})
    )
    total_size, total_weight = (
        sources.select(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )
    cumulative_df = with_running_aggregates(
        sources.where("weight > 0"),
        [],
        ["full_at", "source"],
        limits=running_total("limit"),
        weights=running_total("weight"),
    )
    remaining_words = budget * total_size - F.col("limits") + F.col("limit")
    remaining_weight = total_weight - F.col("weights") + F.col("weight")
    words_per_weight = (
        cumulative_df.select(
            F.max(F.try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = F.least(F.col("limit"), F.col("weight") * words_per_weight)
    return sources.withColumn("target", target).drop("limit", "full_at")


def _reverse_bits(value: Column, n_bits: int) -> Column:
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(n_bits - 1)),
        F.lit(0).cast("bigint"),
        lambda acc, bit: acc * 2 + F.bit_get(value, bit),
    )


def _count_earlier_points_below(bound: Column, n_bits: int) -> Column:
    """Count the points before sequence index `turn` that are below `bound`, in closed form.

    Earlier indices split into one run per set bit of `turn`, and the points in each run form an
    arithmetic progression, so computing the rank needs neither a window nor a shuffle.
    """

    def add_run_count(acc: Column, bit: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1).cast("bigint"), n_bits - bit)
        first_point = F.col("point") % F.shiftright(step, 1)
        n_below = F.call_function(
            "shiftright", bound - first_point + step - 1, n_bits - bit
        )
        return acc + F.bit_get("turn", bit) * n_below

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(n_bits - 1)), F.lit(0).cast("bigint"), add_run_count
    )


def build_block_schedule(quotas: DataFrame) -> DataFrame:
    """Assign a `source` and `block` to each zero-based `slot`, given `n_blocks` per source.

    The first 2^k van der Corput points, scaled by 2^k, are a permutation of 0 ... 2^k - 1. Sources
    are assigned consecutive ranges sized to their quotas, and out-of-range points are skipped, so
    every source gets exactly `n_blocks` slots.
    """
    quotas = materialize(quotas.select("source", "n_blocks").where("n_blocks > 0"))
    n_slots = quotas.select(F.sum("n_blocks")).first()[0] or 0
    n_bits = max(n_slots - 1, 1).bit_length()
    bin_ids = F.expr(f"sequence(low DIV {_CELL_SIZE}, (high - 1) DIV {_CELL_SIZE})")
    ranges_df = (
        with_running_aggregates(quotas, [], ["source"], high=running_total("n_blocks"))
        .withColumn("low", F.col("high") - F.col("n_blocks"))
        .withColumn("cell", F.explode(bin_ids))
    )
    points_df = quotas.sparkSession.range(1 << n_bits).select(
        F.col("id").alias("turn"), _reverse_bits(F.col("id"), n_bits).alias("point")
    )
    rank = _count_earlier_points_below(
        F.col("high"), n_bits
    ) - _count_earlier_points_below(F.col("low"), n_bits)
    join_cond = F.expr(
        f"point DIV {_CELL_SIZE} = cell AND point >= low AND point < high"
    )
    return points_df.join(
        materialize_lookup(ranges_df, _estimate_source_bytes()), join_cond
    ).select(
        _count_earlier_points_below(F.lit(n_slots), n_bits).alias("slot"),
        "source",
        rank.alias("block"),
    )


def _estimate_source_bytes() -> Column:
    return F.octet_length(null_to_empty(F.col("source").cast("string"))) + 128


def _split_into_blocks(
    documents: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents into pieces at `block` boundaries, up to each source's word `quota`."""
    epochs = F.sequence(F.lit(0), F.expr("int((quota - 1) DIV source_size)"))
    doc_epochs_df = (
        join_group_aggregates(
            documents.where("size > 0"), quotas.where("quota > 0"), ["source"]
        )
        .select(*documents.columns, "quota", F.explode(epochs).alias("epoch"))
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "doc_id", "text_hash"))
    )
    offsets_df = with_running_aggregates(
        doc_epochs_df, ["source"], ["epoch", "lot", "row"], end=running_total("size")
    )
    block_ids = F.expr(
        f"sequence(start DIV {block_words}, (end - 1) DIV {block_words})"
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest("start", block_start)
    piece_end = F.least("end", block_start + block_words)
    return (
        offsets_df.withColumns(
            {"start": F.col("end") - F.col("size"), "end": F.least("end", "quota")}
        )
        .where("start < end")
        .withColumn("block", F.explode(block_ids))
        .select(
            *documents.columns,
            "epoch",
            "block",
            (piece_start - block_start).alias("offset"),
            (piece_start - F.col("start")).alias("first_word"),
            (piece_end - piece_start).alias("n_words"),
        )
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix from `compute_document_sizes` output and the `weight` per `source` in `weights`.

    Each source contributes its target (see `compute_source_targets`), rounded to a whole word.
    Only its last block may be partial. No document is repeated until all other documents in its
    source have been used.

    Null is treated as a regular source. Duplicate weight rows are summed, and sources without a
    positive weight contribute nothing. Documents with no words are skipped. Each row counts as a
    document, even with a null or duplicate id. The same rows and seed produce the same mix on any
    cluster.
    """
    sizes_df = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_df = join_group_aggregates(
        sizes_df, weights, ["source"], "left"
    ).withColumn("weight", F.greatest("weight", F.lit(0.0)))
    sources_df = materialize_lookup(
        compute_source_targets(weighted_df, budget, max_epochs),
        _estimate_source_bytes(),
    )
    quota = F.round("target").cast("bigint")
    quotas_df = sources_df.withColumns(
        {"quota": quota, "n_blocks": F.ceil(quota / block_words)}
    )
    blocks_df = _split_into_blocks(documents, quotas_df, block_words, seed)
    return MixPlan(
        sources_df,
        documents,
        join_group_aggregates(
            blocks_df, build_block_schedule(quotas_df), ["source", "block"]
        ),
    )
