"""Hamming distance join on 64-bit fingerprints (Norouzi, Punjani and Fleet, CVPR 2012).

Multi-index hashing splits fingerprints into blocks. If two fingerprints differ in at most `radius`
bits, at least one block differs in at most `radius // blocks` bits. Indexing one side under all
such variants of each block therefore lets an equi-join on the other side's blocks find every pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.lookups import materialize_lookup


def _extract_bit_block(fingerprint: Column, low: int, high: int) -> Column:
    return F.shiftrightunsigned(F.shiftleft(fingerprint, 64 - high), 64 - high + low)


def _flip_masks(width: int, max_flips: int) -> Column:
    bit_sets = (
        bits for n in range(max_flips + 1) for bits in combinations(range(width), n)
    )
    return F.expr(
        f"array({', '.join(f'{sum(1 << bit for bit in bits)}L' for bits in bit_sets)})"
    )


def join_within_radius(
    probe_df: DataFrame,
    build_df: DataFrame,
    on: Sequence[str],
    radius: int,
    n_blocks: int,
) -> DataFrame:
    """Join rows with equal `on` keys whose `fingerprint` values differ in at most `radius` bits.

    Each pair appears once, with the remaining columns of both sides and the Hamming `distance`.
    """
    if not 2 <= n_blocks <= 64:
        raise ValueError(f"a fingerprint is cut into 2 to 64 blocks, not {n_blocks}")
    bounds = list(pairwise(64 * i // n_blocks for i in range(n_blocks + 1)))
    max_flips = radius // n_blocks

    def explode_blocks(df: DataFrame) -> DataFrame:
        values = F.array(
            *(_extract_bit_block(F.col("fingerprint"), *bound) for bound in bounds)
        )
        return df.select("*", F.posexplode(values).alias("block", "block_value"))

    masks = F.array(*(_flip_masks(high - low, max_flips) for low, high in bounds))[
        F.col("block")
    ]
    variants = F.transform(masks, lambda mask: mask.bitwiseXOR(F.col("block_value")))
    index = (
        explode_blocks(build_df)
        .withColumn("block_value", F.explode(variants))
        .withColumnRenamed("fingerprint", "indexed_fingerprint")
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("indexed_fingerprint"))
    block_matches = F.array(
        *(
            F.bit_count(_extract_bit_block(diff_bits, *bound)) <= max_flips
            for bound in bounds
        )
    )
    # Keep only each pair's first matching block to deduplicate without a `distinct`.
    is_first_match = F.array_position(block_matches, True) - 1 == F.col("block")
    return (
        explode_blocks(probe_df)
        .join(materialize_lookup(index, row_bytes=128), [*on, "block", "block_value"])
        .withColumn("distance", F.bit_count(diff_bits))
        .where((F.col("distance") <= radius) & is_first_match)
        .drop("block", "block_value", "fingerprint", "indexed_fingerprint")
    )
