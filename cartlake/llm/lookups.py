"""Join narrow lookup tables to a corpus, broadcasting small ones to avoid shuffling the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import join_group_aggregates
from cartlake.scratch import materialize

BROADCAST_BYTES_OPTION = "spark.cartlake.lookupBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_ROW_BYTES = 48
# Each key maps to one Bloom filter block (cell) and sets one bit in each of its 64-bit words.
_CELL_WORDS = 8
_CELL_BYTES = _ROW_BYTES + 8 * _CELL_WORDS


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_OPTION, str(DEFAULT_BROADCAST_BYTES))
    )


def _can_broadcast(df: DataFrame, row_bytes: Column | int) -> bool:
    return (
        df.select(F.sum(F.lit(row_bytes))).first()[0] or 0
    ) <= _get_broadcast_threshold(df)


def materialize_lookup(
    df: DataFrame, row_bytes: Column | int = _ROW_BYTES
) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its estimated size is within the threshold.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    df = materialize(df)
    return F.broadcast(df) if _can_broadcast(df, row_bytes) else df


def apply_bloom_filter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter `df` to rows whose `key` (a 64-bit hash) may be in `lookup`, without shuffling `df`.

    Builds a split-block Bloom filter from `lookup` with as many blocks as the broadcast threshold
    allows. Additional keys raise the false positive rate but never grow it beyond that size.
    """
    block_id = F.pmod(
        F.xxhash64(key), F.lit(max(_get_broadcast_threshold(df) // _CELL_BYTES, 1))
    )
    bits = {
        f"_word{n}": f"int(shiftright(`{key}`, {6 * n}) & 63)"
        for n in range(_CELL_WORDS)
    }
    word_aggs = (
        F.expr(f"bit_or(shiftleft(1L, {bit})) AS {word}") for word, bit in bits.items()
    )
    bloom_df = lookup.groupBy(block_id.alias("_cell")).agg(*word_aggs)
    bit_checks = [F.expr(f"bit_get({word}, {bit}) = 1") for word, bit in bits.items()]
    # A semi join would be pushed below the projection of `key`, recomputing it for every word.
    return df.join(
        F.broadcast(bloom_df), [block_id == F.col("_cell"), *bit_checks]
    ).drop(*bloom_df.columns)


def join_selective_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join a large `df` on `key` to a `materialize_lookup` table matching few of its rows.

    If the lookup is too large to broadcast, only rows that pass `apply_bloom_filter` are shuffled.
    """
    if _can_broadcast(lookup, _ROW_BYTES):
        return df.join(lookup, key)
    return join_group_aggregates(apply_bloom_filter(df, lookup, key), lookup, [key])
