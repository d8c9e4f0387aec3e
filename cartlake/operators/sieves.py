"""Semi and anti joins against large key sets, using a Bloom filter to reduce the shuffle.

A key set too large to broadcast is represented by a blocked Bloom filter of bounded size. Each key
hashes to one word and sets one bit in each of that word's lanes. A row with any of its bits unset
cannot match a key, so only the remaining candidates need an exact join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import MAX_BROADCAST_KEYS

BITMAP_WORDS = MAX_BROADCAST_KEYS
# At 40 keys per word, the false positive rate is about 50% with one 64-bit lane and 5% with four.
_LANES = 4


def bloom_filter_sql(
    source: str, keys: str, join_cols: Sequence[str], join_type: str, num_words: int
) -> str:
    """Build SQL selecting the `source` rows that may match `keys` (SEMI) or cannot match (ANTI).

    `join_cols` must have the same types on both sides.
    """
    key_sql = ", ".join(f"`{name}`" for name in join_cols)
    word_index = f"pmod(xxhash64({key_sql}), {num_words})"
    bit_positions = {
        f"_lane_{n}": f"shiftright(hash({key_sql}), {6 * n}) & 63"
        for n in range(_LANES)
    }
    lane_aggs = ", ".join(
        f"bit_or(shiftleft(1L, {bit})) AS {lane}" for lane, bit in bit_positions.items()
    )
    bitmap = (
        f"(SELECT {word_index} AS _word, {lane_aggs} FROM {keys} GROUP BY {word_index})"
    )
    all_bits_set = " AND ".join(
        f"getbit({lane}, {bit}) = 1" for lane, bit in bit_positions.items()
    )
    join_clause = f"{source} own LEFT {join_type} JOIN {bitmap} marks ON _word = {word_index} AND {all_bits_set}"
    return f"SELECT /*+ BROADCAST(marks) */ * FROM {join_clause}"


class KeySet:
    """A stored or materialized key set of any size, joined by column name. Nulls never match."""

    def __init__(self, keys: DataFrame):
        self._keys, self._on = keys, keys.columns
        self._are_few = keys.count() <= MAX_BROADCAST_KEYS

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self._are_few:
            return df.join(F.broadcast(self._keys), self._on, "left_semi")
        return self._sieved(df, "SEMI").join(self._keys, self._on, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set. Scans `df` twice for large key sets."""
        if self._are_few:
            return df.join(F.broadcast(self._keys), self._on, "left_anti")
        false_positives = self._sieved(df, "SEMI").join(
            self._keys, self._on, "left_anti"
        )
        return false_positives.unionByName(self._sieved(df, "ANTI"))

    def _sieved(self, df: DataFrame, join_type: str) -> DataFrame:
        cast_keys = (
            F.col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in self._on
        )
        query = bloom_filter_sql("{rows}", "{keys}", self._on, join_type, BITMAP_WORDS)
        return df.sparkSession.sql(query, rows=df, keys=self._keys.select(*cast_keys))
