"""Helpers for joining group aggregates to their rows or to each other."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.frames import union_by_name

# Broadcasting this many narrow rows (a few ids each) takes about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count `keys` and broadcast if within the limit. Expects narrow, stored or materialized rows."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def with_hash_join_hint(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast or shuffle hash join on narrow rows, to avoid sorting a much larger side."""
    return df.hint("broadcast" if row_count <= MAX_BROADCAST_KEYS else "shuffle_hash")


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group's aggregates. `how` must be inner or one of the left joins.

    Null join keys match each other. The null-safe comparison also forces a new shuffle on both
    sides, even if `aggregates` was just grouped by `on`. Adaptive query execution needs that
    shuffle to split a skewed partition across several tasks.
    """
    aliases = {name: f"_group_{name}" for name in on}
    condition = [F.expr(f"`{name}` <=> `{alias}`") for name, alias in aliases.items()]
    return df.join(aggregates.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def combine_aggregates(dfs: Iterable[DataFrame], on: Sequence[str]) -> DataFrame:
    """Combine different numeric aggregates into one row per group. `on` may be empty."""
    unioned = union_by_name(dfs)
    measures = [F.max(name).alias(name) for name in unioned.columns if name not in on]
    return unioned.groupBy(*on).agg(*measures)
