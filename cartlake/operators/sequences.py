"""Skew-tolerant ordered windows that split hot keys across tasks.

`Window.partitionBy(key).orderBy(...)` sorts all rows of a key in a single task, which creates a
straggler for a guest account, a best-selling product or a global ranking. This module samples the
input to detect hot keys and range-partitions each into chunks. The window runs per chunk, and one
summary row per chunk propagates its state to later chunks. Sampling affects only chunk balance,
never the result. With no hot keys, the plan is a regular window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cartlake.operators.joins import join_group_aggregates

CHUNK_ROWS_OPTION = "spark.cartlake.stretchRows"
DEFAULT_CHUNK_ROWS = 20_000

# The sample size is capped, so chunks grow on large inputs. The cap scales with the shuffle
# partition count, so that any key with over a quarter of a partition's rows is split.
_SAMPLE_SLOTS = 8192
_SLOTS_PER_PARTITION = 16
_HOT_KEY_SPLITS = 4


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate that can be resumed from a summary of preceding rows.

    `within` computes it inside a chunk and `summary` aggregates a whole chunk. `fold` merges
    the summaries of preceding chunks, and `resume` combines that with the in-chunk result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    fold: Callable[[str], Column]
    resume: Callable[[Column, Column], Column]


def _add(own: Column, earlier: Column) -> Column:
    return F.coalesce(own + earlier, own, earlier)


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return RunningAggregate(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda sort_key: F.count("*"),
        fold=F.sum,
        resume=_add,
    )


def running_total(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum of `value`, including the current row."""
    frame_bounds = (Window.unboundedPreceding, Window.currentRow)
    return RunningAggregate(
        within=lambda window: F.sum(value).over(window.rowsBetween(*frame_bounds)),
        summary=lambda sort_key: F.sum(value),
        fold=F.sum,
        resume=_add,
    )


def running_first(value: Column | str) -> RunningAggregate:
    """Return `value` from the first row of each key. The value must not be null."""
    return RunningAggregate(
        within=lambda window: F.first(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        fold=F.first,
        resume=lambda own, earlier: F.coalesce(earlier, own),
    )


def preceding_max(value: Column | str) -> RunningAggregate:
    """Return the running maximum of `value`, excluding the current row."""
    frame_bounds = (Window.unboundedPreceding, -1)
    return RunningAggregate(
        within=lambda window: F.max(value).over(window.rowsBetween(*frame_bounds)),
        summary=lambda sort_key: F.max(value),
        fold=F.max,
        resume=F.greatest,
    )


def previous_row(*cols: str) -> RunningAggregate:
    """Return the previous row's `cols` as a struct, or null for the first row."""
    return RunningAggregate(
        within=lambda window: F.lag(F.struct(*cols)).over(window),
        summary=lambda sort_key: F.max_by(F.struct(*cols), sort_key),
        fold=F.last,
        resume=F.coalesce,
    )


class ChunkedWindow:
    """A window partitioned by `key` and ordered by `order_cols`, ascending with nulls first.

    The constructor reads `rows` once to sample it, so materialize expensive inputs first. The
    window can then scan any DataFrame with these columns, such as a subset of `rows`.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]):
        self.key, self.order = list(key), list(order_cols)
        self._key_hash = F.xxhash64(F.lit(0), *key)
        self._place = F.struct(self._key_hash.alias("_key_hash"), *order_cols)
        self._cuts = self._sample_cuts(rows)

    def _sample_cuts(self, rows: DataFrame) -> dict[int, list[str]]:
        """Map each hot key's hash to its sampled chunk boundaries, serialized as JSON."""
        conf = rows.sparkSession.conf
        rows_per_chunk = int(conf.get(CHUNK_ROWS_OPTION, str(DEFAULT_CHUNK_ROWS)))
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        num_slots = max(_SAMPLE_SLOTS, _SLOTS_PER_PARTITION * num_partitions)
        row_hash = F.xxhash64(*self.key, *self.order)
        # Keep one sampled row per hash slot to bound the data collected to the driver.
        sample = (
            rows.where(row_hash % rows_per_chunk == 0)
            .groupBy(F.pmod(F.hash(row_hash), F.lit(num_slots)))
            .agg(F.min_by(self._place, row_hash).alias("place"))
            .select("place._key_hash", F.to_json("place"))
            .collect()
        )
        boundaries_by_key = defaultdict(list)
        for key_hash, boundary in sample:
            boundaries_by_key[key_hash].append(boundary)
        return {
            key: boundaries
            for key, boundaries in boundaries_by_key.items()
            if len(boundaries) >= _HOT_KEY_SPLITS
        }

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate."""
        if not self._cuts:
            return self._scan_within(rows, self.key, aggregates)

        is_hot = self._key_hash.isin(list(self._cuts))
        rows = rows.withColumn("_stretch", F.when(is_hot, self._cuts_before(rows)))
        chunk_key = [*self.key, "_stretch"]
        sort_key = F.struct(*self.order)
        preceding_chunks = (
            Window.partitionBy(*self.key)
            .orderBy("_stretch")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        summaries = (
            agg.summary(sort_key).alias(name) for name, agg in aggregates.items()
        )
        prefix_aggs = (
            agg.fold(name).over(preceding_chunks).alias(name)
            for name, agg in aggregates.items()
        )
        prefix_state = (
            rows.where(is_hot)
            .groupBy(chunk_key)
            .agg(*summaries)
            .select(*chunk_key, F.struct(*prefix_aggs).alias("_carried"))
        )
        # Safe to broadcast: one row per chunk, so at most two per sample slot for any input size.
        windowed = join_group_aggregates(
            self._scan_within(rows, chunk_key, aggregates),
            F.broadcast(prefix_state),
            chunk_key,
            "left",
        )
        merged_cols = {
            name: agg.resume(F.col(name), F.col("_carried")[name])
            for name, agg in aggregates.items()
        }
        return windowed.withColumns(merged_cols).drop("_stretch", "_carried")

    def scan_apart(
        self, rows: DataFrame, num_partitions: int, **aggregates: RunningAggregate
    ) -> list[DataFrame]:
        """Like `scan`, but return any hot keys in a second DataFrame.

        The first is hash-partitioned by key, so it can be grouped by key without another shuffle.
        """
        is_hot = self._key_hash.isin(list(self._cuts))
        non_hot_rows = rows.where(~is_hot).repartition(num_partitions, *self.key)
        hot_results = (
            [self.scan(rows.where(is_hot), **aggregates)] if self._cuts else []
        )
        return [self._scan_within(non_hot_rows, self.key, aggregates), *hot_results]

    def _scan_within(
        self, rows: DataFrame, partition_cols: list[str], aggregates: dict
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return rows.withColumns(
            {name: agg.within(window) for name, agg in aggregates.items()}
        )

    def _cuts_before(self, rows: DataFrame) -> Column:
        """Count the chunk boundaries before each row by binary search over a literal array."""
        json_boundaries = [
            boundary
            for key_boundaries in self._cuts.values()
            for boundary in key_boundaries
        ]
        array_type = ArrayType(rows.select(self._place).schema[0].dataType)
        boundaries = F.sort_array(
            F.from_json(F.lit(f"[{','.join(json_boundaries)}]"), array_type)
        )
        steps = F.lit(
            [2**power for power in reversed(range(len(json_boundaries).bit_length()))]
        )

        def binary_search(sort_key: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                is_before = F.get(boundaries, index + step - 1) < sort_key
                return F.when(is_before, index + step).otherwise(index)

            return F.aggregate(steps, F.lit(0), advance)

        return F.transform(F.array(self._place), binary_search)[0]


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, ordered by `order_cols` ascending with nulls first."""
    return ChunkedWindow(rows, key, order_cols).scan(rows, **aggregates)
