"""Persistent counters, updated exactly once per micro-batch.

Each table commits the last batch ID along with its rows and skips that batch if it is replayed
after a failure. When one table's delta is computed from another table, the dependent table is
written first, so a replay computes the same deltas for any tables not yet updated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.measures import sum_columns
from cartlake.operators.joins import join_group_aggregates
from cartlake.scratch import cached
from cartlake.sources.keyed import KeyedTable


@dataclass(frozen=True)
class CounterTable:
    """A keyed table of integer counter `columns`. A row is deleted when its first counter is zero.

    `derive` adds columns computed from the counters, such as a rate.
    """

    table: KeyedTable
    columns: Sequence[str]
    derive: Callable[[DataFrame], DataFrame] = lambda df: df

    def add(self, delta_df: DataFrame, batch_id: str) -> None:
        def sum_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(self.table.key).agg(*sum_columns(*self.columns))

        def merge_counters(combined_df: DataFrame) -> DataFrame:
            return self.derive(
                sum_by_key(combined_df).where(F.col(self.columns[0]) != 0)
            )

        if self.table.notes().get("batch") != batch_id:
            self.table.update(sum_by_key(delta_df), merge_counters, batch=batch_id)

    def add_with_distinct(
        self,
        delta_df: DataFrame,
        member_state: KeyedTable,
        distinct_col: str,
        batch_id: str,
    ) -> None:
        """Apply a delta and maintain the distinct count of non-null members in `distinct_col`.

        `member_state` is keyed by the member, such as a customer, followed by this table's key.
        It stores the first counter as a reference count: a member counts while it is positive.
        """
        member_col = member_state.key[0]
        count_col = self.columns[0]
        additive_cols = [name for name in self.columns if name != distinct_col]
        with cached(
            delta_df.groupBy(member_state.key).agg(*sum_columns(*additive_cols))
        ) as member_delta_df:
            counts_df = member_delta_df.select(*member_state.key, count_col)
            existing_df = member_state.matching(
                counts_df.select(member_state.key), counts_df.schema
            )
            joined_df = join_group_aggregates(
                member_delta_df,
                existing_df.withColumnRenamed(count_col, "before"),
                member_state.key,
                "left",
            )
            distinct_delta = F.expr(
                f"IF({member_col} IS NULL, 0, BIGINT(before + {count_col} > 0) - BIGINT(before > 0))"
            )
            self.add(
                joined_df.fillna(0, "before").withColumn(distinct_col, distinct_delta),
                batch_id,
            )
            CounterTable(member_state, [count_col]).add(counts_df, batch_id)
