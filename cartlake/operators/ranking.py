"""Ranking and top-N operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.operators.joins import join_group_aggregates
from cartlake.operators.sequences import ChunkedWindow, running_row_number
from cartlake.scratch import materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their row number in `place`.

    Spark applies the group limit within each task before the shuffle, so a hot group shuffles
    at most `n` rows per task.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= n
    )


def with_dense_rank(
    df: DataFrame, score_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a global dense rank by the integer `score_cols`, descending with nulls last.

    Only distinct scores are sorted, in chunks if there are many. The ranks are then joined back,
    so the input rows, including ties, stay distributed.
    """
    df = materialize(df)
    sort_keys = {}
    for score_col in score_cols:
        sort_keys[f"_{score_col}_missing"] = F.isnull(score_col)
        sort_keys[f"_{score_col}_negated"] = F.bitwise_not(score_col)
    scores = df.select(*score_cols).withColumns(sort_keys)
    ranks = ChunkedWindow(scores, [], list(sort_keys)).scan(
        scores.distinct(), _place=running_row_number()
    )
    return join_group_aggregates(
        df,
        ranks.select(*score_cols, F.col("_place").cast("int").alias(rank_col)),
        score_cols,
    )
