"""Per-group ranking and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first `k` rows of each group by `order`, with their 1-based rank in `rank_col`.

    Spark also applies rank limits of up to 1,000 before the shuffle, so each input task shuffles at
    most `k` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep one row per group: the greatest by `order_cols`, with nulls ranked lowest."""
    return top_k(df, keys, [F.desc(column) for column in order_cols], 1, "_rank").drop(
        "_rank"
    )


def best_first(score_col: str, decimals: int) -> Column:
    """Sort descending by the score rounded to `decimals` places, so floating-point summation order does not break ties."""
    return F.floor(F.col(score_col) * 10**decimals + 0.5).desc()
