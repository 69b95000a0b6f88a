"""Replay stored tables through the streaming jobs to rebuild their output from historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.tables import read_table
from cinelake.storage import scratch_folder
from cinelake.streaming.runner import stream_table

DEFAULT_DELIVERY_COUNT = 3


def split_into_deliveries(
    df: DataFrame,
    position: Column | None = None,
    n_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> list[DataFrame]:
    """Split `df` into `n_deliveries` contiguous ranges of the numeric `position` column.

    `position` defaults to the row index within the Parquet file, which reflects arrival order.
    """
    position = F.col("_metadata.row_index") if position is None else position
    min_position, max_position = df.agg(
        F.zeroifnull(F.min(position)), F.zeroifnull(F.max(position))
    ).first()
    bounds = [
        min_position + (max_position + 1 - min_position) * i // n_deliveries
        for i in range(n_deliveries + 1)
    ]
    return [
        df.filter((position >= start) & (position < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def replay(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    job: Callable[..., object],
) -> None:
    """Replay the given tables one delivery at a time, restarting `job` on their streams after each delivery."""
    input_dir = scratch_folder(spark, "inbox")
    for delivery_dfs in zip(
        *(
            split_into_deliveries(read_table(spark, data_dir, name))
            for name in table_names
        )
    ):
        for name, df in zip(table_names, delivery_dfs):
            df.write.parquet(f"{input_dir}/{name}", mode="append")
        job(*(stream_table(spark, f"{input_dir}/{name}", name) for name in table_names))
