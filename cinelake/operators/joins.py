"""Join and repartitioning helpers for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.storage import fits_broadcast


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an equi-join (inner, left, semi or anti) in which Spark can always split skewed partitions.

    Spark broadcasts a side that is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both inputs come directly from a shuffle and no downstream step
    relies on the join's partitioning; an aggregation or another join on the same key, before or
    after, silently prevents it. Also matching on a hash of the key leaves the result unchanged but gives
    the join its own partitioning, which meets both conditions. The hash is seeded by the plan of `left`,
    so chained joins are partitioned differently, while repeated joins of the same input reuse one shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"join key {key} must have the same type on both sides")
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    seed = F.lit(str(left.semanticHash()))
    join_conditions.append(F.hash(*keys, seed) == F.hash(*key_aliases.values(), seed))
    if condition is not None:
        join_conditions.append(condition)
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `skew_safe_join` against a smaller, stored lookup table with one row per key.

    If `lookup` is too large to broadcast, it becomes the build side of a shuffle hash join and `df` is
    streamed. A sort-merge join would buffer and sort each partition of `df`, which costs most for hot keys.
    """
    return skew_safe_join(
        df, lookup if fits_broadcast(lookup) else lookup.hint("shuffle_hash"), on, how
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out. The explicit count prevents AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
