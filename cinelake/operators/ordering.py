"""Order-dependent operators that scale to groups of any size.

A window function sorts each group in a single task. These operators range-partition the rows evenly,
regardless of group boundaries, compute within each partition, and then combine the results using one
summary row per group and partition. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.joins import skew_safe_join
from cinelake.storage import materialize

ROWS_PER_EXPLODE = 100_000

Aggregate = Callable[[Column], Column]


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )


def _running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    aggregate: Aggregate,
) -> DataFrame:
    """Add each group's aggregate over preceding partitions (`_before`) and running aggregate in this one (`_inside`)."""
    partitioned = _range_partition(df, keys, order)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        partitioned.groupBy(*keys, "_range")
        .agg(aggregate(value).alias("_whole"))
        .select(
            *keys,
            "_range",
            aggregate(F.col("_whole")).over(preceding_window).alias("_before"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(prefix_aggregates, [*keys, "_range"]).withColumn(
        "_inside", aggregate(value).over(running_window)
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: Column,
    name: str,
) -> DataFrame:
    """Add column `name` with the inclusive cumulative sum of `weight` per group. `order` must be a total ordering."""
    total = F.zeroifnull("_before") + F.col("_inside")
    return _running(df, keys, order, weight, F.sum).select(
        *df.columns, total.alias(name)
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    name: str,
) -> DataFrame:
    """Add struct `name` with `time_col` and `value_cols` of the key's latest event at or before each row's time.

    Timestamp ties are broken by the greatest `value_cols`. To avoid a range join, rows and events are
    reduced to one entry per key and timestamp, and a running maximum finds the latest event.
    """
    lookup_times = df.select(*keys, time_col).dropna()
    relevant_events = skew_safe_join(
        events.dropna(subset=time_col),
        lookup_times.select(*keys).distinct(),
        keys,
        "semi",
    )
    timeline = (
        relevant_events.select(
            *keys, time_col, F.struct(time_col, *value_cols).alias("_event")
        )
        .unionByName(lookup_times, allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(F.max("_event").alias("_event"))
    )
    running_max = _running(timeline, keys, [time_col], F.col("_event"), F.max)
    latest_event = F.coalesce("_inside", "_before").alias(name)
    return skew_safe_join(
        df, running_max.select(*keys, time_col, latest_event), [*keys, time_col], "left"
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add column `name` with the 1-based row number within each group, or globally if `keys` is empty."""
    return running_total(df, keys, order, F.lit(1), name)


def consecutive_pairs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Return (keys, earlier, later) with the `value` of each pair of consecutive rows in a group."""
    partitioned = _range_partition(df, keys, order)
    local_pairs = partitioned.select(
        *keys,
        F.lag(value)
        .over(Window.partitionBy(*keys, "_range").orderBy(*order))
        .alias("earlier"),
        F.col(value).alias("later"),
    )
    sort_key = F.struct(*order)
    boundary_pairs = (
        partitioned.groupBy(*keys, "_range")
        .agg(
            F.min_by(value, sort_key).alias("later"),
            F.max_by(value, sort_key).alias("_last"),
        )
        .withColumn(
            "earlier", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_range"))
        )
    )
    return local_pairs.union(boundary_pairs.select(*local_pairs.columns)).filter(
        F.col("earlier").isNotNull()
    )


def histogram_median(
    value: str, count: str, cumulative_count: str, total: str
) -> Column:
    """Return an aggregate expression for the median of a histogram with cumulative and total count columns."""
    reaches_midpoint = F.col(cumulative_count) * 2 >= F.col(total)
    starts_at_or_before_midpoint = (
        F.col(cumulative_count) - F.col(count)
    ) * 2 <= F.col(total)
    return F.avg(F.when(reaches_midpoint & starts_at_or_before_midpoint, F.col(value)))


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return the exact median of each group's non-null values without collecting the group in one task."""
    histogram = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_count"))
    )
    totals = histogram.groupBy(*keys).agg(F.sum("_count").alias("_total"))
    cumulative_histogram = running_total(
        histogram, keys, [value], F.col("_count"), "_running"
    )
    return (
        skew_safe_join(cumulative_histogram, totals, keys)
        .groupBy(*keys)
        .agg(histogram_median(value, "_count", "_running", "_total").alias(name))
    )


def explode_range(
    df: DataFrame, count: Column, name: str, n_partitions: int | None = None
) -> DataFrame:
    """Repeat each row with `name` ranging from 1 to `count`, distributing large ranges across tasks in chunks."""
    chunk_starts = F.explode(F.sequence(F.lit(1), count, F.lit(ROWS_PER_EXPLODE)))
    chunk = F.sequence(
        "_start", F.least(count, F.col("_start") + (ROWS_PER_EXPLODE - 1))
    )
    return (
        df.filter(count > 0)
        .withColumn("_start", chunk_starts)
        .repartition(n_partitions or df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(name, F.explode(chunk))
        .drop("_start")
    )
