"""Helpers for running `availableNow` streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cinelake.operators.ranking import max_row_per_key
from cinelake.schemas import LONG, TABLE_SCHEMAS, make_struct
from cinelake.sources.tables import read_parquet, replace_partitions
from cinelake.storage import working_tables

BatchHandler = Callable[[DataFrame, int], object]


def stream_table(
    spark: SparkSession, input_dir: str, table_name: str, **options: str | int
) -> DataFrame:
    """Read an input table as a stream of Parquet files arriving in `input_dir`."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(recursiveFileLookup=True, **options)
        .parquet(input_dir)
    )


def run_available_now(
    stream_df: DataFrame, checkpoint_dir: str, handler: BatchHandler
) -> None:
    """Call `handler` with each available micro-batch and its batch ID, then stop.

    After a failure, the last batch is retried with the same ID, so `handler` must be idempotent.
    """
    _build_stream_writer(stream_df, checkpoint_dir, handler).start().awaitTermination()


def run_aggregate(
    aggregate_df: DataFrame,
    checkpoint_dir: str,
    handler: BatchHandler,
    state_partitions: int,
) -> None:
    """Run a streaming aggregation like `run_available_now`, passing each batch's updated groups to `handler`.

    A query keeps one state store per shuffle partition. A session tuned for large tables has far too
    many for a small state, so the query runs in a copy of the session with fewer shuffle partitions.
    """
    spark = aggregate_df.sparkSession
    view_name = f"aggregate_{uuid4().hex}"
    query_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | {"spark.sql.shuffle.partitions": state_partitions}
    ).items():
        if query_session.conf.isModifiable(key):
            query_session.conf.set(key, value)
    aggregate_df.createGlobalTempView(view_name)
    try:
        query_df = query_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    _build_stream_writer(query_df, checkpoint_dir, handler).outputMode(
        "update"
    ).start().awaitTermination()


def _build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, handler: BatchHandler
) -> DataStreamWriter:
    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with working_tables():
            handler(batch_df, batch_id)

    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(process_batch_with_cleanup).trigger(availableNow=True)


def write_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Write a micro-batch to its own `batch=` partitions, so that a retry overwrites the earlier attempt."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    replace_partitions(
        df.withColumn("batch", F.lit(batch_id)),
        path,
        file_format,
        [*partition_by, "batch"],
    )


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table that is written incrementally and partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch to the table."""
        write_batch(
            df.select(*self.schema.names), self.path, batch_id, self.partition_by
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below `before`, which a retry of that batch cannot change."""
        df = self._numbered()
        return (df if before is None else df.filter(F.col("batch") < before)).drop(
            "batch"
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of one batch."""
        return self._numbered().filter(F.col("batch") == batch_id).drop("batch")

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row per key, by batch ID, from a table of updates."""
        return max_row_per_key(self._numbered(), keys, ["batch"]).drop("batch")

    def _numbered(self) -> DataFrame:
        return read_parquet(
            self.spark,
            self.path,
            StructType([*self.schema, *make_struct(batch=LONG)]),
            missing_ok=True,
        )


def filter_matching_partitions(
    stored_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Prune `stored_df` to the date partitions (days or years) present in `batch_df`, plus the null partition."""
    partition_values = [
        value for (value,) in batch_df.select(column).distinct().collect()
    ]
    return stored_df.filter(
        F.col(column).isin(partition_values) | F.col(column).isNull()
    )
