"""Hadoop file system utilities and scratch storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from urllib.parse import unquote
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Track the directory of each materialized table, and the tables created in the innermost `working_tables` block.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPED_TABLES: ContextVar[list[DataFrame]] = ContextVar("working_tables")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that is independent of the working directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries directly in `folder`, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising FileExistsError if `target` already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    temp_path = f"{folder}/_{name}-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, f"{folder}/{name}")


def temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory in `parent` that is deleted on application exit."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in spark.checkpoint.dir.

    Only a session that runs in a single process may leave it unset; it then gets a local one.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="cinelake-"))
    return spark_context.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory on shared storage that is deleted on application exit."""
    return temporary_folder(spark, shared_folder(spark), f"cinelake-{label}")


def local_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a local scratch directory and return its path without a URI scheme.

    It is created under the shared directory if that is local, and otherwise under the system
    temporary directory. It is deleted on application exit.
    """
    parent = qualify_path(spark, shared_folder(spark))
    if not parent.startswith("file:"):
        parent = f"file:{tempfile.gettempdir()}"
    return temporary_folder(spark, parent, f"cinelake-{label}").removeprefix("file:")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This truncates the lineage, survives executor loss, avoids recomputation across consumers,
    and gives the optimizer accurate size statistics so that it broadcasts only small tables.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, label)
    rows.write.parquet(f"{folder}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _MATERIALIZED_PATHS[table] = folder
    _SCOPED_TABLES.get([]).append(table)
    return table


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the total size of the input files of `table` is within the broadcast join threshold."""
    spark = table.sparkSession
    remaining_bytes = spark._jconf.autoBroadcastJoinThreshold()
    for uri in table.inputFiles():
        if remaining_bytes < 0:
            break
        file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
        remaining_bytes -= file_system.getFileStatus(hadoop_path).getLen()
    return remaining_bytes >= 0


def release(*tables: DataFrame) -> None:
    """Delete temporary tables that will not be read again. Tables not returned by `materialize` are ignored."""
    for table in tables:
        if folder := _MATERIALIZED_PATHS.pop(table, None):
            file_system, hadoop_path = _resolve_hadoop_path(table.sparkSession, folder)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def working_tables() -> Iterator[None]:
    """Track the tables materialized within the context and release them on exit."""
    materialized_tables = []
    token = _SCOPED_TABLES.set(materialized_tables)
    try:
        yield
    finally:
        _SCOPED_TABLES.reset(token)
        release(*materialized_tables)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Overlapping the actions keeps the cluster from idling while the last tasks of a write finish.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
