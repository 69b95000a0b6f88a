"""Shared test helpers, including assertions that compare Spark results with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cinelake.catalog import prepend_shared_views
from cinelake.schemas import TABLE_SCHEMAS

# Maps DuckDB type names to Spark type names.
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def ask(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB against the input tables and shared views, and return all rows."""
    with database(data_dir) as connection:
        return connection.sql(prepend_shared_views(sql)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(
        list(zip(*(column.to_pylist() for column in df.toArrow().columns)))
    )


def sort_rows(rows: Sequence[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values, then by their floats, with nulls last."""

    def sort_key(row: Sequence) -> list:
        exact_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return exact_key + [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df: DataFrame, expected: Sequence[Sequence]) -> None:
    """Assert that `df` has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for found, wanted in zip(actual, expected):
        assert found == wanted or (
            len(found) == len(wanted) and all(map(_values_match, found, wanted))
        ), (found, wanted)
    assert len(actual) == len(expected), (len(actual), len(expected))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB result of `sql`."""
    with database(data_dir) as connection:
        result = connection.sql(sql)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ]
        assert df.dtypes == expected_dtypes, (df.dtypes, expected_dtypes)
        assert_rows(df, result.fetchall())


def table(spark: SparkSession, table_name: str, rows: Sequence) -> DataFrame:
    """Create a DataFrame from tuples or dicts using the schema of the named input table."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS[table_name])


def write_files(output_dir: Path, contents_by_path: Mapping[str, str]) -> str:
    """Write text files at paths relative to `output_dir` and return the directory path."""
    for relative_path, content in contents_by_path.items():
        (output_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / relative_path).write_bytes(content.encode())
    return str(output_dir)


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return the metrics for each Spark stage it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
