"""Data quality checks for the published result tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.text import titles_match
from cinelake.plans import star
from cinelake.plans.landing import read_current_table
from cinelake.schemas import INT, LONG, RESULT_SCHEMAS, TABLE_SCHEMAS, TEXT, make_struct
from cinelake.sources.tables import literal_table, read_csv
from cinelake.storage import run_concurrently


class KnownMovie(NamedTuple):
    """A reference movie with its expected titles in the catalog and the movie dimension."""

    movieid: int
    source_title: str
    result_title: str


def not_empty(
    spark: SparkSession,
    result_folder: str,
    names: Sequence[str],
    read_fn: Callable[..., DataFrame] = star.read_result,
) -> DataFrame:
    """Check that each table is non-empty and report its row count. A missing table counts as empty and fails."""
    row_counts = (
        read_fn(spark, result_folder, name, missing_ok=True)
        .agg(F.lit(name), F.count("*"))
        .toDF("table_name", "n_rows")
        for name in names
    )
    return reduce(DataFrame.union, row_counts).withColumn("passed", F.col("n_rows") > 0)


def check_expected_titles(
    catalog: DataFrame, movies: DataFrame, known_movies: Sequence[KnownMovie]
) -> DataFrame:
    """Check that each known movie exists with only its expected title, reporting source and result separately."""
    expected_titles = literal_table(
        catalog.sparkSession,
        [(movie.movieid, "source", movie.source_title) for movie in known_movies]
        + [(movie.movieid, "result", movie.result_title) for movie in known_movies],
        make_struct(movieid=LONG, side=TEXT, expected=TEXT),
    )
    actual_titles = (
        catalog.select("movieid", F.lit("source").alias("side"), "title")
        .union(movies.select("ml_movie_id", F.lit("result"), "title"))
        .filter(F.col("movieid").isin([movie.movieid for movie in known_movies]))
        .groupBy("movieid", "side")
        .agg(
            F.count("*").alias("n_found"),
            F.min("title").alias("actual"),
            (
                (F.min("title") == F.max("title")) & (F.count("title") == F.count("*"))
            ).alias("unanimous"),
        )
    )
    passed = F.col("unanimous") & (F.col("actual") == F.col("expected"))
    return (
        expected_titles.join(actual_titles, ["movieid", "side"], "left")
        .select(
            "movieid", "side", "expected", "n_found", "actual", passed.alias("passed")
        )
        .fillna({"n_found": 0, "passed": False})
    )


def build_csv_check_report(
    spark: SparkSession,
    result_folder: str,
    catalog_path: str,
    known_movies: Sequence[KnownMovie],
) -> DataFrame:
    """Run the non-empty and title checks on CSVs with headers, returning (check_name, subject, n_rows, passed)."""
    catalog = read_csv(
        spark, catalog_path, TABLE_SCHEMAS["movie_catalog"], missing_ok=True
    )
    movies = star.read_csv_result(spark, result_folder, "movies", missing_ok=True)
    title_report = check_expected_titles(catalog, movies, known_movies)
    return (
        not_empty(spark, result_folder, list(RESULT_SCHEMAS), star.read_csv_result)
        .select(F.lit("not_empty"), "*")
        .union(
            title_report.select(
                F.concat("side", F.lit("_title")),
                F.col("movieid").cast(TEXT),
                "n_found",
                "passed",
            )
        )
        .toDF("check_name", "subject", "n_rows", "passed")
    )


def compare_linked_titles(
    links: DataFrame, documents: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Check that the catalog and document titles match for every row of the movie dimension."""
    return star.join_movie_sources(links, documents, catalog).select(
        F.col("movieid").alias("ml_movie_id"),
        F.col("id").alias("tmdb_movie_id"),
        F.col("catalog_title").alias("source_title"),
        F.col("title").alias("result_title"),
        titles_match(F.col("catalog_title"), F.col("title")).alias("passed"),
    )


def find_empty_results(
    spark: SparkSession, result_folder: str, names: Sequence[str]
) -> list[str]:
    """Return a failure message for each named result table that is empty."""
    report = not_empty(spark, result_folder, names).collect()
    return [f"{row.table_name} has no rows" for row in report if not row.passed]


def find_title_mismatches(
    spark: SparkSession,
    raw_folder: str,
    result_folder: str,
    known_movies: Sequence[KnownMovie],
) -> list[str]:
    """Return a failure message for each side (source or result) where a known movie is missing or has a wrong title."""
    movies = star.read_result(spark, result_folder, "movies", missing_ok=True)
    report = check_expected_titles(
        read_current_table(spark, raw_folder, "movie_catalog"), movies, known_movies
    ).collect()
    return [
        f"movie {row.movieid}: expected the {row.side} title {row.expected!r}, "
        f"found {row.n_found} rows, the least title being {row.actual!r}"
        for row in sorted(report)
        if not row.passed
    ]


def failures(
    spark: SparkSession,
    raw_folder: str,
    result_folder: str,
    names: Sequence[str],
    known_movies: Sequence[KnownMovie],
) -> list[str]:
    """Run both gating checks (non-empty and title) on the stored results and return all failure messages."""
    empty_table_failures, title_failures = run_concurrently(
        spark,
        lambda: find_empty_results(spark, result_folder, names),
        lambda: find_title_mismatches(spark, raw_folder, result_folder, known_movies),
    )
    return empty_table_failures + title_failures


def run_report(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    outputs: Mapping[str, DataFrame],
    n_written: Mapping[str, int],
) -> DataFrame:
    """Report the size and schema of each dataset in a run. Output row counts come from `n_written`."""
    row_counts = dict(
        zip(inputs, run_concurrently(spark, *(df.count for df in inputs.values())))
    ) | dict(n_written)
    stats = [
        (name, role, row_counts[name], len(df.columns), df.schema.simpleString())
        for role, datasets in (("input", inputs), ("output", outputs))
        for name, df in datasets.items()
    ]
    return literal_table(
        spark,
        stats,
        make_struct(
            dataset=TEXT, role=TEXT, n_rows=LONG, n_columns=INT, schema_text=TEXT
        ),
    )


def preview(df: DataFrame, order_by: Sequence[str], n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` rows by `order_by`, ascending with nulls last. Each task keeps only its local top N."""
    return df.orderBy(*map(F.asc_nulls_last, order_by)).limit(n_rows)
