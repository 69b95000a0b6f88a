"""Entry points that run the data quality checks and reports on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.dates import format_epoch
from cinelake.plans import star
from cinelake.quality import checks, links, profile
from cinelake.schemas import RESULT_SCHEMAS
from cinelake.sources.id_lists import write_id_list
from cinelake.sources.tables import read_table, read_tables, table_path
from cinelake.storage import materialize, scratch_folder
from cinelake.workspace import KNOWN_MOVIES, build_results, publish_all_results


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four result tables and check that each is non-empty."""
    return checks.not_empty(
        spark, publish_all_results(spark, data_dir), list(RESULT_SCHEMAS)
    )


def check_expected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the titles of the known movies in the catalog and in the movie dimension."""
    movie_links, documents, catalog = read_tables(
        spark, data_dir, "movie_links", "movie_docs", "movie_catalog"
    )
    return checks.check_expected_titles(
        catalog, star.movies(movie_links, documents, catalog), KNOWN_MOVIES
    )


def check_title_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare titles to check that every link joins two records of the same movie."""
    return checks.compare_linked_titles(
        *read_tables(spark, data_dir, "movie_links", "movie_docs", "movie_catalog")
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four result tables and report the sizes and schemas of the inputs and outputs."""
    results = build_results(spark, data_dir)
    n_written = star.publish(spark, results, scratch_folder(spark, "results"))
    input_names = ("movie_docs", "movie_links", "movie_catalog", "ratings")
    inputs = {
        name: spark.read.parquet(table_path(data_dir, name)) for name in input_names
    }
    return checks.run_report(spark, inputs, results, n_written)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of five ratings with formatted timestamps."""
    preview_df = checks.preview(
        read_table(spark, data_dir, "ratings"),
        ["userid", "movieid", "timestamp", "rating"],
    )
    return preview_df.withColumn("ts", format_epoch(F.col("timestamp")))


def relationship_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each referential integrity or uniqueness rule."""
    return links.relationship_report(
        *read_tables(
            spark,
            data_dir,
            "ratings",
            "user_tags",
            "movie_catalog",
            "movie_links",
            "movie_docs",
        )
    )


def unmatched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why movies are missing from the movie dimension and how many ratings are affected."""
    tables = read_tables(
        spark, data_dir, "ratings", "movie_catalog", "movie_links", "movie_docs"
    )
    return links.unmatched_movies(*tables)


def relink_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate documents for missing or broken links by year and fuzzy title match."""
    return links.relink_by_title(
        *read_tables(spark, data_dir, "movie_catalog", "movie_links", "movie_docs")
    )


def movie_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate movies that are transitively connected by shared external ids."""
    return links.cluster_by_external_ids(read_table(spark, data_dir, "movie_links"))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null, unknown and distinct counts and the range of each document field."""
    return profile.snapshot_profile(read_table(spark, data_dir, "movie_docs"))


def check_csv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the result tables and catalog as CSV, then run the non-empty and title checks on those files only."""
    folder = scratch_folder(spark, "csv")
    tables = build_results(spark, data_dir) | {
        "movie_catalog": read_table(spark, data_dir, "movie_catalog")
    }
    star.publish_csv(spark, tables, folder)
    return checks.build_csv_check_report(
        spark, folder, f"{folder}/movie_catalog.csv", KNOWN_MOVIES
    )
