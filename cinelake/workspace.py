"""Scratch copies of the data lake that let the named queries run jobs without modifying their input."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import landing, star
from cinelake.plans.folders import DocumentFolder
from cinelake.quality.checks import KnownMovie
from cinelake.sources import delivery
from cinelake.sources.tables import read_table, read_tables, table_path
from cinelake.storage import run_concurrently, scratch_folder

# The movies that the named queries spot-check: ID, catalogue title and document title.
KNOWN_MOVIES = (
    KnownMovie(8012, "Oshuvel (Oshuvêl na tarim) (1997)", "Oshuvel"),
    KnownMovie(
        169518,
        "Drenmar of the Quolth: The Selvith Story (2012)",
        "Drenmar of the Quolth: The Selvith Story",
    ),
)


def create_snapshot_folder(spark: SparkSession, data_dir: str) -> DocumentFolder:
    """Create a document folder with its snapshot seeded from the `movie_docs` table."""
    folder = DocumentFolder(spark, scratch_folder(spark, "documents"))
    folder.snapshot.adopt(table_path(data_dir, "movie_docs"))
    return folder


def create_raw_folder(spark: SparkSession, data_dir: str) -> str:
    """Create a raw zone seeded from the ratings, catalogue and links input tables, and return its path."""
    raw_dir = scratch_folder(spark, "raw")
    for table_name in map(delivery.RAW_TABLES.get, landing.MERGEABLE_TABLES):
        landing.get_versioned_table(spark, raw_dir, table_name).adopt(
            table_path(data_dir, table_name)
        )
    return raw_dir


def stage_pending_deliveries(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[str]:
    """Stage the given tables from `csv_lines` and `catalog_lines` as two CSV folders, returned in delivery order."""

    def stage_delivery(source_table: str) -> str:
        delivery_dir = scratch_folder(spark, "delivery")
        lines_df = read_table(spark, data_dir, source_table).filter(
            delivery.table_name_from_path().isin(*table_names)
        )
        delivery.write_delivery(lines_df, delivery_dir)
        return delivery_dir

    return run_concurrently(
        spark,
        partial(stage_delivery, "csv_lines"),
        partial(stage_delivery, "catalog_lines"),
    )


def build_results(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the four result tables from the current input tables without writing them."""
    document_results = star.build_document_results(
        *read_tables(spark, data_dir, "movie_links", "movie_docs", "movie_catalog")
    )
    return document_results | star.build_rating_results(
        read_table(spark, data_dir, "ratings")
    )


def publish_all_results(spark: SparkSession, data_dir: str) -> str:
    """Publish all four result tables to a new folder and return its path."""
    results_dir = scratch_folder(spark, "results")
    star.publish(spark, build_results(spark, data_dir), results_dir)
    return results_dir


def publish_result(table_name: str, df: DataFrame) -> DataFrame:
    """Publish one result table to a new folder and read it back."""
    spark = df.sparkSession
    results_dir = scratch_folder(spark, "results")
    star.publish(spark, {table_name: df}, results_dir)
    return star.read_result(spark, results_dir, table_name)
