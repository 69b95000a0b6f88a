"""Queries that build the search tables from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.search import bm25, index, keywords
from cinelake.sources.tables import read_table, read_tables
from cinelake.storage import scratch_folder


def search_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index for the search feed."""
    path = f"{scratch_folder(spark, 'index')}/postings"
    return index.write_inverted_index(read_table(spark, data_dir, "movie_docs"), path)


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each user tag."""
    documents, tags = read_tables(spark, data_dir, "movie_docs", "user_tags")
    return bm25.search(documents, tags.select("tag"))


def title_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five titles by vote count for each title prefix."""
    return index.build_title_completions(read_table(spark, data_dir, "movie_docs"))


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring keyword pairs for related-term suggestions."""
    return keywords.keyword_cooccurrence(read_table(spark, data_dir, "movie_docs"))


def similar_movies_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ten nearest neighbours by keyword similarity. Does not require ratings."""
    return keywords.similar_by_keywords(read_table(spark, data_dir, "movie_docs"))
