"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cinelake.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table (documents, labels, embeddings or pages), inferring the schema from its files."""
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
