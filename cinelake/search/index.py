"""Inverted index and title autocomplete for movie documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.documents import has_keywords, keyword_names
from cinelake.functions.text import label, tokens
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.merge import drop_null_keys
from cinelake.operators.ranking import max_row_per_key, top_k
from cinelake.sources.tables import replace_table
from cinelake.storage import materialize


def searchable_ids(documents: DataFrame) -> DataFrame:
    """Return the distinct `tmdb_id` values of the documents in the search feed."""
    return (
        drop_null_keys(documents)
        .filter(has_keywords())
        .select(F.col("id").alias("tmdb_id"))
        .distinct()
    )


def document_texts(documents: DataFrame) -> DataFrame:
    """Return distinct (tmdb_id, field, text) rows for titles, taglines, overviews and keyword names."""
    fields = {name: F.array(name) for name in ("title", "tagline", "overview")} | {
        "keywords": keyword_names()
    }
    text_arrays = drop_null_keys(documents).select(
        F.col("id").alias("tmdb_id"),
        *(texts.alias(name) for name, texts in fields.items()),
    )
    return (
        text_arrays.unpivot("tmdb_id", list(fields), "field", "texts")
        .select("tmdb_id", "field", F.explode("texts").alias("text"))
        .filter(F.col("text") != "")
        .distinct()
    )


def tokenize_texts(texts: DataFrame) -> DataFrame:
    """Tokenize the `text` column and explode it into one `term` row per token."""
    return texts.withColumn("term", F.explode(tokens(F.col("text")))).drop("text")


def feed_texts(documents: DataFrame) -> DataFrame:
    """Return the text fields of the documents in the search feed."""
    return skew_safe_join(
        document_texts(documents), searchable_ids(documents), "tmdb_id", "semi"
    )


def feed_terms(documents: DataFrame) -> DataFrame:
    """Return one (tmdb_id, field, term) row per token for the documents in the search feed."""
    return tokenize_texts(feed_texts(documents))


def write_inverted_index(documents: DataFrame, path: str) -> DataFrame:
    """Overwrite and return the index, with term frequency per document field (tf) and document frequency (df).

    The output is globally sorted by term, so a lookup can skip row groups that do not contain the term.
    """
    term_frequencies = (
        feed_terms(documents)
        .groupBy("term", "tmdb_id", "field")
        .agg(F.count("*").alias("tf"))
    )
    postings = materialize(term_frequencies, "postings")
    doc_frequencies = postings.groupBy("term").agg(
        F.count_distinct("tmdb_id").alias("df")
    )
    return replace_table(
        skew_safe_join(postings, doc_frequencies, "term").orderBy("term", "tmdb_id"),
        path,
    )


def build_title_completions(
    documents: DataFrame, k: int = 5, max_prefix_length: int = 10
) -> DataFrame:
    """Return the top `k` titles by vote count for each prefix of up to `max_prefix_length` characters."""
    titles = (
        documents.select(F.col("id").alias("tmdb_id"), "title", "vote_count")
        .fillna({"vote_count": 0})
        .dropna()
    )
    normalized_title = label(F.col("title"))
    prefixes = (
        max_row_per_key(titles, ["tmdb_id"], ["vote_count", "title"])
        .withColumn("typed", normalized_title)
        .filter(F.col("typed") != "")
        .withColumn(
            "length",
            F.explode(
                F.sequence(
                    F.lit(1), F.least(F.length("typed"), F.lit(max_prefix_length))
                )
            ),
        )
        .select(
            F.left("typed", "length").alias("prefix"), "tmdb_id", "title", "vote_count"
        )
    )
    ranked = top_k(prefixes, ["prefix"], [F.desc("vote_count"), "tmdb_id"], k)
    return ranked.select("prefix", "rank", "tmdb_id", "title", "vote_count")
