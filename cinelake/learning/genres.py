"""Naive Bayes genre classifier. The model is stored as a DataFrame, so vocabulary size is not limited."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import NO_GENRES, genre_list
from cinelake.learning.evaluation import is_held_out
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.ranking import best_first, top_k
from cinelake.search.index import document_texts, tokenize_texts
from cinelake.storage import materialize

# Smoothing pseudo-count added to each term, split across genres by their share of all term occurrences.
PRIOR_OCCURRENCES = 20.0


def predict_genres(
    catalog: DataFrame, links: DataFrame, documents: DataFrame
) -> DataFrame:
    """Predict one genre for each 'unlabelled' or 'held_out' movie, using only document text."""
    document_ids = documents.select(F.col("id").alias("tmdbid")).distinct()
    labels = F.array_remove(genre_list(F.col("genres")), NO_GENRES)
    role = (
        F.when(F.size(labels) == 0, "unlabelled")
        .when(is_held_out("movieid"), "held_out")
        .otherwise("training")
    )
    linked_movies = (
        skew_safe_join(catalog.join(links, "movieid"), document_ids, "tmdbid", "semi")
        .select("movieid", F.col("tmdbid").alias("tmdb_id"), "genres")
        .withColumns({"labels": labels, "role": role})
    )
    movies = materialize(linked_movies, "movies")
    texts = skew_safe_join(document_texts(documents), movies.drop("genres"), "tmdb_id")
    terms = materialize(
        tokenize_texts(texts).select("movieid", "labels", "role", "term").distinct(),
        "terms",
    )

    is_training = F.col("role") == "training"
    movies_to_predict = movies.filter(~is_training)
    term_weights = skew_safe_join(
        terms.filter(~is_training),
        _term_log_likelihood_ratios(terms.filter(is_training)),
        "term",
    )
    scores = (
        movies_to_predict.select(
            "movieid",
            F.inline(_compute_log_priors(movies.filter(is_training)).scalar()),
        )
        .unionByName(term_weights.select("movieid", "genre", "weight"))
        .groupBy("movieid", "genre")
        .agg(F.sum("weight").alias("score"))
    )
    predictions = top_k(scores, ["movieid"], [best_first("score", 6), "genre"], 1)
    return movies_to_predict.join(predictions, "movieid", "left").select(
        "movieid",
        "role",
        "genres",
        F.coalesce("genre", F.lit(NO_GENRES)).alias("predicted_genre"),
    )


def _compute_log_priors(movies: DataFrame) -> DataFrame:
    """Return a single row listing each genre with its unnormalized log prior (the log of its movie count)."""
    counts = movies.select(F.explode("labels").alias("genre")).groupBy("genre").count()
    return counts.agg(F.collect_list(F.struct("genre", F.log("count").alias("weight"))))


def _term_log_likelihood_ratios(terms: DataFrame) -> DataFrame:
    """Compute each (term, genre) log-likelihood ratio, relative to a genre in which the term never occurs."""
    counts = (
        terms.select("term", F.explode("labels").alias("genre"))
        .groupBy("term", "genre")
        .count()
    )
    counts = materialize(counts, "counts")
    shares = counts.groupBy("genre").agg(F.sum("count").alias("share"))
    shares = shares.withColumn(
        "share", F.col("share") / counts.agg(F.sum("count")).scalar()
    )
    weight = F.log1p(F.col("count") / (PRIOR_OCCURRENCES * F.col("share")))
    return skew_safe_join(counts, shares, "genre").select(
        "term", "genre", weight.alias("weight")
    )
