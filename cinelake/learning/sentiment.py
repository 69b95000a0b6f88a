"""Review sentiment scoring, using the movie service's vote averages as training labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.learning.evaluation import is_held_out
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.merge import drop_null_keys
from cinelake.operators.ranking import max_row_per_key
from cinelake.plans.star import movie_reviews
from cinelake.search.index import tokenize_texts
from cinelake.storage import materialize

MAX_VOTE = 10


def score_review_sentiment(
    documents: DataFrame, prior_movies: float = 20.0, prior_terms: float = 10.0
) -> DataFrame:
    """Return each distinct review with its `role`, its movie's vote average as `label`, and a `sentiment` score.

    A term's polarity is the average mean-centred label of the training movies whose reviews contain it,
    smoothed towards zero with a pseudo-count of `prior_movies`. A review's sentiment is the mean polarity
    of its distinct terms plus `prior_terms` neutral terms. Held-out labels are returned but not trained on.
    """
    documents = drop_null_keys(documents)
    with_votes = documents.filter(
        (F.col("vote_count") > 0) & F.col("vote_average").between(0, MAX_VOTE)
    )
    labels = max_row_per_key(with_votes, ["id"], ["vote_count", "vote_average"]).select(
        "id", "vote_average"
    )
    role = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_held_out("movie_id"), "held_out")
        .otherwise("train")
    )
    distinct_reviews = (
        movie_reviews(documents).filter(F.col("content") != "").distinct()
    )
    labelled = skew_safe_join(
        distinct_reviews, labels.toDF("movie_id", "label"), "movie_id", "left"
    )
    reviews = materialize(
        labelled.withColumns({"role": role, "digest": F.sha2("content", 256)}),
        "reviews",
    )

    terms = tokenize_texts(reviews.withColumnRenamed("content", "text"))
    is_training = F.col("role") == "train"
    training_terms = (
        terms.filter(is_training).select("term", "movie_id", "label").distinct()
    )
    term_totals = materialize(
        training_terms.groupBy("term").agg(
            F.count("*").alias("n"), F.sum("label").alias("votes")
        ),
        "terms",
    )
    mean = term_totals.agg(F.sum("votes") / F.sum("n")).first()[0] or 0.0
    polarities = term_totals.select(
        "term",
        ((F.col("votes") - mean * F.col("n")) / (F.col("n") + prior_movies)).alias(
            "tone"
        ),
    )
    scores = (
        skew_safe_join(terms.select("digest", "term").distinct(), polarities, "term")
        .groupBy("digest")
        .agg((F.sum("tone") / (F.count("*") + prior_terms)).alias("sentiment"))
    )
    scored = skew_safe_join(reviews, scores, "digest", "left").fillna(
        {"sentiment": 0.0}
    )
    return scored.select(*distinct_reviews.columns, "role", "label", "sentiment")
