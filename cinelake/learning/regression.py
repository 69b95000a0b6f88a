"""Regression models that predict a movie's mean rating and revenue from its document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.analytics.movies import aggregate_movie_ratings
from cinelake.functions.dates import parse_date
from cinelake.functions.documents import list_lengths
from cinelake.functions.ratings import MAX_RATING, MIN_RATING, clip_to_scale
from cinelake.learning.evaluation import is_held_out
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.merge import drop_null_keys
from cinelake.operators.ranking import max_row_per_key
from cinelake.storage import materialize

RIDGE_PENALTY = 0.01
# Vote count at which the service's vote average gets a confidence weight of 0.5.
MIN_TRUSTED_VOTES = 10
# Natural log of the largest signed 64-bit amount, rounded down.
MAX_LOG_AMOUNT = 43.0


def predict_cold_start_scores(
    ratings: DataFrame, links: DataFrame, documents: DataFrame, min_ratings: int = 10
) -> DataFrame:
    """Regress the site's mean rating on document features; return actual and predicted values for held-out movies."""
    document_features = drop_null_keys(documents).select(
        F.col("id").alias("tmdbid"),
        "vote_count",
        _build_features([_log_amount("revenue")]).alias("features"),
    )
    labels = (
        aggregate_movie_ratings(ratings)
        .filter(F.col("n_ratings") >= min_ratings)
        .select("movieid", (F.col("total") / F.col("n_ratings")).alias("label"))
    )
    deduplicated = max_row_per_key(
        document_features, ["tmdbid"], ["vote_count", "features"]
    )
    examples = materialize(
        skew_safe_join(labels.join(links, "movieid"), deduplicated, "tmdbid"),
        "examples",
    )
    prediction = _fit_ridge(
        examples.filter(~is_held_out("movieid")), F.lit((MIN_RATING + MAX_RATING) / 2)
    )
    return examples.filter(is_held_out("movieid")).select(
        "movieid",
        F.col("label").alias("mean_rating"),
        clip_to_scale(prediction).alias("prediction"),
    )


def estimate_revenue(documents: DataFrame) -> DataFrame:
    """Estimate revenue for movies that have a budget and whose revenue is 'unknown' or 'held_out'."""
    with_budget = drop_null_keys(documents).filter(F.col("budget") > 0)
    document_features = with_budget.select(
        "id", "budget", "revenue", _build_features([]).alias("features")
    )
    deduplicated = max_row_per_key(
        document_features, ["id"], ["revenue", "budget", "features"]
    )
    examples = materialize(
        deduplicated.withColumn("label", _log_amount("revenue")), "examples"
    )
    has_label = F.col("label").isNotNull()
    is_training = has_label & ~is_held_out("id")
    log_prediction = _fit_ridge(examples.filter(is_training), _log_amount("budget"))
    return examples.filter(~is_training).select(
        "id",
        F.when(has_label, "held_out").otherwise("unknown").alias("role"),
        "budget",
        F.when(has_label, F.col("revenue")).alias("revenue"),
        F.exp(
            F.least(F.greatest(log_prediction, F.lit(0.0)), F.lit(MAX_LOG_AMOUNT))
        ).alias("predicted_revenue"),
    )


def _log_amount(column: str) -> Column:
    return F.when(F.col(column) > 0, F.log(column))


def _build_features(extra_features: Sequence[Column]) -> Column:
    """Build a document's feature array. Nulls are imputed with 0, and each feature has a missing-value indicator."""
    votes = F.when(F.col("vote_count") > 0, F.col("vote_count").cast("double"))
    score = F.when(F.col("vote_average").between(0, 10), F.col("vote_average"))
    confidence = F.when(score.isNotNull(), votes / (votes + MIN_TRUSTED_VOTES))
    values = [
        _log_amount("budget"),
        F.log(votes),
        confidence,
        confidence * (score - 5),
        (F.year(parse_date(F.col("release_date"))) - 2000) / 10,
        *map(F.log1p, list_lengths().values()),
        *extra_features,
    ]
    missing_indicators = [value.isNull().cast("double") for value in values]
    return F.array(
        *(F.coalesce(value, F.lit(0.0)) for value in values), *missing_indicators
    )


def _fit_ridge(train_df: DataFrame, fallback: Column) -> Column:
    """Fit a ridge regression of `label` on `features` in one pass and return its prediction expression."""
    n_labels, mean, stddev = train_df.agg(
        F.count("label"), F.avg("label"), F.stddev_pop("label")
    ).first()
    if not stddev:
        return F.lit(mean) if n_labels else fallback
    vectors = train_df.select("label", array_to_vector("features").alias("features"))
    model = LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(vectors)
    terms = (
        float(weight) * F.col("features")[i]
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
