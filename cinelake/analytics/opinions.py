"""Reports on user-generated text: the rating site's tags and the movie service's reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.ratings import is_valid
from cinelake.functions.text import label, word_count
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.merge import drop_null_keys
from cinelake.operators.ordering import asof_join
from cinelake.operators.ranking import top_k
from cinelake.plans.star import movie_keywords, movie_reviews


def top_tags(
    tags: DataFrame, links: DataFrame, documents: DataFrame, k: int = 5
) -> DataFrame:
    """Return each movie's top `k` tags by distinct users, flagging those that match its document's keywords."""
    tag_counts = (
        tags.withColumn("tag", label(F.col("tag")))
        .filter(F.col("tag") != "")
        .groupBy("movieid", "tag")
        .agg(F.count_distinct("userid").alias("n_users"))
    )
    ranked_tags = top_k(tag_counts, ["movieid"], [F.desc("n_users"), "tag"], k).join(
        links, "movieid", "left"
    )
    keywords = (
        movie_keywords(documents)
        .select(F.col("movie_id").alias("tmdbid"), label(F.col("name")).alias("tag"))
        .distinct()
        .withColumn("is_keyword", F.lit(True))
    )
    return (
        skew_safe_join(ranked_tags, keywords, ["tmdbid", "tag"], "left")
        .select("movieid", "rank", "tag", "n_users", "is_keyword")
        .fillna({"is_keyword": False})
    )


def rating_at_tag_time(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each tag to the user's latest valid rating of the movie as of the tag's timestamp, if any."""
    joined = asof_join(
        tags,
        ratings.filter(is_valid()),
        ["userid", "movieid"],
        "timestamp",
        ["rating"],
        "last",
    )
    return joined.select(
        *tags.columns, "last.rating", F.col("last.timestamp").alias("rated_at")
    )


def author_stats(documents: DataFrame) -> DataFrame:
    """Compute each author's distinct review and movie counts, and their mean and maximum word count.

    Words are counted before the shuffle, so only a SHA-256 digest of the review text is shuffled.
    """
    content = F.col("content")
    return (
        movie_reviews(drop_null_keys(documents))
        .filter(F.col("author") != "")
        .withColumns({"words": word_count(content), "content": F.sha2(content, 256)})
        .distinct()
        .groupBy("author")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.avg("words").alias("mean_words"),
            F.max("words").alias("max_words"),
        )
    )
