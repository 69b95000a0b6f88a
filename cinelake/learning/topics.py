"""Topic modelling of overviews and reviews by non-negative matrix factorization (NMF) of their TF-IDF matrix.

Most of these texts are a few dozen words long, too short for latent Dirichlet allocation to
separate their topics in a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators import nmf
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.merge import drop_null_keys
from cinelake.operators.ranking import top_k
from cinelake.plans.star import movie_reviews
from cinelake.search.index import tokenize_texts
from cinelake.storage import materialize

TERMS_PER_TOPIC = 8

_TEXT_KEY = ["tmdb_id", "text_id"]


def extract_movie_topics(
    documents: DataFrame,
    n_topics: int = 16,
    iterations: int = 10,
    n_features: int = 1 << 16,
    max_doc_freq: float = 0.05,
) -> DataFrame:
    """Return each movie's topic distribution and each topic's top terms as (tmdb_id, topic, share, top_terms).

    Each distinct overview and review is a separate, untruncated text, and a movie's loadings are
    summed over its texts. Every term, however rare, is hashed to one of `n_features` columns.
    Terms in more than a `max_doc_freq` fraction of texts are ignored as stop words, in any language;
    set it to 1 to disable this filter. A movie whose texts match no topic gets a uniform distribution.
    """
    counts = materialize(_term_counts(drop_null_keys(documents)), "counts")
    n_texts = counts.select(_TEXT_KEY).distinct().count()
    idf = F.when(
        F.count("*") <= max_doc_freq * n_texts, F.log((n_texts + 1) / F.count("*"))
    )
    terms = materialize(counts.groupBy("term").agg(idf.alias("idf")), "terms")
    weights = skew_safe_join(counts, terms, "term").withColumn(
        "weight", (1 + F.log("count")) * F.col("idf")
    )
    matrix = materialize(_normalize_tfidf_rows(weights, n_features), "matrix")
    loadings = materialize(
        nmf.with_loadings(
            matrix, nmf.fit_basis(matrix, n_features, n_topics, iterations)
        ),
        "loadings",
    )

    share = F.try_divide(
        "loading", F.sum("loading").over(Window.partitionBy("tmdb_id"))
    )
    topic_labels = F.lit(_label_topics(weights, loadings, n_topics))
    return (
        loadings.select("tmdb_id", F.posexplode("loadings").alias("topic", "loading"))
        .groupBy("tmdb_id", "topic")
        .agg(F.sum("loading").alias("loading"))
        .select(
            "tmdb_id",
            "topic",
            F.coalesce(share, F.lit(1 / n_topics)),
            topic_labels[F.col("topic")],
        )
        .toDF("tmdb_id", "topic", "share", "top_terms")
    )


def _term_counts(documents: DataFrame) -> DataFrame:
    texts = documents.select("id", "overview").union(
        movie_reviews(documents).select("movie_id", "content")
    )
    texts = (
        texts.toDF("tmdb_id", "text")
        .distinct()
        .withColumn("text_id", F.xxhash64("text"))
    )
    return tokenize_texts(texts).groupBy(*_TEXT_KEY, "term").count()


def _normalize_tfidf_rows(weights: DataFrame, n_features: int) -> DataFrame:
    """Return each text's hashed, L2-normalized TF-IDF weights."""
    weight = F.col("weight")
    entry = F.when(
        weight.isNotNull(),
        F.struct(F.pmod(F.hash("term"), F.lit(n_features)).alias("index"), weight),
    )
    rows = weights.groupBy(_TEXT_KEY).agg(
        F.collect_list(entry).alias("entries"), F.sum(weight**2).alias("squares")
    )
    values = F.transform("entries.weight", lambda value: value / F.sqrt("squares"))
    return rows.select(
        *_TEXT_KEY, F.col("entries.index").alias("indices"), values.alias("values")
    )


def _label_topics(weights: DataFrame, loadings: DataFrame, n_topics: int) -> list[str]:
    """Label each topic with the highest-weighted terms from the texts in which it is the dominant topic."""
    max_loading = F.array_max("loadings")
    topic = F.array_position("loadings", max_loading) - 1
    dominant_topics = loadings.filter(max_loading > 0).select(
        *_TEXT_KEY, topic.alias("topic"), max_loading.alias("strength")
    )
    score = F.sum(F.col("weight") * F.col("strength")).alias("mass")
    term_scores = (
        weights.dropna(subset="weight")
        .join(dominant_topics, _TEXT_KEY)
        .groupBy("topic", "term")
        .agg(score)
    )
    top_terms = top_k(
        term_scores, ["topic"], [F.desc("mass"), "term"], TERMS_PER_TOPIC
    ).select("topic", "rank", "term")
    ranked = sorted(top_terms.collect())
    return [
        " ".join(row.term for row in ranked if row.topic == topic_id)
        for topic_id in range(n_topics)
    ]
