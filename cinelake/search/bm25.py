"""Exact BM25 ranking for a batch of search queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.text import label, tokens
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.ranking import best_first, top_k
from cinelake.search.index import feed_texts, searchable_ids
from cinelake.storage import materialize, run_concurrently

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6
# Postings are bucketed into this many levels per unit of TF weight (`strength`), so queries can skip low weights.
QUANTIZATION_LEVELS = 16


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` search feed documents for each distinct query in the single-column `queries`.

    A frequent term would join every query containing it to most documents. As in MaxScore (Turtle
    and Flood 1995), each query first gets a lower bound on its k-th highest score, and only postings
    that can reach this threshold generate candidates. The candidates are then scored in full.
    """
    query_terms = (
        queries.select(label(F.col(queries.columns[0])).alias("query"))
        .distinct()
        .withColumn("term", F.explode(F.array_distinct(tokens(F.col("query")))))
    )
    postings, n_documents = _build_postings(
        documents, query_terms.select("term").distinct()
    )
    weighted_terms = materialize(
        skew_safe_join(
            query_terms, _compute_term_bounds(postings, n_documents, k), "term"
        ),
        "searches",
    )

    candidates = _select_candidates(weighted_terms, postings)
    candidate_terms = skew_safe_join(
        candidates, weighted_terms.select("query", "term", "idf"), "query"
    )
    scores = (
        skew_safe_join(candidate_terms, postings, ["term", "tmdb_id"])
        .groupBy(*candidates.columns)
        .agg(F.sum(F.col("idf") * F.col("strength")).alias("score"))
        .filter(F.col("score") >= F.col("sure_score"))
    )
    ranked = top_k(
        scores, ["query"], [best_first("score", SCORE_DECIMALS), "tmdb_id"], k
    )
    return ranked.select("query", "rank", "tmdb_id", "score")


def _build_postings(documents: DataFrame, terms: DataFrame) -> tuple[DataFrame, int]:
    """Return the (term, tmdb_id, strength) postings for `terms` and the number of documents in the search feed."""
    tokenized = feed_texts(documents).select(
        "tmdb_id", tokens(F.col("text")).alias("terms")
    )
    tokenized, n_documents = run_concurrently(
        documents.sparkSession,
        lambda: materialize(tokenized, "tokens"),
        searchable_ids(documents).count,
    )
    doc_lengths = tokenized.groupBy("tmdb_id").agg(
        F.sum(F.size("terms")).alias("length")
    )
    relative_length = (
        F.col("length") * n_documents / tokenized.agg(F.sum(F.size("terms"))).scalar()
    )
    tf = F.col("count")
    tf_weight = (K1 + 1) * tf / (tf + K1 * (1 - B + B * relative_length))
    occurrences = tokenized.select("tmdb_id", F.explode("terms").alias("term"))
    counts = (
        skew_safe_join(occurrences, materialize(terms, "terms"), "term", "semi")
        .groupBy("term", "tmdb_id")
        .count()
    )
    postings = skew_safe_join(counts, doc_lengths, "tmdb_id")
    return (
        materialize(
            postings.select("term", "tmdb_id", tf_weight.alias("strength")), "postings"
        ),
        n_documents,
    )


def _compute_term_bounds(postings: DataFrame, n_documents: int, k: int) -> DataFrame:
    """Compute each term's `idf`, highest TF weight (`best`) and k-th highest (`kth`, 0 if under `k` postings)."""
    term_stats = postings.groupBy("term").agg(
        F.log((n_documents + 1) / (F.count("*") + 0.5)).alias("idf"),
        F.max("strength").alias("best"),
    )
    kth = top_k(postings, ["term"], [F.desc("strength")], k).filter(F.col("rank") == k)
    return term_stats.join(
        kth.select("term", F.col("strength").alias("kth")), "term", "left"
    ).fillna({"kth": 0.0})


def _select_candidates(weighted_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the (query, tmdb_id) pairs that could rank in the top k, with the query's threshold as `sure_score`.

    A document becomes a candidate through the rarest query term it contains, and only if that posting's
    score plus the upper bound for all more frequent terms reaches the threshold.
    """
    idf = F.col("idf")
    query_window = Window.partitionBy("query")
    lower_idf_window = query_window.orderBy("idf", "term").rowsBetween(
        Window.unboundedPreceding, -1
    )
    score_threshold = (
        F.max(idf * F.col("kth")).over(query_window) - 2 * 10**-SCORE_DECIMALS
    )
    max_remaining_score = F.coalesce(
        F.sum(idf * F.col("best")).over(lower_idf_window), F.lit(0.0)
    )
    probes = (
        weighted_terms.withColumn("sure_score", score_threshold)
        .withColumn(
            "needed",
            F.greatest((F.col("sure_score") - max_remaining_score) / idf, F.lit(0.0)),
        )
        .filter(F.col("needed") <= F.col("best"))
        .withColumn(
            "level", F.explode(F.sequence(_quantize("needed"), _quantize("best")))
        )
    )
    quantized_postings = postings.withColumn("level", _quantize("strength"))
    meets_min_weight = F.col("strength") >= F.col("needed")
    matches = skew_safe_join(
        quantized_postings, probes, ["term", "level"], condition=meets_min_weight
    )
    return matches.select("query", "tmdb_id", "sure_score").distinct()


def _quantize(column_name: str) -> Column:
    return F.floor(F.col(column_name) * QUANTIZATION_LEVELS)
