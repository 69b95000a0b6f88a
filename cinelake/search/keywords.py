"""Keyword co-occurrence and keyword-based document similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.cooccurrence import Baskets, both_ways
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.ranking import top_k
from cinelake.operators.set_similarity import find_similar_sets
from cinelake.plans.star import movie_keywords
from cinelake.storage import materialize


def _keyword_rows(documents: DataFrame) -> DataFrame:
    return movie_keywords(documents).select("movie_id", "name").dropna()


def keyword_cooccurrence(documents: DataFrame, min_documents: int = 2) -> DataFrame:
    """Return co-occurring keyword pairs with their lift, the ratio of observed to expected co-occurrence."""
    basket_items = materialize(
        _keyword_rows(documents).toDF("basket", "item").distinct(), "keywords"
    )
    baskets = Baskets(basket_items, min_documents)
    lift = (
        F.col("n_both").cast("double")
        * baskets.count()
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return (
        baskets.pairs()
        .withColumnsRenamed({"item_a": "keyword_a", "item_b": "keyword_b"})
        .select("keyword_a", "keyword_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )


def similar_by_keywords(
    documents: DataFrame, k: int = 10, min_jaccard: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Return each document's `k` nearest neighbours by Jaccard similarity of their keyword sets.

    Documents with identical keyword sets are ranked as a group. Ties are broken by lowest id, so only
    the `k + 1` lowest ids in each group are candidates, regardless of group size.
    """
    doc_sets, pairs = find_similar_sets(
        _keyword_rows(documents).toDF("owner", "item"), min_jaccard, min_shared
    )
    order_by = [F.desc("jaccard"), "similar_id"]
    lowest_ids = (
        top_k(doc_sets, ["set_id"], ["owner"], k + 1)
        .select("set_id", "owner")
        .toDF("set_b", "similar_id")
    )
    candidates = skew_safe_join(
        both_ways(pairs, "set_a", "set_b").distinct(), lowest_ids, "set_b"
    )
    top_candidates = top_k(candidates, ["set_a"], order_by, k + 1).drop("rank")
    neighbours = skew_safe_join(
        doc_sets.toDF("tmdb_id", "set_a"),
        top_candidates,
        "set_a",
        condition=F.col("tmdb_id") != F.col("similar_id"),
    )
    return top_k(neighbours, ["tmdb_id"], order_by, k).select(
        "tmdb_id", "rank", "similar_id", "n_shared", "jaccard"
    )
