"""Referential integrity reports and record linkage between MovieLens and TMDB."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import normalize_alphanumeric, title_name, title_year
from cinelake.operators.graphs import connected_components
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.merge import drop_null_keys
from cinelake.operators.near_text import match_within_one_edit
from cinelake.storage import materialize


def relationship_report(
    ratings: DataFrame,
    tags: DataFrame,
    catalog: DataFrame,
    links: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Count the rows and keys that violate each referential integrity or uniqueness rule.

    Each table is aggregated to a count per id, and all rules are evaluated on these counts without a join.
    """
    counts_by_movie = _counts_by_id(
        ratings=ratings.select("movieid"),
        tags=tags.select("movieid"),
        links=links.select("movieid"),
        catalog=catalog.select("movieid"),
    )
    counts_by_document = _counts_by_id(
        links=links.select("tmdbid"), documents=documents.select("id")
    )
    movie_rules = F.array(
        _rule_metrics("rating_has_movie", "ratings", F.col("catalog") == 0),
        _rule_metrics("tag_has_movie", "tags", F.col("catalog") == 0),
        _rule_metrics("link_has_movie", "links", F.col("catalog") == 0),
        _rule_metrics("movie_has_link", "catalog", F.col("links") == 0),
    )
    document_rules = F.array(
        _rule_metrics("link_has_document", "links", F.col("documents") == 0),
        _rule_metrics("document_linked_once", "links", F.col("links") > 1),
        _rule_metrics("document_id_unique", "documents", F.col("documents") > 1),
    )
    rule_results = counts_by_movie.agg(movie_rules.alias("rules")).union(
        counts_by_document.agg(document_rules)
    )
    return rule_results.select(F.inline("rules")).withColumn(
        "passed", F.col("n_broken") == 0
    )


def _counts_by_id(**tables: DataFrame) -> DataFrame:
    tagged_ids = (
        ids.toDF("key").dropna().withColumn("table", F.lit(i))
        for i, ids in enumerate(tables.values())
    )
    count_exprs = (
        F.count_if(F.col("table") == i).alias(name) for i, name in enumerate(tables)
    )
    return reduce(DataFrame.union, tagged_ids).groupBy("key").agg(*count_exprs)


def _rule_metrics(rule_name: str, table_name: str, is_violation: Column) -> Column:
    row_count = F.col(table_name)
    return F.struct(
        F.lit(rule_name).alias("rule"),
        F.zeroifnull(F.sum(row_count)).alias("n_checked"),
        F.zeroifnull(F.sum(F.when(is_violation, row_count))).alias("n_broken"),
        F.count_if(is_violation & (row_count > 0)).alias("n_broken_keys"),
    )


def unmatched_movies(
    ratings: DataFrame, catalog: DataFrame, links: DataFrame, documents: DataFrame
) -> DataFrame:
    """List movies missing from the movie dimension, with the first applicable reason and rating and user counts."""
    document_ids = documents.select(
        F.col("id").alias("tmdbid"), F.lit(True).alias("has_document")
    ).distinct()
    link_status = skew_safe_join(
        links.withColumn("has_link", F.lit(True)), document_ids, "tmdbid", "left"
    )
    movie_status = catalog.withColumn("in_catalog", F.lit(True)).join(
        link_status, "movieid", "full"
    )
    reason = (
        F.when(F.col("in_catalog").isNull(), "no_catalog_row")
        .when(F.col("has_link").isNull(), "no_link")
        .when(F.col("tmdbid").isNull(), "blank_link")
        .when(F.col("has_document").isNull(), "no_document")
    )
    matched_ids = materialize(
        movie_status.filter(reason.isNull()).select("movieid"), "matched"
    )
    unmatched_rating_counts = (
        skew_safe_join(ratings, matched_ids, "movieid", "anti")
        .groupBy("movieid")
        .agg(
            F.count("*").alias("n_ratings"), F.count_distinct("userid").alias("n_users")
        )
    )
    return (
        movie_status.filter(reason.isNotNull())
        .join(unmatched_rating_counts, "movieid", "full")
        .select(
            "movieid", reason.alias("reason"), "title", "tmdbid", "n_ratings", "n_users"
        )
        .fillna(0, ["n_ratings", "n_users"])
    )


def relink_by_title(
    catalog: DataFrame, links: DataFrame, documents: DataFrame
) -> DataFrame:
    """Find candidate documents for movies without a valid link: same year, title edit distance at most 1.

    Title comparison is case-insensitive and ignores non-alphanumeric characters.
    """
    valid_links = skew_safe_join(
        links,
        documents.select(F.col("id").alias("tmdbid")).distinct(),
        "tmdbid",
        "semi",
    )
    title = F.col("title")
    unlinked_movies = (
        catalog.join(valid_links, "movieid", "anti")
        .select(
            "movieid",
            title_year(title).alias("block"),
            normalize_alphanumeric(title_name(title)).alias("wanted"),
        )
        .filter(F.col("block").isNotNull() & (F.col("wanted") != ""))
    )
    document_titles = (
        drop_null_keys(documents)
        .select(
            F.col("id").alias("tmdb_id"),
            F.substring("release_date", 1, len("yyyy")).alias("block"),
            normalize_alphanumeric(title).alias("known"),
        )
        .filter(F.col("known") != "")
    )
    matches = match_within_one_edit(
        unlinked_movies.select("block", "wanted"),
        document_titles.select("block", "known"),
    )
    matched_movies = skew_safe_join(unlinked_movies, matches, ["block", "wanted"])
    candidates = materialize(
        skew_safe_join(document_titles.distinct(), matched_movies, ["block", "known"])
        .groupBy("movieid", "tmdb_id")
        .agg(F.min("distance").alias("distance")),
        "proposals",
    )
    return skew_safe_join(
        candidates,
        candidates.groupBy("movieid").agg(F.count("*").alias("n_candidates")),
        "movieid",
    )


def cluster_by_external_ids(links: DataFrame) -> DataFrame:
    """Cluster movies by shared external ids, returning each movie's canonical (minimum) id and cluster size.

    Movies that share an id each get an edge to the minimum movie id, which avoids pairwise edges.
    """
    external_ids = F.array(F.col("tmdbid").cast("string"), "imdbid")
    id_mappings = links.select(
        "movieid", F.posexplode(external_ids).alias("kind", "code")
    ).filter(F.col("code") != "")
    shared_ids = (
        id_mappings.groupBy("kind", "code")
        .agg(F.min("movieid").alias("least"), F.count("*").alias("n_movies"))
        .filter(F.col("n_movies") > 1)
    )
    edges = skew_safe_join(id_mappings, shared_ids, ["kind", "code"])
    components = connected_components(edges, "movieid", "least").toDF(
        "movieid", "canonical_movieid"
    )
    cluster_sizes = components.groupBy("canonical_movieid").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered_movies = (
        links.select("movieid")
        .join(components, "movieid", "left")
        .withColumn("canonical_movieid", F.coalesce("canonical_movieid", "movieid"))
    )
    return skew_safe_join(
        clustered_movies, cluster_sizes, "canonical_movieid", "left"
    ).fillna({"cluster_size": 1})
