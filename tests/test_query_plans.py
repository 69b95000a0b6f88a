"""Tests for the physical plan properties that jobs depend on at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from cinelake.operators import graphs, merge
from cinelake.operators.joins import skew_safe_join
from cinelake.plans import star
from cinelake.plans.ratings import current_ratings
from cinelake.sources import response_log
from cinelake.sources.tables import read_table, read_tables
from tests.support import assert_rows, final_plan, settings, table

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which one key holds a third of the rows."""
    return spark.range(30_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )


def test_skewed_key_is_split_in_consecutive_joins_on_same_key(spark, rows):
    keys_df = rows.select("key").distinct()
    with settings(spark, LARGE_TABLE_CONFIG):
        joined_df = skew_safe_join(
            skew_safe_join(rows, keys_df, "key", "semi"),
            keys_df.filter("key > 9"),
            "key",
            "anti",
        )
        assert final_plan(joined_df).count("skew=true") == 2


def test_skewed_key_is_split_between_aggregations_on_same_key(spark, rows):
    totals_df = rows.groupBy("key").agg(F.sum("id").alias("total"))
    max_diff = F.max(F.col("total") - F.col("id"))
    with settings(spark, LARGE_TABLE_CONFIG):
        assert "skew=true" not in final_plan(
            rows.join(totals_df, "key").groupBy("key").agg(max_diff)
        )
        assert "skew=true" in final_plan(
            skew_safe_join(rows, totals_df, "key").groupBy("key").agg(max_diff)
        )


def test_current_ratings_pushes_filter_and_group_limit_below_single_shuffle(
    spark, odd_dir
):
    post_shuffle, pre_shuffle = final_plan(
        current_ratings(read_table(spark, odd_dir, "ratings"))
    ).split("Exchange")
    assert re.search("WindowGroupLimit .* Final", post_shuffle)
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle)
    assert "PushedFilters: [IsNotNull(rating)" in pre_shuffle


def test_movie_dimension_prunes_free_text_and_array_columns(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = final_plan(
            star.movies(
                *read_tables(
                    spark, odd_dir, "movie_links", "movie_docs", "movie_catalog"
                )
            )
        )
    assert not re.search("overview|keywords|reviews|Python", plan)


def test_denormalize_ratings_uses_hash_join_for_any_dimension_size(spark, odd_dir):
    tables = read_tables(
        spark, odd_dir, "ratings", "movie_links", "movie_docs", "movie_catalog"
    )
    assert "hashpartitioning" not in final_plan(star.denormalize_ratings(*tables))
    with settings(spark, LARGE_TABLE_CONFIG):
        plan = final_plan(star.denormalize_ratings(*tables))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_small_upsert_does_not_shuffle_snapshot(spark, odd_dir):
    merged_df = merge.upsert_versioned(
        *read_tables(spark, odd_dir, "movie_docs", "doc_changes"),
        ["file_day", "line_id"],
    )
    assert "hashpartitioning" not in final_plan(merged_df)


def test_export_prunes_partitions_and_parses_each_payload_once(
    spark, odd_dir, tmp_path
):
    response_log.append_to_log(read_table(spark, odd_dir, "fetch_log"), str(tmp_path))
    one_day_df = response_log.filter_successful_responses(
        response_log.read_log(spark, str(tmp_path)),
        date(2024, 3, 10),
        date(2024, 3, 11),
    )
    plan = final_plan(response_log.split_exportable(one_day_df)[0])
    assert re.search(r"PartitionFilters: \[.*>= 2024-03-10", plan)
    assert "Exchange" not in plan
    assert plan.count("from_json") == 1


def test_pagerank_iterations_do_not_sort_edges(spark):
    edges_df = spark.range(30).selectExpr(
        "id % 10 as source", "id % 7 as target", "1L as weight"
    )
    with settings(spark, LARGE_TABLE_CONFIG):
        plan = final_plan(
            graphs.pagerank(spark.range(10).toDF("node"), edges_df, 2, 0.85)
        )
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_aggregated_keywords_join_spreads_skewed_key_across_partitions(spark):
    documents_df = table(
        spark,
        "movie_docs",
        [{"id": 1, "keywords": {"keywords": [{"name": "sea"}]}}] * 400,
    ).coalesce(1)
    aggregated_df = star.with_aggregated_keywords(documents_df, chars_per_task=10_000)
    assert_rows(aggregated_df.groupBy(F.length("keywords")).count(), [(1599, 400)])
    assert max_partition_fraction(aggregated_df) < 0.35
