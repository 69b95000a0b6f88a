"""Tests for MinHash near-duplicate detection against a brute-force reference."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinelake.llm import linking, minhash
from cinelake.llm.minhash import MinHashConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_df,
    near_duplicate_clusters,
    random_text,
    shingles,
)
from tests.support import assert_rows, final_plan


def assert_matches_brute_force(spark, texts, method):
    cluster_ids = near_duplicate_clusters(texts, method.shingle_words)
    shingle_counts = [len(shingles(text, method.shingle_words)) for text in texts]
    actual_df = minhash.find_near_duplicates(
        make_df(spark, list(enumerate(texts))), method
    )
    assert_rows(
        actual_df,
        [
            (i, shingle_counts[i], cluster_ids[i], i == cluster_ids[i])
            for i in range(len(texts))
        ],
    )


def test_handles_transitive_matches_threshold_boundary_and_edge_cases(spark):
    tokens = random_text(1, 200).split()
    overlapping_texts = [
        " ".join(tokens[start : start + 100])
        for start in (40, 0, 80, 20, 60, 10, 30, 50, 70)
    ]
    at_threshold = [random_text(2, 101), random_text(2, 81)]
    below_threshold = [random_text(3, 101), random_text(3, 80)]
    cases = [
        "ONE",
        "one one",
        "Äpfel",
        "äpfel",
        random_text(4, 70_000),
        replace_random_words(random_text(4, 70_000), 0, 900),
    ]
    texts = (
        overlapping_texts + at_threshold + below_threshold + cases + EDGE_CASE_TEXTS * 2
    )
    assert near_duplicate_clusters(texts, 2)[:13] == [0] * 9 + [9, 9, 11, 12]
    assert_matches_brute_force(spark, texts, MinHashConfig(shingle_words=2))


def test_splitting_large_groups_into_blocks_preserves_near_threshold_matches(spark):
    texts = [
        replace_random_words(random_text(seed % 2, 200), seed, 1 + seed % 7)
        for seed in range(200)
    ] + [random_text(9, 30)] * 100
    assert 10 < len(set(near_duplicate_clusters(texts, 5))) < 190
    assert_matches_brute_force(spark, texts, MinHashConfig(block_rows=16))


def test_finds_sparse_matches_within_one_candidate_group(spark):
    def make_remainder_matcher(table):
        remainders = table["node"].to_numpy() % 50
        return lambda left, right: remainders[left] == remainders[right]

    nodes_df = spark.range(70).toDF("node")
    members_df = nodes_df.withColumns({"group": F.lit(1), "weight": F.lit(1)})
    components_df = linking.find_matching_components(
        members_df,
        nodes_df.withColumn("payload", F.lit("")),
        make_remainder_matcher,
        block_weight=6,
    )
    assert_rows(components_df, [(node + 50, node) for node in range(20)])


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_similarity_estimate_corrects_for_hash_collisions(bits):
    config = MinHashConfig(bits=bits)

    def compute_signatures(seeds, n_words):
        shingle_sets = minhash.shingle_sets(
            pa.array([random_text(seed, n_words) for seed in seeds]), 1
        )
        return config.pack(
            minhash.compute_minhashes(*shingle_sets, config.permutations)
        )

    full_text_signatures = compute_signatures(range(300), 50)
    assert full_text_signatures[0].nbytes == 32 * bits
    assert config.estimate(
        full_text_signatures, compute_signatures(range(300, 600), 50)
    ).mean() == pytest.approx(0, abs=0.015)
    threshold_estimates = config.estimate(
        full_text_signatures, compute_signatures(range(300), 40)
    )
    assert threshold_estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert threshold_estimates.min() > config.least_estimate()


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text_a = random_text(1, 80)
    text_b = random_text(2, 80)
    rows = [(5, text_a, 1)] * 2 + [
        (None, text_a, 2),
        (5, text_b, 3),
        (6, text_b + " more", 4),
        (None, "alone", 5),
    ]
    docs_df = make_df(
        spark, [*rows, (7, None, None)], "doc_id long, text string, kept int"
    )
    assert_rows(
        minhash.drop_near_duplicates(docs_df),
        [rows[0], rows[3], rows[5], (7, None, None)],
    )


def test_deduplicates_map_side_and_shuffles_text_once(spark):
    rows = [(None, random_text(1, 80)), (2, random_text(2, 80))]
    deduped_df = minhash.drop_near_duplicates(make_df(spark, rows[:1] * 500 + rows))
    _, texts_plan, keys_plan = final_plan(deduped_df).split("Exchange hashpartitioning")
    assert (
        re.search("WindowGroupLimit .* Partial", texts_plan)
        and "text#" not in keys_plan
    )
    assert_rows(deduped_df, rows)


def test_handles_empty_input(spark):
    assert minhash.find_near_duplicates(make_df(spark, [])).isEmpty()


def test_band_keys_and_other_per_document_tables_are_never_broadcast(
    spark, monkeypatch
):
    plans, original_settle = {}, linking.settle

    def record_plan(df, label):
        plans[label] = (
            plans.get(label, "") + df._jdf.queryExecution().executedPlan().toString()
        )
        return original_settle(df, label)

    for module in (linking, minhash):
        monkeypatch.setattr(module, "settle", record_plan)
    assert_matches_brute_force(
        spark,
        [random_text(1, 80), random_text(1, 80) + " more", random_text(2, 80)],
        MinHashConfig(),
    )
    assert {"members", "texts", "classes"} <= plans.keys()
    assert not [label for label, plan in plans.items() if "Broadcast" in plan]
