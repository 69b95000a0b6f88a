"""Compare operators with brute-force results, using limits small enough to exercise every partitioning path."""

from __future__ import annotations

import math
import tracemalloc
from itertools import accumulate, combinations, product
from random import Random
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake.operators import graphs, ordering, set_similarity
from cinelake.operators.joins import skew_safe_join
from cinelake.operators.near_text import match_within_one_edit
from tests.support import assert_rows, settings


@pytest.fixture
def many_ranges(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def groups():
    """Return distinct values by key, skewed so that one key holds most of them."""
    rng = Random(0)
    return {
        key: sorted(rng.sample(range(1000), size))
        for key, size in enumerate([1, 2, 200, 3, 30])
    }


def make_grouped_df(spark, groups, schema="key long, value long"):
    return spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values], schema
    )


def test_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_safe_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), "id"
        )


def test_running_total_across_range_partitions(spark, many_ranges, groups):
    totals_df = ordering.running_total(
        make_grouped_df(spark, groups), ["key"], ["value"], F.col("value"), "total"
    )
    assert_rows(
        totals_df,
        [
            (key, *entry)
            for key, values in groups.items()
            for entry in zip(values, accumulate(values))
        ],
    )


def test_consecutive_pairs_across_range_partitions(spark, many_ranges, groups):
    pairs_df = ordering.consecutive_pairs(
        make_grouped_df(spark, groups), ["key"], ["value"], "value"
    )
    assert_rows(
        pairs_df,
        [
            (key, *pair)
            for key, values in groups.items()
            for pair in zip(values, values[1:])
        ],
    )


def test_median_of_odd_and_even_sized_groups_with_duplicates(
    spark, many_ranges, groups
):
    groups = {key: [value // 20 for value in values] for key, values in groups.items()}
    medians_df = ordering.exact_median(
        make_grouped_df(spark, groups), ["key"], "value", "median"
    )
    assert_rows(
        medians_df, [(key, float(median(values))) for key, values in groups.items()]
    )


def test_asof_join_across_range_partitions(spark, many_ranges, groups):
    events = [(2, 100, "b"), (2, 100, "a"), (2, 900, "c"), (4, groups[4][5], "d")]
    expected = [
        (
            key,
            ts,
            max(
                (
                    note
                    for event_key, event_ts, note in events
                    if event_key == key and event_ts <= ts
                ),
                default=None,
            ),
        )
        for key, timestamps in groups.items()
        for ts in timestamps
    ]
    events_df = spark.createDataFrame(
        [*events, (2, None, "timeless")], "key long, value long, note string"
    )
    joined_df = ordering.asof_join(
        make_grouped_df(spark, groups | {5: [None]}),
        events_df,
        ["key"],
        "value",
        ["note"],
        "last",
    )
    assert_rows(
        joined_df.select("key", "value", "last.note"), [*expected, (5, None, None)]
    )


def test_long_ranges_are_exploded_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_EXPLODE", 3)
    exploded_df = ordering.explode_range(spark.range(8), F.col("id"), "step")
    assert_rows(
        exploded_df, [(count, step + 1) for count in range(8) for step in range(count)]
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert_rows(
        components_df,
        [(node, 0) for node in range(1, 200)]
        + [(node, 500) for node in [*range(501, 600), 999]],
    )


def test_bipartite_core_iteratively_prunes_low_degree_nodes(spark):
    core_edges = list(product([1, 2], [1, 2]))
    tail_edges = [(2, 3), (3, 3), (3, 4), (4, 4)]
    core_df = graphs.bipartite_core(
        spark.createDataFrame(core_edges * 2 + tail_edges, "user long, movie long"), 2
    )
    assert_rows(core_df, list(product(["movie", "user"], [1, 2], [2])))


def test_pagerank_redistributes_dangling_node_scores(spark):
    transition_matrix = np.array(
        [[0, 0.75, 0.25, 0], [0, 0, 1, 0], [0.25] * 4, [0.25] * 4]
    )
    scores = np.full(4, 0.25)
    for _ in range(3):
        scores = 0.2 / 4 + 0.8 * scores @ transition_matrix
    edges_df = spark.createDataFrame(
        [(0, 1, 3), (0, 2, 1), (1, 2, 5)], "source long, target long, weight long"
    )
    assert_rows(
        graphs.pagerank(spark.range(4).toDF("node"), edges_df, 3, 0.8),
        list(enumerate(scores.tolist())),
    )


@pytest.fixture
def baskets():
    """Return weighted items by basket. A few items appear in most baskets, and one basket contains every item."""
    rng = Random(0)
    contents = [
        [item for item in range(30) if rng.random() < 2 / (item + 2)]
        for _ in range(150)
    ] + [range(400)]
    return [{item: float(rng.randint(1, 5)) for item in items} for items in contents]


def make_basket_df(spark, baskets):
    rows = [
        (basket, *entry)
        for basket, weights in enumerate(baskets)
        for entry in weights.items()
    ]
    return spark.createDataFrame(rows, "basket long, item long, weight double")


def l2_norm(weights):
    return math.hypot(*weights.values())


SLICES = st.lists(st.integers(0, 5), min_size=1, unique=True).map(sorted)


def test_similar_sets_finds_all_pairs_across_set_sizes(spark, monkeypatch):
    monkeypatch.setattr(set_similarity, "SETS_PER_LANE", 10)
    rng = Random(0)
    sets = {}
    for size in (3, 5, 10, 31, 33, 70, 300):
        original = rng.sample(range(400), size)
        for _ in range(25):
            n_changes = rng.randint(0, size // 3)
            variant = {
                0,
                *rng.sample(original, size - n_changes),
                *rng.sample(range(400), n_changes),
            }
            sets[len(sets)] = variant
    canonical_ids = {
        owner: min(other for other in sets if sets[other] == items)
        for owner, items in sets.items()
    }
    expected = {
        (
            *sorted([canonical_ids[owner_a], canonical_ids[owner_b]]),
            len(a & b),
            len(a & b) / len(a | b),
        )
        for (owner_a, a), (owner_b, b) in combinations(sets.items(), 2)
        if len(a & b) * 5 >= len(a | b) * 3
    }
    owners_df, pairs_df = set_similarity.find_similar_sets(
        make_grouped_df(spark, sets, "owner long, item long"), 0.6
    )
    assert_rows(owners_df, list(canonical_ids.items()))
    assert_rows(
        pairs_df.select(
            F.least("set_a", "set_b"),
            F.greatest("set_a", "set_b"),
            "n_shared",
            "jaccard",
        ),
        expected,
    )


def test_finds_all_matches_within_one_edit(spark):
    originals = ["a", "ab", "abcdefgh", "ёbcdefghi", "abcdefghijklmnopq🎬s"]
    variants = {
        word[:pos] + inserted + word[pos + n_deleted :]
        for word in originals
        for pos in range(len(word) + 1)
        for inserted, n_deleted in product(["", "z", "zz"], [0, 1])
    }
    query_df, reference_df = (
        make_grouped_df(spark, {1: words}, "block long, text string")
        for words in (variants, originals)
    )
    distances = (
        (1, source, target, edit_distance(source, target))
        for source, target in product(variants, originals)
    )
    assert_rows(
        match_within_one_edit(query_df, reference_df),
        [row for row in distances if row[3] <= 1],
    )


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]
