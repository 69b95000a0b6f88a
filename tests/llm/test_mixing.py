"""Tests for source mixing: hand-computed target sizes and pivotal rounding guarantees."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelake.llm import mixing
from tests.llm.corpus import make_df, uses_python_workers
from tests.support import assert_rows, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, source string, size long"


def build_mixing_plan(docs_df, weights, **options):
    sources = mixing.assign_weights_round_robin(
        mixing.measure_sources(docs_df, F.col("size")), weights
    )
    return mixing.plan_copies(
        docs_df, mixing.compute_target_sizes(sources, **options), F.col("size")
    )


def test_redistributes_excess_from_capped_sources(spark):
    rows = [(1, "B", 10), (2, "a", 70), (3, "é", 420), (4, None, 500)]
    plan_df = build_mixing_plan(make_df(spark, rows, DOCUMENT_SCHEMA), (5, 2, 1))
    expected = [(1, 30.0, 3), (2, 210.0, 3), (3, 760 / 6, 0), (4, 3800 / 6, 1)]
    assert_rows(plan_df.select("row.doc_id", "target", "copies"), expected)


def test_deep_tree_is_deterministic_and_meets_targets_within_half_a_document(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    docs_df = spark.range(3000).selectExpr(
        "id doc_id", "string(least(id % 6, 3)) source", "1 + id * id % 97 size"
    )
    plan_df = build_mixing_plan(docs_df, (5, 2, 1))
    assert not uses_python_workers(plan_df)
    totals_df = plan_df.groupBy("row.source", "target").agg(
        F.sum(F.col("size") * F.col("copies")), F.max("size")
    )
    assert all(
        abs(sampled_size - target) <= max_size / 2
        for _, target, sampled_size, max_size in totals_df.collect()
    )
    assert plan_df.filter("abs(copies - target / source_size) >= 1").isEmpty()
    rerun_df = build_mixing_plan(docs_df.repartition(5), (5, 2, 1))
    assert collect_sorted_rows(
        rerun_df.select("row.doc_id", "copies")
    ) == collect_sorted_rows(plan_df.select("row.doc_id", "copies"))


def test_sampling_rate_is_independent_of_document_size(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id as doc_id", "'all' as source", "if(id % 2 = 0, 3, 50) as size"
    )
    sampling_rates = (
        build_mixing_plan(docs_df, (1,), share=0.3)
        .groupBy("size")
        .agg(F.avg("copies"))
        .collect()
    )
    assert [rate for _, rate in sampling_rates] == pytest.approx([0.3, 0.3], abs=0.03)


def test_rows_with_duplicate_ids_are_sampled_individually(spark):
    id_expr = "case id % 3 when 0 then id when 1 then -1 end doc_id"
    size_expr = "if(id % 3 = 1, 10, 1 + id % 20) size"
    docs_df = spark.range(900).selectExpr(id_expr, "'all' source", size_expr)
    mixed_df = mixing.explode_copies(build_mixing_plan(docs_df, (1,), share=1.5))
    sampled_rows = collect_sorted_rows(mixed_df)
    assert (
        abs(
            sum(size for *_, size in sampled_rows)
            - 1.5 * sum(size for *_, size in collect_sorted_rows(docs_df))
        )
        <= 10
    )
    assert sampled_rows.count((-1, "all", 10)) == pytest.approx(450, abs=40)
    assert_rows(
        mixing.explode_copies(
            build_mixing_plan(docs_df.repartition(5), (1,), share=1.5)
        ),
        sampled_rows,
    )


def test_handles_duplicate_rows_nulls_and_column_name_collisions(spark):
    rows = [(1, "a", 4, "x")] * 2 + [
        (None, None, 2, None),
        (2, "a", None, "x"),
        (3, "silent", 0, "x"),
    ]
    plan_df = build_mixing_plan(
        make_df(spark, rows, f"{DOCUMENT_SCHEMA}, copies string"),
        (1,),
        share=9.0,
        max_repeats=2,
    )
    assert_rows(mixing.explode_copies(plan_df), rows[:3] * 2)


def test_handles_empty_input(spark):
    assert mixing.explode_copies(
        build_mixing_plan(make_df(spark, [], DOCUMENT_SCHEMA), (1,))
    ).isEmpty()
