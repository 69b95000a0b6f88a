"""Tests for virtual-slot sharding: shard balance, row positions and slot map updates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelake.llm import sharding
from cinelake.sources.versioned import VersionedTable
from tests.llm.corpus import make_df, uses_python_workers
from tests.support import assert_rows


@pytest.fixture
def maps(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "maps"))


def assert_balanced(sharded_df, n_shards):
    shard_sizes = dict(sharded_df.groupBy("shard").sum("size").collect())
    assert sorted(shard_sizes) == list(range(n_shards))
    assert max(shard_sizes.values()) <= 1.02 * min(shard_sizes.values())


def test_resharding_minimizes_data_movement(spark, maps):
    records_df = spark.range(20_000).selectExpr(
        "id as doc_id", "1 + id * id % 997 as size"
    )
    eight_shard_map = sharding.rebalance(records_df, maps, 8, F.col("size"))
    first_version = maps.latest()
    assert sharding.rebalance(records_df, maps, 8, F.col("size")) == eight_shard_map
    initial_df = sharding.assign_shards(records_df, eight_shard_map).withColumnRenamed(
        "shard", "before"
    )
    scaled_out_df = sharding.assign_shards(
        initial_df, sharding.rebalance(records_df, maps, 9, F.col("size"))
    )
    assert_balanced(scaled_out_df, 9)
    assert scaled_out_df.filter("shard != before and shard != 8").isEmpty()
    five_shard_map = sharding.rebalance(records_df, maps, 5, F.col("size"))
    scaled_in_df = sharding.assign_shards(
        scaled_out_df.withColumn("before", F.col("shard")), five_shard_map
    )
    assert_balanced(scaled_in_df, 5)
    assert scaled_in_df.filter("shard != before and before < 5").isEmpty()
    assert (
        maps.latest().number == 4
        and sharding.read_slot_map(maps, first_version) == eight_shard_map
    )


def test_groups_are_colocated_unless_larger_than_a_shard(spark, maps):
    records_df = spark.range(9000).selectExpr(
        "id as doc_id", "if(id < 3000, 'hot', string(id % 500)) text", "10 size"
    )
    slot_map = sharding.rebalance(records_df, maps, 8, F.col("size"), group="text")
    sharded_df = sharding.with_positions(
        sharding.assign_shards(records_df, slot_map), slot_map
    )
    assert not uses_python_workers(sharded_df)
    assert_balanced(sharded_df, 8)
    assert_rows(
        sharded_df.groupBy("text")
        .agg(F.count_distinct("shard").alias("n"))
        .filter("n > 1"),
        [("hot", 8)],
    )
    for _, positions in (
        sharded_df.groupBy("shard").agg(F.collect_list("position")).collect()
    ):
        assert sorted(positions) == list(range(len(positions)))


def test_write_shards_handles_duplicate_rows_nulls_and_column_name_collisions(
    spark, maps, tmp_path
):
    rows = [(1, 5), (1, 5), (None, 5), (2, None), (3, 10**12)]
    records_df = make_df(spark, rows, "doc_id long, size long").withColumns(
        {"shard": F.lit("x"), "order": F.lit("y")}
    )
    slot_map = sharding.rebalance(records_df, maps, 3, F.col("size"))
    sharded_df = sharding.with_positions(
        sharding.assign_shards(records_df, slot_map), slot_map
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(
        stored_df.select("doc_id", "size", "order"), [(*row, "y") for row in rows]
    )
    assert stored_df.filter("shard between 0 and 2").select(
        "shard", "position"
    ).distinct().count() == len(rows)


def test_assigns_slots_round_robin_for_empty_input(spark, maps):
    empty_df = make_df(spark, [])
    slot_map = sharding.rebalance(empty_df, maps, 2, F.length("text"), n_slots=4)
    assert slot_map.shards == (0, 1, 0, 1)
    assert sharding.with_positions(
        sharding.assign_shards(empty_df, slot_map), slot_map
    ).isEmpty()
