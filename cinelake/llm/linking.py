"""Cluster similar members of candidate groups without enumerating all pairs.

Each task skips pairs already known to be connected and returns a spanning forest, so n near-duplicates
cost about n comparisons and n edges, however large n is. Unconnected members of the same group
must still be compared pairwise; that work is distributed across tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm import batches
from cinelake.llm.working import prevent_broadcast, settle
from cinelake.operators.graphs import connected_components
from cinelake.operators.joins import skew_safe_join
from cinelake.storage import materialize

# One in N members is also assigned to a second block, to connect the blocks of a large group.
BLOCK_OVERLAP_RATE = 8
BATCH_BYTES = 4 << 20

# Takes a table of payloads and returns a predicate over pairs of row indices; equal left indices are adjacent.
MatcherFactory = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def find_matching_components(
    members: DataFrame, payloads: DataFrame, judge: MatcherFactory, block_weight: int
) -> DataFrame:
    """Return (node, component) for the graph of all pairs that share a group and match according to `judge`.

    `members` has (group, node, weight) and `payloads` has node, payload and any other columns `judge`
    reads. A component's id is its minimum node, which has no output row. Groups are split into blocks
    of about `block_weight`. This does not affect the result: members left outside a group's
    largest component are then compared with the whole group.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("n"), F.sum("weight").alias("total")
    )
    block_counts = group_sizes.filter(F.col("n") > 1).select(
        "group", F.ceil(F.col("total") / block_weight).alias("blocks")
    )
    # Spark estimates the size of exploded rows from their source table, and would broadcast them all via the driver.
    members = settle(
        skew_safe_join(members, prevent_broadcast(block_counts), "group"), "members"
    )
    components = connected_components(
        _spanning_links(_assign_blocks(members), payloads, judge), "node", "component"
    )
    multi_block_df = members.filter(F.col("blocks") > 1)
    if multi_block_df.isEmpty():
        return components
    edges = materialize(
        _spanning_links(
            _build_unmatched_tiles(multi_block_df, components, block_weight),
            payloads,
            judge,
        ),
        "links",
    )
    return (
        components
        if edges.isEmpty()
        else connected_components(components.union(edges), "node", "component")
    )


def _draw(choices: Column | int, seed: int) -> Column:
    return F.pmod(F.xxhash64("group", "node", F.lit(seed)), F.lit(choices))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to a primary block, and a sample of members to a secondary block as well."""
    primary_block = _draw(F.col("blocks"), 0)
    secondary_block = F.when(
        _draw(BLOCK_OVERLAP_RATE, 1) == 0, _draw(F.col("blocks"), 2)
    ).otherwise(primary_block)
    assigned_df = members.withColumn(
        "block", F.explode(F.array_distinct(F.array(primary_block, secondary_block)))
    )
    tile = F.xxhash64("group", "block").alias("tile")
    return assigned_df.select(
        tile, "node", F.col("node").alias("known"), F.lit(False).alias("in_main")
    )


def _build_unmatched_tiles(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Build two-block tiles that pair each member outside the largest component with the rest of its group."""
    labelled_df = members.join(prevent_broadcast(components), "node", "left")
    labelled_df = labelled_df.withColumn("known", F.coalesce("component", "node"))
    component_weights = labelled_df.groupBy("group", "known").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "known"))["known"].alias("main"),
        F.ceil(F.max("weight") / block_weight).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "stray_blocks"
        ),
    )
    unmatched_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    in_main = F.col("known") == F.col("main")
    block_pairs = skew_safe_join(
        labelled_df,
        prevent_broadcast(group_stats.filter(unmatched_blocks > 0)),
        "group",
    ).select(
        "*",
        F.when(in_main, unmatched_blocks + _draw(main_blocks, 0))
        .otherwise(_draw(unmatched_blocks, 0))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(in_main, unmatched_blocks).otherwise(
                    unmatched_blocks + main_blocks
                )
                - 1,
            )
        ).alias("other"),
    )
    tile = F.xxhash64(
        "group", F.least("block", "other"), F.greatest("block", "other")
    ).alias("tile")
    return block_pairs.filter(F.col("block") != F.col("other")).select(
        tile, "node", "known", in_main.alias("in_main")
    )


def _spanning_links(
    tiles: DataFrame, payloads: DataFrame, judge: MatcherFactory
) -> DataFrame:
    joined_df = tiles.join(prevent_broadcast(payloads), "node")
    joined_df = joined_df.repartition("tile").sortWithinPartitions(
        "tile", "in_main", "node"
    )
    return joined_df.mapInArrow(
        partial(_link_tiles, judge=judge), "node long, component long"
    )


@batches.frees_memory
def _link_tiles(
    rows: Iterable[pa.RecordBatch], judge: MatcherFactory
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into complete tiles and yield their spanning forests, batching small tiles together."""
    buffer = []
    for batch in batches.split_batches(rows, "payload", BATCH_BYTES):
        last_tile_start = batches.run_offsets(batch["tile"].to_numpy())[-2]
        if last_tile_start or (buffer and buffer[-1]["tile"][-1] != batch["tile"][0]):
            yield _spanning_forest(
                pa.Table.from_batches([*buffer, batch[:last_tile_start]]), judge
            )
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield _spanning_forest(pa.Table.from_batches(buffer), judge)


def _spanning_forest(table: pa.Table, judge: MatcherFactory) -> pa.RecordBatch:
    """Run vectorised union-find: repeatedly compare each tile's first row to rows not connected to it, then drop it."""
    matcher = judge(table)
    tile_ids = table["tile"].to_numpy()
    component_ids = table["known"].to_numpy()
    initial_labels = batches.factorize(
        batches.factorize(tile_ids).astype(np.int64) * len(tile_ids)
        + batches.factorize(component_ids)
    )
    parents = np.arange(len(tile_ids))
    active_rows = np.arange(len(tile_ids))
    labels = initial_labels
    while len(active_rows):
        offsets = batches.run_offsets(tile_ids[active_rows])
        pivots = np.repeat(offsets[:-1], np.diff(offsets))
        candidates = np.flatnonzero(labels != labels[pivots])
        matches = candidates[
            matcher(active_rows[pivots[candidates]], active_rows[candidates])
        ]
        parents[labels[matches]] = labels[pivots[matches]]
        labels = parents[labels]
        active_mask = np.repeat(
            np.logical_or.reduceat(labels != labels[pivots], offsets[:-1]),
            np.diff(offsets),
        )
        active_mask[offsets[:-1]] = False
        active_rows = active_rows[active_mask]
        labels = labels[active_mask]

    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    roots = parents[initial_labels]
    min_ids = np.full(len(tile_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, roots, component_ids)
    changed_mask = component_ids != min_ids[roots]
    return pa.record_batch(
        {"node": component_ids[changed_mask], "component": min_ids[roots][changed_mask]}
    )
