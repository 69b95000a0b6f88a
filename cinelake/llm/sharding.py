"""Hash sharding with a fixed number of virtual slots, in Spark SQL.

Each record is hashed to one of thousands of slots, and a small versioned map assigns each slot to
a shard. Rebalancing measures slot sizes in bytes and updates the map, so only records in reassigned
slots change shard.

Records with the same value in the `group` column share a slot. A slot larger than the mean shard
size is marked as spread in the map, and its records are salted by id across all slots instead. Null
is a regular group or id value, and rows with the same group and id are always co-located.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.columns import constant_array
from cinelake.operators.ordering import add_row_numbers
from cinelake.sources.versioned import Commit, VersionedTable


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard assignments, the skewed slots to salt (`spread`), and the hash key columns."""

    shards: tuple[int, ...]
    spread: tuple[int, ...]
    group: str
    id_column: str

    def slot(self) -> Column:
        """Return an expression for a record's virtual slot."""
        n_slots = F.lit(len(self.shards))
        group_slot = F.pmod(F.xxhash64(self.group), n_slots)
        salted_slot = F.pmod(F.xxhash64(self.group, self.id_column), n_slots)
        return (
            F.when(group_slot.isin(*self.spread), salted_slot)
            .otherwise(group_slot)
            .cast("int")
        )


def read_slot_map(map_table: VersionedTable, version: Commit | None = None) -> SlotMap:
    """Read the given version of the slot map, defaulting to the latest."""
    version = version or map_table.latest()
    slots = sorted(map_table.read(version).collect())
    spread = tuple(row.slot for row in slots if row.is_spread)
    return SlotMap(
        tuple(row.shard for row in slots),
        spread,
        version.notes["group"],
        version.notes["id_column"],
    )


def rebalance(
    records: DataFrame,
    map_table: VersionedTable,
    n_shards: int,
    size: Column,
    group: str = "doc_id",
    id_column: str = "doc_id",
    n_slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Commit and return a new slot map version that balances `records` by `size` across `n_shards`.

    The first version fixes `group`, `id_column` and `n_slots`. Later versions move slots only until shard
    sizes differ by at most `tolerance` times their mean. Null sizes count as 0, and with empty input
    slots are assigned round-robin. Only one total per slot is collected to the driver.
    """
    parent = map_table.latest()
    slot_map = (
        read_slot_map(map_table, parent)
        if parent
        else SlotMap((-1,) * n_slots, (), group, id_column)
    )
    if not 0 < n_shards <= len(slot_map.shards):
        raise ValueError(f"there must be from 1 to {len(slot_map.shards)} shards")
    sizes = _slot_sizes(records, slot_map, size)
    target_shard_size = sum(sizes) / n_shards
    if oversized := {
        slot for slot, slot_size in enumerate(sizes) if slot_size > target_shard_size
    }:
        slot_map = replace(
            slot_map, spread=tuple(sorted(oversized.union(slot_map.spread)))
        )
        sizes = _slot_sizes(records, slot_map, size)
    slot_map = replace(
        slot_map, shards=_rebalance_slots(slot_map.shards, sizes, n_shards, tolerance)
    )

    slot = F.col("id").cast("int")
    slots_df = map_table.spark.range(0, len(sizes), 1, 1).select(
        slot.alias("slot"),
        constant_array(slot_map.shards, "int")[slot].alias("shard"),
        constant_array(sizes, "long")[slot].alias("size"),
        slot.isin(*slot_map.spread).alias("is_spread"),
    )
    map_table.commit(
        slots_df,
        parent,
        notes={"group": slot_map.group, "id_column": slot_map.id_column},
    )
    return slot_map


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add virtual_slot and shard, replacing columns with those names. Does not shuffle."""
    slot = slot_map.slot()
    return records.withColumns(
        {"virtual_slot": slot, "shard": constant_array(slot_map.shards, "int")[slot]}
    )


def with_positions(
    sharded: DataFrame, slot_map: SlotMap, name: str = "position"
) -> DataFrame:
    """Add column `name`: a gapless, zero-based row number within each shard, ordered by slot, id and group hash."""
    sort_key = F.struct(
        "virtual_slot",
        F.col(slot_map.id_column).alias("id"),
        F.xxhash64(slot_map.group).alias("group"),
    )
    keyed = sharded.select(F.struct("*").alias("row"), "shard", sort_key.alias("order"))
    numbered = add_row_numbers(keyed, ["shard"], ["order"], "number")
    return numbered.select(
        F.col("row").withField(name, F.col("number") - 1).alias("row")
    ).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split across multiple tasks."""
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_sizes(records: DataFrame, slot_map: SlotMap, size: Column) -> list[int]:
    size_by_slot = dict(
        records.groupBy(slot_map.slot())
        .agg(F.sum(F.greatest(size.cast("long"), F.lit(0))))
        .collect()
    )
    return [size_by_slot.get(slot, 0) for slot in range(len(slot_map.shards))]


def _rebalance_slots(
    current: Sequence[int], sizes: Sequence[int], n_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Put unassigned slots on the least-loaded shard, largest first; then move slots to even out the load."""
    shards = [
        shard if 0 <= shard < n_shards else slot % n_shards
        for slot, shard in enumerate(current)
    ]
    shard_slots = [[] for _ in range(n_shards)]
    loads = [0] * n_shards

    def assign_slot(slot: int, shard: int) -> None:
        shards[slot] = shard
        loads[shard] += sizes[slot]
        insort(shard_slots[shard], (sizes[slot], slot))

    non_empty_slots = [slot for slot, size in enumerate(sizes) if size]
    for slot in sorted(
        non_empty_slots, key=lambda slot: (shards[slot] != current[slot], -sizes[slot])
    ):
        assign_slot(
            slot,
            current[slot] if shards[slot] == current[slot] else loads.index(min(loads)),
        )

    mean_load = sum(loads) / n_shards
    while max(loads) - min(loads) > tolerance * mean_load:
        target = loads.index(min(loads))
        donors = [
            shard
            for shard, slots in enumerate(shard_slots)
            if slots and slots[0][0] < loads[shard] - loads[target]
        ]
        if not donors:
            break
        source = max(donors, key=loads.__getitem__)
        ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
        size, slot = shard_slots[source].pop(
            max(bisect_left(shard_slots[source], (ideal_size,)) - 1, 0)
        )
        loads[source] -= size
        assign_slot(slot, target)
    return tuple(shards)
