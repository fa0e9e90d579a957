"""Sharding based on a fixed set of virtual slots.

Each record is permanently hashed to one of thousands of slots. A small versioned map assigns each slot to a
shard. Rebalancing updates the map, so only the records in reassigned slots have to be copied.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    xxhash64,
)

from footfall.files import Folder
from footfall.llm.columns import PassthroughColumns, text_or_empty

VIRTUAL_SLOTS = 8192
TOLERANCE = 0.01


def record_size() -> Column:
    """Return the UTF-8 byte length of `text`, plus one for the trailing separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def virtual_slot(n_slots: int) -> Column:
    """Return a record's slot. Hashing both id and text avoids skew from duplicate texts and null ids."""
    return pmod(xxhash64(col("doc_id").cast("long"), "text"), lit(n_slots)).cast("int")


@dataclass(frozen=True)
class SlotLoads:
    """Per-slot byte and row counts of a corpus."""

    n_bytes: tuple[int, ...]
    n_rows: tuple[int, ...]

    @classmethod
    def of(cls, docs: DataFrame, n_slots: int) -> SlotLoads:
        totals = (
            docs.groupBy(virtual_slot(n_slots))
            .agg(F.sum(record_size()), count("*"))
            .collect()
        )
        by_slot = {slot: (n_bytes, n_rows) for slot, n_bytes, n_rows in totals}
        return cls(*zip(*(by_slot.get(slot, (0, 0)) for slot in range(n_slots))))


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment."""

    version: int
    n_shards: int
    shard_of_slot: tuple[int, ...]

    @classmethod
    def balanced(cls, slot_bytes: Sequence[int], n_shards: int) -> SlotMap:
        """Create the initial version, with shards of nearly equal byte size."""
        return cls(
            1,
            n_shards,
            tuple(_assign_slots([None] * len(slot_bytes), slot_bytes, n_shards)),
        )

    def rebalanced(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float = TOLERANCE
    ) -> SlotMap:
        """Return the next version for the given slot sizes and shard count, or `self` if nothing has to change.

        Slots of removed shards are reassigned. Others move from the largest shard to the smallest, until the two
        differ by at most `tolerance` times the mean shard size or no move can reduce the gap.
        """
        assignments = _assign_slots(
            [shard if shard < n_shards else None for shard in self.shard_of_slot],
            slot_bytes,
            n_shards,
        )
        new_assignments = tuple(
            _rebalance_slots(assignments, slot_bytes, n_shards, tolerance)
        )
        unchanged = (n_shards, new_assignments) == (self.n_shards, self.shard_of_slot)
        return (
            self if unchanged else SlotMap(self.version + 1, n_shards, new_assignments)
        )

    def shard(self) -> Column:
        """Return a record's shard, even if the record was not in the corpus that this map was built from."""
        return _lookup_constant(
            self.shard_of_slot, virtual_slot(len(self.shard_of_slot))
        ).cast("int")


class SlotMapStore:
    """Stores each version of a slot map as a small JSON file. Versions are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> SlotMap | None:
        versions = [int(name.removesuffix(".json")) for name in self._folder.children()]
        return self.load(max(versions)) if versions else None

    def load(self, version: int) -> SlotMap:
        fields = json.loads(self._folder.read_text(f"{version}.json"))
        return SlotMap(version, fields["n_shards"], tuple(fields["shard_of_slot"]))

    def save(self, slot_map: SlotMap) -> None:
        self._folder.write_text(
            f"{slot_map.version}.json", json.dumps(asdict(slot_map))
        )


def assign_shards(
    docs: DataFrame, n_shards: int, store: SlotMapStore, n_slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Add `virtual_slot`, `shard`, `position` and `map_version`, balancing the shards by byte size.

    The store's latest map is rebalanced and saved as a new version if it changes. An empty store is initialized with
    a map of `n_slots`, which should be a few hundred times the maximum shard count ever needed. Positions in each
    shard are contiguous from 0 and ordered by slot, so each window partition covers only one slot's rows.

    A null text has size 1. Null ids and duplicate rows are treated like any other record, and rows with the same id
    and text get adjacent positions. Other columns pass through, unless an output column has the same name.
    """
    previous = store.latest()
    n_slots = len(previous.shard_of_slot) if previous else n_slots
    if not 1 <= n_shards <= n_slots:
        raise ValueError(
            f"The number of shards must be between 1 and the {n_slots} slots"
        )
    loads = SlotLoads.of(docs, n_slots)
    slot_map = (previous.rebalanced if previous else SlotMap.balanced)(
        loads.n_bytes, n_shards
    )
    if slot_map is not previous:
        store.save(slot_map)

    shard_row_counts = [0] * n_shards
    slot_offsets = []
    for shard, n_rows in zip(slot_map.shard_of_slot, loads.n_rows):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows

    passthrough = PassthroughColumns(docs)
    slot = col("virtual_slot")
    df = passthrough.alongside(
        virtual_slot=virtual_slot(n_slots),
        doc_id=col("doc_id"),
        text_hash=xxhash64("text"),
    )
    rank = (
        row_number().over(Window.partitionBy(slot).orderBy("doc_id", "text_hash")) - 1
    )
    output_columns = {
        "shard": _lookup_constant(slot_map.shard_of_slot, slot).cast("int"),
        "position": _lookup_constant(slot_offsets, slot) + rank,
        "map_version": lit(slot_map.version),
    }
    return passthrough.restored(
        df.withColumns(output_columns), "virtual_slot", *output_columns
    )


def moved_records(docs: DataFrame, old_map: SlotMap, new_map: SlotMap) -> DataFrame:
    """Return the records whose shard differs between two map versions, with `from_shard` and `to_shard`."""
    moves = docs.withColumns(
        {"from_shard": old_map.shard(), "to_shard": new_map.shard()}
    )
    return moves.where(col("from_shard") != col("to_shard"))


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` partitioned by shard. Many tasks can write one shard; files are ordered."""
    sorted_docs = sharded_docs.repartitionByRange(
        "shard", "position"
    ).sortWithinPartitions("shard", "position")
    sorted_docs.write.partitionBy("shard").parquet(path)


def _lookup_constant(values: Sequence[int], index: Column) -> Column:
    """Index into a constant array. It is encoded as one string because thousands of literals slow down planning."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")[index]


def _assign_slots(
    assignments: list[int | None], slot_bytes: Sequence[int], n_shards: int
) -> list[int]:
    """Assign each unassigned slot, largest first, to the least loaded shard. Empty slots are assigned round-robin."""
    loads = [0] * n_shards
    for shard, size in zip(assignments, slot_bytes):
        if shard is not None:
            loads[shard] += size
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    new_assignments = list(assignments)
    for slot in sorted(
        (slot for slot, shard in enumerate(assignments) if shard is None),
        key=lambda s: -slot_bytes[s],
    ):
        load, shard = load_heap[0]
        new_assignments[slot] = shard if slot_bytes[slot] else slot % n_shards
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
    return new_assignments


def _rebalance_slots(
    assignments: list[int], slot_bytes: Sequence[int], n_shards: int, tolerance: float
) -> list[int]:
    """Balance the shards with few slot moves. Terminates because every move lowers the sum of squared loads."""
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    for size, slot in sorted(
        (size, slot) for slot, size in enumerate(slot_bytes) if size
    ):
        slots_by_shard[assignments[slot]].append((size, slot))
    loads = [sum(size for size, _ in slots) for slots in slots_by_shard]
    new_assignments = list(assignments)
    while True:
        source_shard = loads.index(max(loads))
        target_shard = loads.index(min(loads))
        gap = loads[source_shard] - loads[target_shard]
        if (
            gap <= tolerance * sum(loads) / n_shards
            or slots_by_shard[source_shard][0][0] >= gap
        ):
            return new_assignments
        best_fit_idx = max(
            0, bisect_left(slots_by_shard[source_shard], (gap // 2 + 1, 0)) - 1
        )
        size, slot = slots_by_shard[source_shard].pop(best_fit_idx)
        insort(slots_by_shard[target_shard], (size, slot))
        loads[source_shard] -= size
        loads[target_shard] += size
        new_assignments[slot] = target_shard
