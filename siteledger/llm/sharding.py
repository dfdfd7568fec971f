"""Split a corpus into shards of near-equal size using fixed virtual slots.

Each document always hashes to the same one of thousands of slots. A small, versioned map assigns
slots to shards. Rebalancing updates that map, so only documents in reassigned slots have to move.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.llm.frames import text_or_empty
from siteledger.sources.files import read_json, write_json
from siteledger.sources.tables import literal_rows


class SlotLoad(NamedTuple):
    rows: int = 0
    size: int = 0


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment."""

    version: int
    n_shards: int
    shard_of_slot: list[int]

    def moves_since(self, previous: SlotMap) -> dict[int, tuple[int, int]]:
        """Return ``{slot: (old_shard, new_shard)}`` for slots reassigned since ``previous``."""
        pairs = enumerate(zip(previous.shard_of_slot, self.shard_of_slot, strict=True))
        return {slot: (old, new) for slot, (old, new) in pairs if old != new}


class SlotMapStore:
    """Stores each version of a slot map as a small JSON file, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def load(self, version: int) -> SlotMap | None:
        record = read_json(self.spark, self._path(version))
        return record and SlotMap(**record)

    def latest(self) -> SlotMap | None:
        latest_map = None
        while next_map := self.load(latest_map.version + 1 if latest_map else 1):
            latest_map = next_map
        return latest_map

    def rebalance(
        self, sizes: Sequence[int], n_shards: int, tolerance: float
    ) -> SlotMap:
        """Rebalance the map for the given slot sizes, saving a new version only if it changes."""
        current = self.latest()
        if current and len(current.shard_of_slot) != len(sizes):
            raise ValueError(
                f"this map has {len(current.shard_of_slot)} slots, which is fixed"
            )
        assignment = assign_slots_to_shards(
            sizes, n_shards, current and current.shard_of_slot, tolerance
        )
        if current and (current.n_shards, current.shard_of_slot) == (
            n_shards,
            assignment,
        ):
            return current
        updated = SlotMap(current.version + 1 if current else 1, n_shards, assignment)
        write_json(self.spark, self._path(updated.version), asdict(updated))
        return updated

    def _path(self, version: int) -> str:
        return f"{self.folder}/slot-map-{version:06d}.json"


def document_size_bytes() -> Column:
    """Return a document's size in bytes: its UTF-8 text, if any, plus a separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def shard_documents(
    docs: DataFrame,
    map_folder: str,
    n_shards: int,
    n_slots: int = 4096,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, zero-based ``position`` within the shard and ``map_version``.

    Creates the map in ``map_folder``, or updates it if ``n_shards`` has changed or two shards differ
    by more than ``tolerance`` times the mean size. Only per-slot row and byte counts are collected.

    Slots are assigned by hashing the id, so duplicate texts spread across shards. Rows with a null id
    are hashed by text, and duplicate rows get consecutive positions. Null text is sized as empty.
    Documents are never split, regardless of length. Empty input yields no rows and a uniform map.
    Input columns are preserved unless an output column has the same name.
    """
    if not 0 < n_shards <= n_slots:
        raise ValueError("there must be at least one shard, and a slot for every shard")
    id_hash = F.when(
        F.col("doc_id").isNotNull(), F.xxhash64(F.col("doc_id").cast("string"))
    )
    slot = F.pmod(F.coalesce(id_hash, F.xxhash64("text")), F.lit(n_slots)).cast("int")
    docs_with_slot = docs.withColumn("virtual_slot", slot)

    loads = [SlotLoad()] * n_slots
    slot_totals = docs_with_slot.groupBy("virtual_slot").agg(
        F.count("*"), F.sum(document_size_bytes())
    )
    for slot_id, n_rows, size in slot_totals.collect():
        loads[slot_id] = SlotLoad(n_rows, size)
    store = SlotMapStore(docs.sparkSession, map_folder)
    slot_map = store.rebalance([load.size for load in loads], n_shards, tolerance)

    placement = _slot_placements(slot_map, loads)[F.col("virtual_slot")]
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id"))
    return docs_with_slot.withColumns(
        {
            "shard": placement["shard"],
            "position": placement["first"] + rank - 1,
            "map_version": F.lit(slot_map.version),
        }
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, then by virtual slot.

    A slot that is later reassigned can then be moved as a whole directory.
    """
    repartitioned = sharded_docs.repartition("virtual_slot")
    sorted_docs = repartitioned.sortWithinPartitions(
        "shard", "virtual_slot", "position"
    )
    sorted_docs.write.partitionBy("shard", "virtual_slot").parquet(path)


def _slot_placements(slot_map: SlotMap, loads: Sequence[SlotLoad]) -> Column:
    """Build an array of each slot's shard and starting row offset within that shard."""
    offsets = [0] * slot_map.n_shards
    placements = []
    for shard, load in zip(slot_map.shard_of_slot, loads, strict=True):
        placements.append((shard, offsets[shard]))
        offsets[shard] += load.rows
    return literal_rows(placements, {"shard": "int", "first": "bigint"})


def assign_slots_to_shards(
    sizes: Sequence[int],
    n_shards: int,
    previous: Sequence[int] | None,
    tolerance: float,
) -> list[int]:
    """Assign each slot to a shard, keeping its ``previous`` assignment where the balance allows."""
    shard_slots: list[set[int]] = [set() for _ in range(n_shards)]
    unassigned = []
    for slot, size in enumerate(sizes):
        if previous and previous[slot] < n_shards:
            shard_slots[previous[slot]].add(slot)
        elif size:
            unassigned.append(slot)
        else:
            shard_slots[slot % n_shards].add(slot)

    shard_heap = sorted(
        (sum(sizes[s] for s in slots), i) for i, slots in enumerate(shard_slots)
    )
    for slot in sorted(unassigned, key=lambda slot: -sizes[slot]):
        shard_size, shard = shard_heap[0]
        shard_slots[shard].add(slot)
        heapq.heapreplace(shard_heap, (shard_size + sizes[slot], shard))

    _rebalance_shards(shard_slots, sizes, allowed_gap=tolerance * sum(sizes) / n_shards)
    shard_of_slot = {
        slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
    }
    return [shard_of_slot[slot] for slot in range(len(sizes))]


def _rebalance_shards(
    shard_slots: list[set[int]], sizes: Sequence[int], allowed_gap: float
) -> None:
    """Repeatedly move the slot that best closes the size gap from the largest shard to the smallest."""
    shard_sizes = [sum(sizes[slot] for slot in slots) for slots in shard_slots]
    donors = set(range(len(shard_slots)))
    while donors:
        source, target = max(donors, key=shard_sizes.__getitem__), shard_sizes.index(
            min(shard_sizes)
        )
        gap = shard_sizes[source] - shard_sizes[target]
        if gap <= allowed_gap:
            return
        candidates = [slot for slot in shard_slots[source] if 0 < sizes[slot] < gap]
        if not candidates:
            donors.remove(source)
            continue
        best_slot = min(candidates, key=lambda slot: (abs(gap - 2 * sizes[slot]), slot))
        shard_slots[source].remove(best_slot)
        shard_slots[target].add(best_slot)
        shard_sizes[source] -= sizes[best_slot]
        shard_sizes[target] += sizes[best_slot]
