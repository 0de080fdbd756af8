"""The versioned map from virtual slots to shards, and its rebalancing logic."""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import from_json, lit

from flintmill.sources.folder_series import FolderSeries

_NO_SHARD = -1
_SCHEMA = "version int, shards int, owners array<int>, split_groups array<bigint>"


@dataclass(frozen=True)
class SlotMap:
    """Maps slot ``i`` to shard ``owners[i]``. ``split_groups`` holds hashes of texts too frequent for one shard.

    The number of slots is fixed, so the map stays small regardless of data volume.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    split_groups: tuple[int, ...] = ()

    @classmethod
    def blank(cls, num_slots: int) -> "SlotMap":
        """Create version 0, with all slots unassigned."""
        return cls(0, 0, (_NO_SHARD,) * num_slots)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load a saved version (the latest by default), or return ``None`` if it does not exist."""
        entries = [
            entry
            for entry in FolderSeries(folder).entries(spark)
            if version in (None, entry.number)
        ]
        if not entries:
            return None
        row = spark.read.schema(_SCHEMA).parquet(entries[-1].path).first()
        return cls(row.version, row.shards, tuple(row.owners), tuple(row.split_groups))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to the folder. Earlier versions remain readable."""
        map_struct = from_json(lit(json.dumps(asdict(self))), _SCHEMA).alias("map")
        FolderSeries(folder).write(
            spark.range(0, 1, 1, 1).select(map_struct).select("map.*"),
            self.version,
            "version",
        )

    def rebalanced(
        self, slot_bytes: Sequence[int], num_shards: int, tolerance: float
    ) -> "SlotMap":
        """Return a map balanced across ``num_shards`` with minimal data movement. The caller updates the version.

        Nothing moves while all shards are within ``tolerance`` of the target load. Otherwise overloaded shards
        release their excess slots, which are reassigned greedily, largest first, to the least-loaded shard.
        """
        if not 1 <= num_shards <= len(self.owners):
            raise ValueError(
                f"{len(self.owners)} slots can be dealt to 1 to {len(self.owners)} shards, not {num_shards}."
            )
        owners = [owner if owner < num_shards else _NO_SHARD for owner in self.owners]
        target_load = sum(slot_bytes) / num_shards
        loads = [0] * num_shards
        for owner, size in zip(owners, slot_bytes, strict=True):
            if owner != _NO_SHARD:
                loads[owner] += size
        if num_shards == self.shards and all(
            abs(load - target_load) <= tolerance * target_load for load in loads
        ):
            return self

        slots_by_size = sorted(range(len(owners)), key=lambda slot: -slot_bytes[slot])
        for slot in slots_by_size:
            if (
                owners[slot] != _NO_SHARD
                and 0 < slot_bytes[slot] <= loads[owners[slot]] - target_load
            ):
                loads[owners[slot]] -= slot_bytes[slot]
                owners[slot] = _NO_SHARD
        load_heap = sorted((load, shard) for shard, load in enumerate(loads))
        for slot in (slot for slot in slots_by_size if owners[slot] == _NO_SHARD):
            load, shard = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
            # Assign empty slots round-robin, so that future rows are distributed evenly.
            owners[slot] = shard if slot_bytes[slot] else slot % num_shards
        return replace(self, shards=num_shards, owners=tuple(owners))
