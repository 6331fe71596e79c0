"""Size-balanced sharding using a fixed set of virtual slots.

Each record key always hashes to the same one of a few thousand slots. Only the slot-to-shard map
changes, so rebalancing moves a few whole slots and leaves all other records in place.
Every version of the map is retained. Records are processed with built-in Spark functions only;
planning uses one aggregated row per slot.
"""

import heapq
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, posexplode, xxhash64

from tabflow.functions.names import ColumnNames, as_list, column
from tabflow.llm.frames import integers, temp_column_name
from tabflow.llm.ranks import rank_in_groups
from tabflow.runtime.storage import exists, list_folder

N_SLOTS = 4096
_UNASSIGNED = -1


class SlotLoads(NamedTuple):
    """Byte and row counts per slot."""

    n_bytes: list[int]
    n_rows: list[int]


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping."""

    version: int
    n_shards: int
    shard_of: tuple[int, ...]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version under ``folder``. Existing versions are never overwritten."""
        entries = posexplode(integers(self.shard_of)).alias("virtual_slot", "shard")
        map_df = spark.range(1, numPartitions=1).select(
            entries, lit(self.n_shards).alias("n_shards")
        )
        map_df.write.parquet(f"{folder}/version={self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load the given version, defaulting to the latest committed one. Return None if not found."""
        for candidate in (
            [version] if version else reversed(_list_versions(spark, folder))
        ):
            if exists(spark, f"{folder}/version={candidate}/_SUCCESS"):
                entries = sorted(
                    spark.read.parquet(f"{folder}/version={candidate}").collect()
                )
                return cls(
                    candidate,
                    entries[0].n_shards,
                    tuple(entry.shard for entry in entries),
                )
        return None

    def moves_since(self, previous: "SlotMap") -> dict[int, tuple[int, int]]:
        """Return the old and new shard of each slot reassigned since ``previous``."""
        pairs = enumerate(zip(previous.shard_of, self.shard_of, strict=True))
        return {slot: (old, new) for slot, (old, new) in pairs if old != new}


def shard_records(
    df: DataFrame,
    key: ColumnNames,
    size: Column,
    map_folder: str,
    n_shards: int,
    n_slots: int = N_SLOTS,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add each record's ``virtual_slot``, ``shard`` and gapless ``position`` within that shard.

    The latest map in ``map_folder`` is rebalanced by record size and saved as a new version
    if it changed. The first version fixes the number of slots.

    No rows are dropped. Null keys are hashed like any other key and null sizes count as 0. Rows with equal
    keys share a slot, so shards are balanced only if the key is unique. Positions within a slot are consecutive
    and assigned in parallel: only rows with the same key and size must be processed by the same task.
    A map is saved even for empty input. Existing columns with the output column names are overwritten.
    """
    spark = df.sparkSession
    keys = [column(name) for name in as_list(key)]
    latest_map = SlotMap.load(spark, map_folder)
    old_assignments = latest_map.shard_of if latest_map else (_UNASSIGNED,) * n_slots
    slot = pmod(xxhash64(*keys), lit(len(old_assignments))).cast("int")
    loads = compute_slot_loads(df, slot, size, len(old_assignments))
    assignments = rebalance(old_assignments, loads.n_bytes, n_shards, tolerance)
    if assignments != old_assignments or latest_map.n_shards != n_shards:
        version = max(_list_versions(spark, map_folder), default=0) + 1
        SlotMap(version, n_shards, assignments).save(spark, map_folder)

    shard_row_counts, slot_offsets = Counter(), []
    for shard, n_rows in zip(assignments, loads.n_rows):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows
    slot_col, hash_col, rank_col = (
        temp_column_name(df) + name for name in ("slot", "scatter", "rank")
    )
    hashed = df.withColumns(
        {slot_col: slot, hash_col: xxhash64(*keys, coalesce(size, lit(0)))}
    )
    ranked = rank_in_groups(
        hashed,
        slot_col,
        dict(enumerate(loads.n_rows)),
        col(hash_col),
        [*keys, hash_col],
        rank_col,
    )
    return ranked.withColumns(
        {
            "virtual_slot": col(slot_col),
            "shard": integers(assignments)[col(slot_col)],
            "position": integers(slot_offsets, "bigint")[col(slot_col)] + col(rank_col),
        }
    ).drop(slot_col, hash_col, rank_col)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet table partitioned by shard, sorted so that each slot can be read independently."""
    sorted_df = sharded.repartitionByRange(
        "shard", "virtual_slot"
    ).sortWithinPartitions("shard", "position")
    sorted_df.write.partitionBy("shard").parquet(folder)


def compute_slot_loads(
    df: DataFrame, slot: Column, size: Column, n_slots: int
) -> SlotLoads:
    """Compute the total size and row count of each slot."""
    loads = SlotLoads([0] * n_slots, [0] * n_slots)
    for slot_id, n_bytes, n_rows in (
        df.groupBy(slot).agg(F.sum(size), count("*")).collect()
    ):
        loads.n_bytes[slot_id], loads.n_rows[slot_id] = n_bytes or 0, n_rows
    return loads


def rebalance(
    assignments: Sequence[int],
    n_bytes: Sequence[int],
    n_shards: int,
    tolerance: float = 0.02,
) -> tuple[int, ...]:
    """Reassign slots to balance bytes across ``n_shards`` shards while minimizing data movement.

    Assignments are unchanged if every shard is within ``tolerance`` of the mean. Otherwise each shard
    releases slots up to its excess load, and these are assigned, largest first, to the least-loaded shard.
    """
    if not 1 <= n_shards <= len(assignments):
        raise ValueError("n_shards lies between 1 and the number of slots")
    new_assignments = [
        shard if shard < n_shards else _UNASSIGNED for shard in assignments
    ]
    mean = sum(n_bytes) / n_shards
    shard_loads = Counter()
    for shard, size in zip(new_assignments, n_bytes):
        shard_loads[shard] += size
    if _UNASSIGNED not in new_assignments and all(
        abs(shard_loads[s] - mean) <= tolerance * mean for s in range(n_shards)
    ):
        return tuple(new_assignments)

    largest_first = sorted(
        (s for s, size in enumerate(n_bytes) if size), key=lambda s: -n_bytes[s]
    )
    for slot in largest_first:
        if shard_loads[new_assignments[slot]] - n_bytes[slot] >= mean:
            shard_loads[new_assignments[slot]] -= n_bytes[slot]
            new_assignments[slot] = _UNASSIGNED
    _assign_to_least_loaded(
        new_assignments,
        {slot: n_bytes[slot] for slot in largest_first},
        shard_loads,
        n_shards,
    )
    # Use empty slots to balance the slot counts, so that future records are distributed evenly.
    _assign_to_least_loaded(
        new_assignments,
        dict.fromkeys(range(len(new_assignments)), 1),
        Counter(new_assignments),
        n_shards,
    )
    return tuple(new_assignments)


def _assign_to_least_loaded(
    assignments: list[int], weights: dict[int, int], shard_loads: Counter, n_shards: int
) -> None:
    """Greedily assign each unassigned slot in ``weights`` to the least-loaded shard, in place."""
    load_heap = sorted((shard_loads[shard], shard) for shard in range(n_shards))
    for slot, weight in weights.items():
        if assignments[slot] == _UNASSIGNED:
            load, assignments[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + weight, assignments[slot]))


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    names = list_folder(spark, folder)
    return sorted(
        int(name.removeprefix("version="))
        for name in names
        if name.startswith("version=")
    )
