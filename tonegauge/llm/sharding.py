"""Sharding with a fixed number of virtual slots.

Each record is hashed into one of thousands of slots, and a small versioned map assigns slots to
shards. Rebalancing updates the map, so only records in reassigned slots have to move.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from tonegauge.llm.frames import unique_column_name, broadcast_if_small
from tonegauge.operators.sizing import materialize_with_size
from tonegauge.sources import files

SLOTS = 8192

_MAP_SCHEMA = "version int, shards int, shard_of array<int>, scattered array<long>, repeated array<long>"
_VERSION_PREFIX = "v"
# Fraction by which a shard may exceed the mean size to keep a group co-located.
_BALANCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class RecordColumns:
    """Column names for a record's id, size in bytes and grouping key."""

    id_col: str = "doc_id"
    size_col: str = "size"
    group_col: str = "doc_id"

    def slot(self, slot_map: SlotMap) -> Column:
        """Hash to a slot by group key. Scattered groups hash by id, their repeated ids by row."""
        group_hash = self.group_hash()
        id_hash = self.id_hash()
        if slot_map.repeated:
            row_hash = xxhash64(monotonically_increasing_id())
            id_hash = when(id_hash.isin(*slot_map.repeated), row_hash).otherwise(
                id_hash
            )
        slot_hash = when(group_hash.isin(*slot_map.scattered), id_hash).otherwise(
            group_hash
        )
        return pmod(slot_hash, lit(len(slot_map.shard_of))).cast("int")

    def group_hash(self) -> Column:
        """Return the hash that identifies a group in the slot map."""
        return xxhash64(self.group_col)

    def id_hash(self) -> Column:
        """Return the hash that identifies a record id in the slot map."""
        return xxhash64(lit("scattered"), self.id_col)


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping.

    ``scattered`` holds the hashes of skewed groups that did not fit in any shard. ``repeated``
    holds the hashes of duplicate ids in those groups whose rows alone exceed the mean slot size.
    """

    version: int
    shards: int
    shard_of: tuple[int, ...]
    scattered: tuple[int, ...] = ()
    repeated: tuple[int, ...] = ()

    @classmethod
    def even(cls, n_shards: int, slots: int = SLOTS) -> SlotMap:
        """Create an initial round-robin map, for use before the data distribution is known."""
        _validate_shard_count(n_shards, slots)
        return cls(1, n_shards, tuple(slot % n_shards for slot in range(slots)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version alongside earlier ones. Existing versions are never overwritten."""
        map_df = spark.range(1, numPartitions=1).select(
            lit(self.version).alias("version"),
            lit(self.shards).alias("shards"),
            _integer_array_literal(self.shard_of).alias("shard_of"),
            _integer_array_literal(self.scattered, "long").alias("scattered"),
            _integer_array_literal(self.repeated, "long").alias("repeated"),
        )
        map_df.write.parquet(f"{folder}/{_VERSION_PREFIX}{self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap:
        """Load the given version, defaulting to the latest fully written one."""
        if version is None:
            complete_versions = [
                int(name.removeprefix(_VERSION_PREFIX))
                for name in files.list_entry_names(spark, folder)
                if name.startswith(_VERSION_PREFIX)
                and files.is_write_complete(spark, f"{folder}/{name}")
            ]
            if not complete_versions:
                raise FileNotFoundError(f"{folder} holds no slot map")
            version = max(complete_versions)
        row = (
            spark.read.schema(_MAP_SCHEMA)
            .parquet(f"{folder}/{_VERSION_PREFIX}{version}")
            .first()
        )
        return cls(row.version, row.shards, *map(tuple, row[2:]))


def plan_shards(
    df: DataFrame,
    n_shards: int,
    records: RecordColumns = RecordColumns(),
    slots: int = SLOTS,
) -> SlotMap:
    """Build the initial map by greedily assigning slots, largest first, to the least-loaded shard.

    Records in a group are co-located unless no shard has capacity for the group. In that case it
    is split across slots, without affecting other groups in its slot. Only per-slot byte totals
    and the few groups larger than the mean slot are collected to the driver. Null sizes count as
    0, duplicate rows are all counted, and ties go to the lower slot and shard. Empty input yields
    a round-robin map.
    """
    slot_sizes, initial_map = _slot_bytes(df, records, SlotMap.even(n_shards, slots))
    load_heap = [(0, shard) for shard in range(n_shards)]
    shard_of = [0] * slots
    for slot in _sort_slots_by_size_desc(slot_sizes):
        load, least_loaded = load_heap[0]
        shard_of[slot] = least_loaded if slot_sizes[slot] else slot % n_shards
        heapq.heapreplace(load_heap, (load + slot_sizes[slot], least_loaded))
    return replace(initial_map, shard_of=tuple(shard_of))


def rebalance(
    df: DataFrame,
    previous_map: SlotMap,
    n_shards: int | None = None,
    records: RecordColumns = RecordColumns(),
    tolerance: float = 0.01,
) -> SlotMap:
    """Build the next map version for the current data, optionally with a new shard count.

    Each shard retains its slots, largest first, up to its capacity; the rest go to the least-loaded
    shard. Slots then move from the most- to the least-loaded shard until the two differ by at most
    ``tolerance`` times the mean, or no move narrows the gap. Null sizes and duplicate rows are
    handled as in ``plan_shards``.
    """
    n_shards, shard_of = previous_map.shards if n_shards is None else n_shards, list(
        previous_map.shard_of
    )
    _validate_shard_count(n_shards, len(shard_of))
    slot_sizes, updated_map = _slot_bytes(
        df, records, replace(previous_map, shards=n_shards)
    )
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    loads = [0] * n_shards

    def assign_slot(slot: int, shard: int) -> None:
        shard_of[slot] = shard
        loads[shard] += slot_sizes[slot]
        if slot_sizes[slot]:
            insort(slots_by_shard[shard], (slot_sizes[slot], slot))

    capacity = (1 + tolerance / 2) * sum(slot_sizes) / n_shards
    # Track each shard's unprocessed bytes so reassigned slots do not displace its existing ones.
    pending_bytes = Counter()
    for slot, shard in enumerate(shard_of):
        pending_bytes[shard] += slot_sizes[slot]
    for slot in _sort_slots_by_size_desc(slot_sizes):
        size, current_shard = slot_sizes[slot], shard_of[slot]
        pending_bytes[current_shard] -= size
        if not size or (
            current_shard < n_shards and loads[current_shard] + size <= capacity
        ):
            assign_slot(slot, current_shard % n_shards)
        else:
            overflow = [max(0, load + size - capacity) for load in loads]
            assign_slot(
                slot,
                min(
                    range(n_shards),
                    key=lambda s: (overflow[s], loads[s] + pending_bytes[s]),
                ),
            )
    while (gap := max(loads) - min(loads)) > tolerance * sum(loads) / n_shards:
        most_loaded = loads.index(max(loads))
        least_loaded = loads.index(min(loads))
        index = max(0, bisect_left(slots_by_shard[most_loaded], (gap // 2 + 1, 0)) - 1)
        if slots_by_shard[most_loaded][index][0] >= gap:
            break
        size, slot = slots_by_shard[most_loaded].pop(index)
        loads[most_loaded] -= size
        assign_slot(slot, least_loaded)
    return replace(
        updated_map, version=previous_map.version + 1, shard_of=tuple(shard_of)
    )


def assign_shards(
    df: DataFrame, slot_map: SlotMap, records: RecordColumns = RecordColumns()
) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle.

    Null ids and group keys hash like any other value. Rows with a heavily duplicated id are hashed
    by row position, so ``df`` should be materialized. Existing columns with the same names are
    overwritten; other columns pass through.
    """
    shard = get(_integer_array_literal(slot_map.shard_of), "virtual_slot")
    return df.withColumn("virtual_slot", records.slot(slot_map)).withColumn(
        "shard", shard
    )


def number_within_shards(
    sharded_df: DataFrame, id_col: str = "doc_id", n_buckets: int = 1024
) -> DataFrame:
    """Add ``position``, a zero-based row number per shard in deterministic pseudorandom order.

    Each shard is hashed into ``n_buckets`` buckets that are numbered in parallel, each offset by
    the row count of the preceding buckets. Duplicate rows get distinct positions. The input is
    read twice.
    """
    bucket_col = unique_column_name(sharded_df, "lane")
    offset_col = unique_column_name(sharded_df, "before")
    sort_hash = xxhash64(lit("position"), id_col, "virtual_slot")
    bucketed = sharded_df.withColumn(bucket_col, pmod(sort_hash, lit(n_buckets)))
    preceding = (
        Window.partitionBy("shard")
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = bucketed.groupBy("shard", bucket_col).count()
    offsets = counts.select(
        "shard",
        bucket_col,
        zeroifnull(F.sum("count").over(preceding)).alias(offset_col),
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(sort_hash, id_col)
    )
    joined = bucketed.join(
        broadcast_if_small(materialize_with_size(offsets)), ["shard", bucket_col]
    )
    return joined.withColumn("position", col(offset_col) + row_number - 1).drop(
        bucket_col, offset_col
    )


def write_shards(
    df: DataFrame,
    slot_map: SlotMap,
    folder: str,
    records: RecordColumns = RecordColumns(),
) -> None:
    """Write records to a new ``folder``, partitioned by shard. A shard can span multiple tasks."""
    sharded_df = assign_shards(df, slot_map, records)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def _slot_bytes(
    df: DataFrame, records: RecordColumns, slot_map: SlotMap
) -> tuple[list[int], SlotMap]:
    """Split groups that fit in no shard, then return the bytes per slot and the updated map."""
    slots = len(slot_map.shard_of)
    size = greatest(col(records.size_col).cast("long"), lit(0))

    def sum_bytes_by(key: Column, condition: Column = lit(True)) -> DataFrame:
        key_sizes = df.filter(condition).select(key.alias("key"), size.alias("size"))
        return key_sizes.groupBy("key").agg(
            F.sum("size").alias("bytes"), count("*").alias("rows")
        )

    def collect_slot_sizes(current_map: SlotMap) -> list[int]:
        totals = dict(sum_bytes_by(records.slot(current_map)).drop("rows").collect())
        return [totals.get(slot, 0) for slot in range(slots)]

    def find_skewed_keys(key: Column, condition: Column) -> list[tuple[int, int]]:
        # The collect is bounded: at most `slots` keys can exceed the mean slot size.
        skewed = sum_bytes_by(key, condition).filter(
            f"rows > 1 AND bytes > {sum(slot_sizes) // slots}"
        )
        return sorted(skewed.select("bytes", "key").collect())

    slot_sizes, group_hash = collect_slot_sizes(slot_map), records.group_hash()
    while oversized := list(_find_oversized_slots(slot_sizes, slot_map.shards)):
        is_candidate = pmod(group_hash, lit(slots)).isin(oversized) & ~group_hash.isin(
            *slot_map.scattered
        )
        largest_by_slot = {
            key % slots: key for _, key in find_skewed_keys(group_hash, is_candidate)
        }
        if not largest_by_slot:
            break
        scattered = tuple(sorted({*slot_map.scattered, *largest_by_slot.values()}))
        repeated = find_skewed_keys(records.id_hash(), group_hash.isin(*scattered))
        slot_map = replace(
            slot_map, scattered=scattered, repeated=tuple(k for _, k in repeated)
        )
        slot_sizes = collect_slot_sizes(slot_map)
    return slot_sizes, slot_map


def _validate_shard_count(n_shards: int, slots: int) -> None:
    if not 0 < n_shards <= slots:
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )


def _find_oversized_slots(slot_sizes: Sequence[int], n_shards: int) -> Iterator[int]:
    """Yield slots that would overflow even the least-loaded shard when assigned largest first.

    Splitting a typical slot has no benefit, so only slots over twice the mean size qualify.
    """
    total, load_heap = sum(slot_sizes), [0] * n_shards
    for slot in _sort_slots_by_size_desc(slot_sizes):
        load = load_heap[0] + slot_sizes[slot]
        if (
            load * n_shards > (1 + _BALANCE_TOLERANCE) * total
            and slot_sizes[slot] * len(slot_sizes) > 2 * total
        ):
            yield slot
        else:
            heapq.heapreplace(load_heap, load)


def _sort_slots_by_size_desc(slot_sizes: Sequence[int]) -> list[int]:
    return sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot])


def _integer_array_literal(values: Sequence[int], element_type: str = "int") -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    string_array = split(lit(",".join(map(str, values))), ",") if values else array()
    return string_array.cast(f"array<{element_type}>")
