"""Tests for virtual-slot sharding: load balance, slot map versioning and data movement on rebalance."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from tests.helpers import read_rows, rows_of
from tests.llm.corpus import by_id, documents, with_conflicting_columns
from tonegauge.llm import queries, sharding
from tonegauge.llm.sharding import (
    RecordColumns,
    SlotMap,
    assign_shards,
    plan_shards,
    rebalance,
)
from tonegauge.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(20_000).select(
        col("id").alias("doc_id"), (col("id") % 97 + 1).alias("size")
    )


def shard_skew(df, slot_map, record_cols=RecordColumns()):
    loads = dict(
        assign_shards(df, slot_map, record_cols).groupBy("shard").sum("size").collect()
    )
    assert sorted(loads) == list(range(slot_map.shards))
    return max(loads.values()) / min(loads.values()) - 1


def assert_contiguous_positions(pairs):
    sizes = Counter(shard for shard, _ in pairs)
    assert sorted(pairs) == sorted(
        (shard, n) for shard in sizes for n in range(sizes[shard])
    )


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    actual = by_id(queries.balanced_shards(spark, sample_dir))
    loads = Counter()
    shards_by_text = defaultdict(set)
    for doc in read_rows(sample_dir, "documents"):
        row, text_bytes = actual[doc["doc_id"]], doc["text"].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        loads[row.shard] += row.size
        shards_by_text[text_bytes].add(row.shard)
    assert sorted(loads) == list(range(8))
    assert max(loads.values()) < 1.001 * min(loads.values())
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert_contiguous_positions([(row.shard, row.slot) for row in actual.values()])


def test_skewed_group_is_split_across_shards(rows):
    grouped_df = rows.withColumn("site", when(col("doc_id") % 3 > 0, col("doc_id")))
    record_cols = RecordColumns(group_col="site")
    slot_map = plan_shards(grouped_df, 8, record_cols)
    assert len(slot_map.scattered) == 1
    assert shard_skew(grouped_df, slot_map, record_cols) < 0.001


def test_splits_only_one_of_nine_large_groups_across_eight_shards(rows):
    bucket = col("doc_id") % 10
    grouped_df = rows.withColumn(
        "site", when(bucket > 0, bucket).otherwise(col("doc_id"))
    )
    record_cols = RecordColumns(group_col="site")
    slot_map = plan_shards(grouped_df, 8, record_cols)
    assert len(slot_map.scattered) == 1
    assert shard_skew(grouped_df, slot_map, record_cols) < 0.001


def test_slot_map_matches_greedy_largest_first_assignment(rows):
    slots = rows.select("doc_id", pmod(xxhash64("doc_id"), lit(64)), "size").collect()
    sizes = Counter()
    loads = [0] * 5
    shard_by_slot = {}
    for _, slot, size in slots:
        sizes[slot] += size
    for slot in sorted(sizes, key=lambda slot: (-sizes[slot], slot)):
        shard_by_slot[slot] = loads.index(min(loads))
        loads[shard_by_slot[slot]] += sizes[slot]
    assigned_df = assign_shards(rows, plan_shards(rows, 5, slots=64)).select(
        "doc_id", "shard"
    )
    assert dict(assigned_df.collect()) == {
        doc_id: shard_by_slot[slot] for doc_id, slot, _ in slots
    }


def test_small_groups_sharing_slot_with_skewed_group_are_not_split(rows):
    grouped_df = rows.withColumn(
        "site", when(col("doc_id") % 3 > 0, expr("doc_id div 3"))
    )
    record_cols = RecordColumns(group_col="site")
    assigned_df = assign_shards(
        grouped_df, plan_shards(grouped_df, 8, record_cols, slots=256), record_cols
    )
    shard_counts_df = assigned_df.groupBy("site").agg(
        count_distinct("shard").alias("shards")
    )
    assert rows_of(shard_counts_df.filter("shards > 1")) == [(None, 8)]


def test_rebalance_separates_two_large_groups_on_same_shard(rows):
    hot_key = when(col("doc_id") < 3000, col("doc_id") % 2)
    grouped_df = rows.withColumn("site", coalesce(hot_key, "doc_id"))
    record_cols = RecordColumns(group_col="site")
    hot_slots = {
        row[0]
        for row in grouped_df.limit(2)
        .select(record_cols.slot(SlotMap.even(8)))
        .collect()
    }
    skewed_map = SlotMap(
        1, 8, tuple(0 if slot in hot_slots else slot % 8 for slot in range(8192))
    )
    rebalanced_map = rebalance(grouped_df, skewed_map, records=record_cols)
    assert not rebalanced_map.scattered
    assert shard_skew(grouped_df, rebalanced_map, record_cols) < 0.011


@pytest.mark.parametrize("size", [0, 6000])
def test_duplicate_rows_and_null_texts_are_balanced(spark, tmp_path, size):
    ids = [n if n % 3 else 0 for n in range(size)]
    texts = [None if doc_id % 100 == 1 else f"text {doc_id}" for doc_id in ids]
    documents(spark, texts, ids).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.balanced_shards(spark, str(tmp_path)).collect()
    loads = [0] * 8
    for row in actual:
        loads[row.shard] += row.size
    assert sorted(row.size for row in actual) == sorted(
        len(text or "") + 1 for text in texts
    )
    assert max(loads) <= 1.01 * min(loads)
    assert {row.map_version for row in actual} <= {2}
    assert_contiguous_positions([(row.shard, row.slot) for row in actual])


@pytest.mark.parametrize(("shards", "most_moved"), [(8, 0), (9, 0.12), (7, 0.13)])
def test_rebalance_minimizes_data_movement(rows, shards, most_moved):
    initial_map = plan_shards(rows, 8)
    rebalanced_map = rebalance(rows, initial_map, shards)
    assigned_df = assign_shards(
        assign_shards(rows, initial_map).withColumnRenamed("shard", "old"),
        rebalanced_map,
    )
    moved_size = F.sum(when(col("old") != col("shard"), col("size")).otherwise(0))
    assert assigned_df.agg(moved_size / F.sum("size")).first()[0] <= most_moved
    assert shard_skew(rows, rebalanced_map) < 0.011


def test_slot_map_versions_are_saved_and_never_overwritten(spark, rows, tmp_path):
    initial_map = plan_shards(rows, 4, slots=64)
    map_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        SlotMap.load(spark, map_dir)
    rebalanced_map = rebalance(rows, initial_map, 5)
    initial_map.save(spark, map_dir)
    rebalanced_map.save(spark, map_dir)
    assert (SlotMap.load(spark, map_dir, 1), SlotMap.load(spark, map_dir)) == (
        initial_map,
        rebalanced_map,
    )
    with pytest.raises(AnalysisException):
        initial_map.save(spark, map_dir)


def test_edge_case_rows_are_numbered_and_written(spark, tmp_path):
    edge_case_rows = [
        (None, None),
        (None, 1),
        (1, 0),
        (2, 5),
        (2, 5),
        (3, 5),
        (4, 10**12),
    ]
    df = with_conflicting_columns(
        create_small_dataframe(spark, edge_case_rows, "doc_id long, size long")
    )
    slot_map = plan_shards(df, 3)
    numbered_df = sharding.number_within_shards(assign_shards(df, slot_map))
    assert_contiguous_positions(rows_of(numbered_df.select("shard", "position")))
    sharding.write_shards(df, slot_map, str(tmp_path / "out"))
    columns = ["doc_id", "size", "lane", "shard"]
    written_rows = rows_of(spark.read.parquet(str(tmp_path / "out")).select(columns))
    assert written_rows == rows_of(numbered_df.select(columns))
    assert len(written_rows) == len(edge_case_rows)


def test_empty_input_returns_round_robin_map_and_no_rows(rows):
    slot_map = plan_shards(rows.limit(0), 4, slots=8)
    assert slot_map.shard_of == (0, 1, 2, 3) * 2
    assert (
        sharding.number_within_shards(assign_shards(rows.limit(0), slot_map)).collect()
        == []
    )
