"""Distributed gradient training of the maximum-entropy model, in waves of shards.

The shards in a wave run SGD in parallel from the same weights. Each emits a sparse update for the
weight rows it visited: a visit count and the offset to the estimated optimum. Spark averages each
row over the shards that visited it, and the step applied to the row is scaled to their combined
visit count. Updates therefore accumulate for rare contexts and average out for frequent ones,
approximating a single sequential pass over all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from tonegauge.llm import maxent
from tonegauge.llm.batches import MEGABYTE, split_batches_by_size
from tonegauge.llm.frames import assign_hash_groups
from tonegauge.sources.tables import write_once

# A text's tokens, as unsigned 32-bit integers, and the hash that assigns its wave and shard.
ENCODED_SCHEMA = "draw long, n_tokens long, tokens binary"

_BLOCK_ROWS = 8192
# Quantized update for one visited row of a block. ``scale * direction`` is the offset from the
# wave's initial weights to the row's optimum.
_UPDATE = np.dtype(
    [
        ("row", "<u2"),
        ("visits", "<f4"),
        ("scale", "<f2"),
        ("direction", "i1", maxent.BRANCHES),
    ]
)
_UPDATES_SCHEMA = "block long, shard long, updates binary"
# Maximum number of shards whose updates are merged by one task.
_FAN_IN = 128


@dataclass(frozen=True)
class TrainingSettings:
    """Model size and training layout, both independent of cluster size.

    Each feature has ``2 ** hash_bits`` weight rows regardless of the corpus; at 19 bits a training
    task holds about 200 MB of weights. Texts are hash-partitioned into shards of about
    ``shard_tokens`` tokens. Beyond one wave of ``wave_shards`` shards, the number of waves and the
    shards per wave both grow with the square root of the token count. Counts for up to
    ``broadcast_words`` frequent words are broadcast, and the remaining counts are joined.
    """

    hash_bits: int = 19
    learning_rate: float = 0.18
    shard_tokens: int = 8_000_000
    wave_shards: int = 8
    broadcast_words: int = 500_000

    def __post_init__(self) -> None:
        if min(vars(self).values()) <= 0:
            raise ValueError("the training settings must be positive")

    def waves(self, tokens: int) -> int:
        """Return the number of waves in one pass over the given number of tokens."""
        return math.ceil(math.sqrt(tokens / (self.shard_tokens * self.wave_shards)))


def train_in_waves(
    encoded_df: DataFrame,
    tokens: int,
    priors: np.ndarray,
    training: TrainingSettings,
    folder: str,
) -> np.ndarray:
    """Train for one pass over the encoded texts and return the weights.

    The texts, partitioned by wave, and each wave's merged updates are checkpointed in ``folder``.
    Checkpoints completed by an earlier run are reused.
    """
    spark = encoded_df.sparkSession
    num_waves = training.waves(tokens)
    learning_rate = training.learning_rate
    weights = maxent.init_weights(training.hash_bits)
    visits = np.zeros(len(weights))
    with_wave_df = encoded_df.withColumn(
        "wave", pmod(xxhash64("draw"), lit(max(1, num_waves)))
    )
    schema = f"{ENCODED_SCHEMA}, wave long"
    tokens_df = write_once(
        spark, f"{folder}/tokens", schema, lambda: with_wave_df, ["wave"]
    )

    def run_wave(wave: int, cleanup: ExitStack) -> DataFrame:
        # The first wave starts from zeros, so it needs no broadcast.
        initial_state = (
            spark.sparkContext.broadcast((weights, visits)) if wave else None
        )
        if initial_state:
            cleanup.callback(initial_state.destroy)
        wave_df = tokens_df.filter(col("wave") == wave)
        sharded_df, num_shards = assign_hash_groups(
            wave_df, wave_df.draw, wave_df.n_tokens, training.shard_tokens
        )
        return _merge_updates(
            _descend(sharded_df, initial_state, priors, training), num_shards
        )

    for wave in range(num_waves):
        with ExitStack() as cleanup:
            compute_updates = partial(run_wave, wave, cleanup)
            merged_df = write_once(
                spark, f"{folder}/wave-{wave}", _UPDATES_SCHEMA, compute_updates
            )
        # These rows are bounded by the model size and reach the driver one partition at a time.
        for block, _, packed in merged_df.toLocalIterator():
            row_offsets, new_visits, optimum = _deserialize_updates(packed)
            rows = block * _BLOCK_ROWS + row_offsets
            weights[rows] += (
                maxent.reach(visits[rows], new_visits, learning_rate) * optimum
            )
            visits[rows] += new_visits
    return weights


def _descend(
    dealt: DataFrame,
    start: Broadcast | None,
    priors: np.ndarray,
    training: TrainingSettings,
) -> DataFrame:
    """Run one SGD pass per shard from ``start``; return one update row per shard and block."""
    hash_bits = training.hash_bits
    learning_rate = training.learning_rate

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches).sort_by("draw").combine_chunks()
        zeros = maxent.init_weights(hash_bits)
        old_weights, old_visits = (
            start.value if start else (zeros, np.zeros(len(zeros)))
        )
        # A plain copy would keep the unpickled dtype, for which `np.add.at` has no fast path.
        weights = old_weights.astype(np.float32)
        visits = old_visits.astype(np.float64)
        for batch in split_batches_by_size(shard.to_batches(), "tokens", 4 * MEGABYTE):
            tokens = np.frombuffer(b"".join(batch["tokens"].to_pylist()), np.uint32)
            maxent.run_sgd_pass(weights, visits, priors, tokens, learning_rate)

        visits -= old_visits
        for block, first_row in enumerate(range(0, len(weights), _BLOCK_ROWS)):
            row_offsets = np.flatnonzero(visits[first_row : first_row + _BLOCK_ROWS])
            if len(rows := first_row + row_offsets):
                step_fraction = maxent.reach(
                    old_visits[rows], visits[rows], learning_rate
                )
                optimum = (weights[rows] - old_weights[rows]) / step_fraction
                yield _serialize_updates(
                    block, shard["group"][0].as_py(), row_offsets, visits[rows], optimum
                )

    shards = dealt.select("group", "row.draw", "row.tokens").groupBy("group")
    return shards.applyInArrow(train_shard, _UPDATES_SCHEMA)


def _merge_updates(updates: DataFrame, shards: int) -> DataFrame:
    """Tree-aggregate shard updates into one mean per visited row, weighted by visit count."""

    def merge_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        total_visits = np.zeros(_BLOCK_ROWS)
        weighted_sums = np.zeros((_BLOCK_ROWS, maxent.BRANCHES))
        for row_offsets, visits, optimum in map(
            _deserialize_updates, group.sort_by("shard")["updates"].to_pylist()
        ):
            total_visits[row_offsets] += visits
            weighted_sums[row_offsets] += visits[:, None] * optimum
        row_offsets, (block, parent) = np.flatnonzero(total_visits), (
            part.as_py() for part in key
        )
        means = weighted_sums[row_offsets] / total_visits[row_offsets, None]
        return pa.table(
            _serialize_updates(
                block, parent, row_offsets, total_visits[row_offsets], means
            )
        )

    parent = floor(col("shard") / _FAN_IN)
    while shards > 1:
        groups = updates.withColumn("parent", parent).groupBy("block", "parent")
        updates = groups.applyInArrow(merge_group, _UPDATES_SCHEMA)
        shards = math.ceil(shards / _FAN_IN)
    return updates


def _serialize_updates(
    block: int, shard: int, places: np.ndarray, visits: np.ndarray, optimum: np.ndarray
) -> pa.RecordBatch:
    updates = np.empty(len(places), _UPDATE)
    updates["row"], updates["visits"] = places, visits
    updates["scale"] = np.maximum(
        np.abs(optimum).max(axis=1) / 127, np.finfo(np.float16).tiny
    )
    updates["direction"] = np.rint(
        optimum / updates["scale"].astype(np.float32)[:, None]
    )
    return pa.record_batch(
        {"block": [block], "shard": [shard], "updates": [updates.tobytes()]}
    )


def _deserialize_updates(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    updates = np.frombuffer(packed, _UPDATE)
    optimum = updates["direction"] * updates["scale"].astype(np.float32)[:, None]
    return updates["row"].astype(np.int64), updates["visits"], optimum
