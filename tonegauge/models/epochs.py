"""One epoch of data-parallel training with model averaging.

Each shard runs a new Adam optimizer over its own rows, starting from the broadcast weights, and
Spark averages the results (Zinkevich et al., 2010; McMahan et al., 2017). A shard emits embeddings
only for the words it contains, and each word is averaged over the shards that contain it, so rare
words train as fast as on a single machine. The weights are shuffled in blocks and averaged in
parallel, and only the averaged network is collected to the driver.

Each task's output depends only on the content of its rows. The result is therefore bit-identical
regardless of row order, partitioning, task retries, core count or other networks in the same job.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tonegauge.models.convolution import make_windows
from tonegauge.models.descent import initial_weights, layer_rows, train_on_batches
from tonegauge.models.examples import Examples
from tonegauge.models.settings import CnnSettings
from tonegauge.sources.workspace import materialize

_BLOCK_ROWS = 256
# With this many tasks per core, waiting for stragglers takes only a small part of a wave.
_TASKS_PER_CORE = 16
# With fewer tasks per core, idle time would outweigh the savings from lockstep training.
_LOCKSTEP_TASKS_PER_CORE = 4
_MAX_LOCKSTEP_NETWORKS = 2
# One optimizer update takes about as long as computing the gradients for this many rows.
_ROWS_PER_UPDATE = 8

# A subset of the rows in one weight block, with totals for the examples they were trained on.
_BLOCK_SCHEMA = pa.schema(
    {
        "network": pa.int32(),
        "block": pa.int32(),
        "shard": pa.int32(),
        "examples": pa.int64(),
        "squared_error": pa.float64(),
        "absolute_error": pa.float64(),
        "rows": pa.binary(),
        "values": pa.binary(),
    }
)
_TOTALS = ("examples", "squared_error", "absolute_error")

# A network's index, settings and broadcast initial weights.
_InitialState = tuple[int, CnnSettings, Broadcast]


@dataclass(frozen=True)
class Network:
    """A network in training. Its settings bound the size of its weights, regardless of the data."""

    settings: CnnSettings
    weights: np.ndarray

    @classmethod
    def untrained(cls, settings: CnnSettings, examples: Examples) -> Network:
        """Create a network with seeded random weights."""
        return cls(
            settings, initial_weights(settings, examples.word_ids, examples.mean_label)
        )


@dataclass(frozen=True)
class EpochResult:
    """A network after an epoch's first ``waves`` waves, with their contribution to loss and MAE."""

    network: Network
    loss: float = 0.0
    mae: float = 0.0
    waves: int = 0


def train_epoch(
    examples: Examples, networks: Sequence[Network], epoch: int
) -> list[EpochResult]:
    """Train each network for one pass over the training rows, sharing the same Spark jobs."""
    results = [EpochResult(network) for network in networks]
    for _ in range(examples.waves):
        results = train_next_wave(examples, results, epoch)
    return results


def train_next_wave(
    examples: Examples, results: Sequence[EpochResult], epoch: int
) -> list[EpochResult]:
    """Train the networks on the next wave. All must have completed the same number of waves."""
    wave = results[0].waves
    networks = [
        Network(result.network.settings, result.network.weights.copy())
        for result in results
    ]
    errors = np.array([(result.loss, result.mae) for result in results])
    for record in _train_wave(examples, networks, epoch, wave):
        rows, values = _deserialize_block(record)
        networks[record["network"]].weights[rows] = values
        # Block 0 holds the padding embedding, so its totals cover every shard.
        if record["block"] == 0:
            totals = np.array([record["squared_error"], record["absolute_error"]])
            errors[record["network"]] += totals / examples.train_rows
    means = errors.tolist()
    return [
        EpochResult(network, *mean, wave + 1) for network, mean in zip(networks, means)
    ]


def _train_wave(
    examples: Examples, networks: Sequence[Network], epoch: int, wave: int
) -> list[dict]:
    sc = examples.table.sparkSession.sparkContext
    num_shards, sharded_df = examples.shards, examples.shards_of(wave, epoch)
    num_cores = sc.defaultParallelism
    num_blocks = max(
        math.ceil(len(network.weights) / _BLOCK_ROWS) for network in networks
    )
    block_schema = from_arrow_schema(_BLOCK_SCHEMA)
    with ExitStack() as cleanup:
        initial_states = []
        for index, network in enumerate(networks):
            broadcast_weights = sc.broadcast(network.weights)
            cleanup.callback(broadcast_weights.destroy)
            initial_states.append((index, network.settings, broadcast_weights))
        # Materialize the shards so that all task groups reuse one shuffle of the examples.
        task_groups = _group_networks_by_task(initial_states, num_shards, num_cores)
        if len(task_groups) > 1:
            sharded_df = materialize(sharded_df)
        num_partitions = min(
            num_shards * len(task_groups),
            max(num_shards, num_cores),
            num_blocks * len(networks),
        )
        trained_dfs = (
            sharded_df.mapInArrow(
                partial(_train_task_networks, group, (epoch, wave)), block_schema
            )
            for group in task_groups
        )
        blocks_df = reduce(lambda left, right: left.union(right), trained_dfs)
        if num_shards > 1:
            blocks_df = (
                blocks_df.repartitionById(
                    num_partitions, col("network") * num_blocks + col("block")
                )
                .sortWithinPartitions("network", "block", "shard")
                .mapInArrow(_average_blocks, block_schema)
            )
        return blocks_df.toArrow().to_pylist()


def _group_networks_by_task(
    starts: Sequence[_InitialState], num_shards: int, num_cores: int
) -> list[list[_InitialState]]:
    """Assign networks to a shard's tasks, sharing a task only if all cores stay busy."""
    # Schedule the longest tasks first so that shorter ones fill the remaining idle time.
    starts = sorted(starts, key=lambda state: -_estimate_relative_cost(state[1]))
    groups = _group_lockstep_networks(starts)
    if len(groups) * num_shards < _LOCKSTEP_TASKS_PER_CORE * num_cores:
        groups = [(state,) for state in starts]
    tasks_per_shard = min(
        len(groups), math.ceil(_TASKS_PER_CORE * num_cores / num_shards)
    )
    return [
        list(chain(*groups[task::tasks_per_shard])) for task in range(tasks_per_shard)
    ]


def _group_lockstep_networks(
    starts: Sequence[_InitialState],
) -> list[tuple[_InitialState, ...]]:
    """Group networks that differ only in dropout rate so that they can train in lockstep."""
    states_by_settings = defaultdict(list)
    for state in starts:
        states_by_settings[repr(replace(state[1], dropout_rate=0))].append(state)
    return [
        group
        for states in states_by_settings.values()
        for group in batched(states, _MAX_LOCKSTEP_NETWORKS)
    ]


def _estimate_relative_cost(settings: CnnSettings) -> float:
    kernel_rows = sum(settings.filter_sizes) * settings.num_filters
    return kernel_rows * (1 + _ROWS_PER_UPDATE / settings.batch_size)


def _train_task_networks(
    starts: Sequence[_InitialState],
    moment: tuple[int, int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        for lockstep_group in _group_lockstep_networks(starts):
            yield from _train_shard(
                lockstep_group, moment, pa.Table.from_batches(batches)
            )


def _train_shard(
    lockstep_group: Sequence[_InitialState], moment: tuple[int, int], table: pa.Table
) -> Iterator[pa.RecordBatch]:
    network_ids, network_settings, broadcasts = zip(*lockstep_group)
    settings = network_settings[0]
    dropout_rates = [config.dropout_rate for config in network_settings]
    shard = table["shard"][0].as_py()
    rng = np.random.default_rng([settings.seed, *moment, shard])
    repeated_indices = np.repeat(np.arange(len(table)), table["copies"].to_numpy())
    table = table.take(rng.permutation(repeated_indices))

    sequences = table["term_ids"].combine_chunks()
    word_ids, windows = make_windows(
        sequences.flatten().to_numpy(),
        sequences.value_lengths().to_numpy(),
        max(settings.filter_sizes),
        settings.sequence_length,
    ).renumbered()
    total_rows = len(broadcasts[0].value)
    rows = np.concatenate(
        [word_ids, np.arange(total_rows - layer_rows(settings), total_rows)]
    )
    weights = np.stack([broadcast.value[rows] for broadcast in broadcasts])
    labels = table["label"].to_numpy()
    all_errors = train_on_batches(
        weights, settings, windows, labels, rng, dropout_rates
    )

    blocks, block_offsets = np.unique(rows // _BLOCK_ROWS, return_index=True)
    for network_id, trained_weights, errors in zip(network_ids, weights, all_errors):
        totals = (len(errors), np.square(errors).sum(), np.abs(errors).sum())
        for block, (start, stop) in zip(blocks, pairwise([*block_offsets, len(rows)])):
            yield _serialize_block(
                (network_id, block, shard),
                totals,
                rows[start:stop],
                trained_weights[start:stop],
            )


def _average_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    for (network_id, block), block_records in groupby(
        records, itemgetter("network", "block")
    ):
        first_row = block * _BLOCK_ROWS
        totals, example_counts, sums = (0, 0.0, 0.0), np.zeros(_BLOCK_ROWS), None
        for record in block_records:
            rows, values = _deserialize_block(record)
            if sums is None:
                sums = np.zeros((_BLOCK_ROWS, values.shape[1]))
            sums[rows - first_row] += values * np.float64(record["examples"])
            example_counts[rows - first_row] += record["examples"]
            totals = tuple(total + record[name] for total, name in zip(totals, _TOTALS))
        offsets = np.flatnonzero(example_counts)
        yield _serialize_block(
            (network_id, block, 0),
            totals,
            offsets + first_row,
            sums[offsets] / example_counts[offsets, None],
        )


def _serialize_block(
    key: tuple, totals: tuple, rows: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    fields = (
        *key,
        *totals,
        rows.astype(np.int32).tobytes(),
        values.astype(np.float32).tobytes(),
    )
    return pa.record_batch([[field] for field in fields], schema=_BLOCK_SCHEMA)


def _deserialize_block(record: dict) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(record["rows"], np.int32)
    return rows, np.frombuffer(record["values"], np.float32).reshape(len(rows), -1)
