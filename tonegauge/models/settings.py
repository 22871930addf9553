"""CNN architecture and training settings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from tonegauge.operators.sequences import SEQUENCE_LENGTH, VOCABULARY_SIZE


@dataclass(frozen=True)
class CnnSettings:
    """Hyperparameters for the network and its optimizer."""

    vocabulary_size: int = VOCABULARY_SIZE
    sequence_length: int = SEQUENCE_LENGTH
    embedding_dim: int = 100
    filter_sizes: tuple[int, ...] = (3, 4, 5)
    num_filters: int = 128
    dropout_rate: float = 0.5
    batch_size: int = 8
    learning_rate: float = 0.001
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.filter_sizes or not all(
            1 <= width <= self.sequence_length for width in self.filter_sizes
        ):
            raise ValueError("filter sizes must lie between 1 and the sequence length")
        if not 0 <= self.dropout_rate < 1:
            raise ValueError("the dropout rate must be at least 0 and below 1")
        if (
            min(
                self.vocabulary_size,
                self.embedding_dim,
                self.num_filters,
                self.batch_size,
            )
            < 1
        ):
            raise ValueError("sizes must be positive")


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after ``patience`` epochs without a lower validation loss, or at ``max_epochs``."""

    patience: int = 2
    max_epochs: int = 50

    def is_due(self, losses: Sequence[float]) -> bool:
        """Return whether training should stop, given the validation loss of each epoch so far."""
        if not losses:
            return False
        return (
            len(losses) >= self.max_epochs
            or len(losses) - best_epoch(losses) >= self.patience
        )


def best_epoch(losses: Sequence[float]) -> int:
    """Return the earliest epoch (1-based) with the lowest loss."""
    return 1 + min(range(len(losses)), key=losses.__getitem__)


@dataclass(frozen=True)
class Sharding:
    """Settings for splitting an epoch's rows into shards. Changing them changes the trained model.

    An epoch is a series of waves. In each wave, shards train in parallel from the same weights and
    the results are averaged. The layout depends only on these settings and the row count; the
    number of cores only affects concurrency. Beyond one wave of ``min_tasks`` full shards, both
    the shards per wave and the number of waves grow with the square root of the row count.
    """

    # Limits how many copies of a weight block a single task averages.
    max_shards_per_wave: int = 8_192
    min_tasks: int = 8
    # Smaller shards take too few optimizer steps between averaging rounds.
    min_shard_rows: int = 1_024
    # Limits task memory and the work recomputed after a task failure.
    max_shard_rows: int = 32_768

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("sharding settings must be positive")

    def waves(self, num_rows: int) -> int:
        """Return the number of waves in an epoch over ``num_rows`` rows."""
        num_shards = max(1, math.ceil(num_rows / self.max_shard_rows))
        shards_per_wave = min(
            math.ceil(math.sqrt(num_shards * self.min_tasks)), self.max_shards_per_wave
        )
        return math.ceil(num_shards / shards_per_wave)

    def shards(self, wave_rows: int) -> int:
        """Return the number of shards for a wave of ``wave_rows`` rows."""
        target_shards = min(self.min_tasks, wave_rows // self.min_shard_rows)
        return max(1, target_shards, math.ceil(wave_rows / self.max_shard_rows))
