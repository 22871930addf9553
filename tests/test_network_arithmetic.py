"""Tests that optimized per-task CNN computations match the reference implementation."""

from __future__ import annotations

import math
import pickle
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.plain_network import max_pooled_activation
from tonegauge.models import descent
from tonegauge.models.convolution import make_windows, predict
from tonegauge.models.settings import CnnSettings, EarlyStopping, Sharding, best_epoch

VOCAB_SIZE = 12
SETTINGS = CnnSettings(
    sequence_length=6, embedding_dim=4, filter_sizes=(2, 4), num_filters=3, batch_size=2
)
SEQUENCES = [[3, 1], [], [5, 2, 2, 7, 1, 4], [9], [1, 2, 1, 2, 1], [8, 3, 11], [9, 10]]
LABELS = np.array([5.0, 4, 1, 2, 5, 3, 4])


def random_weights():
    shape = (VOCAB_SIZE + descent.layer_rows(SETTINGS), SETTINGS.embedding_dim)
    return np.random.default_rng(1).normal(0, 0.5, shape)


def sequences_to_windows(sequences):
    token_ids = np.array(
        [token_id for sequence in sequences for token_id in sequence], dtype=np.int32
    )
    lengths = np.array([len(sequence) for sequence in sequences])
    return make_windows(
        token_ids, lengths, max(SETTINGS.filter_sizes), SETTINGS.sequence_length
    )


def reference_predictions(weights, sequences, dropout_mask=None):
    banks, intercept = descent.layer_views(weights, SETTINGS)
    predictions = np.full(len(sequences), intercept[0])
    for row_index, sequence in enumerate(sequences):
        embeddings = weights[
            [0] * (SETTINGS.sequence_length - len(sequence)) + sequence
        ]
        for bank_index, bank in enumerate(banks):
            scale = 1 if dropout_mask is None else dropout_mask[bank_index, row_index]
            pooled = max_pooled_activation(
                embeddings, bank.width, np.hstack(bank.kernel).T, bank.bias
            )
            predictions[row_index] += (pooled * scale) @ bank.out_weight
    return predictions


def numeric_gradient(weights, sequences, labels, dropout_mask=None, epsilon=1e-6):
    def mse_loss(delta):
        return np.mean(
            (reference_predictions(weights + delta, sequences, dropout_mask) - labels)
            ** 2
        )

    gradient = np.zeros_like(weights)
    for index in np.ndindex(weights.shape):
        delta = np.zeros_like(weights)
        delta[index] = epsilon
        gradient[index] = (mse_loss(delta) - mse_loss(-delta)) / (2 * epsilon)
    return gradient


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(1, VOCAB_SIZE - 1), max_size=6), min_size=1))
def test_skipping_padding_preserves_predictions(sequences):
    weights = random_weights()
    banks, intercept = descent.layer_views(weights, SETTINGS)
    predictions = predict(weights, banks, sequences_to_windows(sequences)) + intercept
    assert predictions == pytest.approx(reference_predictions(weights, sequences))


def test_gradients_match_finite_differences():
    weights = random_weights()
    batch = sequences_to_windows(SEQUENCES)
    dropout_mask = np.random.default_rng(2).choice(
        [0.0, 2.0], (2, len(SEQUENCES), SETTINGS.num_filters)
    )
    gradient = np.zeros_like(weights)
    errors, gradient[:VOCAB_SIZE] = descent.batch_gradients(
        weights[:VOCAB_SIZE],
        batch,
        LABELS,
        dropout_mask,
        descent.layer_views(weights, SETTINGS),
        descent.layer_views(gradient, SETTINGS),
    )
    assert errors == pytest.approx(
        reference_predictions(weights, SEQUENCES, dropout_mask) - LABELS
    )
    assert gradient == pytest.approx(
        numeric_gradient(weights, SEQUENCES, LABELS, dropout_mask), abs=1e-6
    )


def test_deferred_embedding_updates_match_standard_adam():
    sequences = SEQUENCES * 2
    labels = np.tile(LABELS, 2)
    expected = random_weights()
    momentum = np.zeros_like(expected)
    variance = np.zeros_like(expected)
    for step, start in enumerate(range(0, len(labels), 2), 1):
        batch_slice = slice(start, start + 2)
        gradient = numeric_gradient(
            expected, sequences[batch_slice], labels[batch_slice]
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.999 * variance + 0.001 * gradient**2
        step_size = 0.001 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        expected -= step_size * momentum / (np.sqrt(variance) + 1e-7)

    weights = random_weights()
    no_dropout = replace(SETTINGS, dropout_rate=0)
    descent.train_on_batches(
        weights,
        no_dropout,
        sequences_to_windows(sequences),
        labels,
        np.random.default_rng(),
    )
    assert np.abs(weights - random_weights()).max() > 0.003
    assert weights == pytest.approx(expected, abs=1e-7)


def test_duplicate_windows_do_not_double_count_gradient():
    sequences = [[4] * 6, [1, 2] * 3]
    labels = LABELS[:2]
    weights = random_weights()
    dropout_mask = np.ones((2, 2, SETTINGS.num_filters))
    gradient = np.zeros_like(weights)
    views = (descent.layer_views(array, SETTINGS) for array in (weights, gradient))
    batch = sequences_to_windows(sequences)
    _, gradient[:VOCAB_SIZE] = descent.batch_gradients(
        weights[:VOCAB_SIZE], batch, labels, dropout_mask, *views
    )
    assert gradient == pytest.approx(
        numeric_gradient(weights, sequences, labels), abs=1e-6
    )


def gradient_with_active_filters(weights, cnn_settings, dropout_mask):
    """Compute the gradient, raising biases in place so only ``dropout_mask`` deactivates filters."""
    gradient = np.full_like(weights, np.nan)
    layers, layer_gradients = (
        descent.layer_views(array, cnn_settings) for array in (weights, gradient)
    )
    for bank in layers[0]:
        bank.bias[:] = 5
    gradient[
        VOCAB_SIZE + sum(cnn_settings.filter_sizes) * cnn_settings.num_filters :
    ] = 0
    _, gradient[:VOCAB_SIZE] = descent.batch_gradients(
        weights[:VOCAB_SIZE],
        sequences_to_windows(SEQUENCES),
        LABELS,
        dropout_mask,
        layers,
        layer_gradients,
    )
    return gradient


@pytest.mark.parametrize("narrow", [(0, 0, 0), (0, 2, 0), (2, 2, 0), (2, 2, 2)])
@pytest.mark.parametrize("wide", [(0, 0, 0), (2, 0, 2), (2, 2, 2)])
def test_gradients_are_correct_with_any_number_of_inactive_filters(narrow, wide):
    weights = random_weights()
    dropout_mask = np.array([[narrow], [wide]], float).repeat(len(SEQUENCES), axis=1)
    gradient = gradient_with_active_filters(weights, SETTINGS, dropout_mask)
    assert gradient == pytest.approx(
        numeric_gradient(weights, SEQUENCES, LABELS, dropout_mask), abs=1e-6
    )


def test_backward_pass_skips_inactive_filters(monkeypatch):
    def counting_matmul(left, right, **kwargs):
        product = matmul(left, right, **kwargs)
        multiplications[-1] += product.size * left.shape[-1]
        return product

    cnn_settings = replace(SETTINGS, num_filters=32)
    multiplications = []
    matmul = np.matmul
    monkeypatch.setattr(np, "matmul", counting_matmul)
    for num_active in (32, 2):
        multiplications.append(0)
        dropout_mask = np.zeros((2, len(SEQUENCES), cnn_settings.num_filters))
        dropout_mask[:, :, :num_active] = 2
        weights = descent.initial_weights(cnn_settings, VOCAB_SIZE, 3).astype(float)
        gradient_with_active_filters(weights, cnn_settings, dropout_mask)
    assert multiplications[1] < 0.45 * multiplications[0]


def test_unpickled_weights_train_with_canonical_dtype_for_fast_loops(monkeypatch):
    def batch_gradients_spy(embeddings, *args, **kwargs):
        dtypes.append(embeddings.dtype)
        return batch_gradients(embeddings, *args, **kwargs)

    dtypes = []
    batch_gradients = descent.batch_gradients
    monkeypatch.setattr(descent, "batch_gradients", batch_gradients_spy)
    local_weights = random_weights().astype(np.float32)
    unpickled_weights = pickle.loads(pickle.dumps(local_weights))
    for weights in (local_weights, unpickled_weights):
        rng = np.random.default_rng(4)
        descent.train_on_batches(
            weights, SETTINGS, sequences_to_windows(SEQUENCES), LABELS, rng
        )
    assert {dtype is np.dtype(np.float32) for dtype in dtypes} == {True}
    assert np.array_equal(unpickled_weights, local_weights)


@pytest.mark.parametrize("size", [1, 4, 8])
@pytest.mark.parametrize(
    "shape", [SETTINGS, replace(SETTINGS, embedding_dim=100, num_filters=64)]
)
def test_stacked_training_exactly_matches_individual_training(shape, size):
    shape, dropout_rates = replace(shape, batch_size=size), [0.5, 0.6, 0]
    train_data = sequences_to_windows(SEQUENCES * 11), np.tile(LABELS, 11)
    individual_weights = [
        descent.initial_weights(replace(shape, seed=seed), VOCAB_SIZE, 3)
        for seed in range(3)
    ]
    stacked_weights = np.stack(individual_weights)
    errors = descent.train_on_batches(
        stacked_weights, shape, *train_data, np.random.default_rng(5), dropout_rates
    )
    for index, (rate, weights) in enumerate(zip(dropout_rates, individual_weights)):
        cnn_settings = replace(shape, dropout_rate=rate)
        rng = np.random.default_rng(5)
        assert np.array_equal(
            errors[index],
            descent.train_on_batches(weights, cnn_settings, *train_data, rng),
        )
        assert np.array_equal(stacked_weights[index], weights)


def test_early_stopping_selects_earliest_epoch_on_tied_loss():
    losses = [0.9, 0.5, 0.5, 0.6]
    assert [EarlyStopping().is_due(losses[:n]) for n in range(5)] == [False] * 4 + [
        True
    ]
    assert best_epoch(losses) == 2
    assert EarlyStopping(max_epochs=2).is_due([0.9, 0.5])


@pytest.mark.parametrize("rows", [1, 5_000, 10**6, 10**9, 10**12])
def test_sharding_respects_limits_for_any_row_count(rows):
    sharding = Sharding(max_shards_per_wave=4_096)
    num_shards = sharding.shards(math.ceil(rows / sharding.waves(rows)))
    assert num_shards <= sharding.max_shards_per_wave
    assert rows / (sharding.waves(rows) * num_shards) <= sharding.max_shard_rows


@pytest.mark.parametrize(
    "change", [{"filter_sizes": (101,)}, {"dropout_rate": 1}, {"batch_size": 0}]
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError, match="must"):
        CnnSettings(**change)
