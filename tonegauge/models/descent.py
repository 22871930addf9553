"""Mini-batch Adam on one shard of examples (Kingma and Ba, 2015).

A network's weights are stored in one matrix with ``embedding_dim`` columns: one row per word id,
followed by rows for the filters and the output layer. This lets Spark shuffle and average any part
of a network as plain rows.

Networks whose settings differ only in dropout rate see the same batches, so they can be trained in
lockstep. This amortizes the many NumPy calls whose overhead exceeds the cost of their arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

import numpy as np

from tonegauge.models.batches import (
    FIRST_PRODUCT,
    NO_ROOM,
    UNREACHED,
    make_batches,
    window_parts,
)
from tonegauge.models.convolution import FilterBank, Windows
from tonegauge.models.settings import CnnSettings

# Filter banks and output intercept, concatenated across networks when training in lockstep.
Layers = tuple[list[FilterBank], np.ndarray]

MOMENTUM_DECAY = 0.9
VARIANCE_DECAY = 0.999
EPSILON = 1e-7

_EMBEDDING_RANGE = 0.05
_FLUSH_EVERY = 64
_NEGLIGIBLE = 1e-30
_CACHE_LINE = 64
_WORDS_AT_ONCE = 128


def layer_rows(settings: CnnSettings) -> int:
    """Return the number of trailing weight rows that hold the filters and the output layer."""
    num_scalars = 2 * len(settings.filter_sizes) * settings.num_filters + 1
    kernel_rows = sum(settings.filter_sizes) * settings.num_filters
    return kernel_rows + math.ceil(num_scalars / settings.embedding_dim)


def layer_views(weights: np.ndarray, settings: CnnSettings) -> Layers:
    """Return the filter banks and the intercept as views that share memory with ``weights``."""
    kernel_ends = np.cumsum(settings.filter_sizes) * settings.num_filters
    *kernels, scalar_rows = np.split(weights[-layer_rows(settings) :], kernel_ends)
    scalars = scalar_rows.reshape(-1)
    bank_scalars = scalars[: 2 * len(kernels) * settings.num_filters].reshape(
        len(kernels), 2, -1
    )
    shape = (-1, settings.num_filters, settings.embedding_dim)
    banks = [
        FilterBank(kernel.reshape(shape), *pair)
        for kernel, pair in zip(kernels, bank_scalars)
    ]
    return banks, scalars[-1:]


def initial_weights(
    settings: CnnSettings, word_ids: int, mean_label: float
) -> np.ndarray:
    """Initialize small random embeddings, Glorot-uniform layers and a mean-label intercept."""
    rng = np.random.default_rng(settings.seed)
    weights = np.zeros(
        (word_ids + layer_rows(settings), settings.embedding_dim), np.float32
    )
    banks, intercept = layer_views(weights, settings)
    out_range = math.sqrt(6 / (len(banks) * settings.num_filters + 1))
    for bank in banks:
        kernel_range = math.sqrt(
            6 / (bank.width * (settings.embedding_dim + settings.num_filters))
        )
        bank.kernel[:] = rng.uniform(-kernel_range, kernel_range, bank.kernel.shape)
        bank.out_weight[:] = rng.uniform(-out_range, out_range, settings.num_filters)
    intercept[:] = mean_label
    embedding = weights[:word_ids]
    embedding[:] = rng.uniform(-_EMBEDDING_RANGE, _EMBEDDING_RANGE, embedding.shape)
    return weights


def batch_gradients(
    vectors: np.ndarray,
    batch: Windows,
    labels: np.ndarray,
    keep: np.ndarray,
    layers: Layers,
    gradients: Layers,
    *,
    parts: np.ndarray | None = None,
    kernel_done: Callable[[int], None] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate a batch's MSE loss into ``gradients``; return its errors and word gradients.

    The batch's ids index into ``vectors``. ``keep`` is the dropout multiplier by bank, row and
    filter, and ``parts`` is the batch's precomputed ``window_parts``, if available. ``kernel_done``
    is called with a bank's index once its kernel gradient is ready and the kernel is safe to
    update. For lockstep networks, ``vectors`` and both results have a leading network axis.
    """
    banks, intercept = layers
    *network_shape, num_words, dim = vectors.shape
    num_filters = keep.shape[2]
    widths = [len(bank.kernel) for bank in banks]
    banks_per_network = len(banks) // len(intercept)
    inputs = [
        embedding
        for embedding in vectors.reshape(-1, num_words, dim)
        for _ in range(banks_per_network)
    ]
    products = np.empty(
        (FIRST_PRODUCT + num_words * sum(widths), num_filters), vectors.dtype
    )
    products[UNREACHED], products[NO_ROOM] = 0, -np.inf
    offsets = accumulate([num_words * width for width in widths], initial=FIRST_PRODUCT)
    for bank, embedding, (start, stop) in zip(banks, inputs, pairwise(offsets)):
        np.matmul(
            embedding,
            bank.kernel.reshape(-1, dim).T,
            out=products[start:stop].reshape(num_words, -1),
        )

    parts = window_parts(batch, widths, num_words) if parts is None else parts
    responses = products.take(parts[0], axis=0)
    for position in range(1, len(parts)):
        responses += products.take(parts[position], axis=0)
    pooled = np.empty((len(labels), len(banks), num_filters), products.dtype)
    for pooled_row, (start, stop) in zip(pooled, pairwise(batch.bounds.tolist())):
        np.maximum.reduce(responses[start:stop], out=pooled_row)
    out_weights = np.array([bank.out_weight for bank in banks])[:, None]
    pre_activations = pooled.swapaxes(0, 1).copy()
    pre_activations += np.array([bank.bias for bank in banks])[:, None]
    gates = keep * (pre_activations > 0)
    activations = pre_activations * gates
    terms = (activations * out_weights).reshape(
        len(intercept), banks_per_network, -1, num_filters
    )
    errors = np.add.reduce(terms, axis=(1, 3)) + intercept[:, None] - labels

    output_grads = errors * (2 / len(labels))
    bank_output_grads = output_grads.repeat(banks_per_network, axis=0)
    pooled_grads = gates * out_weights * bank_output_grads[:, :, None]
    bank_grads, intercept_grad = gradients
    for bank_index, bank_grad in enumerate(bank_grads):
        np.add.reduce(pooled_grads[bank_index], out=bank_grad.bias)
        np.matmul(
            bank_output_grads[bank_index],
            activations[bank_index],
            out=bank_grad.out_weight,
        )
    intercept_grad[:] = np.add.reduce(output_grads, axis=1)

    active = gates.astype(bool).swapaxes(0, 1).copy()
    window_indices, row_indices, filter_indices = _max_pool_indices(
        responses, pooled, active, batch.bounds
    )
    response_grads = pooled_grads.swapaxes(0, 1).take(
        row_indices * (len(banks) * num_filters) + filter_indices
    )
    columns, column_filters = _gradient_columns(active)
    ids = batch.ids.take(window_indices, axis=0)
    product_grads = _product_gradients(
        num_words, columns, column_filters, filter_indices, ids, response_grads
    )

    bank_word_grads = np.empty((len(banks), num_words, dim), vectors.dtype)
    # Iterate in reverse: the last kernel is still in CPU cache, and the next batch needs the first.
    for bank_index in reversed(range(len(banks))):
        kernel = banks[bank_index].kernel.take(column_filters[bank_index], axis=1)
        flat_kernel = kernel.reshape(-1, dim)
        product_grad = product_grads[bank_index][:, -len(flat_kernel) :]
        np.matmul(product_grad, flat_kernel, out=bank_word_grads[bank_index])
        # Overwrite the kernel copy with its gradient, since that memory is already in cache.
        np.matmul(product_grad.T, inputs[bank_index], out=flat_kernel)
        # No index needs clipping, but the default mode would buffer the output.
        kernel.take(
            columns[bank_index], axis=1, out=bank_grads[bank_index].kernel, mode="clip"
        )
        if kernel_done:
            kernel_done(bank_index)
    word_grads = np.add.reduce(
        bank_word_grads.reshape(*network_shape, banks_per_network, num_words, dim),
        axis=-3,
    )
    return errors.reshape(*network_shape, -1), word_grads


def _gradient_columns(active: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each bank, map filters to gradient columns and columns back to filters.

    Dropout and ReLU leave about half of a trained network's filters inactive for an entire batch.
    Their gradient is zero, so the inactive filters in a bank share one column of zeros.
    """
    active_filters = np.logical_or.reduce(active).astype(np.intp)
    ranks = np.add.accumulate(active_filters, axis=1)
    columns = ranks * active_filters - np.minimum.reduce(
        active_filters, axis=1, keepdims=True
    )
    column_filters = np.empty_like(columns)
    column_filters[np.arange(len(active_filters))[:, None], columns] = np.arange(
        active_filters.shape[1]
    )
    return columns, [
        filters[: count + 1]
        for filters, count in zip(column_filters, ranks[:, -1].tolist())
    ]


def _product_gradients(
    words: int,
    columns: np.ndarray,
    column_filters: list[np.ndarray],
    filter_indices: np.ndarray,
    ids: np.ndarray,
    response_grads: np.ndarray,
) -> list[np.ndarray]:
    """Scatter-add each filter's response gradient to the word ``ids`` of its argmax window.

    Returns one matrix per bank, with a row per word and the bank's ``columns`` repeated for each
    window position. Positions outside a narrower filter's span come first and should be ignored.
    """
    width = ids.shape[1]
    offsets = list(
        accumulate(
            [len(filters) for filters in column_filters for _ in range(width)],
            initial=0,
        )
    )
    product_grads = np.zeros((words, offsets[-1]), response_grads.dtype)
    bank_offsets = np.array(offsets[:-1]).reshape(-1, width)
    flat_indices = bank_offsets.take(filter_indices // columns.shape[1], axis=0).ravel()
    flat_indices += columns.take(filter_indices).repeat(width)
    flat_indices += ids.ravel() * offsets[-1]
    np.add.at(product_grads.ravel(), flat_indices, response_grads.repeat(width))
    return [product_grads[:, start:stop] for start, stop in pairwise(offsets[::width])]


def _max_pool_indices(
    responses: np.ndarray, pooled: np.ndarray, active: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window, row and filter indices of each active filter's first maximum per row."""
    num_filters = active[0].size
    window_to_row = np.arange(len(active)).repeat(bounds[1:] - bounds[:-1])
    is_max = responses == pooled.take(window_to_row, axis=0)
    is_max &= active.take(window_to_row, axis=0)
    (flat_indices,) = is_max.ravel().nonzero()
    window_indices = flat_indices // num_filters
    row_indices = window_to_row.take(window_indices)
    filter_indices = flat_indices - window_indices * num_filters
    if len(flat_indices) == np.count_nonzero(active):
        return window_indices, row_indices, filter_indices
    # A repeated phrase produces identical windows, so break ties by keeping the first.
    _, first_indices = np.unique(
        row_indices * num_filters + filter_indices, return_index=True
    )
    return (
        window_indices[first_indices],
        row_indices[first_indices],
        filter_indices[first_indices],
    )


def _aligned_zeros(like: np.ndarray) -> np.ndarray:
    """Allocate cache-line-aligned zeros so that no SIMD instruction spans two cache lines."""
    buffer = np.zeros(like.nbytes + _CACHE_LINE, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE
    return buffer[offset : offset + like.nbytes].view(like.dtype).reshape(like.shape)


class Adam:
    """Adam optimizer whose per-step cost is independent of the vocabulary size.

    A word absent from a batch has zero gradient, so its moments only decay and its embedding
    updates form a geometric series. Those updates are deferred and applied together when the word
    is next needed. The moments are stored without their constant factors, which are folded into
    the step sizes.

    The filters and their moments do not fit in a core's cache, so each kernel in ``layers`` is
    updated as soon as its part of ``gradients`` is filled, while both are still cached.
    """

    def __init__(
        self, weights: np.ndarray, settings: CnnSettings, num_steps: int
    ) -> None:
        """Initialize the optimizer state. ``weights`` holds one matrix per lockstep network."""
        num_words = weights.shape[1] - layer_rows(settings)
        self._embedding = weights[:, :num_words]
        self._trained_layers = weights[:, num_words:]
        # Store each word's embeddings and both moments contiguously, since a step needs them all.
        self._words = np.zeros(
            (num_words, 3, len(weights), settings.embedding_dim), weights.dtype
        )
        self._words[:, 0] = self._embedding.swapaxes(0, 1)
        layer_state = [_aligned_zeros(self._trained_layers) for _ in range(4)]
        self._layer_weights, self._layer_momentum, _, gradient = layer_state
        self._layer_weights[:] = self._trained_layers
        self.layers, *moments, (bank_grads, intercept_grad) = (
            (
                [
                    bank
                    for matrix in tensor
                    for bank in layer_views(matrix, settings)[0]
                ],
                tensor[:, -1, -1],
            )
            for tensor in layer_state
        )
        # All kernel gradients reuse the same buffer, one at a time.
        grad_buffer = gradient[0, : max(settings.filter_sizes) * settings.num_filters]
        grad_buffer = grad_buffer.reshape(
            -1, settings.num_filters, settings.embedding_dim
        )
        bank_grads = [
            bank._replace(kernel=grad_buffer[: bank.width]) for bank in bank_grads
        ]
        self.gradients = bank_grads, intercept_grad
        bank_lists = (banks for banks, _ in (self.layers, *moments, self.gradients))
        self._kernels = [
            [view.kernel for view in bank_views] for bank_views in zip(*bank_lists)
        ]
        kernel_rows = sum(settings.filter_sizes) * settings.num_filters
        self._scalars = [tensor[:, kernel_rows:] for tensor in layer_state]
        self._updated_at = np.zeros(num_words, dtype=np.int64)
        self._step = 0

        scale = math.sqrt(1 - VARIANCE_DECAY)
        # Store the constants as arrays to avoid converting them on every NumPy call.
        self._momentum_decay, self._variance_decay, self._epsilon = (
            np.array(value, weights.dtype)
            for value in (MOMENTUM_DECAY, VARIANCE_DECAY, EPSILON / scale)
        )
        timesteps = np.arange(1, num_steps + 1)
        bias_correction = np.sqrt(1 - VARIANCE_DECAY**timesteps) / (
            1 - MOMENTUM_DECAY**timesteps
        )
        step_sizes = (
            settings.learning_rate * (1 - MOMENTUM_DECAY) / scale * bias_correction
        ).tolist()
        self._rates = [np.array(step_size, weights.dtype) for step_size in step_sizes]
        update_decay = MOMENTUM_DECAY / math.sqrt(VARIANCE_DECAY)
        # Cumulative factor for zero-gradient updates from each step through the final step.
        self._coast = np.zeros(num_steps + 1)
        for step in reversed(range(num_steps)):
            self._coast[step] = update_decay * (
                step_sizes[step] + self._coast[step + 1]
            )
        # Decay factors for the update and both moments, indexed by the number of skipped steps.
        skipped_steps = np.arange(num_steps + 1)
        self._faded = update_decay**skipped_steps
        moment_decay = np.array(
            [MOMENTUM_DECAY**skipped_steps, VARIANCE_DECAY**skipped_steps],
            weights.dtype,
        )
        self._moments_left = moment_decay[:, None, :, None]

    def current(self, words: np.ndarray) -> np.ndarray:
        """Return a copy of the words' weights and moments per network, as of the current step."""
        state = self._words.take(words, axis=0).transpose(1, 2, 0, 3).copy()
        weights, momentum, variance = state
        last_updated = self._updated_at.take(words)
        skipped_steps = self._step - last_updated
        update_scale = (
            self._coast[last_updated]
            - self._faded[skipped_steps] * self._coast[self._step]
        )
        update = update_scale.astype(weights.dtype)[:, None] * momentum
        update /= np.sqrt(variance) + self._epsilon
        weights -= update
        state[1:] *= self._moments_left.take(skipped_steps, axis=2)
        return state

    def move_kernel(self, bank_index: int) -> None:
        """Apply the current step's update to one bank's kernel."""
        self._descend(*self._kernels[bank_index])

    def end_step(
        self, words: np.ndarray, state: np.ndarray, gradient: np.ndarray
    ) -> None:
        """Update the batch's embeddings and the remaining layer weights, overwriting gradients."""
        self._descend(*self._scalars)
        self._descend(*state, gradient)
        self._step += 1
        self._words[words] = state.transpose(2, 0, 1, 3)
        self._updated_at[words] = self._step
        if self._step % _FLUSH_EVERY == 0:
            # Momentum of an inactive filter would decay into subnormal numbers, which are slow.
            momentum = self._layer_momentum
            momentum[np.abs(momentum) < _NEGLIGIBLE] = 0

    def finish(self) -> None:
        """Apply all deferred embedding updates and write the layers back to the weight matrix."""
        for start in range(0, len(self._words), _WORDS_AT_ONCE):
            words = np.arange(start, min(start + _WORDS_AT_ONCE, len(self._words)))
            self._embedding[:, words] = self.current(words)[0]
        self._trained_layers[:] = self._layer_weights

    def _descend(
        self,
        weights: np.ndarray,
        momentum: np.ndarray,
        variance: np.ndarray,
        gradient: np.ndarray,
    ) -> None:
        momentum *= self._momentum_decay
        momentum += gradient
        variance *= self._variance_decay
        variance += np.square(gradient, out=gradient)
        update = np.sqrt(variance, out=gradient)
        update += self._epsilon
        np.divide(momentum, update, out=update)
        update *= self._rates[self._step]
        weights -= update


def train_on_batches(
    weights: np.ndarray,
    settings: CnnSettings,
    windows: Windows,
    labels: np.ndarray,
    rng: np.random.Generator,
    dropout_rates: Sequence[float] = (),
) -> np.ndarray:
    """Train ``weights`` in place on the rows in order; return each row's training error.

    If ``dropout_rates`` is given, the weights and errors have a leading axis with one network per
    rate. Each network's result is identical to training it alone.
    """
    # An unpickled array has its own copy of its dtype, which disables NumPy's fast paths.
    weights = weights.view(weights.dtype.type)
    stacked_weights = weights if dropout_rates else weights[None]
    optimizer = Adam(
        stacked_weights, settings, math.ceil(len(labels) / settings.batch_size)
    )
    labels, errors = labels.astype(weights.dtype), np.empty(
        (len(stacked_weights), len(labels))
    )
    for batch in make_batches(windows, settings, rng, weights.dtype, dropout_rates):
        state = optimizer.current(batch.words)
        errors[:, batch.rows], gradient = batch_gradients(
            state[0],
            batch.windows,
            labels[batch.rows],
            batch.keep,
            optimizer.layers,
            optimizer.gradients,
            parts=batch.parts,
            kernel_done=optimizer.move_kernel,
        )
        optimizer.end_step(batch.words, state, gradient)
    optimizer.finish()
    return errors if dropout_rates else errors[0]
