"""CNN forward pass over one task's rows (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014).

Comments are much shorter than the padded sequence, and all padding-only windows are identical, so
the full padding is never materialized. Each row gets one window ending at each of its words, plus
one representing the leading padding. This matches the padded result at a tenth of the cost.

Because words repeat, each distinct word is multiplied by the kernels only once. A window's response
is then a sum of those products.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# These limits bound memory use during prediction, regardless of the row count.
_PRODUCTS_PER_CHUNK = 2**25
_WINDOWS_PER_BLOCK = 256


class FilterBank(NamedTuple):
    """Filters of the same width. ``kernel`` holds a vector for each window position and filter."""

    kernel: np.ndarray
    bias: np.ndarray
    out_weight: np.ndarray

    @property
    def width(self) -> int:
        """The number of words that a filter spans."""
        return len(self.kernel)


class Windows(NamedTuple):
    """Sliding windows for consecutive rows, with those of row ``i`` at ``bounds[i]:bounds[i+1]``.

    ``ids`` holds the word ids in each window. ``room`` holds the number of sequence positions up to
    the end of the window, which is the maximum filter width that fits there.
    """

    ids: np.ndarray
    room: np.ndarray
    bounds: np.ndarray

    def rows(self, start: int, stop: int) -> Windows:
        """Return the windows for a range of rows."""
        bounds = self.bounds[start : stop + 1]
        span = slice(bounds[0], bounds[-1])
        return Windows(self.ids[span], self.room[span], bounds - bounds[0])

    def renumbered(self) -> tuple[np.ndarray, Windows]:
        """Return the distinct ids and the windows with each id remapped to its index among them."""
        # Every id, including padding, is the last id of some window.
        last_ids = self.ids[:, -1]
        is_present = np.zeros(last_ids.max(initial=0) + 1, bool)
        is_present[last_ids] = True
        (unique_ids,) = is_present.nonzero()
        id_to_index = np.empty(len(is_present), np.intp)
        id_to_index[unique_ids] = np.arange(len(unique_ids))
        return unique_ids, Windows(id_to_index.take(self.ids), self.room, self.bounds)


def make_windows(
    ids: np.ndarray, lengths: np.ndarray, width: int, sequence_length: int
) -> Windows:
    """Build windows from concatenated, unpadded ``ids``, at most ``sequence_length`` per row."""
    bounds = np.concatenate(([0], np.cumsum(lengths + 1)))
    row_indices = np.repeat(np.arange(len(lengths)), lengths + 1)
    positions = np.arange(bounds[-1]) - bounds[row_indices]
    # With `width` zeros before each row, a window is a contiguous slice ending at its last word.
    ends = np.arange(bounds[-1]) + (row_indices + 1) * (width - 1)
    padded = np.zeros(len(ids) + len(lengths) * width, dtype=np.int32)
    padded[ends[positions > 0]] = ids
    window_ids = padded[ends[:, None] + np.arange(1 - width, 1)]
    return Windows(
        window_ids, sequence_length - lengths[row_indices] + positions, bounds
    )


def project(vectors: np.ndarray, bank: FilterBank) -> np.ndarray:
    """Compute each word's contribution to the responses, by word, window position and filter."""
    products = vectors @ bank.kernel.reshape(-1, vectors.shape[1]).T
    return products.reshape(len(vectors), bank.width, -1)


def convolve(
    products: np.ndarray, ids: np.ndarray, max_widths: np.ndarray
) -> np.ndarray:
    """Compute each filter's response to each window, before adding the bias."""
    width = products.shape[1]
    responses = products[ids[:, -width], 0]
    for position in range(1, width):
        responses += products[ids[:, position - width], position]
    responses[max_widths < width] = -np.inf
    return responses


def predict(
    embedding: np.ndarray, banks: list[FilterBank], windows: Windows
) -> np.ndarray:
    """Return each row's weighted sum of filter responses after max pooling and ReLU.

    Uses double precision so that batch composition has a negligible effect on a prediction.
    """
    window_counts = np.diff(windows.bounds)
    unique_ids, local_windows = windows.renumbered()
    products_per_word = max((bank.width * len(bank.bias) for bank in banks), default=0)
    if (
        len(window_counts) > 1
        and len(unique_ids) * products_per_word > _PRODUCTS_PER_CHUNK
    ):
        halves = windows.rows(0, len(window_counts) // 2), windows.rows(
            len(window_counts) // 2, len(window_counts)
        )
        return np.concatenate([predict(embedding, banks, half) for half in halves])

    predictions = np.zeros(len(window_counts))
    for bank in banks:
        products = project(embedding[unique_ids].astype(np.float64), bank)
        # Bucket rows by window count so that each block is max-pooled in a single operation.
        for count in np.unique(window_counts):
            bucket = np.flatnonzero(window_counts == count)
            block_rows = max(1, _WINDOWS_PER_BLOCK // count)
            for rows in np.split(bucket, range(block_rows, len(bucket), block_rows)):
                indices = (
                    local_windows.bounds[rows] + np.arange(count)[:, None]
                ).ravel()
                responses = convolve(
                    products, local_windows.ids[indices], local_windows.room[indices]
                )
                pooled = responses.reshape(count, len(rows), -1).max(axis=0) + bank.bias
                predictions[rows] += (np.maximum(pooled, 0) * bank.out_weight).sum(
                    axis=1
                )
    return predictions
