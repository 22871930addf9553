"""Vectorized word tokenization and hashing for Arrow batches, run inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MEGABYTE = 1 << 20


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    dictionary: pa.Array

    def dictionary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in input order."""
        return self.dictionary_hashes()[self.codes]


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``column``. An oversized row is yielded alone."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end
    # The Python worker is reused, so release unused memory for later tasks.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Lowercase ASCII letters and split on ASCII whitespace. ``texts`` must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    if not is_word.all():
        tokens = tokens.filter(is_word)
        offsets = lengths_to_offsets(is_word)[offsets]
    encoded = tokens.dictionary_encode()
    return TokenizedBatch(encoded.indices.to_numpy(), offsets, encoded.dictionary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Serialize each sequence of token ids as little-endian unsigned 32-bit integers."""
    buffers = map(
        pa.py_buffer, (lengths_to_offsets(4 * lengths), ids.astype("<u4", copy=False))
    )
    packed = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, *buffers])
    return packed.cast(pa.binary())


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values in O(log width) passes."""
    num_windows = max(0, len(hashes) - width + 1)
    current_width = 1
    while current_width < width and num_windows:
        step = min(current_width, width - current_width)
        hashes = (
            splitmix64_finalize(hashes[:-step] + np.uint64(current_width))
            + hashes[step:]
        )
        current_width += step
    return hashes[:num_windows]
