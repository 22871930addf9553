"""Read and write one part of a tokenized corpus: three memory-mappable files written by one task.

    <part>.tokens    the concatenated token ids, as little-endian unsigned integers
    <part>.offsets   each document's start plus the final end, as unsigned 64-bit token offsets
    <part>.keys      the document keys, as an Arrow file

The first two have no header, so ``numpy.memmap`` can read them directly.
"""

from __future__ import annotations

import uuid
import zlib
from contextlib import ExitStack
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow import fs

OFFSET_TYPE = np.dtype("<u8")

_SUFFIXES = ("tokens", "offsets", "keys")


def id_type(largest_id: int) -> np.dtype:
    """Return little-endian uint16 if it can hold every id, otherwise uint32."""
    if not 0 <= largest_id < 2**32:
        raise ValueError("token ids must be unsigned 32-bit integers")
    return np.dtype("<u2" if largest_id < 2**16 else "<u4")


class Checksum:
    """Running CRC-32 checksums of a part's ids and document end offsets, independent of batching."""

    def __init__(self) -> None:
        self._of_ids = self._of_ends = 0

    def __str__(self) -> str:
        return f"{self._of_ids:08x}{self._of_ends:08x}"

    def add(self, ids: np.ndarray, ends: np.ndarray) -> None:
        """Update the checksums with the next documents. Both arrays must be in on-disk format."""
        self._of_ids, self._of_ends = zlib.crc32(ids, self._of_ids), zlib.crc32(
            ends, self._of_ends
        )


class PartWriter:
    """Streams documents into a part, using temporary files that are renamed once all are complete.

    A failed task therefore leaves nothing at the final paths, and a retry writes the same bytes.
    """

    def __init__(self, part: str, dtype: np.dtype, key_type: pa.DataType) -> None:
        self._system, self._path = _resolve(part)
        self._dtype = dtype
        self._attempt = uuid.uuid4().hex
        self._open = ExitStack()
        self._system.create_dir(self._path.rpartition("/")[0])
        self._tokens, self._offsets, keys_stream = (
            self._open.enter_context(
                self._system.open_output_stream(self._draft(suffix))
            )
            for suffix in _SUFFIXES
        )
        self._keys = self._open.enter_context(
            pa.ipc.new_file(keys_stream, pa.schema({"key": key_type}))
        )
        self._offsets.write(np.zeros(1, OFFSET_TYPE))
        self.documents = self.tokens = 0
        self.checksum = Checksum()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._open.close()
        for suffix in _SUFFIXES:
            if exc_type:
                self._system.delete_file(self._draft(suffix))
            else:
                self._system.move(self._draft(suffix), f"{self._path}.{suffix}")

    def append(self, keys: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents, where document ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""
        stored_ids = ids[offsets[0] : offsets[-1]].astype(self._dtype)
        ends = (offsets[1:] - offsets[0] + self.tokens).astype(OFFSET_TYPE)
        self._tokens.write(stored_ids)
        self._offsets.write(ends)
        self.checksum.add(stored_ids, ends)
        self._keys.write(pa.record_batch({"key": keys}))
        self.documents += len(keys)
        self.tokens += int(offsets[-1] - offsets[0])

    def _draft(self, suffix: str) -> str:
        return f"{self._path}.{suffix}.{self._attempt}.tmp"


class PartReader:
    """Random-access reader for a part. Local files are memory-mapped; others use range reads."""

    def __init__(self, part: str, dtype: np.dtype) -> None:
        filesystem, path = _resolve(part)
        self._dtype = dtype
        with filesystem.open_input_file(f"{path}.offsets") as file:
            self.offsets = np.frombuffer(file.read_buffer(), OFFSET_TYPE).view(np.int64)
        with filesystem.open_input_file(f"{path}.keys") as file:
            self.keys = pa.ipc.open_file(file).read_all()["key"].combine_chunks()
        self._tokens = filesystem.open_input_file(f"{path}.tokens")
        lengths_match = len(self.offsets) == len(self.keys) + 1
        if (
            not lengths_match
            or self._tokens.size() != self.offsets[-1] * dtype.itemsize
        ):
            raise ValueError(f"the files of {part} do not agree in length")
        if self.offsets[0] or (self.offsets[1:] <= self.offsets[:-1]).any():
            raise ValueError(f"the offsets of {part} do not rise from 0")

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``. The read is zero-copy for memory-mapped files."""
        self._tokens.seek(start * self._dtype.itemsize)
        buffer = self._tokens.read_buffer((end - start) * self._dtype.itemsize)
        return np.frombuffer(buffer, self._dtype)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` within this part."""
        return self.ids(*self.offsets[index : index + 2])


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), rest
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
