"""Batch tokenization of text within a Spark task."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tonegauge.llm.batches import MEGABYTE, split_batches_by_size, lengths_to_offsets

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_STRING = 64
_LONGEST_RANKED_STRING = 4096


def default_tokenizer() -> str:
    """Return the path of the default byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "give a tokenizer file, or set TOKENIZER_DIR to the folder that holds it"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class EncodedBatch(NamedTuple):
    """A batch of rows with their token ids. Row ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    ids: np.ndarray
    offsets: np.ndarray


class SharedTokenizer:
    """A ``tokenizers`` definition that is read once on the driver and broadcast to executors."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        definition = Path(path or default_tokenizer()).read_text(encoding="utf-8")
        self.sha256 = hashlib.sha256(definition.encode()).hexdigest()
        self._shared = spark.sparkContext.broadcast(
            (definition, merge_ranks(definition))
        )

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(Tokenizer.from_str(self._shared.value[0]).get_vocab().values())

    def encode(
        self, batches: Iterable[pa.RecordBatch], text_col: str, end_id: int
    ) -> Iterator[EncodedBatch]:
        """Encode each text and append ``end_id``, a few megabytes at a time. Runs on executors."""
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in split_batches_by_size(batches, text_col, 4 * MEGABYTE):
            encoder = encoder or BatchEncoder(*self._shared.value)
            ids, offsets = encoder.encode(batch[text_col])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield EncodedBatch(batch, terminated_ids, offsets + np.arange(len(offsets)))


def merge_ranks(definition: str) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Return the bytes-to-id map and added tokens of a plain byte-level BPE, otherwise ``None``."""
    spec = json.loads(definition)
    if not _is_plain_byte_bpe(spec):
        return None
    # Byte-level vocabularies keep visible bytes as is and map the rest to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token not in added_tokens
    }
    return ranks, added_tokens


class BatchEncoder:
    """Encodes text using a ``tokenizers`` definition, without adding special tokens.

    When ``merge_ranks`` are available, two optimizations make encoding several times faster. First,
    such a tokenizer never merges across the whitespace that starts a word, so texts are split there
    and each distinct piece is encoded once per batch. Second, ``tiktoken`` applies the same merges
    to the pieces, except where the two libraries could disagree: added tokens, very long words and
    code points at or above U+0800.
    """

    def __init__(self, definition: str, bpe_tables: tuple[dict, dict] | None) -> None:
        self._definition, self._merger = definition, None
        if bpe_tables is None:
            return
        ranks, added_tokens = bpe_tables
        self._merger = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._unusual = re.compile(
            "|".join(["[^\0-\u07ff]", *map(re.escape, added_tokens)])
        )
        vocab = ranks | {
            content.encode(): token_id for content, token_id in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._starts_word = np.arange(256) > 32
        self._starts_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(content.encode()[0] for content in added_tokens),
            ]
        ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must not be null."""
        if not self._merger:
            return self._encode_each(texts)
        data, text_offsets = _strings_to_buffers(texts)
        is_boundary = self._word_starts(data)
        # Don't attach a text's trailing whitespace to the first word of the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _strings_from_buffers(data, boundaries).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks, then split the ids by word using the tokens' byte offsets."""
        data, offsets = _strings_to_buffers(words)
        is_chunk_start = ~self._word_starts(data)[offsets]
        is_chunk_start[:-1] |= np.diff(offsets) < 2
        is_chunk_start[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_each(_strings_from_buffers(data, offsets[is_chunk_start]))
        token_byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_byte_offsets, offsets), ids
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [self._encode_one(text.as_py()) for text in texts]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids_per_text), np.int64))
        return np.concatenate([np.empty(0, np.uint32), *ids_per_text]), offsets

    def _encode_one(self, text: str) -> np.ndarray:
        if (
            self._merger
            and len(text) <= _LONGEST_RANKED_STRING
            and not self._unusual.search(text)
        ):
            return self._merger.encode_to_numpy(text, disallowed_special=())
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` marking each space or newline before a word."""
        starts = np.zeros(len(data) + 1, bool)
        whitespace_indices = np.flatnonzero((data[:-1] == 32) | (data[:-1] == 10))
        starts[whitespace_indices] = self._starts_word[data[1:][whitespace_indices]]
        return starts


def _is_plain_byte_bpe(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    if not (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in spec["added_tokens"]
        )
    ):
        return False
    # Ids can serve as merge ranks only if the tokens after the 256 bytes match the merges in order.
    added_tokens = {token["content"] for token in spec["added_tokens"]}
    tokens = sorted(model["vocab"].keys() - added_tokens, key=model["vocab"].get)
    return tokens[256:] == [
        "".join(merge).replace(" ", "") for merge in model["merges"]
    ]


def _strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
