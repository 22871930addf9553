"""Best-fit packing of tokenized documents into training sequences.

``tokenize_into_pieces`` tokenizes documents, ``pack_pieces`` assigns the pieces to sequences, and
``assemble_sequences`` concatenates their token ids. If only the layout is needed, drop ``ids``
before packing to avoid shuffling tokens. ``pack_sequences`` packs and assembles with a single
shuffle of the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tonegauge.llm.batches import pack_token_ids, concat_ranges
from tonegauge.llm.best_fit import best_fit
from tonegauge.llm.frames import assign_hash_groups, limit_batch_bytes, text_or_empty
from tonegauge.llm.tokenizing import SharedTokenizer
from tonegauge.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
_PIECE_FIELDS = "piece int, start long, length long, ids binary"
_SEQUENCES_PER_BATCH = 512


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it only if it exceeds ``capacity``.

    Return one row per piece with the ``keys``, ``piece`` (zero-based index), ``start`` (token
    offset in the document), ``length`` and ``ids`` (little-endian uint32). Only a document's first
    piece can be shorter than ``capacity``. The tokenizer file is read on the driver and sent to
    the executors.

    A null or empty text yields only the EOS token. Keys may be null or duplicated: each row yields
    its own pieces. A key whose name collides with one of the four new columns gets a trailing
    underscore. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    limit_batch_bytes(docs.sparkSession)
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    schema = StructType.fromDDL(_PIECE_FIELDS)
    key_aliases = [f"key{i}" for i in range(len(keys))]
    texts = docs.select(*keys, text_or_empty(text_col)).toDF(*key_aliases, "text")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in tokenizer.encode(
            batches, "text", eos_token_id
        ):
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[row_indices]
                - (piece_counts[row_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_indices) for name in key_aliases},
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": pack_token_ids(token_ids, lengths),
                }
            )

    pieces = texts.mapInArrow(
        tokenize_batches, StructType([*texts.schema[: len(keys)], *schema])
    )
    output_keys = [f"{key}_" if key.lower() in schema.names else key for key in keys]
    return pieces.toDF(*output_keys, *schema.names)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    keys: Sequence[str] = ("doc_id", "piece"),
    pieces_per_group: int = 50_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` using best-fit decreasing.

    Pieces are hash-partitioned by ``keys`` into groups of about ``pieces_per_group``. Each group is
    a representative sample of the lengths and is packed by one task, with an overhead of about one
    sequence per group. Ties in length are broken by key, so the layout is independent of input
    partitioning, unless pieces with the same key and length skew a group. Those pieces are then
    spread across all groups.

    ``length`` must be between 1 and ``capacity``. Duplicate rows and null keys are packed normally.
    The two new columns replace input columns of the same names; other columns pass through. Empty
    input returns no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    grouped_pieces, num_groups = assign_hash_groups(
        pieces, xxhash64(*keys, "length"), lit(1), pieces_per_group
    )
    sort_keys = [("length", "descending"), *((name, "ascending") for name in keys)]

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(group["row"]).sort_by(sort_keys)
        bins, offsets = np.array(list(best_fit(rows["length"].to_pylist(), capacity))).T
        rows = rows.append_column(
            "sequence_id", pa.array(bins * num_groups + key[0].as_py())
        )
        return rows.append_column("offset", pa.array(offsets))

    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return grouped_pieces.groupBy("group").applyInArrow(pack_group, schema)


def pack_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    keys: Sequence[str] = ("doc_id", "piece"),
    tokens_per_group: int = 8_000_000,
) -> DataFrame:
    """Pack ``tokenize_into_pieces`` output as in ``pack_pieces`` and return assembled sequences.

    Each row has a ``sequence_id``, ``length``, ``ids`` and ordered ``pieces``. Each piece has its
    ``offset`` and all its input columns except ``ids``. Groups are sized by token count, and one
    task both packs a group and concatenates its ids, so tokens are shuffled only once. Ties,
    duplicate rows, null keys and empty input are handled as in ``pack_pieces``.
    """
    pieces = materialize(pieces.drop("offset"))
    piece_hash = xxhash64(*keys, "length")
    grouped_pieces, num_groups = assign_hash_groups(
        pieces, piece_hash, col("length"), tokens_per_group
    )
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in (*keys, "ids")),
    ]

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        rows = pa.Table.from_struct_array(group["row"])
        sorted_indices = pc.sort_indices(rows, sort_keys).to_numpy()
        lengths = rows["length"].to_numpy()[sorted_indices]
        bins, offsets = np.array(list(best_fit(lengths.tolist(), capacity))).T
        output_order = np.lexsort((offsets, bins))
        token_ids = rows["ids"].combine_chunks()
        piece_metadata = (
            rows.drop_columns("ids")
            .take(sorted_indices)
            .append_column("offset", pa.array(offsets))
        )
        batch_boundaries = (
            np.flatnonzero(np.diff(bins[output_order] // _SEQUENCES_PER_BATCH)) + 1
        )
        for piece_indices in np.split(output_order, batch_boundaries):
            bin_ids, bin_starts = np.unique(bins[piece_indices], return_index=True)
            sequence_lengths = np.add.reduceat(lengths[piece_indices], bin_starts)
            concatenated_ids = np.frombuffer(
                b"".join(token_ids.take(sorted_indices[piece_indices]).to_pylist()),
                "<u4",
            )
            piece_structs = (
                piece_metadata.take(piece_indices).to_struct_array().combine_chunks()
            )
            yield pa.record_batch(
                {
                    "sequence_id": bin_ids * num_groups + group["group"][0].as_py(),
                    "length": sequence_lengths,
                    "ids": pack_token_ids(concatenated_ids, sequence_lengths),
                    "pieces": pa.ListArray.from_arrays(
                        [*bin_starts, len(piece_indices)], piece_structs
                    ),
                }
            )

    piece_schema = StructType([*pieces.drop("ids").schema]).add("offset", "long")
    schema = StructType.fromDDL("sequence_id long, length long, ids binary")
    return grouped_pieces.groupBy("group").applyInArrow(
        pack_group, schema.add("pieces", ArrayType(piece_schema))
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``length``, ``ids`` and ``boundaries`` (piece start offsets)."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            col("parts.offset").alias("boundaries"),
        )
    )
