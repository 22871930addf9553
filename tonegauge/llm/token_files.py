"""Store a tokenized corpus as flat binary files that training code can memory-map.

Each task tokenizes one key range and writes it as parts (see ``token_parts``) whose offsets start
at 0. A manifest then records each part's global offset, the prefix sum of the preceding part sizes.
Tasks therefore run independently, and concatenating the token files in name order gives the corpus.

Tasks access the files through PyArrow, so any file system it supports works, including mounted
directories, HDFS and S3.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import StructField, StructType

from tonegauge.errors import LocationError
from tonegauge.llm.batches import MEGABYTE, pack_token_ids
from tonegauge.llm.frames import limit_batch_bytes, text_or_empty
from tonegauge.llm.token_parts import Checksum, PartReader, PartWriter, id_type
from tonegauge.llm.tokenizing import EncodedBatch, SharedTokenizer
from tonegauge.operators.ranking import add_running_totals
from tonegauge.sources import files
from tonegauge.sources.versions import (
    VERSIONS_FOLDER,
    Version,
    current_version,
    new_version,
)

_WRITTEN = "part string, documents long, tokens long, checksum string"
_MANIFEST = f"{_WRITTEN}, first_document long, first_token long"
_DOCUMENT_FIELDS = "number long, start long, n_tokens long, ids binary"
_READ_TOKENS = MEGABYTE


@dataclass(frozen=True)
class TokenFiles:
    """A stored corpus of token ids."""

    spark: SparkSession
    version: Version

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> TokenFiles:
        """Open the latest corpus written to ``location`` by ``write_token_files``."""
        version = current_version(spark, location)
        if not version or "id_type" not in version.notes:
            raise LocationError(f"{location} holds no token files")
        return cls(spark, version)

    @property
    def folder(self) -> str:
        """The fully qualified path of the directory containing the parts."""
        return files.qualified(self.spark, self.version.folder)

    @property
    def dtype(self) -> np.dtype:
        """The dtype of the ids in the token files."""
        return np.dtype(self.version.notes["id_type"])

    def manifest(self) -> DataFrame:
        """Return one row per ``part`` with its size, checksum, and document and token offsets."""
        return self.spark.read.schema(_MANIFEST).parquet(f"{self.folder}/manifest")

    def part(self, name: str) -> PartReader:
        """Open one part in the current process, as a data loader would."""
        return PartReader(f"{self.folder}/{name}", self.dtype)

    def documents(self) -> DataFrame:
        """Read the corpus as one row per document, with its ``key``, ``number`` and tokens.

        ``start`` is the document's global token offset, and ``n_tokens`` is its length including
        the end id. ``ids`` holds little-endian unsigned 32-bit integers regardless of the stored
        dtype. The read fails if a part's ids or offsets have changed since they were written.
        """
        key_field = StructField.fromJson(self.version.notes["key"])
        schema = StructType([key_field, *StructType.fromDDL(_DOCUMENT_FIELDS)])
        parts = self.manifest().repartition(max(1, self.version.notes["parts"]))
        return parts.mapInArrow(partial(_read_parts, self.folder, self.dtype), schema)


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_tokens: int = 1 << 28,
) -> TokenFiles:
    """Tokenize every text, append ``end_id``, and store the ids in ascending order of ``id_col``.

    Ids are stored in 16 bits if the vocabulary fits, and 32 bits otherwise. A part is closed after
    the document that brings it to ``part_tokens``, so documents are never split. The write
    atomically replaces an existing corpus at ``location``, but fails if a table or model is there.

    Null or empty text is encoded as just the end id. Null keys sort first, and ties are broken by
    text hash. Duplicate rows are preserved and can still be distributed across tasks. Other columns
    are ignored, and empty input produces a corpus with no parts.
    """
    spark = docs.sparkSession
    if part_tokens < 1 or end_id < 0:
        raise ValueError("part_tokens must be positive, and end_id not negative")
    version = current_version(spark, location)
    has_other_files = set(files.list_entry_names(spark, location)) - {VERSIONS_FOLDER}
    if has_other_files or (version and "id_type" not in version.notes):
        raise LocationError(f"{location} holds something other than token files")
    limit_batch_bytes(spark)
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    dtype = id_type(max(tokenizer.largest_id, end_id))

    keyed_docs = docs.select(
        col(id_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    sorted_docs = (
        keyed_docs.withColumns(
            {"tie": xxhash64("text"), "origin": spark_partition_id()}
        )
        .repartitionByRange("key", "tie", "origin")
        .sortWithinPartitions("key", "tie")
    )
    with new_version(spark, location) as draft:
        folder = files.qualified(spark, draft.folder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoded = tokenizer.encode(batches, "text", end_id)
            return _write_parts(encoded, folder, dtype, part_tokens)

        manifest = _with_start_offsets(
            sorted_docs.select("key", "text").mapInArrow(write_partition, _WRITTEN)
        )
        manifest.write.parquet(f"{folder}/manifest")
        draft.notes = {
            "id_type": dtype.str,
            "end_id": end_id,
            "tokenizer_sha256": tokenizer.sha256,
            "key": keyed_docs.schema.toNullable()["key"].jsonValue(),
            "parts": manifest.count(),
        }
    return TokenFiles(spark, draft.committed)


def _with_start_offsets(written: DataFrame) -> DataFrame:
    sizes = {"documents_so_far": col("documents"), "tokens_so_far": col("tokens")}
    running_totals = add_running_totals(
        written.withColumn("corpus", lit(0)), ["corpus"], ["part"], sizes
    )
    return running_totals.select(
        *written.columns,
        (col("documents_so_far") - col("documents")).alias("first_document"),
        (col("tokens_so_far") - col("tokens")).alias("first_token"),
    )


def _write_parts(
    encoded: Iterator[EncodedBatch], folder: str, dtype: np.dtype, part_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to parts whose names sort in document order."""
    names = (
        f"part-{TaskContext.get().partitionId():08d}-{index:06d}" for index in count()
    )
    pending = next(encoded, None)
    while pending:
        name = next(names)
        with PartWriter(f"{folder}/{name}", dtype, pending.rows["key"].type) as writer:
            while pending and writer.tokens < part_tokens:
                rows, ids, offsets = pending
                n_docs = np.searchsorted(
                    offsets[:-1], offsets[0] + part_tokens - writer.tokens
                )
                writer.append(rows["key"][:n_docs], ids, offsets[: n_docs + 1])
                remaining = EncodedBatch(rows[n_docs:], ids, offsets[n_docs:])
                pending = remaining if len(remaining.rows) else next(encoded, None)
        sizes = {"documents": [writer.documents], "tokens": [writer.tokens]}
        yield pa.record_batch(
            {"part": [name], **sizes, "checksum": [str(writer.checksum)]}
        )


def _read_parts(
    folder: str, dtype: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        reader = PartReader(f"{folder}/{entry['part']}", dtype)
        checksum = Checksum()
        start = 0
        while start < len(reader.keys):
            end = np.searchsorted(
                reader.offsets[:-1], reader.offsets[start] + _READ_TOKENS
            )
            offsets = reader.offsets[start : end + 1]
            ids = reader.ids(offsets[0], offsets[-1])
            checksum.add(ids, offsets[1:])
            yield pa.record_batch(
                {
                    "key": reader.keys[start:end],
                    "number": entry["first_document"] + np.arange(start, end),
                    "start": entry["first_token"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_token_ids(ids, np.diff(offsets)),
                }
            )
            start = end
        # The checksum is null in manifests that were written without checksums.
        if entry["checksum"] not in (None, str(checksum)):
            raise ValueError(f"{folder}/{entry['part']} does not match its checksum")
