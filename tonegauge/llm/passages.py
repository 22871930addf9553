"""Substring deduplication by hashing lines, and passages within or across lines.

Text units are normalised, hashed and grouped by digest across the corpus. The earliest-ranked
occurrence of each is kept and the rest are removed. There are two kinds of unit: whole lines, and
word n-grams, which catch passages pasted into the middle of a line. N-grams are first compared in
segments of consecutive n-grams (stretches). Individual n-grams are hashed only where two stretches
share an anchor but differ, which skips most of the corpus without missing any duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from tonegauge.functions.arrays import bind_once
from tonegauge.llm import units
from tonegauge.llm.batches import MEGABYTE, split_batches_by_size
from tonegauge.llm.frames import (
    unique_column_name,
    integer_column,
    broadcast_if_small,
    limit_batch_bytes,
)
from tonegauge.operators.sizing import materialize_with_size
from tonegauge.sources.workspace import materialize

# Document key, whose sort order decides which document keeps a unit. ``variant`` is a text hash
# that distinguishes different rows with the same id.
_DOCUMENT = ("rank", "doc_id", "variant")
_UNIT_SCHEMA = (
    "rank long, doc_id long, variant int, start int, end int, digest long, "
    "detail long, later boolean, mixed boolean, leads boolean"
)
_SPANS = "array<struct<start:long,end:long>>"
_BATCH_BYTES = 2 * MEGABYTE


def remove_repeated_passages(
    docs: DataFrame,
    line_words: int = 20,
    passage_words: int | None = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    rank_col: str | None = None,
) -> DataFrame:
    """Remove lines and passages already seen in the same document or an earlier one.

    This covers every repeated line of at least ``line_words`` words and every repeated n-gram of
    ``passage_words`` words; pass ``None`` to deduplicate lines only. The default preserves
    boilerplate sentences shared by unrelated documents; lower it to remove those too. Units are
    compared by their words, ignoring ASCII case and whitespace differences. Documents are ordered
    by ``rank_col``, nulls last, and then by id; both must be integers.

    Every row is returned with its updated text, ``removed_spans`` (``[start, end)`` in code points
    of the original text) and ``removed_words``. These two replace input columns of the same names;
    other columns pass through. Null or empty texts and rows with a null id are unchanged, and a
    fully duplicated text becomes empty. Rows with the same rank, id and text count as one document
    and get the same result. Texts are never truncated, and empty input returns no rows.
    """
    if line_words < 1 or (passage_words is not None and passage_words < 1):
        raise ValueError("line_words and passage_words must be positive")
    limit_batch_bytes(docs.sparkSession)
    rank = integer_column(docs, rank_col) if rank_col else lit(0).cast("long")
    doc_key = struct(
        coalesce(rank, lit(np.iinfo(np.int64).max)).alias("rank"),
        integer_column(docs, id_col).alias("doc_id"),
        F.hash(text_col).alias("variant"),
    )
    valid_docs = docs.filter(col(id_col).isNotNull() & col(text_col).isNotNull())
    keyed_docs = valid_docs.select(doc_key.alias("of"), col(text_col).alias("text"))
    texts = keyed_docs.select("of.*", "text")

    unit_matches = materialize(_find_repeated_units(texts, line_words, passage_words))
    duplicate_spans = unit_matches.select(*_DOCUMENT, inline("repeats"))
    if passage_words is not None:
        duplicate_spans = duplicate_spans.unionByName(
            _find_repeated_passages(texts, unit_matches, passage_words)
        )
    merged_spans = _merge_spans(struct("start", "end")).alias("spans")
    spans_by_doc = materialize_with_size(
        duplicate_spans.groupBy(*_DOCUMENT).agg(merged_spans)
    )

    key_col, spans_col, result_col = (
        unique_column_name(docs, name) for name in ("owner", "spans", "result")
    )
    span_lookup = broadcast_if_small(spans_by_doc).select(
        struct(*_DOCUMENT).alias(key_col), col("spans").alias(spans_col)
    )
    affected_text = when(col(spans_col).isNotNull(), col(text_col))
    return (
        docs.join(span_lookup, doc_key == col(key_col), "left")
        .withColumn(result_col, _remove_spans(affected_text, col(spans_col)))
        .withColumns(
            {
                text_col: coalesce(col(result_col)["text"], col(text_col)),
                "removed_spans": coalesce(
                    col(result_col)["spans"], array().cast(_SPANS)
                ),
                "removed_words": zeroifnull(col(result_col)["words"]),
            }
        )
        .drop(key_col, spans_col, result_col)
    )


def _find_repeated_units(
    texts: DataFrame, line_words: int, passage_words: int | None
) -> DataFrame:
    """Return each document's duplicate spans (``repeats``) and candidate ranges (``suspects``).

    Candidate ranges cover the positions where other repeated n-grams could start.
    """

    def extract_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sort_and_deduplicate_batches(batches):
            for batch_units in units.find_lines_and_stretches(
                batch["text"], line_words, passage_words
            ):
                yield _build_unit_batch(batch, batch_units)

    digest_window = Window.partitionBy("digest", "apart")
    min_detail = F.min("detail").over(digest_window)
    max_detail = F.max("detail").over(digest_window)
    has_mismatch = bool_or("mixed").over(digest_window) | (min_detail < max_detail)
    unit_rows = _flag_duplicates(
        texts.mapInArrow(extract_units, _UNIT_SCHEMA)
    ).withColumn("mixed", has_mismatch)
    start_range = struct("start", (col("end") - (passage_words or 1) + 1).alias("end"))
    return (
        unit_rows.filter("later OR mixed")
        .groupBy(*_DOCUMENT)
        .agg(
            _merge_spans(when(col("later"), struct("start", "end"))).alias("repeats"),
            _merge_spans(when(~col("later"), start_range)).alias("suspects"),
        )
    )


def _find_repeated_passages(
    texts: DataFrame, unit_matches: DataFrame, passage_words: int
) -> DataFrame:
    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sort_and_deduplicate_batches(batches):
            yield _build_unit_batch(
                batch,
                units.find_candidate_passages(
                    batch["text"], batch["suspects"], passage_words
                ),
            )

    candidates = materialize_with_size(
        unit_matches.filter("size(suspects) > 0").drop("repeats")
    )
    unit_rows = texts.join(broadcast_if_small(candidates), list(_DOCUMENT)).mapInArrow(
        extract_passages, _UNIT_SCHEMA
    )
    return (
        _flag_duplicates(unit_rows).filter("later").select(*_DOCUMENT, "start", "end")
    )


def _sort_and_deduplicate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield size-limited batches, each sorted and deduplicated by document key."""
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        doc_keys = np.column_stack([batch[name].to_numpy() for name in _DOCUMENT])
        yield batch.take(np.unique(doc_keys, axis=0, return_index=True)[1])


def _build_unit_batch(
    batch: pa.RecordBatch, batch_units: units.Units
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **{name: batch[name].take(batch_units.row) for name in _DOCUMENT},
            "start": batch_units.start.astype(np.int32),
            "end": batch_units.end.astype(np.int32),
            "digest": batch_units.digest.view(np.int64),
            "detail": batch_units.detail.view(np.int64),
            **units.compare_in_batch(batch_units),
        }
    )


def _flag_duplicates(unit_rows: DataFrame) -> DataFrame:
    """Flag all but the first occurrence of each unit in the corpus as ``later``.

    Only a digest's first unit in each batch enters that digest's window partition. The rest are
    already flagged and are salted by ``apart`` to avoid skew, so even the most frequent line sends
    only one row per batch to that partition.
    """
    order_cols = [*_DOCUMENT, "start"]
    duplicate_window = Window.partitionBy("digest", "apart", "detail").orderBy(
        *order_cols
    )
    return (
        unit_rows.withColumn("apart", when(~col("leads"), col("doc_id")))
        .repartition("digest", "apart")
        .withColumn("later", col("later") | (F.rank().over(duplicate_window) > 1))
    )


def _merge_spans(span: Column) -> Column:
    """Return an aggregate expression that merges a document's overlapping or adjacent spans."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        def is_gap(end: Column, start: Column) -> Column:
            return coalesce(end < start, lit(True))

        merged_starts = F.filter(
            starts, lambda start, i: is_gap(get(ends, i - 1), start)
        )
        merged_ends = F.filter(ends, lambda end, i: is_gap(end, get(starts, i + 1)))
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    starts, ends = (sort_array(collect_set(span)[field]) for field in ("start", "end"))
    return bind_once(
        starts,
        lambda bound_starts: bind_once(
            ends, lambda bound_ends: merge_intervals(bound_starts, bound_ends)
        ),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    result_type = pa.struct(
        {"text": pa.string(), "spans": span_type, "words": pa.int64()}
    )

    def remove_from_text(text: pa.Scalar, spans: pa.Scalar) -> dict | None:
        if not text.is_valid:
            return None
        starts, ends = (field.to_numpy() for field in spans.values.flatten())
        return units.remove_word_spans(text.as_py(), starts, ends)

    @arrow_udf(f"text string, spans {_SPANS}, words long")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(list(map(remove_from_text, texts, span_lists)), result_type)

    return remove_spans_udf(text, spans)
