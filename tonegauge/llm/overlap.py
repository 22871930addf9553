"""Jaccard similarity bounds computed without pairwise comparisons.

Texts in different groups can share only shingles that occur in more than one group. If ``shared``
of a set's ``size`` shingles do so, its similarity with a set of size ``n`` is at most
``shared / (size + n - shared)``. This bound decreases as ``n`` grows, which defines each text's
``reach``: the maximum size of a set with which it can still meet the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, explode, expr, size

from tonegauge.llm.batches import MEGABYTE, split_batches_by_size, split_words
from tonegauge.llm.frames import text_or_empty
from tonegauge.llm.shingles import hashed_shingles
from tonegauge.operators.joins import join_totals
from tonegauge.operators.sizing import SizedTable, materialize_with_size


def compute_link_bounds(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> SizedTable:
    """Compute ``size``, ``reach`` and ``needs_smaller`` per id from ``(doc_id, label, text)``.

    Texts with different labels can be linked only if neither's size exceeds the other's reach.
    ``needs_smaller`` means ``reach < size``, so two such texts are never linked. This is prefix
    filtering on the shingles unique to a label. Ids with no shared shingles, such as those with a
    null text, are omitted. An id with several texts gets bounds that hold for all of them.
    """
    doc_shingles = _shingle_rows(texts, shingle_words)
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(
            (F.min("label") < F.max("label")).alias("is_shared"), count("*").alias("n")
        )
        .filter("is_shared")
        .select("shingle", "n")
    )
    shared_doc_shingles = join_totals(
        doc_shingles, materialize_with_size(shared_shingles), ["shingle"], "n"
    )
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = expr(
        f"count(*) * {numerator + denominator} div {numerator} - size"
    )
    return materialize_with_size(
        shared_doc_shingles.groupBy("doc_id", "size")
        .agg(max_match_size.alias("reach"))
        .groupBy("doc_id")
        .agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            bool_and(col("reach") < col("size")).alias("needs_smaller"),
        )
    )


def _shingle_rows(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per text and distinct shingle. Hash collisions across texts loosen bounds."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", 2 * MEGABYTE):
            shingle_sets = hashed_shingles(split_words(batch["text"]), shingle_words)
            hashes = pa.ListArray.from_arrays(
                shingle_sets.offsets.astype(np.int32),
                shingle_sets.members.view(np.int64),
            )
            yield batch.drop_columns("text").append_column("shingles", hashes)

    shingle_sets = texts.select(
        "doc_id", "label", text_or_empty("text").alias("text")
    ).mapInArrow(shingle_batches, "doc_id long, label long, shingles array<long>")
    sets_with_size = shingle_sets.withColumn("size", size("shingles").cast("long"))
    return sets_with_size.select(
        "doc_id", "label", "size", explode("shingles").alias("shingle")
    )
