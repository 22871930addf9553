"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

1. Compute a signature per text, and keep one representative of texts with identical shingle sets.
2. Split each signature into chunks. By the pigeonhole principle, two signatures within
   ``SimilaritySettings.radius`` have a chunk that differs in at most ``chunk_errors`` symbols.
   Masking every combination of that many symbols in each chunk yields at least one shared join key.
3. Compare documents that share a key on their full shingle sets, in blocks of bounded size. Each
   block emits only the links that merge groups, rather than all matching pairs.
4. Compare candidates that are still in different groups and never shared a block, so block size
   does not affect recall. When there are many, as with templated documents, first prune the
   comparisons using bounds derived from set sizes and unshared shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    bool_or,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tonegauge.llm import shingles
from tonegauge.llm.batches import MEGABYTE, split_batches_by_size, split_words
from tonegauge.llm.components import connected_components, relabel
from tonegauge.llm.frames import (
    integer_column,
    broadcast_if_small,
    limit_batch_bytes,
    filter_by_keys,
    text_or_empty,
)
from tonegauge.llm.overlap import compute_link_bounds
from tonegauge.llm.shingles import CHUNK_SYMBOLS, SYMBOL_BITS
from tonegauge.operators.joins import join_totals
from tonegauge.operators.sizing import SizedTable, materialize_with_size
from tonegauge.sources.workspace import materialize

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature array<long>"
# Placeholder bounds that disable pruning.
_NO_BOUNDS = {"size": 0, "reach": 0, "needs_smaller": False}


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the default signature, candidate generation misses about 1 in 70,000 pairs at a similarity
    of exactly 0.8, and 1 in 28 million at 0.85. A block holds about ``block_documents`` documents
    or ``block_shingles`` shingles, whichever limit is reached first. These limits bound task
    memory and never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    chunks: int = 16
    chunk_errors: int = 1
    block_documents: int = 512
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 <= self.chunk_errors < CHUNK_SYMBOLS:
            raise ValueError("threshold must lie in (0, 1] and chunk_errors in 0 to 7")
        if (
            min(
                self.shingle_words,
                self.chunks,
                self.block_documents,
                self.block_shingles,
            )
            < 1
        ):
            raise ValueError(
                "shingle_words, chunks and the block sizes must be positive"
            )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which a comparison is guaranteed."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return max(
            Fraction(self.threshold).limit_denominator(10**6), Fraction(1, 10**6)
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Documents are linked if their Jaccard similarity
    meets the threshold. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``.

    Null texts and texts without words have no shingles and are never linked. Rows with a null id
    are never linked either, and are kept with a null component. Rows that share an id are all
    returned, and all their links apply to that id. Texts are never truncated, other columns are
    ignored, and empty input returns no rows. Non-integer id columns are rejected.
    """
    texts = docs.select(
        integer_column(docs, id_col).alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    sketches = materialize(sketch(texts, similarity))
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)

    digest_groups = sketches.filter(is_linkable).groupBy("digest")
    digest_groups = materialize_with_size(
        digest_groups.agg(F.min("doc_id").alias("label"), count("*").alias("copies"))
    )
    members = materialize(
        join_totals(sketches.filter(is_linkable), digest_groups, ["digest"], "copies")
    )
    representatives = members.filter(col("doc_id") == col("label"))
    # Duplicate rows share an id and therefore a block, so deduplicate them to avoid skew.
    has_duplicate_rows = representatives.count() > digest_groups.rows
    if has_duplicate_rows:
        representatives = materialize(representatives.distinct())

    buckets = find_candidate_buckets(representatives, similarity)
    blocks = _assign_blocks(buckets, representatives, similarity)
    candidates = texts.join(broadcast_if_small(blocks), "doc_id")
    candidates = materialize(
        candidates.distinct() if has_duplicate_rows else candidates
    )
    block_components = _link_within_blocks(candidates, similarity)
    cross_block_components = _link_across_blocks(
        candidates, buckets, blocks, block_components, similarity
    )

    grouped = members.select("doc_id", "n_shingles", "label")
    for components in filter(None, (block_components, cross_block_components)):
        grouped = relabel(grouped, components)
    unlinkable = sketches.filter(~is_linkable).select(
        "doc_id", "n_shingles", col("doc_id").alias("label")
    )
    return grouped.unionByName(unlinkable).select(
        col("doc_id").alias(id_col),
        "n_shingles",
        col("label").alias("component_id"),
        col("doc_id").eqNullSafe(col("label")).alias("kept"),
    )


def keep_one_per_group(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with the input columns unchanged.

    If several rows share a kept id, retain the one whose text sorts last.
    """
    groups = find_near_duplicate_groups(docs, similarity, id_col, text_col)
    id_stats = groups.groupBy(id_col).agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    affected_ids = materialize_with_size(
        id_stats.filter("NOT kept OR n > 1").select(id_col, "kept")
    )
    unique_id_rows = filter_by_keys(
        docs,
        col(id_col),
        affected_ids.reduced_to(affected_ids.table.select(id_col)),
        "anti",
    )
    duplicate_ids = affected_ids.table.filter("kept").select(id_col)
    if duplicate_ids.isEmpty():
        return unique_id_rows
    duplicate_id_rows = filter_by_keys(
        docs, col(id_col), affected_ids.reduced_to(duplicate_ids), "semi"
    )
    max_text_row = max_by(struct("*"), text_or_empty(text_col))
    return unique_id_rows.union(
        duplicate_id_rows.groupBy(col(id_col).alias("id"))
        .agg(max_text_row.alias("row"))
        .select("row.*")
    )


def sketch(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute the shingle count, set digest and chunked signature of each ``(doc_id, text)``."""
    limit_batch_bytes(texts.sparkSession)
    shingle_words = similarity.shingle_words
    num_chunks = similarity.chunks

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", 2 * MEGABYTE):
            shingle_sets = shingles.hashed_shingles(
                split_words(batch["text"]), shingle_words
            )
            signatures = (
                shingles.compute_signatures(shingle_sets, num_chunks)
                .view(np.int64)
                .ravel()
            )
            offsets = np.arange(0, len(signatures) + 1, num_chunks, dtype=np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes(),
                    "digest": pa.array(shingle_sets.digests(), pa.binary()),
                    "signature": pa.ListArray.from_arrays(offsets, signatures),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def find_candidate_buckets(
    sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Run the Hamming join, returning ``(key, doc_id, first)`` bucket rows instead of pairs.

    Any two signatures within the radius share a bucket; ``first`` is the bucket's smallest id.
    """
    wildcard_masks = [
        sum(
            ((1 << SYMBOL_BITS) - 1) << (SYMBOL_BITS * position)
            for position in positions
        )
        for positions in combinations(range(CHUNK_SYMBOLS), similarity.chunk_errors)
    ]
    masks = (~np.array(wildcard_masks, np.uint64)).view(np.int64).tolist()
    keys = (
        sketches.select("doc_id", posexplode("signature").alias("place", "chunk"))
        .select("*", explode(lit(masks).cast("array<long>")).alias("mask"))
        .select(xxhash64("place", "mask", expr("chunk & mask")).alias("key"), "doc_id")
    )
    # Two near duplicates share most of their keys, so keep only one bucket of just that pair.
    shared_keys = (
        keys.groupBy("key")
        .agg(
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
            count("*").alias("n"),
        )
        .filter(col("first") < col("last"))
        .groupBy("first", "last", "n", when(col("n") > 2, col("key")).alias("larger"))
        .agg(F.min("key").alias("key"))
        .select("key", "first", "n")
    )
    return materialize(
        join_totals(keys, materialize_with_size(shared_keys), ["key"], "n").drop("n")
    )


def _assign_blocks(
    buckets: DataFrame, sketches: DataFrame, similarity: SimilaritySettings
) -> SizedTable:
    """Group candidates by smallest neighbour id, and hash them into blocks with two seeds.

    The two assignments overlap, so a large near-duplicate group merges without cross-block
    comparisons.
    """
    load = greatest(
        col("n_shingles") * similarity.block_documents, lit(similarity.block_shingles)
    )
    anchors = materialize_with_size(
        buckets.groupBy("doc_id").agg(F.min("first").alias("anchor"))
    )
    doc_loads = sketches.join(broadcast_if_small(anchors), "doc_id").select(
        "doc_id", "anchor", load.alias("load")
    )
    num_blocks = ceil(
        F.sum("load") / (similarity.block_documents * similarity.block_shingles)
    )
    anchor_sizes = materialize_with_size(
        doc_loads.groupBy("anchor").agg(
            num_blocks.alias("parts"), count("*").alias("n")
        )
    )

    def compute_block_id(seed: int) -> Column:
        salt = pmod(xxhash64(lit(seed), "doc_id"), col("parts"))
        return xxhash64("anchor", when(col("parts") > 1, 2 * salt + seed))

    docs_with_sizes = join_totals(doc_loads, anchor_sizes, ["anchor"], "n")
    return materialize_with_size(
        docs_with_sizes.select(
            "doc_id",
            compute_block_id(0).alias("block"),
            compute_block_id(1).alias("overlap"),
        ).distinct()
    )


def _link_within_blocks(
    candidates: DataFrame, similarity: SimilaritySettings
) -> SizedTable:
    task = explode(array_distinct(array("block", "overlap"))).alias("task")
    return _confirm(
        candidates.select(task, col("doc_id").alias("label"), "text"), similarity
    )


def _link_across_blocks(
    candidates: DataFrame,
    buckets: DataFrame,
    blocks: SizedTable,
    block_components: SizedTable,
    similarity: SimilaritySettings,
) -> SizedTable | None:
    """Compare pairs of blocks that share a bucket which still contains multiple groups.

    A cell is the members of one group within one block. Comparison tasks are assigned per cell
    rather than per document.
    """
    initial_labels = blocks.table.select(
        "doc_id", "block", col("doc_id").alias("label")
    )
    labelled = materialize_with_size(relabel(initial_labels, block_components))
    entries = buckets.join(broadcast_if_small(labelled), "doc_id")
    cells = materialize_with_size(
        entries.groupBy("key", "block", "label").count()
    ).table
    unresolved = _find_unresolved_buckets(cells)
    if not unresolved.rows:
        return None

    texts = candidates.join(broadcast_if_small(labelled), ["doc_id", "block"])
    # Bounds require a shingle shuffle, worthwhile only if texts would be replicated to many blocks.
    if unresolved.table.filter(col("strays") > similarity.block_documents).isEmpty():
        no_bounds = {name: lit(value) for name, value in _NO_BOUNDS.items()}
        cells = join_totals(cells, unresolved, ["key"], "n").withColumns(no_bounds)
    else:
        cells = _build_cells_with_bounds(
            join_totals(entries, unresolved, ["key"], "n"), texts, similarity
        )
    assignments = materialize_with_size(
        _assign_comparison_tasks(cells, similarity.block_documents)
    )
    if not assignments.rows:
        return None
    return _confirm(
        texts.join(broadcast_if_small(assignments), ["block", "label"]), similarity
    )


def _find_unresolved_buckets(cells: DataFrame) -> SizedTable:
    """Return the buckets that span multiple groups and multiple blocks.

    ``strays`` counts the documents outside the bucket's ``largest`` group.
    """
    bucket_stats = (
        cells.groupBy("key", "label")
        .agg(
            F.sum("count").alias("n"),
            F.min("block").alias("low"),
            F.max("block").alias("high"),
        )
        .groupBy("key")
        .agg(
            ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_unsettled"),
            max_by("label", "n").alias("largest"),
            (F.sum("n") - F.max("n")).alias("strays"),
            F.sum("n").alias("n"),
        )
    )
    return materialize_with_size(
        bucket_stats.filter("is_unsettled").drop("is_unsettled")
    )


def _build_cells_with_bounds(
    entries: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Aggregate unresolved bucket entries into cells, with bounds valid for all their texts."""
    ids = materialize_with_size(entries.select("doc_id").distinct())
    unresolved_texts = filter_by_keys(texts, col("doc_id"), ids, "semi")
    bounds = compute_link_bounds(
        unresolved_texts, similarity.shingle_words, similarity.exact_threshold
    )
    return materialize(
        entries.join(broadcast_if_small(bounds), "doc_id")
        .groupBy("key", "n", "largest", "block", "label")
        .agg(*_widest_bounds(), bool_and("needs_smaller").alias("needs_smaller"))
    )


def _widest_bounds() -> list[Column]:
    return [F.min("size").alias("size"), F.max("reach").alias("reach")]


def _assign_comparison_tasks(cells: DataFrame, docs_per_partition: int) -> DataFrame:
    """Assign each cell to the block pairs (``task``) in which it must be compared.

    A bucket of ``n`` documents is salted into partitions of about ``docs_per_partition``, each
    joined to all the bucket's blocks, so no single task pairs up an entire large bucket. A cell
    skips a block if the ``size`` of either exceeds the ``reach`` of the other.
    """
    num_partitions = ceil(col("n") / docs_per_partition)
    # Skip cells that share a bit: both are in the largest group, or both match only smaller sets.
    in_largest_group = col("label") == col("largest")
    cells = cells.withColumn(
        "bits", in_largest_group.cast("int") + 2 * expr("int(needs_smaller)")
    )
    target_blocks = (
        cells.withColumn("welcome", explode(lit([0b00, 0b01, 0b10, 0b11])))
        .filter("welcome & bits = 0")
        .groupBy("key", "n", "welcome", "block")
        .agg(*_widest_bounds())
        .withColumn("part", explode(sequence(lit(0), num_partitions - 1)))
        .drop("n")
        .toDF("key", "bits", "host", "host_size", "host_reach", "part")
    )
    return (
        cells.withColumn("part", pmod(xxhash64("block", "label"), num_partitions))
        .join(target_blocks, ["key", "bits", "part"])
        .filter("block != host AND size <= host_reach AND host_size <= reach")
        .select("block", "label", sort_array(array("block", "host")).alias("task"))
        .distinct()
    )


def _confirm(rows: DataFrame, similarity: SimilaritySettings) -> SizedTable:
    """Verify each ``task``'s candidates exactly and return the labels' connected components."""
    shingle_words = similarity.shingle_words
    num_chunks = similarity.chunks
    chunk_errors = similarity.chunk_errors
    threshold = similarity.exact_threshold

    def find_links(block: pa.Table) -> pa.Table:
        labels = block["label"].to_numpy()
        words = split_words(block["text"].combine_chunks())
        signatures = shingles.compute_signatures(
            shingles.hashed_shingles(words, shingle_words), num_chunks
        )
        shingle_sets = shingles.exact_shingles(words, shingle_words)
        merged_labels = shingles.merge_similar(
            labels, shingle_sets, signatures, chunk_errors, threshold
        )
        labels, first_indices = np.unique(labels, return_index=True)
        changed = labels != merged_labels[first_indices]
        return pa.table(
            {"left": merged_labels[first_indices][changed], "right": labels[changed]}
        )

    tasks = rows.select("task", "label", "text").groupBy("task")
    return connected_components(tasks.applyInArrow(find_links, "left long, right long"))
