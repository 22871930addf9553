"""Group spelling variants in a vocabulary using finite-state composition.

Two words are *near* if their edit distance is 1: one code point inserted, deleted or substituted.
Near pairs are found by composing the vocabulary's minimal acceptor, a one-edit transducer and the
acceptor again (see ``acceptors``).

The vocabulary grows with the corpus, so no task holds the whole acceptor. The composition is split
into partitions with their own initial states, starting with one per length of the shorter word.
An oversized partition is bisected by edit position: one half starts in the states reached by a
shared prefix, and the other ends before a shared suffix. Each pair belongs to exactly one
partition, so partitioning does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tonegauge.llm.acceptors import build_minimal_acceptor, find_one_edit_pairs
from tonegauge.llm.batches import lengths_to_offsets, concat_ranges
from tonegauge.llm.components import relabel
from tonegauge.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    filter_by_keys,
    text_or_empty,
)
from tonegauge.operators.sizing import materialize_with_size
from tonegauge.sources.workspace import materialize

# The ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
PARTITION_WORDS = 50_000

# End-of-word sentinel outside the Unicode range, so appending a letter is an ordinary insertion.
_END_MARKER = 0x110000
# Partition key. Covers pairs whose shorter word has length `shorter` and whose first difference is
# in [`low`, `high`), among words with prefix `head` before and suffix `tail` after that range.
_PARTITION = ["shorter", "low", "high", "head", "tail"]


def extract_words(
    docs: DataFrame, min_length: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A to Z are lowercased. Null text yields no rows, and ``docs`` is not deduplicated.
    """
    pattern = lit(f"[{LETTERS}]{{{max(1, min_length)},}}+")
    matches = regexp_extract_all(text_or_empty(text_col), pattern, 0)
    occurrences = docs.select(
        col(id_col).alias("doc_id"), explode(matches).alias("word")
    )
    return occurrences.withColumn("word", ascii_lower("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # A separate length predicate would be pushed below the aggregation and compute each word twice.
    return counts.filter(when(col("n") >= min_count, F.length("word") >= min_length))


def find_near_pairs(
    vocabulary: DataFrame, partition_words: int = PARTITION_WORDS
) -> DataFrame:
    """Return all (``word``, ``near``) pairs at edit distance 1. See ``group_variants``."""

    def to_word_pairs(words: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
        return pa.table(
            {"word": words["word"].take(left), "near": words["word"].take(right)}
        )

    words = materialize(vocabulary.select("word").dropna().distinct())
    return _map_partition_pairs(
        words, partition_words, to_word_pairs, "word string, near string"
    )


def group_variants(
    vocabulary: DataFrame,
    min_count_ratio: float = 2,
    partition_words: int = PARTITION_WORDS,
) -> DataFrame:
    """Map each ``word`` with count ``n`` to its canonical spelling.

    ``n_near`` is the number of near words. The most frequent one becomes the word's ``form``, with
    count ``form_n``, if it is at least ``min_count_ratio`` times as frequent; otherwise both are
    null. ``root`` is the end of the chain of forms, which may be the word itself.

    Frequency ties are broken by code point order. Words are compared in full regardless of length.
    Counts of duplicate words are summed, rows without a word or a positive count are dropped, and
    other columns are ignored. Empty input yields no rows.
    """
    if min_count_ratio <= 1:
        raise ValueError("a form must be more frequent than its variant")
    valid_df = vocabulary.select("word", "n").filter(
        col("word").isNotNull() & (col("n") > 0)
    )
    words = materialize(
        valid_df.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    )

    schema = "word string, n_near long, best string, best_n long"
    neighbours = _map_partition_pairs(words, partition_words, _best_neighbours, schema)
    best = F.min(when(col("best_n") > 0, struct(-col("best_n"), "best", "best_n")))
    n_near = zeroifnull(F.sum("n_near")).alias("n_near")
    merged = (
        words.unionByName(neighbours, allowMissingColumns=True)
        .groupBy("word")
        .agg(F.max("n").alias("n"), n_near, best.alias("top"))
    )
    form = when(col("top.best_n") >= min_count_ratio * col("n"), col("top"))
    variants = materialize(
        merged.select(
            "word",
            form["best"].alias("form"),
            "n",
            "n_near",
            form["best_n"].alias("form_n"),
        )
    )
    # A form has no more variants than near words, so the join key is not skewed.
    with_roots = variants.join(_resolve_root_forms(variants), "form", "left")
    root = coalesce("root", "form", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _resolve_root_forms(variants: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that is itself a variant, using pointer jumping."""
    edges = variants.filter(col("form").isNotNull()).select("word", "form")
    internal_edges = edges.join(edges.select(col("form").alias("word")), "word", "semi")
    ancestors = materialize_with_size(internal_edges.toDF("node", "label"))
    while True:
        nodes = ancestors.reduced_to(ancestors.table.select("node"))
        if filter_by_keys(ancestors.table, col("label"), nodes, "semi").isEmpty():
            return broadcast_if_small(ancestors).toDF("form", "root")
        ancestors = materialize_with_size(relabel(ancestors.table, ancestors))


def _map_partition_pairs(
    words: DataFrame, partition_words: int, map_pairs: Callable, schema: str
) -> DataFrame:
    """Distribute partitions across tasks and apply ``map_pairs`` to each task's near pairs."""
    if partition_words < 1:
        raise ValueError("partition_words must be positive")
    members = _partition_vocabulary(words, partition_words)
    n_tasks = max(1, math.ceil(members.count() / partition_words))

    def process_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in (*_PARTITION, "is_longer", "word")]
        )
        is_partition_start = _is_group_start(table, _PARTITION)
        # Drop single-word partitions, which cannot contain a pair.
        table = table.filter(
            ~(is_partition_start & np.append(is_partition_start[1:], True))
        )
        return map_pairs(
            table,
            *(_find_row_pairs(table) if len(table) else np.empty((2, 0), np.int64)),
        )

    assigned_df = members.withColumns(
        {
            "is_longer": F.length("word") > col("shorter"),
            "task": pmod(xxhash64(*_PARTITION), lit(n_tasks)),
        }
    )
    return assigned_df.groupBy("task").applyInArrow(process_group, schema)


def _partition_vocabulary(words: DataFrame, partition_words: int) -> DataFrame:
    """Assign each word to every partition where it could be the shorter or longer word of a pair.

    Only single-position partitions cannot be split, and their size is bounded by the alphabet.
    """
    length = F.length("word")
    shorter = col("shorter")
    low = col("low")
    high = col("high")
    affixes = {"head": F.left("word", low), "tail": F.right("word", shorter - high)}

    def make_range(start: Column, end: Column) -> Column:
        return struct(start.alias("low"), end.alias("high"))

    members = (
        words.withColumn("shorter", explode(array(length, length - 1)))
        .filter(shorter >= 0)
        .withColumns({"low": lit(0), "high": shorter + 1})
        .withColumns(affixes)
    )
    midpoint = shiftright(low + high, 1)
    subranges = when(col("count").isNull(), array(make_range(low, high))).otherwise(
        array(make_range(low, midpoint), make_range(midpoint, high))
    )
    while True:
        sizes = members.filter(high - low > 1).groupBy(_PARTITION).count()
        oversized = materialize_with_size(sizes.filter(col("count") > partition_words))
        if not oversized.rows:
            return members
        flagged_df = members.join(broadcast_if_small(oversized), _PARTITION, "left")
        split_df = flagged_df.select(*words.columns, "shorter", inline(subranges))
        members = materialize(split_df).withColumns(affixes)


def _find_row_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of near pairs among sorted partition members, in both directions.

    A partition's shorter words form one word list in the acceptor, and its longer words the next.
    """
    shorter, low, high, is_longer = (
        table[name].to_numpy() for name in ("shorter", "low", "high", "is_longer")
    )
    code_points = np.frombuffer(
        "".join(table["word"].to_pylist()).encode("utf-32-le"), np.uint32
    )
    terminated = np.insert(
        code_points, np.cumsum(shorter + is_longer), _END_MARKER
    ).astype(np.int64)
    starts = lengths_to_offsets(shorter + is_longer + 1)[:-1] + low
    lengths = high - low + is_longer
    is_list_start = _is_group_start(table, [*_PARTITION, "is_longer"])
    list_ids = np.cumsum(is_list_start) - 1
    first_row = np.flatnonzero(is_list_start)
    acceptor = build_minimal_acceptor(
        terminated[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths),
        list_ids,
    )

    shorter_lists = np.flatnonzero(~is_longer[first_row])
    longer_lists = np.flatnonzero(~_is_group_start(table, _PARTITION)[first_row])
    left = np.concatenate([shorter_lists, longer_lists - 1, longer_lists])
    right = np.concatenate([shorter_lists, longer_lists, longer_lists - 1])
    list_pair, left_word, right_word = find_one_edit_pairs(acceptor, left, right)
    return (
        first_row[left[list_pair]] + left_word,
        first_row[right[list_pair]] + right_word,
    )


def _is_group_start(table: pa.Table, keys: list[str]) -> np.ndarray:
    changes = [pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys]
    return np.append(True, np.any(changes, axis=0))


def _best_neighbours(words: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Pre-aggregate each word's pair count and most frequent neighbour to avoid shuffling pairs."""
    ranked = pc.sort_indices(
        words, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_rank = np.full(len(words), len(words))
    np.minimum.at(best_rank, left, np.argsort(ranked)[right])
    paired_rows, pair_counts = np.unique(left, return_counts=True)
    best = words.select(["word", "n"]).take(ranked[best_rank[paired_rows]])
    columns = [words["word"].take(paired_rows), pair_counts, *best.columns]
    return pa.table(columns, ["word", "n_near", "best", "best_n"])
