"""Tests for acceptors, their composition and variant grouping against a brute-force edit search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows_of
from tests.llm import plain_spelling
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tonegauge.llm import spelling
from tonegauge.llm.acceptors import build_minimal_acceptor, find_one_edit_pairs
from tonegauge.llm.batches import lengths_to_offsets
from tonegauge.sources.tables import create_small_dataframe

WORD_SETS = st.sets(st.text("ab\0😀", max_size=6), min_size=1, max_size=80)


def vocabulary(spark, counts):
    return create_small_dataframe(
        spark, list(counts), "word string, n long"
    ).repartition(3)


def build_acceptor_by_length(words):
    word_lists = [
        sorted(f"{w}$" for w in words if len(w) == n)
        for n in sorted(set(map(len, words)))
    ]
    terminated = [word for word_list in word_lists for word in word_list]
    code_points = np.array([ord(char) for word in terminated for char in word])
    list_ids = np.repeat(np.arange(len(word_lists)), list(map(len, word_lists)))
    return (
        build_minimal_acceptor(
            code_points,
            lengths_to_offsets(np.array(list(map(len, terminated)))),
            list_ids,
        ),
        word_lists,
    )


@given(WORD_SETS)
def test_acceptor_has_one_state_per_suffix_set(words):
    acceptor, word_lists = build_acceptor_by_length(words)
    suffix_sets = {
        frozenset(
            other[prefix_len:]
            for other in word_list
            if other[:prefix_len] == word[:prefix_len]
        )
        for word_list in word_lists
        for word in word_list
        for prefix_len in range(len(word) + 1)
    }
    assert len(acceptor.remaining) == len(suffix_sets)


@settings(deadline=None, max_examples=300)
@given(WORD_SETS)
def test_composition_accepts_each_one_edit_pair_once(words):
    acceptor, word_lists = build_acceptor_by_length(words)
    list_pairs = list(product(range(len(word_lists)), repeat=2))
    actual = [
        (
            word_lists[list_pairs[pair_index][0]][left][:-1],
            word_lists[list_pairs[pair_index][1]][right][:-1],
        )
        for pair_index, left, right in zip(
            *find_one_edit_pairs(acceptor, *np.array(list_pairs).T)
        )
    ]
    neighbors = plain_spelling.find_edit_neighbors(words)
    assert sorted(actual) == sorted(
        (word, other) for word in words for other in neighbors[word]
    )


@pytest.mark.parametrize(
    ("partition_words", "plans"),
    [(50_000, None), (12, None), (100, "large_table_plans")],
)
def test_variant_groups_are_independent_of_partitioning(
    spark, request, partition_words, plans
):
    if plans:
        request.getfixturevalue(plans)
    rng = random.Random(0)
    words = {"".join(rng.choices("abé", k=rng.randint(0, 6))) for _ in range(500)}
    counts = {word: 2 ** rng.randrange(5) for word in sorted(words)}
    # Add a chain of variants and a tie that code point and UTF-16 ordering would break differently.
    counts |= {"z" * length: 2**length for length in range(3, 14)}
    counts |= {"tie_x": 1, "tie_￿": 2, "tie_😀": 2}
    variants_df = spelling.group_variants(
        vocabulary(spark, counts.items()), 2, partition_words
    )
    assert sorted(rows_of(variants_df)) == plain_spelling.find_variants(counts)


def test_words_with_long_common_prefix_and_suffix_are_split_across_partitions(spark):
    words = {
        f"commonstart{''.join(middle)}commonend" for middle in product("abcd", repeat=4)
    }
    vocab_df = vocabulary(spark, [(word, 1) for word in words])
    partition_sizes_df = (
        spelling._partition_vocabulary(vocab_df, 20)
        .groupBy(spelling._PARTITION)
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) <= 20
    neighbors = plain_spelling.find_edit_neighbors(words)
    expected = sorted((word, other) for word in words for other in neighbors[word])
    assert sorted(rows_of(spelling.find_near_pairs(vocab_df, 20))) == expected


def test_extracts_and_counts_words_in_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ÉCOLE École l'École, 4ever×ever Straße" * 2,
        "x" * 100_000,
    ]
    docs = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    counts = Counter(
        word for text in texts for word in plain_spelling.alphabetic_words(text)
    )
    for min_length, min_count in ((1, 1), (5, 2)):
        counts_df = spelling.count_words(
            spelling.extract_words(docs, min_length), min_length, min_count
        )
        expected = {
            word: n
            for word, n in counts.items()
            if len(word) >= min_length and n >= min_count
        }
        assert dict(counts_df.collect()) == expected


def test_handles_edge_case_vocabulary_rows(spark):
    long_word = "ab" * 1000
    rows = [
        (None, 5),
        ("word", None),
        ("wore", 0),
        ("ward", 1),
        ("ward", 1),
        ("wards", 1),
    ]
    vocab_df = with_conflicting_columns(
        vocabulary(spark, [*rows, (long_word, 4), (long_word[1:], 1)])
    )
    expected = plain_spelling.find_variants(
        {"ward": 2, "wards": 1, long_word: 4, long_word[1:]: 1}
    )
    assert sorted(rows_of(spelling.group_variants(vocab_df))) == expected


@pytest.mark.parametrize("counts", [{}, {"alone": 3}])
def test_handles_empty_and_single_word_vocabularies(spark, counts):
    variants_df = spelling.group_variants(vocabulary(spark, counts.items()))
    assert rows_of(variants_df) == plain_spelling.find_variants(counts)
