"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import read_rows, rows_of, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tonegauge.errors import DataQualityError
from tonegauge.llm import near_duplicates, queries
from tonegauge.llm.components import connected_components
from tonegauge.llm.near_duplicates import (
    SimilaritySettings,
    keep_one_per_group,
    find_near_duplicate_groups,
    find_candidate_buckets,
)
from tonegauge.llm.overlap import compute_link_bounds
from tonegauge.sources.tables import create_small_dataframe

BIGRAM_SIMILARITY = SimilaritySettings(shingle_words=2)


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def shingle_set(text: str | None, width: int) -> set[str]:
    tokens = words(text, lower=True)
    starts = range(max(1, len(tokens) - width + 1)) if tokens else ()
    return {" ".join(tokens[start : start + width]) for start in starts}


def brute_force_clusters(texts: dict, width: int) -> list[tuple]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}

    def is_near_duplicate(a, b):
        if not a or 100 * min(len(a), len(b)) < 80 * max(len(a), len(b)):
            return False
        return 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))

    roots = reference_connected_components(
        shingles,
        [
            p
            for p in combinations(shingles, 2)
            if is_near_duplicate(*map(shingles.get, p))
        ],
    )
    return sorted((n, len(shingles[n]), roots[n], roots[n] == n) for n in shingles)


def check(spark, texts, similarity):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts)), similarity
    )
    expected = brute_force_clusters(dict(enumerate(texts)), similarity.shingle_words)
    assert sorted(map(tuple, groups_df.collect())) == expected
    return expected


def make_near_threshold_corpus():
    """Build groups of variants above and below the similarity threshold, plus a chain of small edits."""
    texts = [
        mutate_text(random_text(seed, 60), (seed, n), 1 + n % 4)
        for seed in range(3)
        for n in range(30)
    ]
    for step in range(25):
        texts.append(
            mutate_text(texts[-1] if step else random_text("chain", 80), step, 3)
        )
    random.Random(1).shuffle(texts)
    return texts


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    actual = sorted(map(tuple, queries.near_duplicates(spark, sample_dir).collect()))
    assert actual == brute_force_clusters(texts, 2)


@pytest.mark.parametrize("width", [2, 5])
def test_handles_edge_case_and_very_long_texts(spark, width):
    long_text = random_text("long", 150_000)
    check(
        spark,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text, mutate_text(long_text, 0, 500)],
        SimilaritySettings(width),
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f", "a b c d e", "p q r s t", "p q r s"]
    assert [row[2] for row in check(spark, texts, BIGRAM_SIMILARITY)] == [0, 0, 2, 3]


@pytest.mark.parametrize("block_documents", [1, 6])
def test_small_blocks_find_all_matches(spark, block_documents):
    check(
        spark,
        make_near_threshold_corpus(),
        replace(BIGRAM_SIMILARITY, block_documents=block_documents),
    )


@pytest.mark.usefixtures("large_table_plans")
def test_works_without_broadcast_joins(spark):
    check(
        spark,
        make_near_threshold_corpus()[:30] + ["same text"] * 9,
        replace(BIGRAM_SIMILARITY, block_documents=2),
    )


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_radius_always_share_a_bucket(spark, chunk_errors):
    similarity = SimilaritySettings(chunk_errors=chunk_errors)
    rng = np.random.default_rng(0)
    rows = []
    for pair in range(20):
        symbols = rng.integers(0, 256, (similarity.chunks, 8), np.uint8)
        # Worst case: all chunks but one exceed the error limit by one.
        errors = np.full(similarity.chunks, chunk_errors + 1)
        errors[pair % similarity.chunks] -= 1
        flips = rng.permuted(np.arange(8) < errors[:, None], axis=1)
        assert flips.sum() == similarity.radius
        for side, signature in enumerate((symbols, symbols ^ flips)):
            rows.append((2 * pair + side, signature.view(np.int64).ravel().tolist()))
    sketches_df = create_small_dataframe(
        spark, rows, "doc_id long, signature array<long>"
    )
    candidates_df = (
        find_candidate_buckets(sketches_df, similarity)
        .filter("doc_id > first")
        .select("first", "doc_id")
    )
    assert set(rows_of(candidates_df)) == {
        (2 * pair, 2 * pair + 1) for pair in range(20)
    }


def test_handles_null_and_duplicate_ids(spark):
    text = random_text(0, 30)
    docs = documents(spark, [text, text, text, text, None, None], [7, 7, 9, None, 3, 3])
    groups_df = find_near_duplicate_groups(docs).select(
        "doc_id", "component_id", "kept"
    )
    expected = (
        [(3, 3, True)] * 2 + [(7, 7, True)] * 2 + [(9, 7, False), (None, None, True)]
    )
    assert rows_of(groups_df) == expected
    deduplicated_df = keep_one_per_group(with_conflicting_columns(docs))
    assert rows_of(deduplicated_df.select("doc_id", "kept")) == [
        (3, "extra"),
        (7, "extra"),
        (None, "extra"),
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the input row count of each comparison pass: within blocks, then across blocks."""
    original_confirm = near_duplicates._confirm
    counts = []

    def confirm_spy(df, similarity):
        counts.append(df.count())
        return original_confirm(df, similarity)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return counts


def make_templated_texts(count, suffix_words):
    """Build texts that share 80 bigrams. A unique 10-word suffix gives a Jaccard similarity of 0.8."""
    return [
        f"{random_text('form', 81)} {random_text((suffix_words, n), suffix_words)}"
        for n in range(count)
    ]


def test_templated_texts_just_below_threshold_skip_cross_block_comparison(
    spark, compared
):
    groups = check(
        spark,
        make_templated_texts(300, 11),
        replace(BIGRAM_SIMILARITY, block_documents=10),
    )
    assert all(kept for *_, kept in groups)
    assert len(compared) == 1


def test_finds_matches_at_threshold_among_templated_texts(spark, compared):
    texts = (
        make_templated_texts(120, 12)
        + make_templated_texts(3, 10)
        + make_templated_texts(1, 9)
        + make_templated_texts(2, 11)
    )
    groups = check(spark, texts, replace(BIGRAM_SIMILARITY, block_documents=4))
    assert [component for _, _, component, _ in groups] == [*range(120), *[120] * 6]
    assert compared[1] <= 6 * 5


def test_link_bounds_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, 3 * n, 9) for n in range(20)),
        random_text(0, 50_000, 300),
    ]
    rows = [(doc_id, doc_id // 3, text) for doc_id, text in enumerate(texts)]
    shingles = [shingle_set(text, 2) for text in texts]
    expected = []
    for doc_id, label, _ in rows:
        size = len(shingles[doc_id])
        other_shingles = set().union(
            *(
                shingles[other_id]
                for other_id, other_label, _ in rows
                if other_label != label
            )
        )
        if overlap := len(shingles[doc_id] & other_shingles):
            max_match_size = max(
                n
                for n in range(-size, 2 * size)
                if 5 * overlap >= 4 * (size + n - overlap)
            )
            expected.append((doc_id, size, max_match_size, max_match_size < size))
    df = create_small_dataframe(spark, rows, "doc_id long, label long, text string")
    assert sorted(rows_of(compute_link_bounds(df, 2, Fraction(4, 5)).table)) == expected
    assert not compute_link_bounds(df.limit(0), 2, Fraction(4, 5)).rows


def test_duplicate_rows_are_compared_once(spark, compared):
    text = random_text(0, 100)
    docs = documents(spark, [text] * 300 + [mutate_text(text, 0, 1)], [2] * 300 + [1])
    groups_df = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert rows_of(groups_df) == [(1, 1)] + [(2, 1)] * 300
    assert compared == [2]


def test_large_unmatched_bucket_does_not_cause_join_skew(spark, monkeypatch):
    def join_spy(left, *args):
        joined_df = original_join(left, *args)
        partition_sizes.extend(
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        return joined_df

    bucket_df = (
        spark.range(1000)
        .selectExpr(
            "id div 1000 AS key",
            "id % 100 AS block",
            "id AS label",
            "0L AS largest",
            "1000L AS n",
        )
        .selectExpr("*", "50 AS size", "60 AS reach", "false AS needs_smaller")
    )
    original_join = type(bucket_df).join
    partition_sizes = []
    monkeypatch.setattr(type(bucket_df), "join", join_spy)
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        assert (
            near_duplicates._assign_comparison_tasks(bucket_df, 10).count() == 1000 * 99
        )
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_rejects_non_integer_ids(spark):
    with pytest.raises(DataQualityError, match="doc_id must hold integers"):
        find_near_duplicate_groups(spark.sql("SELECT 'a1' AS doc_id, 'text' AS text"))


def test_empty_input_returns_no_rows(spark):
    assert check(spark, [], BIGRAM_SIMILARITY) == []


def test_connected_components_of_path_and_star_graphs(spark):
    order = random.Random(2).sample(range(100), 100)
    edges = [*zip(order, order[1:]), *((n, n + 1) for n in range(100, 160))]
    edges += [(999, n) for n in range(200, 300)]
    components = connected_components(
        create_small_dataframe(spark, edges, "left long, right long")
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(components.table.collect()) == reference_connected_components(
        nodes, edges
    )
