"""Test the language model's token counts, probability normalization and held-out accuracy."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tonegauge.llm import maxent, queries, waves
from tonegauge.llm.batches import splitmix64_finalize
from tonegauge.llm.language_model import fit_language_model, score_documents
from tonegauge.llm.waves import TrainingSettings

SMALL_TRAINING_CONFIG = TrainingSettings(
    hash_bits=12, shard_tokens=5_000, wave_shards=3, broadcast_words=40
)


def assert_token_counts(rows: dict, texts: dict, training_texts: list) -> None:
    counts = Counter(
        token for text in training_texts for token in [*words(text, True), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert len(rows) == len(texts)
    for doc_id, text in texts.items():
        tokens, row = [*words(text, True), None], rows[doc_id]
        n_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            n_known,
            counts.total(),
        )
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert -math.inf < row.score <= 1e-6


def test_sample_counts_are_exact_and_model_beats_unigram_baseline(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    rows = by_id(queries.language_model_scores(spark, sample_dir))
    assert_token_counts(
        rows, texts, [text for doc_id, text in texts.items() if doc_id not in held_out]
    )
    assert {doc_id for doc_id, row in rows.items() if row.held_out} == held_out
    gain = sum(rows[doc_id].score - rows[doc_id].base_score for doc_id in held_out)
    assert gain / sum(rows[doc_id].n_tokens for doc_id in held_out) > 0.03


def test_twelve_shards_retain_most_of_single_shard_gain(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    train_df = docs.filter("doc_id % 7 <> 2")
    held_out_df = docs.filter("doc_id % 7 = 2")

    def fit_and_evaluate(config):
        model = fit_language_model(train_df, config)
        rows = score_documents(held_out_df, model).collect()
        return model, sum(row.score - row.base_score for row in rows)

    model, single_shard_gain = fit_and_evaluate(TrainingSettings(hash_bits=17))
    sharded_config = TrainingSettings(
        hash_bits=17, shard_tokens=model.train_tokens // 12 + 1, wave_shards=12
    )
    assert sharded_config.waves(model.train_tokens) == 1
    assert fit_and_evaluate(sharded_config)[1] > 0.8 * single_shard_gain > 0


def test_wave_count_scales_with_token_count():
    assert [TrainingSettings().waves(10**power) for power in (7, 9, 11, 13)] == [
        1,
        4,
        40,
        396,
    ]


@pytest.mark.parametrize("history", [(), (7,), (2000, 2**32 - 1)])
def test_class_probabilities_sum_to_one(history):
    rng = np.random.default_rng(0)
    mass = rng.integers(1, 100, maxent.CLASSES).astype(float)
    weights = rng.normal(size=maxent.init_weights(8).shape).astype(np.float32)
    class_tokens = maxent.encode_tokens(
        np.arange(maxent.CLASSES), np.arange(maxent.CLASSES)
    )
    assert maxent.assign_classes(class_tokens).tolist() == list(range(maxent.CLASSES))
    sequences = np.array(
        [(maxent.END, *history, token) for token in class_tokens], np.uint32
    )
    lift = maxent.log10_lift(weights, maxent.branch_priors(mass), sequences.ravel())
    assert 10 ** lift.reshape(sequences.shape)[
        :, -1
    ] @ mass / mass.sum() == pytest.approx(1, rel=1e-5)


def reference_digit_probabilities(tokens, weights, mass):
    """Yield ``(weight rows, digit, probabilities)`` for each hex digit of each token's class."""
    table_rows = len(weights) // 3
    golden_gamma = 0x9E3779B97F4A7C15

    def hash_to_row(feature, context, node):
        key = 0
        for token in context:
            key = int(
                splitmix64_finalize(np.array([(key + token) % 2**64], np.uint64))[0]
            )
        key = (key + node) * golden_gamma % 2**64
        return (
            feature * table_rows
            + (key ^ key >> 32) * golden_gamma % 2**64 * table_rows // 2**64
        )

    for second_last, last, token in zip([0, 0, *tokens], [0, *tokens], tokens):
        class_id, node, subtree_mass = (
            token if token < 2048 else 2048 + token % 2048,
            0,
            mass,
        )
        for digit in (class_id // 256, class_id // 16 % 16, class_id % 16):
            contexts = [(last,), (last, second_last), (second_last,)]
            rows = [
                hash_to_row(feature, context, node)
                for feature, context in enumerate(contexts)
            ]
            odds = subtree_mass.reshape(16, -1).sum(axis=1) * np.exp(
                weights[rows].astype(float).sum(0)
            )
            yield rows, digit, odds / odds.sum()
            node, subtree_mass = (
                16 * node + 1 + digit,
                subtree_mass.reshape(16, -1)[digit],
            )


def test_score_matches_reference_forward_pass(spark):
    training_texts = [random_text(seed, 200, 150) for seed in range(100)]
    model = fit_language_model(documents(spark, training_texts), SMALL_TRAINING_CONFIG)
    ranks = {
        word % 2**64: rank for rank, word in enumerate(model.frequent.words.tolist())
    }

    def encode_word(word):
        word_hash = xxhash.xxh3_64_intdigest(word.encode()) if word else 0
        return ranks.get(word_hash, word_hash % 2**31 + 2**31)

    def assign_class(word):
        return min(encode_word(word), 2048 + encode_word(word) % 2048)

    counts = Counter(word for text in training_texts for word in [*words(text), None])
    mass = np.repeat([0, 1 / 2048], 2048)
    for word, count in counts.items():
        mass[assign_class(word)] += count + 1
    texts = [training_texts[0], random_text("new", 80, 200), ""]
    for doc_id, row in by_id(score_documents(documents(spark, texts), model)).items():
        doc_words = [*words(texts[doc_id]), None]
        digit_probs = [
            p[d]
            for _, d, p in reference_digit_probabilities(
                list(map(encode_word, doc_words)), model.weights, mass
            )
        ]
        in_class_probs = [
            (counts[word] + 1) / mass[assign_class(word)] for word in doc_words
        ]
        assert row.score == pytest.approx(
            np.log10([*digit_probs, *in_class_probs]).sum(), rel=1e-5
        )


def test_sgd_step_matches_reference_gradient():
    rng = np.random.default_rng(1)
    tokens = [5, 2**31 + 77, 5, 900, 5, 2**31 + 77, maxent.END]
    mass = rng.integers(1, 100, maxent.CLASSES).astype(float)
    weights = rng.normal(size=maxent.init_weights(10).shape).astype(np.float32)
    predictions = list(reference_digit_probabilities(tokens, weights, mass))
    expected = weights.astype(float)
    update_counts = Counter(row for rows, _, _ in predictions for row in rows)
    for rows, digit, probabilities in predictions:
        for row in rows:
            expected[row] += (
                0.1
                / math.sqrt(3 + update_counts[row])
                * (np.eye(16)[digit] - probabilities)
            )

    visits = np.full(len(weights), 3.0)
    maxent.run_sgd_pass(
        weights, visits, maxent.branch_priors(mass), np.array(tokens, np.uint32), 0.1
    )
    assert np.allclose(weights, expected, atol=1e-5)


def make_skip_gram_text(seed):
    """Generate text in which each word depends only on the word two positions earlier."""
    word_ids = random.Random(seed).choices(range(20), k=2)
    while len(word_ids) < 30:
        word_ids.append((word_ids[-2] + 7) % 20)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_learns_skip_gram_dependency_regardless_of_partitioning(spark):
    docs = documents(spark, [make_skip_gram_text(seed) for seed in range(900)])
    model, repartitioned_model = (
        fit_language_model(docs.repartition(n), SMALL_TRAINING_CONFIG) for n in (1, 4)
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    rows = by_id(
        score_documents(
            documents(spark, [make_skip_gram_text(-1), random_text(0, 30, 20)]), model
        )
    )
    assert rows[0].score > 0.7 * rows[0].base_score
    assert rows[1].score < rows[1].base_score


def test_rare_words_in_large_vocabulary_have_distinct_contexts(spark):
    common_texts = [" ".join(f"w{n}" for n in range(k, 140_000, 20)) for k in range(20)]
    training_texts = [
        *common_texts * 7,
        *["salt left", "pepper right"] * 6,
        *["left", "right"] * 2,
    ]
    model = fit_language_model(documents(spark, training_texts))
    texts = ["salt left", "pepper left", "pepper right", "salt right"]
    rows = by_id(score_documents(documents(spark, texts), model))
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score > rows[1].score + 0.2
    assert rows[2].score > rows[3].score + 0.2
    assert len(model.weights) >= len(maxent.FEATURES) * model.distinct_tokens


def test_input_is_scanned_twice_regardless_of_wave_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = documents(spark, [make_skip_gram_text(seed) for seed in range(1200)])
    fit_language_model(docs.mapInArrow(count_rows, docs.schema), SMALL_TRAINING_CONFIG)
    assert rows_read.value == 2 * 1200


def test_resumed_training_skips_completed_waves(spark, tmp_path, monkeypatch):
    def interrupt_second_wave(*args):
        calls.append(len(calls))
        if calls == [0, 1]:
            raise InterruptedError
        return original_descend(*args)

    docs = documents(spark, [make_skip_gram_text(seed) for seed in range(900)])
    uninterrupted = fit_language_model(docs, SMALL_TRAINING_CONFIG)
    original_descend = waves._descend
    calls = []
    monkeypatch.setattr(waves, "_descend", interrupt_second_wave)
    with pytest.raises(InterruptedError):
        fit_language_model(docs, SMALL_TRAINING_CONFIG, state_folder=str(tmp_path))
    resumed = fit_language_model(
        docs, SMALL_TRAINING_CONFIG, state_folder=str(tmp_path)
    )
    assert len(calls) == SMALL_TRAINING_CONFIG.waves(uninterrupted.train_tokens) + 1
    assert np.array_equal(resumed.weights, uninterrupted.weights)


def test_document_with_null_id_is_used_for_training(spark, tmp_path):
    documents(spark, ["two words"], [None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert (row.held_out, row.n_known) == (False, 3)


def test_scores_edge_case_rows_and_words_outside_broadcast_vocabulary(spark):
    training_texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(0, 3_000, 500)]
    model = fit_language_model(
        documents(spark, training_texts, [None] * len(training_texts)),
        SMALL_TRAINING_CONFIG,
    )
    texts = [*EDGE_CASE_TEXTS, "never met", "never met", random_text(1, 150_000, 900)]
    rows = by_id(
        score_documents(with_conflicting_columns(documents(spark, texts)), model)
    )
    assert_token_counts(rows, dict(enumerate(texts)), training_texts)
    assert rows[0].word == rows[0].carried == "extra"
    assert rows[3].score == pytest.approx(rows[4].score)


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []), SMALL_TRAINING_CONFIG)
    assert score_documents(documents(spark, []), model).collect() == []
    assert_token_counts(
        by_id(score_documents(documents(spark, ["a b"]), model)), {0: "a b"}, []
    )
