"""Test the tree baseline's hashed TF-IDF features against a pure-Python reference."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import batched

import pytest
from pyspark.ml.feature import IDF

from tests.awkward_tables import STOP_WORDS
from tests.helpers import assert_same_rows
from tonegauge.jobs.train import split_responses
from tonegauge.operators.language import stop_lookup
from tonegauge.plans import features
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def no_stops(spark):
    return stop_lookup(
        create_small_dataframe(spark, [], "list_name string, word string"), "baseline"
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    effects = {"good": 1.0, "bad": -1.3, "late": -0.6, "ok": 0.2, "box": 0}
    rows = []
    for _ in range(400):
        # Every document contains "the", so its IDF is 0 even though its count predicts the label.
        words = rng.choices(list(effects), k=rng.randrange(7)) + ["the"] * rng.randint(
            1, 3
        )
        label = sum(effects.get(word, 2) for word in words) + rng.gauss(0, 0.3)
        rows.append((" ".join(words), label))
    return create_small_dataframe(
        spark, rows, "expanded_comment string, survey_score double"
    )


def murmur3(data: bytes, seed: int) -> int:
    """Return the standard 32-bit x86 MurmurHash3 of ``data`` as a signed integer."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    state = seed
    for chunk in batched(data, 4):
        state ^= (
            rotate_left(int.from_bytes(chunk, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(chunk) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 if state >= 2**31 else state


def test_tf_idf_matches_python_reference(spark, awkward_dir):
    stop_words = set(STOP_WORDS["baseline"])
    rows = split_responses(Inputs(spark, awkward_dir)).collect()
    # Tokenize as bytes to split on ASCII whitespace only.
    docs = [
        [w.decode() for w in row.expanded_comment.lower().encode().split()]
        for row in rows
    ]
    feature_index = {
        word: murmur3(word.encode(), seed=42) % 20_000 for word in set().union(*docs)
    }
    term_freqs = [
        Counter(feature_index[word] for word in words if word not in stop_words)
        for words in docs
    ]
    train_freqs = [tf for tf, row in zip(term_freqs, rows) if row.split != "test"]
    occurrences = sum(train_freqs, Counter())
    doc_freqs = Counter(feature for tf in train_freqs for feature in tf)
    idf = [math.log((len(train_freqs) + 1) / (doc_freqs[n] + 1)) for n in range(20_000)]

    idf_df = features.hashed_idf_table(spark, awkward_dir)
    expected = [(n, occurrences[n], doc_freqs[n], idf[n]) for n in range(20_000)]
    assert_same_rows(idf_df, create_small_dataframe(spark, expected, idf_df.schema))
    weights = features.tf_idf_features(spark, awkward_dir)
    expected = [
        (row.id, feature, n, n * idf[feature])
        for row, tf in zip(rows, term_freqs)
        for feature, n in tf.items()
    ]
    assert_same_rows(weights, create_small_dataframe(spark, expected, weights.schema))

    vectors = features.tf_idf_vectors(spark, awkward_dir).collect()
    expected = [
        (
            row.id,
            row.split,
            row.survey_score,
            sorted(tf),
            [tf[n] * idf[n] for n in sorted(tf)],
        )
        for row, tf in zip(rows, term_freqs)
    ]
    for vector, (*exact_fields, weights) in zip(
        sorted(vectors), sorted(expected), strict=True
    ):
        assert (list(vector[:4]), vector.weights) == (
            exact_fields,
            pytest.approx(weights),
        )
        assert vector.unit_weights == pytest.approx(
            [w / math.hypot(*weights) for w in weights]
        )
