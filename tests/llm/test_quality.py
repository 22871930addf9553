"""Tests for text statistics against a Python reference, and for holdout accuracy of learned rules."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tests.helpers import read_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
    words,
)
from tonegauge.llm import queries
from tonegauge.llm.decision_lists import learn_decision_list
from tonegauge.llm.quality import classify_quality, filter_by_quality
from tonegauge.llm.text_statistics import BASE_COUNTS, with_text_statistics
from tonegauge.sources.tables import create_small_dataframe

LABELS_SCHEMA = "doc_id long, quality int"


def plain_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_has_expected_counts_and_classifications(spark, sample_dir):
    rows = by_id(queries.quality_classifications(spark, sample_dir))
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert {doc_id: row[1:6] for doc_id, row in rows.items()} == {
        doc_id: plain_counts(text) for doc_id, text in texts.items()
    }
    for row in rows.values():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.rule is None)


def test_counts_edge_case_and_very_long_texts_without_python_udfs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, n, 3) for n in range(25)),
        random_text(0, 100_000, 60),
    ]
    stats_df = with_text_statistics(with_conflicting_columns(documents(spark, texts)))
    assert not uses_python_udf(stats_df)
    rows = by_id(stats_df.where("counts = 'extra'").select("doc_id", *BASE_COUNTS))
    assert [rows[doc_id][1:] for doc_id in range(len(texts))] == list(
        map(plain_counts, texts)
    )


def test_learned_rules_generalize_to_holdout_set(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classified_df = classify_quality(docs, labels.where("doc_id % 2 = 0"))
    holdout_pdf = (
        classified_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
        .toPandas()
    )
    assert holdout_pdf[holdout_pdf.quality == 1].kept.mean() > 0.97
    assert holdout_pdf[holdout_pdf.quality == 0].kept.mean() < 0.2


def test_recovers_conjunctions_despite_label_noise(spark):
    rng = random.Random(4)
    points = [[2 ** rng.uniform(-4, 4) for _ in range(3)] for _ in range(4000)]
    true_labels = [(x >= 2 and y < 0.5) or z >= 8 for x, y, z in points]
    rows = [
        (n, *points[n], true_labels[n], true_labels[n] != (rng.random() < 0.03))
        for n in range(4000)
    ]
    df = create_small_dataframe(
        spark, rows, "n long, x double, y double, z double, truth boolean, seen boolean"
    )
    rules = learn_decision_list(
        df.where("n < 3000"), ["x", "y", "z"], F.col("seen"), F.col("n")
    )
    actual = sorted(sorted(map(str, rule.conditions)) for rule in rules.rules)
    assert actual == [["x >= 2", "y < 0.5"], ["z >= 8"]]
    assert df.where(rules.first_match().isNotNull() != F.col("truth")).isEmpty()


def reference_sequential_covering(points, positives, prune_set):
    """Yield the rows first covered by each rule, using an exhaustive threshold search on the raw data."""

    def score(rows):
        return len(rows & positives) - len(rows - positives)

    def foil_gain(before, after):
        hits, sizes = (
            [len(r & subset) for r in (before, after)]
            for subset in (grow_positives, grow_set)
        )
        return hits[1] and hits[1] * math.log2(hits[1] / sizes[1] * sizes[0] / hits[0])

    remaining = set(range(len(points)))
    grow_set = remaining - prune_set
    grow_positives = positives - prune_set
    columns = zip(*points)
    splits = [
        {n for n in remaining if col[n] >= threshold}
        for col in columns
        for threshold in set(col)
    ]
    while True:
        steps = [remaining]
        while len(steps) <= 4 and (steps[-1] & grow_set) - positives:
            candidates = [
                side for rows in splits for side in (steps[-1] & rows, steps[-1] - rows)
            ]
            best = max(candidates, key=lambda rows: foil_gain(steps[-1], rows))
            if foil_gain(steps[-1], best) <= 0:
                break
            steps.append(best)
        covered = max(
            steps[1:],
            key=lambda r: (score(r & prune_set), score(r & grow_set)),
            default={},
        )
        if (
            len(covered) < 3
            or score(covered & prune_set) < 0
            or len(covered & positives) < 0.8 * len(covered)
        ):
            return
        yield covered
        remaining = remaining - covered


def test_rule_coverage_matches_reference_learner(spark):
    rng = random.Random(2)
    points = [[2.0 ** rng.randrange(6) for _ in range(3)] for _ in range(900)]
    true_labels = [(x >= 8 and y < 4) or (z >= 16 and x < 8) for x, y, z in points]
    rows = [
        (n, *points[n], true_labels[n] != (rng.random() < 0.05)) for n in range(900)
    ]
    df = create_small_dataframe(
        spark, rows, "n long, x double, y double, z double, seen boolean"
    )
    rules = learn_decision_list(df, ["x", "y", "z"], F.col("seen"), F.col("n"))

    predictions = df.select(
        "n", "seen", xxhash64("n") % 3 == 0, rules.first_match()
    ).collect()
    positives, prune_set = (
        {row.n for row in predictions if row[column]} for column in (1, 2)
    )
    covered = [
        {row.n for row in predictions if row[3] == str(rule)} for rule in rules.rules
    ]
    assert covered == list(reference_sequential_covering(points, positives, prune_set))
    assert len(covered) >= 2


def test_applies_only_base_checks_without_usable_labels(spark):
    valid_text = random_text(0, 50)
    texts = [
        valid_text,
        valid_text,
        random_text(0, 49),
        "a b c " * 30,
        None,
        valid_text,
    ]
    ids = [1, 1, 1, 2, None, None]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    for labels in ([], [(1, None), (None, 0), (77, 0)], [(1, 0), (1, 1)]):
        filtered_df = filter_by_quality(
            docs, create_small_dataframe(spark, labels, LABELS_SCHEMA)
        )
        assert filtered_df.columns == docs.columns
        assert rows_of(filtered_df.select("doc_id", "text")) == [
            (1, valid_text),
            (1, valid_text),
            (None, valid_text),
        ]


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(
            documents(spark, []), create_small_dataframe(spark, [(1, 0)], LABELS_SCHEMA)
        ).collect()
        == []
    )
