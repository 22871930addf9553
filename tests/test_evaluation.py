"""Tests for scored-table evaluation and per-aspect ratings."""

from __future__ import annotations

import math
import re

import pytest

from tests.helpers import assert_same_rows, read_rows, rows_of, run_sql, write_responses
from tests.plain_network import nearest_rating, predict_with_saved_network
from tests.test_queries_match_sql import QUERIES
from tonegauge.jobs.aspects import rate_aspects
from tonegauge.jobs.evaluate import write_evaluation
from tonegauge.operators.aspects import DEFAULT_ASPECT_KEYWORDS
from tonegauge.plans import learning, scores
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.tables import create_small_dataframe

SCORES_SCHEMA = (
    "survey_score smallint, sentiment_score int, predicted_sentiment_score tinyint,"
    " gbt_predicted_sentiment_score double"
)


def test_each_side_table_matches_its_query(spark, awkward_dir, tmp_path):
    output_tables = write_evaluation(Inputs(spark, awkward_dir), str(tmp_path))
    assert len(output_tables) == 9
    for name in set(output_tables) - {"scorecard", "missing_scores"}:
        assert_same_rows(output_tables[name], run_sql(QUERIES[name][1], awkward_dir))
    assert_same_rows(
        output_tables["scorecard"], scores.evaluate_scored_table(spark, awkward_dir)
    )


def test_evaluates_scores_only_table_and_overwrites_on_rerun(spark, tmp_path):
    def evaluate(name, rows):
        create_small_dataframe(spark, rows, SCORES_SCHEMA).write.parquet(
            str(tmp_path / name)
        )
        inputs = Inputs(spark, locations={"scored_feedback": str(tmp_path / name)})
        return write_evaluation(inputs, str(tmp_path / "out"))

    output_tables = evaluate(
        "first", [(1, 3, 1, 2.5), (5, 3, 5, 7.0), (5, 3, 1, math.nan), (5, 3, 5, None)]
    )
    cnn, gbt = rows_of(output_tables["scorecard"])
    assert cnn == pytest.approx(
        ("cnn", 4, 0, 1, 2, 3**-0.5, None, 0.75, 0.875, 0.75, 23 / 30)
    )
    assert gbt == pytest.approx(
        ("gbt", 2, 2, 1.75, 3.125**0.5, 1, None, 0.5, 0.5, 0.5, 0.5)
    )
    assert sorted(row.missing for row in output_tables["missing_scores"].collect()) == [
        0,
        0,
        0,
        2,
    ]

    output_tables = evaluate("second", [(4, 4, 4, math.inf)])
    assert rows_of(output_tables["scorecard"])[1] == ("gbt", 0, 1, *[None] * 8)
    assert rows_of(output_tables["confusion_counts"]) == [(4, 4, 1)]


def reference_mentions(input_dir):
    abbreviations = [
        (row["word"], row["meaning"]) for row in read_rows(input_dir, "abbreviations")
    ]
    expansions = dict(
        sorted((w.lower(), m.lower()) for w, m in abbreviations if None not in (w, m))
    )
    stop_words = {
        row["word"]
        for row in read_rows(input_dir, "stop_words")
        if row["list_name"] == "prepare"
    }
    lemmas = {row["token"]: row["lemma"] for row in read_rows(input_dir, "lemmas")}

    def normalize_sentence(sentence):
        tokens = re.findall(r"[^\x09-\x0d\x1c-\x20]+", sentence.lower())
        words = re.findall(
            r"[^\W_]+", " ".join(expansions.get(token, token) for token in tokens)
        )
        return " ".join(
            lemmas.get(w, w) for w in words if w.isalpha() and w not in stop_words
        )

    for row in read_rows(input_dir, "training_feedback"):
        sentences = list(
            map(normalize_sentence, re.split(r"[\n!?]|\.(?![0-9])", row["comment"]))
        )
        for aspect, keywords in DEFAULT_ASPECT_KEYWORDS.items():
            if matches := [
                text for text in sentences if set(text.split(" ")) & set(keywords)
            ]:
                passthrough_values = (row["id"], row["department"], row["survey_score"])
                yield *passthrough_values, aspect, len(matches), " ".join(matches)


@pytest.mark.parametrize("plans", [None, "large_table_plans"])
def test_aspect_ratings_match_reference_implementation(
    spark, small_dir, request, plans
):
    if plans:
        request.getfixturevalue(plans)
    rows = learning.aspect_sentiment(spark, small_dir).collect()
    assert (
        sorted(row[:6] for row in rows) == sorted(reference_mentions(small_dir)) != []
    )
    expected = predict_with_saved_network(small_dir, [row.aspect_text for row in rows])
    assert [row.prediction for row in rows] == pytest.approx(expected)
    assert [row.rating for row in rows] == list(map(nearest_rating, expected))


def test_rates_only_sentences_containing_aspect_keyword(spark, small_dir, tmp_path):
    write_responses(tmp_path, ["BOX 2.5 zork! Quux. Box lid?\nlid", "no cue", ""])
    inputs = Inputs(spark, small_dir).replacing(
        training_feedback=f"{tmp_path}/training_feedback.parquet"
    )
    ratings_df = rate_aspects(
        inputs, str(tmp_path / "out"), {"box": ["Box"], "lid": ["lid"]}
    )
    assert rows_of(ratings_df.select("id", "aspect", "sentences", "aspect_text")) == [
        (0, "box", 2, "box zork box lid"),
        (0, "lid", 2, "box lid lid"),
    ]
