"""Unit tests for operators, using small inputs and hand-computed expected results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import rows_of
from tonegauge.operators import (
    distributions,
    entities,
    language,
    metrics,
    sequences,
    splits,
    summaries,
    terms,
    volume,
)
from tonegauge.sources.tables import create_small_dataframe


def texts(spark, *values):
    return create_small_dataframe(spark, list(enumerate(values)), "id int, text string")


def column(df, name):
    return [row[name] for row in df.orderBy("id").collect()]


def make_numeric_input(spark, *values):
    return create_small_dataframe(spark, [(value,) for value in values], "x bigint"), {
        "x": col("x")
    }


def agents(spark, **scores_by_agent):
    rows = [
        (name, score) for name, scores in scores_by_agent.items() for score in scores
    ]
    return create_small_dataframe(
        spark, rows, "agent_username string, predicted_sentiment_score bigint"
    )


def agent_stats(spark, **scores_by_agent):
    return entities.entity_stats(agents(spark, **scores_by_agent), kinds=["agent"])


@pytest.fixture
def sheet(spark):
    rows = [
        ("U", "you", 1),
        ("u", "Unit", 2),
        ("pls", "please", 0),
        ("thx", "thanks", 0),
    ]
    return create_small_dataframe(
        spark, [*rows, ("thx", None, 9)], "word string, meaning string, rank int"
    )


def test_dictionary_deduplicates_by_priority_then_max_meaning(sheet):
    assert ("u", "you", 2) in rows_of(language.prepare_dictionary(sheet))
    assert ("u", "unit", 2) in rows_of(
        language.prepare_dictionary(sheet, priority="rank")
    )


def test_expansion_replaces_whole_tokens(spark, sheet):
    comments_df = texts(spark, "PLS  call pls,", "Good thx", "thanks thx", " ", None)
    meanings = language.meaning_lookup(sheet)
    expanded_df = language.expand_terms(comments_df, "text", meanings, "out")
    assert column(expanded_df, "out") == [
        "please call pls,",
        "good thanks",
        "thanks thanks",
        "",
        None,
    ]
    counts_df = language.count_shorthand(comments_df, "text", meanings, "replaced")
    assert column(counts_df, "replaced") == [1, 1, 1, 0, None]
    audit_df = language.expansion_audit(expanded_df, "text", "out")
    assert column(audit_df, "new_words") == ["please", "thanks"]


@pytest.mark.parametrize(
    ("keep", "expected"), [((), "reply good"), (["not"], "reply not good")]
)
def test_lemmatize_drops_stop_words_unless_allowlisted(spark, keep, expected):
    stop_word_rows = [("prepare", word) for word in ("the", "were", "not")] + [
        ("other", "good")
    ]
    stop_words_df = create_small_dataframe(
        spark, stop_word_rows, "list_name string, word string"
    )
    lemmas_df = create_small_dataframe(
        spark, [("replies", "reply")], "token string, lemma string"
    )
    lemmatized_df = language.lemmatize(
        texts(spark, "The replies were not good 123", "the", None),
        "text",
        language.stop_lookup(stop_words_df, "prepare", keep),
        language.lemma_lookup(lemmas_df),
        "out",
    )
    assert column(lemmatized_df, "out") == [expected, "", None]


def test_lexicon_applies_intensifiers_and_negations(spark):
    entries = [
        ("good", 70, None),
        ("perfect", 100, None),
        ("very", None, 130),
        ("poor", -40, None),
    ]
    lexicon_df = create_small_dataframe(
        spark, entries, "term string, polarity int, intensity int"
    )
    expected = {
        "good": (0.7, 4),
        "Very good": (0.91, 4),
        "very perfect": (1.0, 5),
        "not good": (-0.35, 2),
        "never very perfect": (-0.5, 2),
        "not so good": (0.7, 4),
        "good but poor": (0.15, 3),
        "": (0.0, 3),
        None: (None, None),
    }
    scored_df = language.lexicon_polarity(
        texts(spark, *expected), "text", language.polarity_lookup(lexicon_df)
    )
    assert {
        row.text: (row.polarity, row.rating) for row in scored_df.collect()
    } == expected


def test_quartiles_are_interpolated(spark):
    row = distributions.quartile_summary(
        *make_numeric_input(spark, 1, 2, 4, 5), "name"
    ).first()
    assert (row.q1, row.median, row.q3) == (1.75, 3, 4.25)


def test_zero_iqr_counts_all_non_median_values_as_outliers(spark):
    stats_df = distributions.box_stats(
        *make_numeric_input(spark, 1, *[5] * 8, 6), "name"
    )
    assert rows_of(stats_df) == [("x", 10, 5.0, 5.0, 5.0, 5.0, 5.0, 2)]


def test_histogram_assigns_boundary_value_to_upper_bin(spark):
    bins_df = distributions.histogram(
        *make_numeric_input(spark, 0, 3, 3, 9), {"x": 3}, "name"
    )
    assert rows_of(bins_df) == [("x", 1, 0, 3, 1), ("x", 2, 3, 6, 2), ("x", 3, 6, 9, 1)]


def test_constant_column_has_one_bin_and_no_density(spark):
    constant_input = make_numeric_input(spark, 2, 2)
    assert rows_of(distributions.histogram(*constant_input, {"x": 5}, "name")) == [
        ("x", 1, 2, 2, 2)
    ]
    assert rows_of(distributions.density_curve(*constant_input, "name")) == []


def test_rounding_of_exact_ties(spark):
    # Unrounded values: mean 4.96875, share 3.125%, and stddev 0.03125 for the second DataFrame.
    df, value_columns = make_numeric_input(spark, 4, *[5] * 31)
    assert summaries.mean_std_table(df, ["x"]).first().mean_score == 4.9688
    assert ("x", 4, 1, 3.13) in rows_of(
        distributions.value_shares(df, value_columns, "name")
    )
    df, _ = make_numeric_input(spark, 4, *[5] * 1023)
    assert summaries.mean_std_table(df, ["x"]).first().stddev_score == 0.0312


@pytest.mark.parametrize(
    ("means", "halves"),
    [
        ((2, 3, 4), ["low", None, "high"]),
        ((2, 3, 4, 5), ["low", "low", "high", "high"]),
        ((2, 4, 4, 5), ["low", None, None, "high"]),
        ((3,), [None]),
    ],
)
def test_entities_at_the_median_are_in_neither_half(spark, means, halves):
    stats_df = agent_stats(spark, **{f"a{n}": [mean] for n, mean in enumerate(means)})
    assert [
        row.half
        for row in entities.classify_entities(stats_df).orderBy("entity").collect()
    ] == halves


@pytest.mark.parametrize(
    ("means", "cuts"), [((1, 1, 4, 4, 5, 5), (1, 5)), ((3, 4, 5), (None, 5))]
)
def test_cut_points_use_cumulative_share_of_mean_scores(spark, means, cuts):
    stats_df = agent_stats(spark, **{f"a{n}": [mean] for n, mean in enumerate(means)})
    row = entities.mass_cut_points(entities.rank_entities(stats_df)).first()
    assert (row.low_cut, row.high_cut) == cuts


def test_tied_entities_can_be_in_both_tails(spark):
    tails_df = entities.tail_performers(
        agent_stats(spark, **{f"a{n:02d}": [4] for n in range(20)})
    )
    expected = [
        (side, f"a{n:02d}", n + 1) for side in ("high", "low") for n in range(20)
    ]
    assert rows_of(tails_df.select("side", "entity", "place")) == expected


def test_excludes_entities_below_min_responses(spark):
    stats_df = entities.entity_stats(
        agents(spark, a=[1], b=[4, 5]), kinds=["agent"], min_responses=2
    )
    assert rows_of(stats_df.select("entity", "responses", "mean_score")) == [
        ("b", 2, 4.5)
    ]


def test_band_means_are_weighted_by_response_count(spark):
    scored_df = agents(spark, a=[1], b=[5] * 4, c=[3] * 5)
    bands_df = volume.volume_band_stats(scored_df, widths=[5])
    summary_df = bands_df.select("band_label", "agents", "mean_score")
    assert rows_of(summary_df) == [("0-4", 2, 4.2), ("5-9", 1, 3.0)]
    assert volume.reconcile_entities(scored_df, bands_df).first().balanced
    assert (
        not volume.reconcile_entities(scored_df, bands_df.filter("band_start = 0"))
        .first()
        .balanced
    )


def test_ngrams_do_not_span_comments(spark):
    comments_df = texts(spark, "slow reply", "rude staff").withColumn("group", lit("g"))
    counts_df = terms.ngram_counts(comments_df, "group", sizes=[2], text="text")
    assert rows_of(counts_df) == [("g", 2, "rude staff", 1), ("g", 2, "slow reply", 1)]


def test_vocabulary_is_ranked_and_unknown_words_are_dropped(spark):
    vocabulary_df = sequences.fit_vocabulary(
        texts(spark, "b a b", "c a B"), "text", size=3
    )
    assert rows_of(vocabulary_df) == [("a", 2, 2), ("b", 1, 3)]
    id_lookup = sequences.build_id_lookup(vocabulary_df)
    row = sequences.encode_tokens(texts(spark, "c a z b"), id_lookup, "text").first()
    assert (row.term_ids, row.known_words, row.total_words) == ([2, 1], 2, 4)


def test_split_is_determined_by_id(spark):
    assert rows_of(splits.assign_split(spark.range(7, 8))) == [(7, 7, "test")]


def test_regression_metrics_skip_missing_predictions(spark):
    df = create_small_dataframe(
        spark, [(1, 2.0), (5, 2.0), (3, math.nan)], "label int, guess double"
    )
    row = metrics.regression_metrics(df, "label", {"model": col("guess")}).first()
    assert (row.responses, row.mae, row.mse) == (2, 2, 5)


def test_unpredicted_class_has_zero_precision(spark):
    df = create_small_dataframe(
        spark, [(1, 1), (0, 5), (3, 5), (10, 5)], "label int, guess int"
    )
    metrics_row = metrics.classification_metrics(df, "label", "guess").first()
    assert tuple(metrics_row) == pytest.approx((4, 0.5, 7 / 12, 0.5, 11 / 24))
    cells = rows_of(metrics.confusion_counts(df, "label", "guess"))
    assert len(cells) == 9
    assert [cell for cell in cells if cell[2]] == [
        (1, 1, 1),
        (1, 5, 1),
        (3, 5, 1),
        (5, 5, 1),
    ]
