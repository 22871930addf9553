"""Queries for the lexicon sentiment baseline, which requires no training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tonegauge.columns import (
    CUSTOMER_SCORE_COL,
    LEXICON_SCORE_COL,
    SUPPLIER_SCORE_COL,
    TEXT_COL,
)
from tonegauge.jobs.word_tables import WordTables
from tonegauge.operators import distributions, summaries
from tonegauge.operators.gaps import LEXICON_PAIRS, absolute_gaps
from tonegauge.operators.language import lexicon_polarity
from tonegauge.sources.inputs import Inputs, Tables
from tonegauge.sources.workspace import materialize

_SCORES = (CUSTOMER_SCORE_COL, SUPPLIER_SCORE_COL, LEXICON_SCORE_COL)
_GAP_BINS = 5


def lexicon_ratings(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return each prepared comment's lexicon polarity and its rating from 1 to 5.

    ``polarity`` is the mean over the comment's lexicon matches (``hits``). A comment with no
    matches is treated as neutral and rated 3.
    """
    return _rate_responses(spark, data_dir).select(
        "id", "hits", "polarity", col(LEXICON_SCORE_COL).alias("rating")
    )


def lexicon_baseline_comparison(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Measure agreement between the lexicon, supplier and customer scores.

    Returns one row per score pair, with both means, absolute gap statistics and the correlation.
    """
    return summaries.compare_scores(_rate_responses(spark, data_dir), LEXICON_PAIRS)


def negation_rating_shifts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compare lexicon ratings with and without negations and intensifiers.

    Preprocessing drops words such as "not" and "very". Each comment is scored on both its
    preprocessed and full text, and the result has one row per pair of ratings.
    """
    inputs = Inputs.of(spark, data_dir)
    lexicon = WordTables(inputs).lexicon
    responses_df = inputs.read_spread("training_feedback")
    scored_df = lexicon_polarity(responses_df, TEXT_COL, lexicon, "reduced_rating")
    return (
        lexicon_polarity(scored_df, "comment", lexicon, "full_text_rating")
        .groupBy("reduced_rating", "full_text_rating")
        .agg(
            count("*").alias("responses"),
            avg(CUSTOMER_SCORE_COL).alias("mean_survey_score"),
        )
    )


def lexicon_score_means(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the mean customer, supplier and lexicon scores."""
    return summaries.column_means(_rate_responses(spark, data_dir), _SCORES)


def lexicon_gap_counts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Count responses by absolute gap for each pair of lexicon, customer and supplier scores."""
    gap_cols = absolute_gaps(LEXICON_PAIRS)
    counts_df = distributions.value_counts(
        _rate_responses(spark, data_dir), gap_cols, "gap_name"
    )
    return counts_df.withColumnRenamed("value", "gap")


def lexicon_gap_histograms(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Bucket absolute gaps between lexicon, customer and supplier scores into five equal bins."""
    gap_cols = absolute_gaps(LEXICON_PAIRS)
    bins_by_gap = dict.fromkeys(gap_cols, _GAP_BINS)
    return distributions.histogram(
        _rate_responses(spark, data_dir), gap_cols, bins_by_gap, "gap_name"
    )


def lexicon_box_stats(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute box plot statistics for the customer, supplier and lexicon scores."""
    score_cols = {name: col(name) for name in _SCORES}
    return distributions.box_stats(
        _rate_responses(spark, data_dir), score_cols, "score_name"
    )


def lexicon_pair_counts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return each response with the pair counts for its lexicon, customer and supplier scores."""
    # Materialize so the text is scored once, as both the aggregation and the join read these rows.
    scores_df = materialize(_rate_responses(spark, data_dir).select("id", *_SCORES))
    return distributions.pair_counts(scores_df, LEXICON_PAIRS)


def _rate_responses(spark: SparkSession, data_dir: Tables) -> DataFrame:
    inputs = Inputs.of(spark, data_dir)
    responses_df = inputs.read_spread("training_feedback")
    return lexicon_polarity(
        responses_df, TEXT_COL, WordTables(inputs).lexicon, LEXICON_SCORE_COL
    )
