"""Term frequency and key phrase queries for customer comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonegauge.jobs.report import Report
from tonegauge.jobs.word_tables import WordTables
from tonegauge.operators import gaps, phrases, terms
from tonegauge.sources.inputs import Inputs, Tables


def top_terms_by_sentiment(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the 20 most frequent terms for each of negative and positive feedback.

    Predicted ratings of 1 or 2 are negative, and 4 or 5 are positive.
    """
    return Report.of(Inputs.of(spark, data_dir)).top_terms_by_sentiment()


def gap_ngram_counts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Count unigrams, bigrams and trigrams in comments that contradict their customer rating.

    Single-character tokens are dropped and stop words are kept. N-grams never span comments.
    """
    discrepancies_df = gaps.contradictions(
        Inputs.of(spark, data_dir).read("scored_feedback")
    )
    return terms.ngram_counts(discrepancies_df, "gap_group")


def gap_ngram_weights(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the top 200 unigrams, bigrams and trigrams per discrepancy group, with weights."""
    return Report.of(Inputs.of(spark, data_dir)).gap_ngram_weights()


def gap_collocations(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Find bigram collocations for each discrepancy gap (-4, -3, 3 and 4).

    A bigram qualifies if its log-likelihood ratio exceeds 30. Stop words and numbers are excluded,
    and plurals are normalized to the singular when both forms occur.
    """
    inputs = Inputs.of(spark, data_dir)
    discrepancies_df = gaps.contradictions(inputs.read("scored_feedback"))
    collocations_df = phrases.find_collocations(
        discrepancies_df, "gap", WordTables(inputs).phrase_stops
    )
    return collocations_df.withColumn("gap", col("gap").cast("int"))


def gap_key_phrases(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the top 200 keywords and phrases for each of the four discrepancy gaps, with weights.

    A collocation counts as one term, and its occurrences are subtracted from its words' counts.
    """
    return Report.of(Inputs.of(spark, data_dir)).gap_key_phrases()


def entity_complaint_terms(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the 20 most frequent terms in each entity's negative feedback."""
    inputs = Inputs.of(spark, data_dir)
    segmented_df = gaps.filter_to_segments(inputs.read("scored_feedback"))
    negative_df = segmented_df.filter(col("segment") == "negative")
    return terms.entity_terms(negative_df, WordTables(inputs).term_stops)
