"""Transform validated responses into the prepared table. Rows are processed independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, split

from tonegauge.columns import LEXICON_SCORE_COL, TEXT_COL
from tonegauge.functions.text import normalize_text
from tonegauge.operators.cleaning import cast_columns
from tonegauge.operators.gaps import LEXICON_PAIRS, absolute_gaps
from tonegauge.operators.language import expand_terms, lemmatize, lexicon_polarity
from tonegauge.operators.lookup import TokenLookup

# Source columns retained in the prepared table; no report uses the other ten.
PASSTHROUGH_COLUMNS = (
    "id",
    "created",
    "comment",
    "survey_score",
    "sentiment_score",
    "query_resolved",
    "team_manager",
    "agent_username",
    "department",
    "call_type",
    "interaction_type",
    "call_response",
    "appealed",
    "is_fca_auditable",
    "csat_score_2",
    "query_resolved_2",
    "inquarter",
)


def expand_comments(valid_df: DataFrame, meanings: TokenLookup) -> DataFrame:
    """Normalize ``comment``, expand its abbreviations, and record the words before and after.

    ``expanded_abbreviations`` is case-sensitive, so it also lists words that were only lowercased.
    """
    normalized_df = valid_df.withColumn("comment", normalize_text("comment"))
    return (
        expand_terms(normalized_df, "comment", meanings, TEXT_COL)
        .withColumn("original_words", split("comment", " "))
        .withColumn("expanded_words", split(TEXT_COL, " "))
        .withColumn(
            "expanded_abbreviations", array_except("expanded_words", "original_words")
        )
    )


def preprocess_comments(
    valid_df: DataFrame,
    meanings: TokenLookup,
    stop_words: TokenLookup,
    lemmas: TokenLookup,
) -> DataFrame:
    """Cast columns, expand abbreviations and lemmatize comments to produce the model input."""
    expanded_df = expand_comments(cast_columns(valid_df), meanings)
    return lemmatize(expanded_df, TEXT_COL, stop_words, lemmas, TEXT_COL)


def rate_comments(lemmatized_df: DataFrame, lexicon: TokenLookup) -> DataFrame:
    """Build the prepared table, adding the lexicon rating and its absolute gap to both scores."""
    gaps = absolute_gaps(LEXICON_PAIRS, prefix="score_difference_")
    rated_df = lexicon_polarity(lemmatized_df, TEXT_COL, lexicon, LEXICON_SCORE_COL)
    return rated_df.withColumns(gaps).select(
        *PASSTHROUGH_COLUMNS,
        TEXT_COL,
        "original_words",
        "expanded_words",
        "expanded_abbreviations",
        LEXICON_SCORE_COL,
        *gaps,
    )
