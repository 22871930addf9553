"""Gaps between a response's scores, and discrepancies between its rating and its text.

Gap names abbreviate the scores: ``cs`` is the customer's rating, ``is`` the supplier's score,
``ns`` the lexicon's rating and ``ps`` the network's predicted rating.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tonegauge.columns import (
    CUSTOMER_SCORE_COL,
    LEXICON_SCORE_COL,
    PREDICTED_SCORE_COL,
    SUPPLIER_SCORE_COL,
)
from tonegauge.functions.ratings import (
    LARGE_NEGATIVE_GAPS,
    LARGE_POSITIVE_GAPS,
    absolute_gap,
    gap_group,
    sentiment_segment,
    signed_gap,
)
from tonegauge.operators.cleaning import lowercase_columns
from tonegauge.operators.ranking import top_per_group

Pairs = Mapping[str, tuple[str, str]]

LEXICON_PAIRS: Pairs = {
    "is_cs": (SUPPLIER_SCORE_COL, CUSTOMER_SCORE_COL),
    "ns_cs": (LEXICON_SCORE_COL, CUSTOMER_SCORE_COL),
    "ns_is": (LEXICON_SCORE_COL, SUPPLIER_SCORE_COL),
}
PREDICTION_PAIRS: Pairs = {
    "is_cs": (SUPPLIER_SCORE_COL, CUSTOMER_SCORE_COL),
    "ps_cs": (PREDICTED_SCORE_COL, CUSTOMER_SCORE_COL),
    "ps_is": (PREDICTED_SCORE_COL, SUPPLIER_SCORE_COL),
}
# A positive gap means the given score is higher than the score predicted from the text.
GIVEN_MINUS_PREDICTED: Pairs = {
    "cs_ps": (CUSTOMER_SCORE_COL, PREDICTED_SCORE_COL),
    "is_ps": (SUPPLIER_SCORE_COL, PREDICTED_SCORE_COL),
}

_DISCREPANCY_DETAILS = ("department", "agent_username", "comment", "expanded_comment")


def signed_gaps(
    pairs: Pairs = GIVEN_MINUS_PREDICTED, prefix: str = ""
) -> dict[str, Column]:
    """Return the first score minus the second for each pair, keyed by prefixed name."""
    return {prefix + name: signed_gap(*pair) for name, pair in pairs.items()}


def absolute_gaps(pairs: Pairs, prefix: str = "abs_") -> dict[str, Column]:
    """Return the absolute score difference for each pair, keyed by prefixed name."""
    return {prefix + name: absolute_gap(*pair) for name, pair in pairs.items()}


def with_report_columns(scored_df: DataFrame) -> DataFrame:
    """Lowercase ``call_type``, and add both signed gaps and the ``segment``."""
    return lowercase_columns(scored_df, ["call_type"]).withColumns(
        {
            **signed_gaps(prefix="score_difference_"),
            "segment": sentiment_segment(col(PREDICTED_SCORE_COL)),
        }
    )


def filter_to_segments(scored_df: DataFrame) -> DataFrame:
    """Add ``segment`` and keep only the clearly negative or clearly positive responses."""
    segmented_df = scored_df.withColumn(
        "segment", sentiment_segment(col(PREDICTED_SCORE_COL))
    )
    return segmented_df.filter(col("segment").isNotNull())


def contradictions(scored_df: DataFrame) -> DataFrame:
    """Return responses whose customer and predicted ratings differ by three or four points.

    Adds ``gap`` and ``gap_group``.
    """
    gap = signed_gap(CUSTOMER_SCORE_COL, PREDICTED_SCORE_COL)
    return scored_df.filter(
        gap.isin(*LARGE_NEGATIVE_GAPS, *LARGE_POSITIVE_GAPS)
    ).withColumns({"gap": gap, "gap_group": gap_group(gap)})


def discrepancy_rows(scored_df: DataFrame) -> DataFrame:
    """Return all contradictions with the columns needed for manual review."""
    return contradictions(scored_df).select(
        "gap_group",
        "id",
        CUSTOMER_SCORE_COL,
        PREDICTED_SCORE_COL,
        "gap",
        *_DISCREPANCY_DETAILS,
    )


def first_examples(discrepancies: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` rows with the lowest ids per ``gap_group``, regardless of input order."""
    detail_cols = [name for name in discrepancies.columns if name != "gap_group"]
    examples = top_per_group(discrepancies, ["gap_group"], detail_cols, k)
    return examples.select("gap_group", "place", *detail_cols)
