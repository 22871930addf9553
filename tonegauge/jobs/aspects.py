"""Aspect-based sentiment job that scores each aspect mentioned in a comment separately."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tonegauge.columns import CUSTOMER_SCORE_COL
from tonegauge.jobs.word_tables import NORMALIZATION_TABLES, WordTables
from tonegauge.models.scoring import NETWORK_TABLES, load_text_cnn, score_text_cnn
from tonegauge.operators.aspects import (
    DEFAULT_ASPECT_KEYWORDS,
    AspectKeywords,
    extract_aspect_texts,
    lemmatize_sentences,
)
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.tables import DEFAULT_FORMAT, overwrite_table


def rate_aspects(
    inputs: Inputs,
    output: str,
    keywords: AspectKeywords = DEFAULT_ASPECT_KEYWORDS,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Score every aspect mention with the saved CNN and overwrite ``output`` with the results."""
    inputs.check(
        "training_feedback", *NORMALIZATION_TABLES, *NETWORK_TABLES, output=output
    )
    word_tables = WordTables(inputs)
    feedback_df = inputs.read_spread("training_feedback").select(
        "id", "department", CUSTOMER_SCORE_COL, "comment"
    )
    lookups = (word_tables.meanings, word_tables.preparation_stops, word_tables.lemmas)
    mentions_df = extract_aspect_texts(
        lemmatize_sentences(feedback_df, "comment", *lookups).drop("comment"), keywords
    )
    scored_df = score_text_cnn(mentions_df, load_text_cnn(inputs, text="aspect_text"))
    return overwrite_table(scored_df, output, fmt)
