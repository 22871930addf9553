"""Vocabulary fitting and encoding of comments as token id sequences for the neural network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    try_divide,
)

from tonegauge.columns import TEXT_COL
from tonegauge.functions.tokens import sequence_tokens
from tonegauge.operators.lookup import TokenLookup
from tonegauge.operators.ranking import top_n_rows

VOCABULARY_SIZE = 20_000
SEQUENCE_LENGTH = 100


def fit_vocabulary(
    df: DataFrame, text_col: str = TEXT_COL, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Assign ids from 1 to the ``size - 1`` most frequent terms; id 0 is reserved for padding."""
    counts = (
        df.select(explode(sequence_tokens(col(text_col))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("occurrences"))
    )
    top_terms = top_n_rows(counts, [desc("occurrences"), "term"], size - 1)
    return top_terms.select("term", col("place").alias("term_id"), "occurrences")


def build_id_lookup(vocabulary: DataFrame) -> TokenLookup:
    """Build a lookup from each term to its vocabulary id."""
    return TokenLookup(vocabulary, "term", col("term_id"))


def encode_tokens(
    df: DataFrame, id_lookup: TokenLookup, text_col: str = TEXT_COL
) -> DataFrame:
    """Add in-vocabulary ``term_ids`` in order, plus ``known_words`` and ``total_words`` counts."""
    return (
        id_lookup.map_tokens(df, sequence_tokens(col(text_col)), "term_ids")
        .withColumn("total_words", array_size("term_ids"))
        .withColumn("term_ids", array_compact("term_ids"))
        .withColumn("known_words", array_size("term_ids"))
    )


def vocabulary_coverage(
    encoded_df: DataFrame, group_col: str, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Summarize, per group, the text lost to out-of-vocabulary tokens and sequence truncation."""
    known = col("known_words")
    total = col("total_words")
    return encoded_df.groupBy(group_col).agg(
        count("*").alias("responses"),
        F.sum(total).alias("total_words"),
        F.sum(total - known).alias("unknown_words"),
        try_divide(F.sum(total - known), F.sum(total)).alias("unknown_share"),
        count_if(known == 0).alias("empty_responses"),
        count_if(known > max_length).alias("truncated_responses"),
        F.sum(greatest(known - max_length, lit(0))).alias("truncated_words"),
    )
