"""Key phrase extraction using collocations: bigrams that occur far more often than by chance.

Bigrams are scored by the log-likelihood ratio of Dunning, "Accurate Methods for the Statistics of
Surprise and Coincidence" (1993).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    ln,
    struct,
    substring_index,
    try_divide,
    when,
)

from tonegauge.columns import TEXT_COL
from tonegauge.functions.arrays import ngrams
from tonegauge.functions.tokens import phrase_tokens, strip_plural_s
from tonegauge.operators.joins import join_totals
from tonegauge.operators.language import mask_stop_words
from tonegauge.operators.lookup import TokenLookup
from tonegauge.operators.sizing import SizedTable, materialize_with_size
from tonegauge.operators.terms import CLOUD_TERMS, term_weights

COLLOCATION_THRESHOLD = 30.0
_MIN_PROBABILITY = 1e-10


def find_collocations(
    df: DataFrame,
    group_col: str,
    stop_words: TokenLookup,
    text_col: str = TEXT_COL,
    threshold: float = COLLOCATION_THRESHOLD,
) -> DataFrame:
    """Return the bigrams in each group whose ``score`` exceeds ``threshold``."""
    bigrams = _significant_bigrams(
        _term_counts(df, group_col, stop_words, text_col), group_col, threshold
    )
    return bigrams.select(
        group_col, col("term").alias("phrase"), "occurrences", "score"
    )


def extract_key_phrases(
    df: DataFrame,
    group_col: str,
    stop_words: TokenLookup,
    text_col: str = TEXT_COL,
    threshold: float = COLLOCATION_THRESHOLD,
    k: int = CLOUD_TERMS,
) -> DataFrame:
    """Return the top ``k`` terms per group, subtracting collocation counts from their unigrams."""
    counts = _term_counts(df, group_col, stop_words, text_col)
    count_deltas = array(
        *[
            struct(
                col(name).alias("term"),
                (col("occurrences") * sign).alias("occurrences"),
            )
            for name, sign in (("term", 1), ("first_word", -1), ("second_word", -1))
        ]
    )
    adjusted_counts = (
        counts.table.filter(~_is_bigram())
        .select(group_col, "term", "occurrences")
        .unionByName(
            _significant_bigrams(counts, group_col, threshold).select(
                group_col, inline(count_deltas)
            )
        )
        .groupBy(group_col, "term")
        .agg(_is_bigram().alias("is_phrase"), F.sum("occurrences").alias("occurrences"))
        .filter(col("occurrences") > 0)
    )
    return term_weights(adjusted_counts, [group_col], "term", k)


def _term_counts(
    df: DataFrame, group_col: str, stop_words: TokenLookup, text_col: str
) -> SizedTable:
    """Count unigrams and bigrams in one pass, merging each plural into its singular if present."""
    masked_df = mask_stop_words(
        df.select(group_col, text_col),
        phrase_tokens(col(text_col)),
        stop_words,
        "words",
    )
    # Stop words remain as null placeholders, so no bigram contains or spans one.
    terms = array_compact(concat("words", ngrams(col("words"), 2)))
    stem = col("stem")
    return materialize_with_size(
        masked_df.select(group_col, explode(terms).alias("form"))
        .withColumn("stem", strip_plural_s(col("form")))
        .groupBy(group_col, stem)
        .agg(
            when(bool_or(col("form") == stem), stem)
            .otherwise(concat(stem, lit("s")))
            .alias("term"),
            count("*").alias("occurrences"),
        )
    )


def _significant_bigrams(
    counts: SizedTable, group_col: str, threshold: float
) -> DataFrame:
    unigrams = counts.table.filter(~_is_bigram())
    bigrams = counts.table.filter(_is_bigram())
    for prefix, word_index in (("first", 1), ("second", -1)):
        word_counts = unigrams.select(
            group_col,
            "stem",
            col("term").alias(f"{prefix}_word"),
            col("occurrences").alias(f"{prefix}_count"),
        )
        keyed_df = bigrams.withColumn(
            "stem", strip_plural_s(substring_index("term", " ", word_index))
        )
        bigrams = join_totals(
            keyed_df,
            counts.reduced_to(word_counts),
            [group_col, "stem"],
            f"{prefix}_count",
        )
    group_totals = unigrams.groupBy(group_col).agg(F.sum("occurrences").alias("words"))
    bigrams = join_totals(
        bigrams, counts.reduced_to(group_totals), [group_col], "words"
    )

    joint_count, first_count, second_count, total = map(
        col, ("occurrences", "first_count", "second_count", "words")
    )
    ratio = 2 * (
        _log_likelihood(joint_count, first_count)
        + _log_likelihood(second_count - joint_count, total - first_count)
        - _log_likelihood(second_count, total)
    )
    score = when((first_count == total) | (second_count == total), 0.0).otherwise(ratio)
    return bigrams.withColumn("score", score).filter(col("score") > threshold)


def _log_likelihood(successes: Column, trials: Column) -> Column:
    p = try_divide(successes, trials)
    epsilon = lit(_MIN_PROBABILITY)
    failures = trials - successes
    return successes * ln(greatest(p, epsilon)) + failures * ln(
        greatest(1 - p, epsilon)
    )


def _is_bigram() -> Column:
    return col("term").contains(" ")
