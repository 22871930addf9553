"""Term and n-gram frequencies for groups of responses.

All counts are partially aggregated before the shuffle, and n-grams never span two comments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
)

from tonegauge.columns import TEXT_COL
from tonegauge.functions.arrays import element_counts, ngrams
from tonegauge.functions.tokens import term_tokens
from tonegauge.operators.entities import ENTITY_COLUMNS, ENTITY_KEY, explode_entities
from tonegauge.operators.language import mask_stop_words, remove_stop_words
from tonegauge.operators.lookup import TokenLookup
from tonegauge.operators.ranking import top_per_group

TOP_TERMS = 20
CLOUD_TERMS = 200


def term_weights(
    counts: DataFrame, group_cols: Sequence[str], term_col: str, k: int = CLOUD_TERMS
) -> DataFrame:
    """Return the top ``k`` terms per group, with ``weight`` relative to the group's max count."""
    top_k = top_per_group(counts, group_cols, [desc("occurrences"), term_col], k)
    max_occurrences = F.max("occurrences").over(Window.partitionBy(*group_cols))
    return top_k.withColumn("weight", col("occurrences") / max_occurrences)


def top_terms(
    df: DataFrame,
    group_col: str,
    stop_words: TokenLookup,
    text: str = TEXT_COL,
    k: int = TOP_TERMS,
) -> DataFrame:
    """Return the ``k`` most frequent terms per group, excluding stop words."""
    counts = (
        mask_stop_words(
            df.select(group_col, text), term_tokens(col(text)), stop_words, "terms"
        )
        .select(group_col, explode(array_compact("terms")).alias("term"))
        .groupBy(group_col, "term")
        .agg(count("*").alias("occurrences"))
    )
    return term_weights(counts, [group_col], "term", k)


def entity_terms(
    df: DataFrame, stop_words: TokenLookup, text: str = TEXT_COL, k: int = TOP_TERMS
) -> DataFrame:
    """Return the top ``k`` terms per entity, with the number of ``responses`` containing each."""
    entity_cols = list(ENTITY_COLUMNS.values())
    tokenized = remove_stop_words(
        df.select(*entity_cols, text), term_tokens(col(text)), stop_words, "terms"
    )
    per_response_counts = tokenized.select(
        *entity_cols, inline(element_counts(col("terms"))).alias("term", "count")
    )
    counts = (
        explode_entities(per_response_counts, ["term", "count"])
        .groupBy(*ENTITY_KEY, "term")
        .agg(F.sum("count").alias("occurrences"), count("*").alias("responses"))
    )
    return top_per_group(counts, ENTITY_KEY, [desc("occurrences"), "term"], k)


def explode_ngrams(
    df: DataFrame, group_col: str, sizes: Sequence[int], text: str = TEXT_COL
) -> DataFrame:
    """Return one row with ``n`` and ``ngram`` per occurrence, tokenizing each text only once."""
    ngram_structs = [
        struct(lit(n).alias("n"), ngrams(col("tokens"), n).alias("ngrams"))
        for n in sizes
    ]
    return (
        df.select(group_col, term_tokens(col(text)).alias("tokens"))
        .select(group_col, inline(array(*ngram_structs)))
        .select(group_col, "n", explode("ngrams").alias("ngram"))
    )


def ngram_counts(
    df: DataFrame,
    group_col: str,
    sizes: Sequence[int] = (1, 2, 3),
    text: str = TEXT_COL,
) -> DataFrame:
    """Count the ``occurrences`` of each n-gram per group."""
    exploded = explode_ngrams(df, group_col, sizes, text)
    return exploded.groupBy(group_col, "n", "ngram").agg(
        count("*").alias("occurrences")
    )
