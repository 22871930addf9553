"""Sentence-level extraction of service aspects from comments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_overlap,
    coalesce,
    explode,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from tonegauge.functions.tokens import alphabetic_tokens, shorthand_tokens
from tonegauge.operators.lookup import TokenLookup

AspectKeywords = Mapping[str, Sequence[str]]

# Lemmas that indicate a sentence mentions each aspect.
DEFAULT_ASPECT_KEYWORDS: AspectKeywords = {
    "product_quality": ("quality", "item", "size", "faulty", "damaged"),
    "delivery": ("delivery", "deliver", "courier", "parcel", "arrive"),
    "customer_service": ("service", "adviser", "agent", "staff", "team"),
}

# A full stop before a digit is a decimal point.
_SENTENCE_END = r"[\n!?]|\.(?![0-9])"


def lemmatize_sentences(
    df: DataFrame,
    text_col: str,
    expansions: TokenLookup,
    stop_words: TokenLookup,
    lemmas: TokenLookup,
) -> DataFrame:
    """Add ``reduced``, an array of lemmatized content words for each sentence of ``text_col``.

    Shorthand expansion, stop word removal and lemmatization run per sentence. Sentences stay
    nested in their row, so they do not need to be regrouped afterwards.
    """

    def replace_if_matched(token: Column, value: Column) -> Column:
        return coalesce(value, token)

    def mask_stop_word(token: Column, value: Column) -> Column:
        return when(value.isNull(), token)

    sentences = transform(
        split(text_col, _SENTENCE_END), lambda sentence: shorthand_tokens(sentence)
    )
    expanded_df = expansions.map_token_groups(
        df, sentences, "reduced", replace_if_matched
    )
    words = transform(
        "reduced", lambda tokens: alphabetic_tokens(array_join(tokens, " "))
    )
    masked_df = stop_words.map_token_groups(
        expanded_df, words, "reduced", mask_stop_word
    )
    content_words = transform("reduced", lambda tokens: array_compact(tokens))
    return lemmas.map_token_groups(
        masked_df, content_words, "reduced", replace_if_matched
    )


def extract_aspect_texts(
    lemmatized_df: DataFrame, keywords: AspectKeywords = DEFAULT_ASPECT_KEYWORDS
) -> DataFrame:
    """Explode each row from ``lemmatize_sentences`` into one row per mentioned ``aspect``.

    ``sentences`` counts the sentences that contain one of the aspect's keywords, and
    ``aspect_text`` concatenates their words.
    """
    if not keywords:
        raise ValueError("there must be at least one aspect")

    def match_aspect(aspect: str) -> Column:
        keyword_array = lit([keyword.lower() for keyword in keywords[aspect]]).cast(
            "array<string>"
        )
        matches = F.filter(
            "_sentences",
            lambda sentence: arrays_overlap(split(sentence, " "), keyword_array),
        )
        return struct(lit(aspect).alias("aspect"), matches.alias("_found"))

    # Use generators so the lookups run once; filter pushdown would re-evaluate them.
    sentences = explode(
        array(transform("reduced", lambda words: array_join(words, " ")))
    )
    matched_aspects = F.filter(
        array(*map(match_aspect, keywords)), lambda entry: size(entry["_found"]) > 0
    )
    return (
        lemmatized_df.withColumn("_sentences", sentences)
        .select(*lemmatized_df.drop("reduced").columns, inline(matched_aspects))
        .withColumns(
            {"sentences": size("_found"), "aspect_text": array_join("_found", " ")}
        )
        .drop("_found")
    )
