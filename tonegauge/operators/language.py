"""Token-level operators: abbreviation expansion, lemmatization and lexicon-based scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    struct,
    transform,
    when,
)

from tonegauge.functions.arrays import bind_once, element_counts
from tonegauge.functions.ratings import clip, polarity_to_rating
from tonegauge.functions.tokens import (
    alphabetic_tokens,
    alphanumeric_tokens,
    shorthand_tokens,
)
from tonegauge.operators.lookup import TokenLookup

# Words that invert and halve the polarity of the next word.
NEGATIONS = ("no", "not", "never")

# Polarity and intensity are stored in hundredths and a negation halves their product, so each
# match scores an integer in units of 1/20,000 and sums are exact.
_HUNDREDTHS = 100
_FULL_STRENGTH = _HUNDREDTHS * _HUNDREDTHS
_POLARITY_UNIT = 2 * _FULL_STRENGTH


def prepare_dictionary(
    abbreviations: DataFrame, priority: str | None = None
) -> DataFrame:
    """Lowercase and deduplicate a manually maintained sheet to one ``meaning`` per ``word``.

    If a word has several ``distinct_meanings``, keep the one with the highest ``priority``. Ties
    go to the lexicographically greatest meaning, so the result is independent of row order.
    """
    meaning = lower("meaning")
    rank = col(priority) if priority else lit(0)
    candidates = (
        abbreviations.dropna(subset=["word", "meaning"])
        .groupBy(lower("word").alias("word"), meaning.alias("meaning"))
        .agg(F.max(rank).alias("rank"))
    )
    return candidates.groupBy("word").agg(
        F.max(struct("rank", "meaning"))["meaning"].alias("meaning"),
        count("*").alias("distinct_meanings"),
    )


def meaning_lookup(abbreviations: DataFrame) -> TokenLookup:
    """Build a lookup from each abbreviation to its expansion."""
    return TokenLookup(prepare_dictionary(abbreviations), "word", col("meaning"))


def stop_lookup(
    stop_words: DataFrame, list_name: str, exclude: Sequence[str] = ()
) -> TokenLookup:
    """Build a lookup for the named stop word list, omitting the words in ``exclude``."""
    list_df = stop_words.filter(
        (col("list_name") == list_name) & ~col("word").isin(*exclude)
    )
    return TokenLookup(list_df, "word", lit(True))


def lemma_lookup(lemmas: DataFrame) -> TokenLookup:
    """Build a lookup from each token to its lemma."""
    return TokenLookup(lemmas, "token", col("lemma"))


def polarity_lookup(lexicon: DataFrame) -> TokenLookup:
    """Build a lookup from each term to its polarity and its multiplier for the next token."""
    return TokenLookup(
        lexicon, "term", _lexicon_entry(col("polarity"), col("intensity"), False)
    )


def expand_terms(
    df: DataFrame, text_col: str, meanings: TokenLookup, output: str
) -> DataFrame:
    """Lowercase ``text_col`` and expand whole-token abbreviations, non-recursively."""
    tokens_df = meanings.map_tokens(
        df, shorthand_tokens(col(text_col)), output, _lemma_or_token
    )
    return tokens_df.withColumn(output, array_join(output, " "))


def count_shorthand(
    df: DataFrame, text_col: str, meanings: TokenLookup, output: str
) -> DataFrame:
    """Add the number of tokens in ``text_col`` that ``expand_terms`` replaces."""
    mapped_df = meanings.map_tokens(df, shorthand_tokens(col(text_col)), output)
    return mapped_df.withColumn(output, array_size(array_compact(output)))


def expansion_audit(df: DataFrame, before_col: str, after_col: str) -> DataFrame:
    """Return the rows where expansion added ``new_words``, ignoring case and whitespace."""
    added = array_except(
        shorthand_tokens(col(after_col)), shorthand_tokens(col(before_col))
    )
    # Drop rows with a generator, since predicate pushdown would evaluate the expansion twice.
    non_empty = F.filter(array(added), lambda words: array_size(words) > 0)
    return df.withColumn("_new", explode(non_empty)).select(
        *df.columns,
        array_join("_new", " ").alias("new_words"),
        array_size("_new").alias("new_word_count"),
    )


def abbreviation_usage(
    df: DataFrame, text_col: str, abbreviations: DataFrame
) -> DataFrame:
    """Count the ``occurrences`` of every abbreviation and the ``responses`` that contain it."""
    dictionary = prepare_dictionary(abbreviations)
    mapped_df = TokenLookup(dictionary, "word", col("word")).map_tokens(
        df.select(text_col), shorthand_tokens(col(text_col)), "words"
    )
    usage = (
        mapped_df.select(inline(element_counts(array_compact("words"))))
        .groupBy(col("item").alias("word"))
        .agg(F.sum("count").alias("occurrences"), count("*").alias("responses"))
    )
    return dictionary.join(usage, "word", "left").fillna(
        0, ["occurrences", "responses"]
    )


def mask_stop_words(
    df: DataFrame, tokens: Column, stop_words: TokenLookup, output: str
) -> DataFrame:
    """Add ``tokens`` as ``output``, replacing each stop word with null."""
    return stop_words.map_tokens(
        df, tokens, output, lambda token, stop: when(stop.isNull(), token)
    )


def remove_stop_words(
    df: DataFrame, tokens: Column, stop_words: TokenLookup, output: str
) -> DataFrame:
    """Add ``tokens`` as ``output`` with stop words removed, preserving order and duplicates."""
    return mask_stop_words(df, tokens, stop_words, output).withColumn(
        output, array_compact(output)
    )


def content_tokens(
    df: DataFrame, text_col: str, stop_words: TokenLookup, output: str
) -> DataFrame:
    """Add the alphabetic tokens of ``text_col``, excluding stop words."""
    return remove_stop_words(df, alphabetic_tokens(col(text_col)), stop_words, output)


def lemmatize(
    df: DataFrame,
    text_col: str,
    stop_words: TokenLookup,
    lemmas: TokenLookup,
    output: str,
) -> DataFrame:
    """Lemmatize the content tokens of ``text_col`` and add their count as ``kept_tokens``."""

    def lemmatize_or_mask(token: Column, entry: Column) -> Column:
        return when(entry["first"].isNull(), _lemma_or_token(token, entry["second"]))

    if stop_words.needs_join and lemmas.needs_join:
        # Join the two lookup tables first to avoid a second explode and shuffle of the input.
        lookup = stop_words.paired_with(lemmas)
        tokens = alphabetic_tokens(col(text_col))
        masked_df = lookup.map_tokens(df, tokens, "_words", lemmatize_or_mask)
        lemmatized_df = masked_df.withColumn("_words", array_compact("_words"))
    else:
        content_df = content_tokens(df, text_col, stop_words, "_words")
        lemmatized_df = lemmas.map_tokens(
            content_df, col("_words"), "_words", _lemma_or_token
        )
    return lemmatized_df.withColumns(
        {output: array_join("_words", " "), "kept_tokens": array_size("_words")}
    ).drop("_words")


def lexicon_polarity(
    df: DataFrame, text_col: str, lexicon: TokenLookup, rating_col: str = "rating"
) -> DataFrame:
    """Add the number of lexicon matches (``hits``), their mean ``polarity`` and its rating.

    Each match is scaled by a preceding intensifier. It is inverted and halved if a negation
    precedes the match or its intensifier. Text with no matches has polarity 0.
    """

    def flag_negation(token: Column, entry: Column) -> Column:
        negation = _lexicon_entry(entry["polarity"], entry["intensity"], True)
        return when(token.isin(*NEGATIONS), negation).otherwise(entry)

    def sum_and_count(values: Column) -> Column:
        total = aggregate(values, lit(0).cast("bigint"), lambda acc, value: acc + value)
        return struct(total.alias("total"), array_size(values).alias("hits"))

    mapped_df = lexicon.map_tokens(
        df, alphanumeric_tokens(col(text_col)), "_entries", flag_negation
    )
    totals_df = mapped_df.withColumn(
        "_tally", bind_once(bind_once(col("_entries"), _hit_polarities), sum_and_count)
    )
    total = col("_tally.total")
    hits = col("_tally.hits")
    divisor = greatest(hits, lit(1)).cast("bigint") * _POLARITY_UNIT
    metrics = {
        "hits": hits,
        "polarity": total / divisor,
        rating_col: polarity_to_rating(total, divisor),
    }
    return totals_df.withColumns(metrics).drop("_entries", "_tally")


def _lemma_or_token(token: Column, value: Column) -> Column:
    return coalesce(value, token)


def _lexicon_entry(polarity: Column, intensity: Column, is_negation: bool) -> Column:
    return struct(
        polarity.alias("polarity"),
        intensity.alias("intensity"),
        lit(is_negation).alias("negates"),
    )


def _hit_polarities(entries: Column) -> Column:
    def score_entry(entry: Column, i: Column) -> Column:
        previous = get(entries, i - 1)
        intensity = previous["intensity"]
        scaled = entry["polarity"].cast("bigint") * coalesce(
            intensity, lit(_HUNDREDTHS)
        )
        is_negated = previous["negates"] | (
            intensity.isNotNull() & get(entries, i - 2)["negates"]
        )
        clipped = clip(scaled, -_FULL_STRENGTH, _FULL_STRENGTH)
        return when(
            entry["polarity"].isNotNull(), clipped * when(is_negated, -1).otherwise(2)
        )

    return array_compact(transform(entries, score_entry))
