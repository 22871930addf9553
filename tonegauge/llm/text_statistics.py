"""Per-document statistics for quality rules, as column expressions that need no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    explode,
    get,
    least,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tonegauge.functions.arrays import bind_once
from tonegauge.llm.frames import (
    WORD_PATTERN,
    unique_column_name,
    text_or_empty,
    words_of,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXTRA_COUNTS = (
    "n_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_short_words",
    "n_capitals",
    "n_punctuation",
)
COUNTS = BASE_COUNTS + EXTRA_COUNTS

# Ratios available to quality rules, as name -> (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

FEATURES = (*RATIOS, "n_words")
_WINDOW_WORDS = 3
_POSITION_BITS = 30


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``COUNTS`` and ``RATIOS`` columns, computed over the full text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters
    ``#*$%&|<>``. ``n_lines`` counts lines that contain a word, and ``n_dup_lines`` counts those
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any word trigram
    that occurs at least twice. A doubled word equals the previous word, and a short word has at
    most three characters.

    All statistics are zero for null or empty text, as is any ratio with a zero denominator.
    Existing columns with the same names are overwritten.
    """
    text = text_or_empty(text_col)

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars(r"#*$%\&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_short_words": size(F.filter(words, lambda word: length(word) <= 3)),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_punctuation": count_chars(r"\p{P}"),
        }
        return struct(*[count_exprs[name].cast("long").alias(name) for name in COUNTS])

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = bind_once(
        words_of(text_col),
        lambda words: bind_once(
            lines, lambda bound_lines: build_counts(words, bound_lines)
        ),
    )
    ratios = {
        name: zeroifnull(try_divide(numerator, denominator))
        for name, (numerator, denominator) in RATIOS.items()
    }
    # The explode blocks predicate pushdown, so the counts are evaluated only once.
    counts_col = unique_column_name(docs, "counts")
    return (
        docs.withColumn(counts_col, explode(array(counts)))
        .withColumns({name: col(counts_col)[name] for name in COUNTS})
        .withColumns(ratios)
        .drop(counts_col)
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows, found by sorting and comparing adjacent ones.

    Sorting integers is much cheaper than sorting strings, so the windows are prefiltered to those
    with a duplicate hash.
    """

    def get_window(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def pack_hash_and_position(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_window(start)), _POSITION_BITS).bitwiseOR(
            start.cast("long")
        )

    def resolve_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("at")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    packed_windows = transform(
        F.slice(words, _WINDOW_WORDS, size(words)), pack_hash_and_position
    )
    candidates = _filter_duplicates_by_key(
        packed_windows, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, resolve_window), lambda entry: entry["words"]
    )
    return bind_once(sort_array(repeated["at"]), count_covered_words)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return bind_once(sort_array(items), keep_duplicates)
