"""Tokenizers that lowercase the text and return its non-empty tokens in order.

Tokenization rules differ between analysis stages, so each stage has its own tokenizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)


def _extract_tokens(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(lower(text), lit(pattern), group)


def shorthand_tokens(text: Column) -> Column:
    """Split on ASCII whitespace and separator control characters, keeping punctuation attached."""
    return _extract_tokens(text, r"[^\x09-\x0D\x1C-\x20]++")


def whitespace_tokens(text: Column) -> Column:
    """Split on ASCII whitespace, keeping punctuation attached."""
    return _extract_tokens(text, r"\S++")


def alphanumeric_tokens(text: Column) -> Column:
    """Extract runs of Unicode letters and numbers."""
    return _extract_tokens(text, r"[\p{L}\p{N}]++")


def alphabetic_tokens(text: Column) -> Column:
    """Extract the alphanumeric tokens that contain only letters."""
    # Tokens containing a number match the second alternative, leaving the capture group empty.
    return array_remove(
        _extract_tokens(text, r"(\p{L}++(?!\p{N}))|[\p{L}\p{N}]++", 1), ""
    )


def sequence_tokens(text: Column) -> Column:
    """Split on spaces, tabs, line feeds and ASCII punctuation except apostrophes."""
    return _extract_tokens(text, r"[^\t\n -&(-/:-@\[-`{-~]++")


def term_tokens(text: Column) -> Column:
    """Extract runs of two or more Unicode letters, numbers or underscores."""
    return _extract_tokens(text, r"[\p{L}\p{N}_]{2,}+")


def phrase_tokens(text: Column) -> Column:
    """Extract words, keeping inner apostrophes but dropping a final ``'s`` and numeric tokens."""
    words = transform(
        _extract_tokens(text, r"[\p{L}\p{N}_][\p{L}\p{N}_']*+"),
        lambda word: when(word.endswith("'s"), _drop_last_chars(word, 2)).otherwise(
            word
        ),
    )
    return F.filter(words, lambda word: word.rlike(r"\P{N}"))


def strip_plural_s(term: Column) -> Column:
    """Remove a trailing ``s`` unless the term ends in ``ss``."""
    return when(
        term.endswith("s") & ~term.endswith("ss"), _drop_last_chars(term, 1)
    ).otherwise(term)


def _drop_last_chars(word: Column, num_chars: int) -> Column:
    return left(word, length(word) - num_chars)
