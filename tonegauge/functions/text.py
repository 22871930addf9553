"""Text normalization and character set validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    when,
)

Replacements = Sequence[tuple[str, str]]

# Literal replacements, applied in order. Typographic marks and common accents are converted to
# ASCII, while decorative symbols, joiners and literal escape sequences are removed.
TEXT_REPLACEMENTS: Replacements = (
    ("’", "'"),
    ("‘", "'"),
    ("–", "-"),
    ("⭐", ""),
    ("❤\N{VARIATION SELECTOR-16}", ""),
    ("♥", ""),
    ("♀", ""),
    ("☺", ""),
    ("☹", ""),
    ("\N{REPLACEMENT CHARACTER}", ""),
    ("✔", ""),
    ("…", "..."),
    ("“", '"'),
    ("”", '"'),
    ("à", "a"),
    ("č", "c"),
    ("ć", "c"),
    ("è", "e"),
    ("é", "e"),
    ("ı", "i"),
    ("İ", "I"),
    ("ò", "o"),
    ("ö", "o"),
    ("ÿ", "y"),
    ("&", "and"),
    (r"\|", ""),
    (r"\uFE0F", ""),
    (r"\u200D", ""),
    (r"\u2B50", ""),
    ("\N{VARIATION SELECTOR-16}", ""),
    ("\N{ZERO WIDTH JOINER}", ""),
    ("✅", ""),
    ("❤", ""),
    ("✨", ""),
)

# Non-ASCII characters allowed in an English comment.
ALLOWED_SYMBOLS = "£"

_NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def is_ascii(text: Column) -> Column:
    """Check whether every character is ASCII. Much cheaper than a regular expression."""
    return length(text) == octet_length(text)


def normalize_text(column: str, rules: Replacements = TEXT_REPLACEMENTS) -> Column:
    """Apply literal, case-sensitive replacements to a column in order.

    Most comments are plain ASCII and take a fast path that skips rules that cannot match.
    """
    ascii_rules = [(old, new) for old, new in rules if old.isascii()]
    normalized = _replace_in_order(column, rules)
    if not all(new.isascii() for _, new in ascii_rules):
        return normalized
    ascii_fast_path = _replace_in_order(column, ascii_rules)
    return when(is_ascii(col(column)), ascii_fast_path).otherwise(normalized)


def foreign_run(text: Column, allowed_chars: str = ALLOWED_SYMBOLS) -> Column:
    """Extract the first run of disallowed non-ASCII characters, or an empty string if none."""
    escaped_chars = "".join(rf"\x{{{ord(char):X}}}" for char in allowed_chars)
    return regexp_extract(text, rf"[^\x00-\x7F{escaped_chars}]++", 0)


def has_unsupported_chars(
    column: str, rules: Replacements = TEXT_REPLACEMENTS
) -> Column:
    """Check whether the text contains disallowed non-ASCII characters after normalization."""
    return ~is_ascii(col(column)) & (foreign_run(normalize_text(column, rules)) != "")


def first_non_ascii_char(text: Column) -> Column:
    """Extract the first non-ASCII character, allowed or not, or an empty string if none."""
    return regexp_extract(text, _NON_ASCII_PATTERN, 0)


def non_ascii_chars(text: Column) -> Column:
    """Extract all non-ASCII code points in order."""
    return regexp_extract_all(text, lit(_NON_ASCII_PATTERN), 0)


def _replace_in_order(column: str, rules: Replacements) -> Column:
    sql = f"`{column}`"
    for old, new in rules:
        sql = f"replace({sql}, {_sql_string_literal(old)}, {_sql_string_literal(new)})"
    return expr(sql)


def _sql_string_literal(text: str) -> str:
    """Hex-encode text as a SQL constant that needs no escaping, regardless of parser settings."""
    return f"string(X'{text.encode().hex()}')"
