"""Strict parsers that convert string columns to typed values.

Spark's casts are more permissive than the export format (``'2023'`` as a date, control characters
as padding), so values are validated with a regex. Invalid values become null in any ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_TRUE_PATTERN = r"(?i:t|true|y|yes|1)"
_FALSE_PATTERN = r"(?i:f|false|n|no|0)"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*{pattern}\s*\z")


def parse_int(text: Column) -> Column:
    """Parse a signed 32-bit integer. Decimal strings such as ``'5.0'`` become null."""
    return when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast("int"))


def parse_boolean(text: Column) -> Column:
    """Parse t/true/y/yes/1 as true and f/false/n/no/0 as false, ignoring case."""
    return when(_matches_pattern(text, _TRUE_PATTERN), True).when(
        _matches_pattern(text, _FALSE_PATTERN), False
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time of day as a timestamp without a time zone."""
    return when(
        _matches_pattern(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def flag_equals(text: Column, value: str) -> Column:
    """Return true if ``text`` equals ``value`` exactly, and false otherwise, including for null."""
    return text.eqNullSafe(value)
