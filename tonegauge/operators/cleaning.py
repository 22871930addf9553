"""Type casting and row validation for the raw export."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lower, when

from tonegauge.functions.parsing import (
    flag_equals,
    parse_boolean,
    parse_int,
    parse_timestamp,
)
from tonegauge.functions.text import (
    TEXT_REPLACEMENTS,
    Replacements,
    has_unsupported_chars,
)

Parsers = Mapping[str, Callable[[Column], Column]]

# Parsers for the export's typed columns; all other columns remain strings.
EXPORT_PARSERS: Parsers = {
    "created": parse_timestamp,
    "updated": parse_timestamp,
    "survey_score": parse_int,
    "sentiment_score": parse_int,
    "query_resolved": parse_boolean,
    "appealed": partial(flag_equals, value="Dispute"),
    "is_fca_auditable": parse_boolean,
    "csat_score_2": parse_int,
    "query_resolved_2": parse_int,
    "inquarter": parse_int,
    "agent_start_date": parse_timestamp,
    "agent_leave_date": parse_timestamp,
}

# Columns that must be non-null. Order matters: the first missing column is the one reported.
REQUIRED_COLUMNS = (
    "comment",
    "survey_score",
    "query_resolved",
    "team_manager",
    "agent_username",
    "department",
    "interaction_type",
    "call_response",
    "call_type",
    "sentiment_score",
)

# Screening statuses, in order of precedence.
INCOMPLETE = "incomplete"
ZERO_SCORE = "zero_score"
CHARSET = "charset"
KEPT = "kept"

# Sentinel value for comments the supplier did not score.
UNSCORED = 0


def cast_columns(df: DataFrame, parsers: Parsers = EXPORT_PARSERS) -> DataFrame:
    """Cast each string column of ``df`` that has a parser. Unparseable values become null."""
    cols_to_cast = [name for name in df.columns if name in parsers]
    return df.withColumns({name: parsers[name](col(name)) for name in cols_to_cast})


def lowercase_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lowercase the values of ``columns`` to normalize inconsistent casing."""
    return df.withColumns({name: lower(name) for name in columns})


def drop_incomplete(
    typed_df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any required column. Empty strings do not count as missing."""
    # Unlike dropna, per-column predicates are pushed down to the scan.
    return typed_df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in required))


def drop_sentinel(
    typed_df: DataFrame, column: str = "sentiment_score", value: int = UNSCORED
) -> DataFrame:
    """Drop rows where ``column`` is null or equals the sentinel ``value``."""
    return typed_df.filter(col(column) != value)


def split_by_charset(
    df: DataFrame,
    column: str = "comment",
    replacements: Replacements = TEXT_REPLACEMENTS,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid) by checking the normalized text for unsupported characters.

    This is not language detection: foreign text in ASCII passes, and an unmapped emoji fails.
    """
    is_unsupported = has_unsupported_chars(column, replacements)
    return df.filter(~is_unsupported), df.filter(is_unsupported)


def screen(
    raw_df: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    replacements: Replacements = TEXT_REPLACEMENTS,
) -> DataFrame:
    """Add each export row's screening ``status`` and its first ``missing_column``.

    Raw columns are left unchanged, so rejected rows still show their unparseable values.
    """

    def parse_column(name: str) -> Column:
        return (
            EXPORT_PARSERS[name](raw_df[name])
            if name in EXPORT_PARSERS
            else raw_df[name]
        )

    first_missing = coalesce(
        *[when(isnull(parse_column(name)), name) for name in required]
    )
    status = (
        when(isnotnull("missing_column"), INCOMPLETE)
        .when(parse_column("sentiment_score") == UNSCORED, ZERO_SCORE)
        .when(has_unsupported_chars("comment", replacements), CHARSET)
        .otherwise(KEPT)
    )
    return raw_df.withColumn("missing_column", first_missing).withColumn(
        "status", status
    )


def has_status(status: str) -> Column:
    """Return a predicate matching rows with the given screening status."""
    return col("status") == status
