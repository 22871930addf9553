"""Data quality audit of a raw export: responses rejected per entity and the rejection reasons."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, when

from tonegauge.columns import SUPPLIER_SCORE_COL, TEXT_COL
from tonegauge.functions.text import (
    first_non_ascii_char,
    foreign_run,
    normalize_text,
    has_unsupported_chars,
)
from tonegauge.jobs.word_tables import WordTables
from tonegauge.operators import cleaning, language, profiling
from tonegauge.operators.cleaning import KEPT, has_status
from tonegauge.operators.preparation import expand_comments
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.tables import DEFAULT_FORMAT, overwrite_table
from tonegauge.sources.workspace import materialize


@dataclass(frozen=True)
class Audit:
    """Builds the audit tables, each of which can be computed independently."""

    inputs: Inputs
    words: WordTables
    raw: DataFrame
    complete: DataFrame
    flagged: DataFrame

    @classmethod
    def of(cls, inputs: Inputs) -> Audit:
        """Create an audit from the ``raw_feedback`` input."""
        raw_df = inputs.read("raw_feedback")
        complete_df = cleaning.drop_incomplete(cleaning.cast_columns(raw_df))
        _, unsupported_df = cleaning.split_by_charset(
            cleaning.drop_sentinel(complete_df)
        )
        flagged_df = unsupported_df.select(
            "id", normalize_text("comment").alias("comment")
        )
        return cls(inputs, WordTables(inputs), raw_df, complete_df, flagged_df)

    def scorecard(self) -> DataFrame:
        """Return per-entity screening status counts and mean ratings of kept and rejected rows."""
        return profiling.screening_losses(
            cleaning.cast_columns(cleaning.screen(self._spread))
        )

    def preparation_funnel(self) -> DataFrame:
        """Count rows removed by each filter, rows kept and rows with expanded abbreviations."""
        # Null out rejected comments so the same pass expands abbreviations only in kept rows.
        comments_df = cleaning.screen(self._spread).select(
            "status", when(has_status(KEPT), col("comment")).alias("comment")
        )
        was_expanded = array_size("expanded_abbreviations") > 0
        return profiling.count_where(
            expand_comments(comments_df, self.words.meanings),
            {**profiling.funnel_steps(), "expanded_rows": was_expanded},
        )

    def missing_value_profile(self) -> DataFrame:
        """Profile the missing and unparseable values in each column."""
        return profiling.missing_value_profile(self.raw)

    def zero_score_comments(self) -> DataFrame:
        """Return the distinct comments that the supplier did not score."""
        is_unscored = col(SUPPLIER_SCORE_COL) == cleaning.UNSCORED
        comments_df = profiling.distinct_values(self.complete, "comment", is_unscored)
        return comments_df.withColumnRenamed("matching_rows", "zero_score_rows")

    def charset_flagged_comments(self) -> DataFrame:
        """Return the rows rejected by the charset filter, with the offending characters."""
        comment = col("comment")
        return self.flagged.withColumns(
            {
                "foreign_run": foreign_run(comment),
                "first_non_ascii": first_non_ascii_char(comment),
            }
        )

    def charset_bias_check(self) -> DataFrame:
        """Compare the mean supplier score of all rows and of rows with unsupported characters."""
        scored_df = cleaning.drop_sentinel(self.complete)
        return profiling.cohort_means(
            scored_df, SUPPLIER_SCORE_COL, has_unsupported_chars("comment")
        )

    def foreign_char_counts(self) -> DataFrame:
        """Count the non-ASCII characters remaining in rejected comments after normalization."""
        return profiling.char_frequencies(self.flagged, "comment")

    def expansion_audit(self) -> DataFrame:
        """Return the comments changed by abbreviation expansion, with the words it added."""
        comments_df = self._spread.select("id", "comment")
        expanded_df = language.expand_terms(
            comments_df, "comment", self.words.meanings, TEXT_COL
        )
        return language.expansion_audit(expanded_df, "comment", TEXT_COL)

    @property
    def _spread(self) -> DataFrame:
        return self.inputs.spread("raw_feedback", self.raw)


# Each side table is stored under the name of the method that computes it.
SIDE_TABLES = (
    Audit.preparation_funnel,
    Audit.missing_value_profile,
    Audit.zero_score_comments,
    Audit.charset_flagged_comments,
    Audit.charset_bias_check,
    Audit.foreign_char_counts,
    Audit.expansion_audit,
)


def write_audit(inputs: Inputs, output: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Overwrite ``output`` with the audit scorecard and side tables, and return the scorecard.

    All eight tables are committed atomically, so no stale tables remain from a previous audit.
    """
    inputs.check("raw_feedback", "abbreviations", output=output)
    audit = Audit.of(inputs)
    # Two tables use the small set of flagged rows, so materialize it to scan the text only once.
    audit = replace(audit, flagged=materialize(audit.flagged))
    side_tables = {
        build_table.__name__: build_table(audit) for build_table in SIDE_TABLES
    }
    return overwrite_table(audit.scorecard(), output, fmt, side_tables=side_tables)
