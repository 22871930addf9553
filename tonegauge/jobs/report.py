"""Jobs on the scored table: publishing it, and writing the whole report."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonegauge.errors import DataQualityError
from tonegauge.jobs.evaluate import Evaluation
from tonegauge.jobs.word_tables import WordTables
from tonegauge.operators import entities, gaps, phrases, terms, volume
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.tables import DEFAULT_FORMAT, overwrite_table, overwrite_tables
from tonegauge.sources.workspace import materialize
from tonegauge.together import run_concurrently


@dataclass(frozen=True)
class Report:
    """The report's tables, each of which can also be computed alone."""

    inputs: Inputs
    scored: DataFrame
    discrepancies: DataFrame

    @classmethod
    def of(cls, inputs: Inputs) -> Report:
        """The report on the scored table among ``inputs``."""
        scored = inputs.read("scored_feedback")
        return cls(inputs, scored, gaps.discrepancy_rows(scored))

    def scorecard(self) -> DataFrame:
        """Every entity's statistics, place, half and tails."""
        return entities.scorecard(entities.entity_stats(self.scored)).drop("exact_mean")

    def gap_shares(self) -> DataFrame:
        """The responses at each value of every signed and absolute gap."""
        return Evaluation(self.scored).gap_shares()

    def top_terms_by_sentiment(self) -> DataFrame:
        """The most frequent words of negative and of positive feedback."""
        segmented = gaps.filter_to_segments(
            self.inputs.spread("scored_feedback", self.scored)
        )
        return terms.top_terms(segmented, "segment", WordTables(self.inputs).term_stops)

    def volume_band_stats(self) -> DataFrame:
        """Agents and mean predicted rating per band of response volume."""
        return volume.volume_band_stats(self.scored)

    def discrepancy_examples(self) -> DataFrame:
        """Ten examples of each kind of contradiction between rating and text."""
        return gaps.first_examples(self.discrepancies)

    def gap_ngram_weights(self) -> DataFrame:
        """The leading words, pairs and triples of each kind of contradiction."""
        counts = terms.ngram_counts(self.discrepancies, "gap_group")
        return terms.term_weights(counts, ["gap_group", "n"], "ngram")

    def gap_key_phrases(self) -> DataFrame:
        """The key words and phrases of each of the four large gaps."""
        rows = self.discrepancies.withColumn("gap", col("gap").cast("int"))
        return phrases.extract_key_phrases(
            rows, "gap", WordTables(self.inputs).phrase_stops
        )


# Each table is stored under the name of the method that computes it.
REPORT_TABLES = (
    Report.scorecard,
    Report.gap_shares,
    Report.top_terms_by_sentiment,
    Report.volume_band_stats,
    Report.discrepancy_examples,
    Report.gap_ngram_weights,
    Report.gap_key_phrases,
)


def write_report(
    inputs: Inputs, folder: str, fmt: str = DEFAULT_FORMAT
) -> dict[str, DataFrame]:
    """Fill ``folder`` with the report's tables and return them as stored.

    The tables are written side by side, each reading only the columns that it needs, and take
    effect together. The earlier report stays if one fails, or if the volume bands do not account
    for every agent and response.
    """
    inputs.check("scored_feedback", "stop_words", output=folder)
    report = Report.of(inputs)
    # Three tables need only the few contradictions, so the texts are scanned for them once.
    report = replace(report, discrepancies=materialize(report.discrepancies))

    def require_balance(stored: Mapping[str, DataFrame]) -> None:
        totals = volume.reconcile_entities(report.scored, stored["volume_band_stats"])
        unbalanced = totals.filter(~col("balanced")).collect()
        if unbalanced:
            raise DataQualityError(f"the volume bands do not add up: {unbalanced}")

    builders = {table.__name__: partial(table, report) for table in REPORT_TABLES}
    return overwrite_tables(inputs.spark, builders, folder, fmt, require_balance)


def publish_scored(inputs: Inputs, output: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Replace ``output``, rows and schema, with the scored responses and their derived columns."""
    inputs.check("scored_feedback", output=output)
    return overwrite_table(
        gaps.with_report_columns(inputs.read("scored_feedback")), output, fmt
    )
