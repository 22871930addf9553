"""Job that evaluates the CNN and GBT models on any scored table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from tonegauge.columns import (
    CUSTOMER_SCORE_COL,
    PREDICTED_SCORE_COL,
    SUPPLIER_SCORE_COL,
    GBT_SCORE_COL,
)
from tonegauge.functions.ratings import finite_or_null
from tonegauge.operators import distributions, gaps, metrics, summaries
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.schemas import SCORED_FEEDBACK
from tonegauge.sources.tables import DEFAULT_FORMAT, overwrite_tables

RATING_COLS = (CUSTOMER_SCORE_COL, SUPPLIER_SCORE_COL, PREDICTED_SCORE_COL)
SCORES_SCHEMA = StructType(
    [SCORED_FEEDBACK[name] for name in (*RATING_COLS, GBT_SCORE_COL)]
)
MODEL_SCORE_COLS = {"cnn": PREDICTED_SCORE_COL, "gbt": GBT_SCORE_COL}

_SIGNED_GAP_BINS = 10
_ABSOLUTE_GAP_BINS = 5


@dataclass(frozen=True)
class Evaluation:
    """Builds the evaluation tables, each of which can be computed independently."""

    scores: DataFrame

    @classmethod
    def of(cls, inputs: Inputs) -> Evaluation:
        """Create an evaluation from ``scored_feedback``, requiring only its four score columns."""
        return cls(inputs.read_columns("scored_feedback", SCORES_SCHEMA))

    def scorecard(self) -> DataFrame:
        """Compute error metrics, correlations and accuracy for each model."""
        scorecards = [
            metrics.model_scorecard(
                self.scores, model, column, CUSTOMER_SCORE_COL, SUPPLIER_SCORE_COL
            )
            for model, column in MODEL_SCORE_COLS.items()
        ]
        return reduce(lambda acc, df: acc.unionByName(df), scorecards)

    def missing_scores(self) -> DataFrame:
        """Count the null, NaN or infinite values in each score column."""
        row_exprs = (
            {
                "score_name": lit(name),
                "responses": count("*"),
                "missing": count_if(finite_or_null(col(name)).isNull()),
            }
            for name in SCORES_SCHEMA.names
        )
        return summaries.summary_rows(self.scores, row_exprs)

    def confusion_counts(self) -> DataFrame:
        """Compute confusion matrix counts for customer ratings against CNN ratings."""
        return metrics.confusion_counts(
            self.scores, CUSTOMER_SCORE_COL, PREDICTED_SCORE_COL
        )

    def score_correlations(self) -> DataFrame:
        """Compute pairwise correlations between the four score columns."""
        return summaries.correlation_matrix(self.scores, SCORES_SCHEMA.names)

    def score_mean_std(self) -> DataFrame:
        """Compute the mean and standard deviation of the three integer score columns."""
        return summaries.mean_std_table(self.scores, RATING_COLS)

    def signed_gap_quartiles(self) -> DataFrame:
        """Summarize the signed gaps between the input scores and the CNN rating."""
        summary_df = distributions.quartile_summary(
            self.scores, gaps.signed_gaps(), "gap_name"
        )
        return summary_df.withColumnsRenamed(
            {stat: f"{stat}_gap" for stat in ("mean", "stddev", "min", "max")}
        )

    def gap_shares(self) -> DataFrame:
        """Compute the frequency distribution of each signed and absolute gap."""
        gap_exprs = gaps.signed_gaps() | gaps.absolute_gaps(gaps.PREDICTION_PAIRS)
        shares_df = distributions.value_shares(self.scores, gap_exprs, "gap_name")
        return shares_df.withColumnRenamed("value", "gap")

    def gap_histograms(self) -> DataFrame:
        """Compute a histogram with equal-width bins for each gap."""
        signed = gaps.signed_gaps()
        absolute = gaps.absolute_gaps(gaps.PREDICTION_PAIRS)
        bins = dict.fromkeys(signed, _SIGNED_GAP_BINS) | dict.fromkeys(
            absolute, _ABSOLUTE_GAP_BINS
        )
        return distributions.histogram(self.scores, signed | absolute, bins, "gap_name")

    def gap_density(self) -> DataFrame:
        """Estimate a smooth density curve for each signed gap."""
        return distributions.density_curve(self.scores, gaps.signed_gaps(), "gap_name")


# Each table is stored under the name of the method that computes it.
EVALUATION_TABLES = (
    Evaluation.scorecard,
    Evaluation.missing_scores,
    Evaluation.confusion_counts,
    Evaluation.score_correlations,
    Evaluation.score_mean_std,
    Evaluation.signed_gap_quartiles,
    Evaluation.gap_shares,
    Evaluation.gap_histograms,
    Evaluation.gap_density,
)


def write_evaluation(
    inputs: Inputs, output_dir: str, fmt: str = DEFAULT_FORMAT
) -> dict[str, DataFrame]:
    """Atomically overwrite the evaluation tables in ``output_dir`` and return them as written."""
    inputs.protect("scored_feedback", output=output_dir)
    evaluation = Evaluation.of(inputs)
    builders = {
        build_table.__name__: partial(build_table, evaluation)
        for build_table in EVALUATION_TABLES
    }
    return overwrite_tables(inputs.spark, builders, output_dir, fmt)
