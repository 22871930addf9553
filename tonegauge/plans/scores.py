"""Summary statistics and model evaluation queries for the scored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonegauge.columns import CUSTOMER_SCORE_COL, PREDICTED_SCORE_COL, GBT_SCORE_COL
from tonegauge.functions.ratings import finite_or_null, prediction_to_rating
from tonegauge.jobs.evaluate import RATING_COLS, Evaluation, write_evaluation
from tonegauge.jobs.report import Report
from tonegauge.operators import distributions, gaps, metrics, summaries
from tonegauge.operators.gaps import PREDICTION_PAIRS
from tonegauge.sources.inputs import Inputs, Tables
from tonegauge.sources.workspace import new_folder


def evaluate_scored_table(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Write the evaluation tables and return the scorecard for the CNN and GBT models.

    Rows with a null, NaN or infinite prediction are excluded for that model only. Errors and
    correlations use raw predictions, while classification metrics use the nearest rating.
    """
    return write_evaluation(
        Inputs.of(spark, data_dir), new_folder(spark, "evaluation")
    )["scorecard"]


def score_mean_std(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute the mean and standard deviation of the customer, supplier and predicted scores."""
    return _build_evaluation(spark, data_dir).score_mean_std()


def absolute_gap_summary(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Summarize the absolute gap for each pair of customer, supplier and predicted scores."""
    return summaries.describe_gaps(
        _read_scored_feedback(spark, data_dir), gaps.absolute_gaps(PREDICTION_PAIRS)
    )


def signed_gap_quartiles(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Summarize the signed gaps (customer or supplier score minus prediction), with quartiles."""
    return _build_evaluation(spark, data_dir).signed_gap_quartiles()


def gap_shares(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the count and percentage of responses at each value of every score gap.

    ``cs_ps`` and ``is_ps`` are the customer and supplier scores minus the predicted rating. Names
    prefixed with ``abs`` are absolute differences.
    """
    return _build_evaluation(spark, data_dir).gap_shares()


def score_correlations(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute the correlation matrix of the customer, supplier, CNN and GBT scores.

    Returns one row per ordered pair. Missing and infinite values are excluded pairwise.
    """
    return _build_evaluation(spark, data_dir).score_correlations()


def gap_histograms(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Build equal-width histograms with ten bins for signed gaps and five for absolute gaps."""
    return _build_evaluation(spark, data_dir).gap_histograms()


def gap_density(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute a kernel density estimate for each signed gap.

    Each density is evaluated at 200 evenly spaced points from the gap's minimum to its maximum.
    """
    return _build_evaluation(spark, data_dir).gap_density()


def score_box_stats(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outliers) for the three scores."""
    score_cols = {name: col(name) for name in RATING_COLS}
    return distributions.box_stats(
        _read_scored_feedback(spark, data_dir), score_cols, "score_name"
    )


def scores_long(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Unpivot the three score columns into long format."""
    return summaries.scores_long(_read_scored_feedback(spark, data_dir), RATING_COLS)


def score_pair_counts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return each response with the number of responses sharing each of its three score pairs."""
    scores_df = _read_scored_feedback(spark, data_dir).select("id", *RATING_COLS)
    return distributions.pair_counts(scores_df, PREDICTION_PAIRS)


def discrepancy_responses(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return all responses whose customer rating contradicts the comment.

    A discrepancy is a customer rating three or four points below (``rating_harsher``) or above
    (``rating_kinder``) the prediction. Larger gaps imply an out-of-range rating and are excluded.
    """
    return gaps.discrepancy_rows(_read_scored_feedback(spark, data_dir))


def discrepancy_examples(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return a deterministic sample of ten responses per discrepancy group."""
    return Report.of(Inputs.of(spark, data_dir)).discrepancy_examples()


def predictions_to_ratings(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Convert continuous GBT predictions to integer ratings from 1 to 5."""
    return _read_scored_feedback(spark, data_dir).select(
        "id",
        finite_or_null(col(GBT_SCORE_COL)).alias("prediction"),
        prediction_to_rating(col(GBT_SCORE_COL)).alias("rating"),
    )


def regression_metrics(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute errors against customer ratings for the stored predictions and a constant baseline.

    The baseline predicts the mean rating. Most ratings are 5, so a low error alone says little
    about model quality.
    """
    scored_df = _read_scored_feedback(spark, data_dir)
    prediction_cols = {
        "gbt": col(GBT_SCORE_COL),
        "cnn": col(PREDICTED_SCORE_COL),
        "constant": metrics.mean_of(scored_df, CUSTOMER_SCORE_COL),
    }
    metrics_df = metrics.regression_metrics(
        scored_df, CUSTOMER_SCORE_COL, prediction_cols
    )
    return metrics_df.select("model", "responses", "mse", "rmse", "mae")


def classification_metrics(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 for the predicted ratings."""
    return metrics.classification_metrics(
        _read_scored_feedback(spark, data_dir), CUSTOMER_SCORE_COL, PREDICTED_SCORE_COL
    )


def confusion_counts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Build the confusion matrix of customer ratings against predicted ratings.

    Out-of-range ratings are clipped to the rating scale. Cells with a zero count are included.
    """
    return _build_evaluation(spark, data_dir).confusion_counts()


def _build_evaluation(spark: SparkSession, data_dir: Tables) -> Evaluation:
    return Evaluation(_read_scored_feedback(spark, data_dir))


def _read_scored_feedback(spark: SparkSession, data_dir: Tables) -> DataFrame:
    return Inputs.of(spark, data_dir).read("scored_feedback")
