"""Metrics for evaluating predictions against customer ratings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tonegauge.functions.aggregates import correlation
from tonegauge.functions.ratings import finite_or_null, prediction_to_rating
from tonegauge.operators.summaries import summary_rows


def regression_metrics(
    df: DataFrame, label_col: str, predictions: Mapping[str, Column]
) -> DataFrame:
    """Compute error metrics and correlation per ``model``, ignoring non-finite predictions."""
    columns = {model: f"prediction_{i}" for i, model in enumerate(predictions)}
    finite_df = df.select(
        label_col,
        *[
            finite_or_null(predictions[model]).alias(name)
            for model, name in columns.items()
        ],
    )

    def build_row(model: str) -> dict[str, Column]:
        prediction = col(columns[model])
        error = prediction - col(label_col)
        return {
            "model": lit(model),
            "responses": F.count(error),
            "mse": avg(error * error),
            "rmse": sqrt(avg(error * error)),
            "mae": avg(F.abs(error)),
            "correlation": correlation(prediction, col(label_col)),
        }

    return summary_rows(finite_df, map(build_row, predictions))


def mean_of(df: DataFrame, column: str) -> Column:
    """Return the column mean as a scalar subquery, for use as a baseline predictor."""
    return df.agg(avg(column)).scalar()


def confusion_counts(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Build the confusion matrix over all true or predicted ratings, including zero counts."""
    label_pair = struct("true_label", "predicted_label")
    # Both axes are ratings, so the whole matrix fits in one row of at most 25 cells.
    matrix = _confusion_counts(df, label_col, prediction_col).agg(
        map_from_entries(collect_list(struct(label_pair, "count"))).alias("cells"),
        array_union(collect_set("true_label"), collect_set("predicted_label")).alias(
            "seen"
        ),
    )
    return (
        matrix.withColumn("true_label", explode("seen"))
        .withColumn("predicted_label", explode("seen"))
        .select(
            "true_label",
            "predicted_label",
            zeroifnull(try_element_at("cells", label_pair)).alias("responses"),
        )
    )


def classification_metrics(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1, with ratings as classes."""
    count = col("count")
    is_true_label = col("side") == "true_label"
    class_counts = (
        _confusion_counts(df, label_col, prediction_col)
        .withColumn("agrees", col("true_label") == col("predicted_label"))
        .unpivot(
            ["agrees", "count"], ["true_label", "predicted_label"], "side", "rating"
        )
        .groupBy("rating")
        .agg(
            F.sum(when(is_true_label, count).otherwise(0)).alias("support"),
            F.sum(when(~is_true_label, count).otherwise(0)).alias("predicted"),
            F.sum(when(is_true_label & col("agrees"), count).otherwise(0)).alias(
                "correct"
            ),
        )
    )
    support, predicted, correct = map(col, ("support", "predicted", "correct"))

    def weighted_average(metric: Column) -> Column:
        return zeroifnull(try_divide(F.sum(metric * support), F.sum(support)))

    accuracy = zeroifnull(try_divide(F.sum(correct), F.sum(support)))
    return class_counts.agg(
        zeroifnull(F.sum(support)).alias("responses"),
        accuracy.alias("accuracy"),
        weighted_average(try_divide(correct, predicted)).alias("weighted_precision"),
        # Weighted recall equals accuracy: each class's support cancels its recall denominator.
        accuracy.alias("weighted_recall"),
        weighted_average(2 * correct / (support + predicted)).alias("weighted_f1"),
    )


def model_scorecard(
    df: DataFrame,
    model_name: str,
    prediction_col: str,
    label_col: str,
    other_label_col: str,
) -> DataFrame:
    """Return one row of error, correlation and classification metrics over finite predictions.

    The metrics are null if the model has no finite predictions.
    """
    prediction = finite_or_null(col(prediction_col))
    error = prediction - col(label_col)
    class_metrics = (
        classification_metrics(df, label_col, prediction_col)
        .filter("responses > 0")
        .drop("responses")
    )
    return (
        df.agg(
            lit(model_name).alias("model"),
            F.count(prediction).alias("responses"),
            count_if(prediction.isNull()).alias("missing_predictions"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            *[
                correlation(prediction, col(name)).alias(f"correlation_with_{name}")
                for name in (label_col, other_label_col)
            ],
        )
        .withColumn("classes", class_metrics.select(struct("*")).scalar())
        .select("*", "classes.*")
        .drop("classes")
    )


def prediction_agreement(
    df: DataFrame,
    prediction_col: str,
    target_cols: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Correlate the prediction with each target per group; null if either column is constant."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("responses"),
        *[
            correlation(col(prediction_col), col(target)).alias(
                f"correlation_with_{target}"
            )
            for target in target_cols
        ],
    )


def _confusion_counts(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    grouped = df.groupBy(
        prediction_to_rating(col(label_col)).alias("true_label"),
        prediction_to_rating(col(prediction_col)).alias("predicted_label"),
    )
    return grouped.count().dropna()
