"""Distributions of scores and gaps: percentages, quartiles, box plots, histograms and densities.

Scores are low-cardinality and heavily skewed, so responses are never sorted or partitioned by
score. A single scan aggregates them into value counts, and every statistic is computed exactly
from those counts. Each function summarizes several named metrics at once and writes the metric
name to ``label_col``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    create_map,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tonegauge.functions.aggregates import exact_ratio
from tonegauge.operators.gaps import Pairs
from tonegauge.operators.joins import join_totals
from tonegauge.operators.ranking import add_running_totals
from tonegauge.operators.sizing import materialize_with_size

Values = Mapping[str, Column]

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
MIN_DENSITY = 1e-200


def value_counts(df: DataFrame, metrics: Values, label_col: str) -> DataFrame:
    """Count the ``responses`` for each non-null ``value`` of each metric."""
    names = list(metrics)
    # Grouping by all metrics at once costs one hash probe per row, regardless of their number.
    joint_counts = df.groupBy(
        [metric.alias(name) for name, metric in metrics.items()]
    ).count()
    return (
        joint_counts.unpivot(["count"], names, label_col, "value")
        .filter(col("value").isNotNull())
        .groupBy(label_col, "value")
        .agg(F.sum("count").alias("responses"))
    )


def value_shares(df: DataFrame, metrics: Values, label_col: str) -> DataFrame:
    """Return ``value_counts`` with a ``percentage``, rounded half up to two decimal places."""
    counts = materialize_with_size(value_counts(df, metrics, label_col)).table
    totals = counts.groupBy(label_col).agg(F.sum("responses").alias("total"))
    percentage = F.round(exact_ratio(col("responses"), col("total")), 4) * 100
    return _join_stats_by_name(counts, totals, label_col).select(
        label_col, "value", "responses", percentage.cast("double").alias("percentage")
    )


def quartile_summary(df: DataFrame, metrics: Values, label_col: str) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quartiles per metric."""
    counts = _cumulative_counts(df, metrics, label_col)
    mean = col("mass_total") / col("seen_total")
    return counts.groupBy(label_col).agg(
        F.sum("responses").alias("responses"),
        F.max(mean).alias("mean"),
        _stddev_around(mean).alias("stddev"),
        F.min("value").alias("min"),
        *_quartiles(),
        F.max("value").alias("max"),
    )


def box_stats(df: DataFrame, metrics: Values, label_col: str) -> DataFrame:
    """Compute quartiles, whiskers (the furthest values within 1.5 * IQR) and outlier counts."""
    counts = _cumulative_counts(df, metrics, label_col)
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_inlier = value.between(
        q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    )
    stats = (
        _join_stats_by_name(
            counts, counts.groupBy(label_col).agg(*_quartiles()), label_col
        )
        .groupBy(label_col, *QUARTILES)
        .agg(
            F.sum("responses").alias("responses"),
            least(F.min(when(is_inlier, value)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), q3).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("responses"))).alias("outliers"),
        )
    )
    return stats.select(
        label_col, "responses", *QUARTILES, "whisker_low", "whisker_high", "outliers"
    )


def histogram(
    df: DataFrame, metrics: Values, bins: Mapping[str, int], label_col: str
) -> DataFrame:
    """Count responses in equal-width bins over each metric's range, including empty bins.

    Bins include their lower edge, and the last also includes its upper edge. A constant metric
    has a single bin.
    """
    counts = materialize_with_size(value_counts(df, metrics, label_col)).table
    low = col("low")
    span = col("high") - col("low")
    bins_by_metric = create_map(
        *[lit(item) for name in metrics for item in (name, bins[name])]
    )
    ranges = (
        counts.groupBy(label_col)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumn("bins", when(span > 0, bins_by_metric[col(label_col)]).otherwise(1))
    )
    # Multiply before dividing to avoid rounding errors for integers that lie on a bin edge.
    bin_number = floor(try_divide((col("value") - low) * col("bins"), span)) + 1
    binned_df = _join_stats_by_name(counts, ranges, label_col).select(
        *ranges.columns, least(bin_number, "bins").cast("int").alias("bin"), "responses"
    )
    empty_bins = ranges.select(
        "*", explode(sequence(lit(1), "bins")).alias("bin"), lit(0).alias("responses")
    )
    return (
        binned_df.unionByName(empty_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("responses").alias("responses"))
        .select(
            label_col,
            "bin",
            _interpolate_range(col("bin") - 1, col("bins")).alias("bin_low"),
            _interpolate_range(col("bin"), col("bins")).alias("bin_high"),
            "responses",
        )
    )


def density_curve(
    df: DataFrame, metrics: Values, label_col: str, num_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate over each metric's range, using Scott's rule.

    Constant metrics are omitted.
    """
    counts = materialize_with_size(value_counts(df, metrics, label_col)).table
    means = counts.groupBy(label_col).agg(
        (F.sum(_weighted_value()) / F.sum("responses")).alias("mean")
    )
    kde_params = (
        _join_stats_by_name(counts, means, label_col)
        .groupBy(label_col)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (_stddev_around(col("mean")) * F.pow(F.sum("responses"), -0.2)).alias(
                "bandwidth"
            ),
        )
        .filter(col("low") < col("high"))
    )
    z = (col("x") - col("value")) / col("bandwidth")
    kernel = exp(-z * z / 2) / (col("bandwidth") * math.sqrt(2 * math.pi))
    density = F.sum(kernel * col("responses")) / F.sum("responses")
    return (
        _join_stats_by_name(counts, kde_params, label_col)
        .withColumn("point_no", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("x", _interpolate_range(col("point_no"), lit(num_points - 1)))
        .groupBy(label_col, "point_no", "x")
        .agg(when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"))
    )


def pair_counts(df: DataFrame, pairs: Pairs) -> DataFrame:
    """Add ``count_<name>`` for each score pair: the number of rows with the same two scores.

    Rows with a null in any of the scores are dropped.
    """
    score_cols = sorted({score_col for pair in pairs.values() for score_col in pair})
    joint_counts = materialize_with_size(df.groupBy(score_cols).count())
    counts = joint_counts.table
    for name, pair in pairs.items():
        totals = joint_counts.table.groupBy(*pair).agg(
            F.sum("count").alias(f"count_{name}")
        )
        counts = join_totals(
            counts, joint_counts.reduced_to(totals), pair, weight=f"count_{name}"
        )
    return join_totals(
        df, materialize_with_size(counts), score_cols, weight="count"
    ).select(*df.columns, *[f"count_{name}" for name in pairs])


def _join_stats_by_name(
    counts: DataFrame, stats: DataFrame, label_col: str
) -> DataFrame:
    """Broadcast-join ``stats``, which is small because it has one row per requested metric."""
    return counts.join(broadcast(stats), label_col)


def _cumulative_counts(df: DataFrame, metrics: Values, label_col: str) -> DataFrame:
    sum_exprs = {"seen": col("responses"), "mass": _weighted_value()}
    return add_running_totals(
        value_counts(df, metrics, label_col), [label_col], ["value"], sum_exprs
    )


def _weighted_value() -> Column:
    return col("value").cast("double") * col("responses")


def _stddev_around(mean: Column) -> Column:
    sum_of_squares = F.sum(col("responses") * F.pow(col("value") - mean, 2))
    return sqrt(try_divide(sum_of_squares, F.sum("responses") - 1))


def _quartiles() -> list[Column]:
    def get_value_at(position: Column) -> Column:
        return F.min(when(col("seen") > position, col("value")))

    columns = []
    for name, quantile in QUARTILES.items():
        position = (col("seen_total") - 1) * quantile
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        columns.append((lower + (upper - lower) * F.max(position % 1)).alias(name))
    return columns


def _interpolate_range(step: Column, num_steps: Column) -> Column:
    return (col("low") * (num_steps - step) + col("high") * step) / num_steps
