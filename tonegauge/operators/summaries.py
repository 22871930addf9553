"""Summary statistics and correlations of scores. Each summary is one aggregation over one scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    regr_count,
    struct,
)

from tonegauge.functions.aggregates import (
    correlation,
    exact_ratio,
    round_half_even,
    sample_stddev,
    to_rounded_decimal,
)
from tonegauge.functions.ratings import absolute_gap, finite_or_null
from tonegauge.operators.gaps import Pairs


def summary_rows(df: DataFrame, rows: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Compute several rows of aggregates with the same schema in a single pass."""
    structs = [
        struct(*[expr.alias(name) for name, expr in row.items()]) for row in rows
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def scores_long(
    df: DataFrame, score_cols: Sequence[str], id_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Unpivot the score columns to long format, as ``score_name`` and ``score``."""
    return df.unpivot(list(id_cols), list(score_cols), "score_name", "score")


def column_means(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute the mean of each score column."""
    return summary_rows(
        df, ({"score_name": lit(name), "mean_score": avg(name)} for name in score_cols)
    )


def mean_std_table(
    df: DataFrame, score_cols: Sequence[str], places: int = 4
) -> DataFrame:
    """Compute each score's mean and sample standard deviation, rounded half-even to ``places``."""

    def build_row(name: str) -> dict[str, Column]:
        # A scale of 18 leaves enough integer digits for the mean of any 64-bit scores.
        mean = exact_ratio(
            F.sum(col(name).cast("decimal(19,0)")), count(name), places=18
        )
        return {
            "score_name": lit(name),
            "responses": count(name),
            "mean_score": round_half_even(mean, places),
            "stddev_score": round_half_even(
                to_rounded_decimal(sample_stddev(col(name))), places
            ),
        }

    return summary_rows(df, map(build_row, score_cols))


def describe_gaps(df: DataFrame, gaps: Mapping[str, Column]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each named gap."""
    return summary_rows(
        df,
        (
            {"gap_name": lit(name), "responses": count(gap), **_gap_aggregates(gap)}
            for name, gap in gaps.items()
        ),
    )


def compare_scores(df: DataFrame, pairs: Pairs) -> DataFrame:
    """Compute the means, absolute difference statistics and correlation of each score pair."""

    def build_row(name: str, first_col: str, second_col: str) -> dict[str, Column]:
        gap = absolute_gap(first_col, second_col)
        return {
            "score_pair": lit(name),
            "responses": count(gap),
            "mean_first": avg(first_col),
            "mean_second": avg(second_col),
            **_gap_aggregates(gap),
            "equal_responses": count_if(gap == 0),
            "correlation": correlation(col(first_col), col(second_col)),
        }

    return summary_rows(df, (build_row(name, *pair) for name, pair in pairs.items()))


def correlation_matrix(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute Pearson correlation for each ordered pair, over rows where both values are finite."""
    index_pairs = combinations_with_replacement(range(len(score_cols)), 2)
    structs_sql = ", ".join(
        f"struct({a} AS a, {b} AS b, `{score_cols[a]}` AS x, `{score_cols[b]}` AS y)"
        for a, b in index_pairs
    )
    finite_df = df.select(
        [finite_or_null(col(name)).alias(name) for name in score_cols]
    )
    # An all-null row doesn't affect the aggregates, but makes empty input still yield every pair.
    null_row_df = df.sparkSession.range(1, numPartitions=1).drop("id")
    # A narrow aggregate grouped by pair uses codegen; one wide aggregate would be interpreted.
    upper_triangle = (
        finite_df.unionByName(null_row_df, allowMissingColumns=True)
        .selectExpr(f"inline(array({structs_sql}))")
        .groupBy("a", "b")
        .agg(
            regr_count("x", "y").alias("responses"),
            correlation(col("x"), col("y")).alias("correlation"),
        )
    )
    names = lit(list(score_cols))
    symmetric_pairs = array_distinct(array(array("a", "b"), array("b", "a")))
    return upper_triangle.withColumn("pair", explode(symmetric_pairs)).select(
        names[col("pair")[0]].alias("score_a"),
        names[col("pair")[1]].alias("score_b"),
        "responses",
        "correlation",
    )


def _gap_aggregates(gap: Column) -> dict[str, Column]:
    return {
        "mean_gap": avg(gap),
        "stddev_gap": sample_stddev(gap),
        "min_gap": F.min(gap),
        "max_gap": F.max(gap),
    }
