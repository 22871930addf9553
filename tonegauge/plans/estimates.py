"""Approximate queries that accept a bounded error in exchange for a much smaller shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tonegauge.columns import CUSTOMER_SCORE_COL, GBT_SCORE_COL
from tonegauge.functions.ratings import finite_or_null
from tonegauge.operators import sketches
from tonegauge.operators.gaps import filter_to_segments
from tonegauge.operators.terms import explode_ngrams
from tonegauge.sources.inputs import Inputs, Tables

ERROR_PERCENTS = (25, 50, 75, 95, 99)
FREQUENT_SHARE = 0.002


def approx_error_quantiles(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Estimate quantiles of the GBT model's absolute error per department, within 0.1% in rank."""
    scored = Inputs.of(spark, data_dir).read("scored_feedback")
    abs_error = F.abs(finite_or_null(col(GBT_SCORE_COL)) - col(CUSTOMER_SCORE_COL))
    return sketches.approx_quantiles(
        scored, ["department"], abs_error, ERROR_PERCENTS
    ).select(
        "department",
        "pct",
        col("rows").alias("responses"),
        col("value").alias("abs_error"),
    )


def approx_department_distincts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Estimate the export's distinct responses, agents and comments per department, within 5%."""
    raw = (
        Inputs.of(spark, data_dir)
        .read("raw_feedback")
        .filter(col("department").isNotNull())
    )
    columns = {
        "distinct_ids": "id",
        "distinct_agents": "agent_username",
        "distinct_comments": "comment",
    }
    estimates = sketches.approx_distincts(raw, ["department"], columns)
    return estimates.withColumnRenamed("rows", "delivered_rows")


def approx_frequent_ngrams(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Find bigrams and trigrams with at least a 0.2% share in negative or positive feedback.

    The result may include false positives with a share as low as 0.1%.
    """
    segmented = filter_to_segments(
        Inputs.of(spark, data_dir).read_spread("scored_feedback")
    )
    ngrams = explode_ngrams(segmented, "segment", sizes=(2, 3))
    return sketches.approx_frequent(ngrams, ["segment", "n"], "ngram", FREQUENT_SHARE)
