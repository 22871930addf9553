"""Response volume per agent and score statistics by volume band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    row_number,
    struct,
)

from tonegauge.columns import AGENT_COL, PREDICTED_SCORE_COL
from tonegauge.functions.aggregates import exact_ratio
from tonegauge.functions.ratings import band_label, volume_band
from tonegauge.operators.joins import join_totals
from tonegauge.operators.sizing import materialize_with_size

BAND_WIDTHS = (5, 10)


def entity_volume(
    df: DataFrame, key: str = AGENT_COL, output: str = "responses"
) -> DataFrame:
    """Count the rows per ``key``."""
    return df.groupBy(key).agg(count("*").alias(output))


def attach_volume(
    df: DataFrame,
    key: str = AGENT_COL,
    output: str = "agent_responses",
    widths: Sequence[int] = BAND_WIDTHS,
) -> DataFrame:
    """Add the row count per ``key`` and its ``band_start_<width>`` columns to each row."""
    volumes = materialize_with_size(entity_volume(df, key, output))
    band_cols = [
        volume_band(col(output), width).alias(f"band_start_{width}") for width in widths
    ]
    return join_totals(df, volumes, [key], weight=output).select(
        *df.columns, output, *band_cols
    )


def volume_band_stats(
    df: DataFrame,
    key: str = AGENT_COL,
    score: str = PREDICTED_SCORE_COL,
    widths: Sequence[int] = BAND_WIDTHS,
) -> DataFrame:
    """Return agent and response counts and the response-weighted mean score per non-empty band."""
    width = col("band_width")
    bands = (
        df.groupBy(key)
        .agg(count("*").alias("volume"), F.sum(score).alias("points"))
        .withColumn("band_width", explode(lit(list(widths))))
        .groupBy(width, volume_band(col("volume"), width).alias("band_start"))
        .agg(
            count("*").alias("agents"),
            F.sum("volume").alias("responses"),
            F.sum("points").alias("points"),
        )
    )
    # Populating b bands requires on the order of b^2 responses, so window partitions stay small.
    width_window = Window.partitionBy(width)
    score_window = width_window.orderBy(
        exact_ratio(col("points"), col("responses")), "band_start"
    )
    agent_count_window = width_window.orderBy("agents", "band_start")
    return bands.select(
        width,
        "band_start",
        band_label(col("band_start"), width).alias("band_label"),
        "agents",
        "responses",
        (col("points") / col("responses")).alias("mean_score"),
        row_number().over(score_window).alias("place_by_score"),
        row_number().over(agent_count_window).alias("place_by_agents"),
    )


def reconcile_entities(
    df: DataFrame, bands: DataFrame, key: str = AGENT_COL
) -> DataFrame:
    """Reconcile the totals in ``bands`` against independent counts from ``df``, per band width."""
    source_counts = df.agg(
        struct(count_distinct(key).alias("agents"), count("*").alias("responses"))
    ).scalar()
    totals = (
        bands.groupBy("band_width")
        .agg(
            count("*").alias("bands"),
            F.sum("agents").alias("banded_agents"),
            F.sum("responses").alias("banded_responses"),
        )
        .withColumn("counted", source_counts)
    )
    agent_count = col("counted.agents")
    response_count = col("counted.responses")
    totals_match = (col("banded_agents") == agent_count) & (
        col("banded_responses") == response_count
    )
    return totals.select(
        "band_width",
        "bands",
        "banded_agents",
        agent_count.alias("distinct_agents"),
        "banded_responses",
        response_count.alias("total_responses"),
        totals_match.alias("balanced"),
    )
