"""Streaming queries that process all available files and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonegauge.sources.inputs import Inputs, Tables
from tonegauge.sources.workspace import new_folder
from tonegauge.streaming import export, scored
from tonegauge.streaming.running import StreamOptions


def stream_prepare_feedback(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Append prepared responses from the export stream, writing rejected rows separately."""
    inputs, output_dir, options = _init_stream_run(spark, data_dir)
    stream = export.prepare_stream(
        inputs, f"{output_dir}/prepared", f"{output_dir}/rejected", options
    )
    return stream.result().select(
        "id",
        "created",
        "comment",
        "expanded_comment",
        "survey_score",
        "sentiment_score",
        "new_sentiment_score",
        "query_resolved",
        "team_manager",
        "agent_username",
        "department",
        "call_type",
    )


def stream_score_with_saved_cnn(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Score valid responses from the export stream with the saved CNN."""
    return export.score_stream(*_init_stream_run(spark, data_dir)).result()


def stream_current_rankings(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Maintain entity rankings from the export stream using the saved CNN's ratings.

    Responses are deduplicated to their latest version, which counts only if it passes validation.
    """
    return export.rankings_stream(*_init_stream_run(spark, data_dir)).result()


def stream_daily_department_scores(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Maintain daily mean scores per department from the export stream, including late data.

    Rows require a parseable date, a department and both scores. The comment is optional.
    """
    return export.daily_scores_stream(*_init_stream_run(spark, data_dir)).result()


def stream_entity_stats(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Maintain per-entity rating statistics from the stream of scored responses."""
    return scored.entity_stats_stream(*_init_stream_run(spark, data_dir)).result()


def stream_discrepancy_alerts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Emit one alert for each incoming response whose customer rating contradicts the comment.

    Redelivered records do not produce duplicate alerts, and corrections do not retract alerts.
    """
    return scored.alerts_stream(*_init_stream_run(spark, data_dir)).result()


def _init_stream_run(
    spark: SparkSession, data_dir: Tables
) -> tuple[Inputs, str, StreamOptions]:
    base_dir = new_folder(spark, "stream")
    return (
        Inputs.of(spark, data_dir),
        f"{base_dir}/output",
        StreamOptions(f"{base_dir}/checkpoint"),
    )
