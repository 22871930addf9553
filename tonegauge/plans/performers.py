"""Queries that compare agents, managers, departments and call types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonegauge.columns import (
    AGENT_COL,
    CUSTOMER_SCORE_COL,
    PREDICTED_SCORE_COL,
    SUPPLIER_SCORE_COL,
)
from tonegauge.jobs.report import Report, write_report
from tonegauge.operators import entities, metrics, volume
from tonegauge.operators.entities import (
    ALL_KINDS,
    ENTITY_KEY,
    KIND,
    STAFF_KINDS,
    STAT_COLUMNS,
)
from tonegauge.sources.inputs import Inputs, Tables
from tonegauge.sources.workspace import new_folder


def feedback_report(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Write and validate the full report, then return the entity scorecard.

    Returns one row per entity with its statistics, rank within its kind, median split group and,
    except for call types, tail flags.
    """
    return write_report(Inputs.of(spark, data_dir), new_folder(spark, "report"))[
        "scorecard"
    ]


def entity_rankings(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Rank entities within each kind by mean predicted rating."""
    ranked_df = entities.rank_entities(_entity_stats(spark, data_dir))
    return ranked_df.select(*ENTITY_KEY, *STAT_COLUMNS, "place")


def median_split_performers(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Split each entity kind into high and low performers, flagging agents who are also managers.

    The threshold is the unweighted median of the entity means. Entities exactly at the median are
    excluded. Statistics are rounded to four decimal places.
    """
    return entities.median_split(_entity_stats(spark, data_dir))


def top_bottom_performers(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the top ten high performers and bottom ten low performers per entity kind."""
    extremes_df = entities.extreme_performers(_entity_stats(spark, data_dir))
    return extremes_df.select(
        KIND, "half", "place", "entity", "responses", "mean_score"
    )


def cumulative_score_share(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Rank staff and departments by ascending mean, with their cumulative share of summed means."""
    shares_df = entities.cumulative_share(_entity_stats(spark, data_dir, STAFF_KINDS))
    return shares_df.select(*ENTITY_KEY, "place", "mean_score", "cumulative_share")


def mass_cut_points(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the mean score cutoffs for the bottom and top 5% of each kind's summed means.

    These are not percentiles. With few entities, even the lowest mean can exceed 5% of the sum,
    in which case ``low_cut`` is null.
    """
    cutoffs_df = entities.mass_cut_points(
        entities.rank_entities(_entity_stats(spark, data_dir, STAFF_KINDS))
    )
    return cutoffs_df.select(
        KIND, "entities", col("low_cut").cast("double"), col("high_cut").cast("double")
    )


def tail_performers(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the staff and departments at or beyond the 5% cutoffs.

    Cutoffs are inclusive, so an entity can appear in both tails.
    """
    tails_df = entities.tail_performers(_entity_stats(spark, data_dir, STAFF_KINDS))
    return tails_df.select(KIND, "side", "entity", "mean_score", "place")


def entity_discrepancy_rates(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute each entity's share of responses whose customer rating contradicts the comment."""
    return entities.discrepancy_rates(_read_scored_feedback(spark, data_dir))


def prediction_agreement(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Correlate predicted ratings with the customer and supplier scores for each entity."""
    exploded_df = entities.explode_entities(
        _read_scored_feedback(spark, data_dir),
        [PREDICTED_SCORE_COL, CUSTOMER_SCORE_COL, SUPPLIER_SCORE_COL],
    )
    return metrics.prediction_agreement(
        exploded_df,
        PREDICTED_SCORE_COL,
        [CUSTOMER_SCORE_COL, SUPPLIER_SCORE_COL],
        ENTITY_KEY,
    )


def responses_with_agent_volume(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return each response with its agent's response count and volume bands."""
    return volume.attach_volume(
        _read_scored_feedback(spark, data_dir).select(
            "id", AGENT_COL, PREDICTED_SCORE_COL
        )
    )


def volume_band_stats(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute the agent count and mean rating for each response volume band.

    Band widths are 5 and 10 responses. Means are taken over responses rather than agents.
    """
    return Report.of(Inputs.of(spark, data_dir)).volume_band_stats()


def band_reconciliation(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Reconcile the volume bands' agent and response counts against the scored table."""
    return volume.reconcile_entities(
        _read_scored_feedback(spark, data_dir), volume_band_stats(spark, data_dir)
    )


def _read_scored_feedback(spark: SparkSession, data_dir: Tables) -> DataFrame:
    return Inputs.of(spark, data_dir).read("scored_feedback")


def _entity_stats(
    spark: SparkSession, data_dir: Tables, kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    return entities.entity_stats(_read_scored_feedback(spark, data_dir), kinds=kinds)
