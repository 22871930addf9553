"""Statistics and rankings of agents, managers, departments and call types.

All entity kinds are aggregated in one scan with map-side partial aggregation, so a login with a
third of the responses causes no skew. The number of agents grows with the data, so ranking is
also distributed. Means are compared as exact fractions and ties are broken by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    when,
)

from tonegauge.columns import AGENT_COL, CUSTOMER_SCORE_COL, PREDICTED_SCORE_COL
from tonegauge.functions.aggregates import (
    FLOAT_TOLERANCE,
    exact_ratio,
    round_half_even,
    sample_stddev,
    to_rounded_decimal,
)
from tonegauge.functions.ratings import (
    LARGE_NEGATIVE_GAPS,
    LARGE_POSITIVE_GAPS,
    signed_gap,
)
from tonegauge.operators.joins import flag_membership
from tonegauge.operators.ranking import top_n_rows, add_running_totals, top_per_group

KIND = "entity_kind"
ENTITY_KEY = (KIND, "entity")

# The identifying column for each entity kind.
ENTITY_COLUMNS = {
    "agent": AGENT_COL,
    "manager": "team_manager",
    "department": "department",
    "call_type": "call_type",
}
ALL_KINDS = tuple(ENTITY_COLUMNS)
STAFF_KINDS = ("agent", "manager", "department")

STAT_COLUMNS = ("responses", "mean_score", "stddev_score")

# Low and high tail thresholds, as cumulative shares of the sum of means.
LOW_SHARE = 0.05
HIGH_SHARE = 0.95


def explode_entities(
    df: DataFrame, keep_cols: Sequence[str], kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    """Unpivot each row into one row per entity. Call types are lowercased to merge variants."""
    entity_cols = [
        (lower if kind == "call_type" else col)(ENTITY_COLUMNS[kind]).alias(kind)
        for kind in kinds
    ]
    return df.select(*keep_cols, *entity_cols).unpivot(
        list(keep_cols), list(kinds), *ENTITY_KEY
    )


def score_aggregates(score_col: str) -> list[Column]:
    """Return the aggregate expressions for ``entity_stats``. Rankings use ``exact_mean``."""
    return [
        count(score_col).alias("responses"),
        avg(score_col).alias("mean_score"),
        sample_stddev(col(score_col)).alias("stddev_score"),
        exact_ratio(F.sum(score_col), count(score_col)).alias("exact_mean"),
    ]


def entity_stats(
    df: DataFrame,
    score_col: str = PREDICTED_SCORE_COL,
    kinds: Sequence[str] = ALL_KINDS,
    min_responses: int = 1,
) -> DataFrame:
    """Compute the count, mean and sample stddev of ``score_col`` for each non-null entity."""
    return (
        explode_entities(df, [score_col], kinds)
        .filter(col("entity").isNotNull())
        .groupBy(*ENTITY_KEY)
        .agg(*score_aggregates(score_col))
        .filter(col("responses") >= min_responses)
    )


def rank_entities(stats: DataFrame, ascending: bool = False) -> DataFrame:
    """Rank entities by mean within each kind.

    Adds the rank as ``place``, the running sum of means as ``mass``, the kind's entity count as
    ``place_total`` and its sum of means as ``mass_total``.
    """
    sum_exprs = {"place": lit(1), "mass": col("exact_mean")}
    return add_running_totals(stats, [KIND], _mean_sort_order(ascending), sum_exprs)


def top_entities(stats: DataFrame, k: int, ascending: bool = False) -> DataFrame:
    """Return the top or bottom ``k`` entities of a single kind, with their rank in ``place``."""
    return top_n_rows(stats, _mean_sort_order(ascending), k)


def cumulative_share(stats: DataFrame) -> DataFrame:
    """Add each entity's ``place`` by ascending mean and cumulative share of the sum of means."""
    return rank_entities(stats, ascending=True).withColumn(
        "cumulative_share", _share_of_mass(col("mass"))
    )


def mass_cut_points(
    ranked_df: DataFrame, low_share: float = LOW_SHARE, high_share: float = HIGH_SHARE
) -> DataFrame:
    """Compute the tail and median cutoffs for each entity kind from a descending ranking.

    ``low_cut`` is the highest mean whose cumulative share is at most ``low_share``, or null if
    there is none. ``high_cut`` is the lowest whose share is at least ``high_share``. These are
    shares of the sum of means, not percentiles. ``lower_middle`` and ``upper_middle`` bound the
    median.
    """
    mean = col("exact_mean")
    rank = col("place")
    entity_count = col("place_total")
    # Derive the ascending running sum from the descending one, including the current entity.
    share = _share_of_mass(col("mass_total") - col("mass") + mean)
    return ranked_df.groupBy(KIND).agg(
        count("*").alias("entities"),
        F.max(when(share <= low_share + FLOAT_TOLERANCE, mean)).alias("low_cut"),
        F.min(when(share >= high_share - FLOAT_TOLERANCE, mean)).alias("high_cut"),
        F.max(when(rank * 2 > entity_count, mean)).alias("lower_middle"),
        F.max(when(rank * 2 >= entity_count, mean)).alias("upper_middle"),
    )


def classify_entities(
    stats: DataFrame, low_share: float = LOW_SHARE, high_share: float = HIGH_SHARE
) -> DataFrame:
    """Add each entity's rank (``place``), side of the median (``half``) and tail flags."""
    ranked_df = rank_entities(stats)
    mean = col("exact_mean")
    # No mean lies between the two middle values, so there is no need to compute the median.
    half = when(mean > col("lower_middle"), "high").when(
        mean < col("upper_middle"), "low"
    )
    cutoffs_by_kind = broadcast(mass_cut_points(ranked_df, low_share, high_share))
    return ranked_df.join(cutoffs_by_kind, KIND).select(
        *stats.columns,
        "place",
        half.alias("half"),
        (mean >= col("high_cut")).alias("in_high_tail"),
        coalesce(mean <= col("low_cut"), lit(False)).alias("in_low_tail"),
    )


def scorecard(stats: DataFrame) -> DataFrame:
    """Rank entities, with tail flags for staff only and a flag on agents who also manage a team."""
    classified_df = classify_entities(stats)
    managers = classified_df.filter(col(KIND) == "manager")
    is_staff = col(KIND).isin(*STAFF_KINDS)
    return flag_membership(
        classified_df, "entity", managers, "entity", "is_team_manager"
    ).withColumns(
        {
            "in_high_tail": when(is_staff, col("in_high_tail")),
            "in_low_tail": when(is_staff, col("in_low_tail")),
            "is_team_manager": when(col(KIND) == "agent", col("is_team_manager")),
        }
    )


def median_split(stats: DataFrame, scale: int = 4) -> DataFrame:
    """Return the entities strictly above or below their kind's median.

    Statistics are rounded half-even to ``scale`` decimal places.
    """
    return (
        scorecard(stats)
        .filter(col("half").isNotNull())
        .select(
            *ENTITY_KEY,
            "half",
            "responses",
            round_half_even(col("exact_mean"), scale).alias("mean_score"),
            round_half_even(to_rounded_decimal(col("stddev_score")), scale).alias(
                "stddev_score"
            ),
            "is_team_manager",
        )
    )


def extreme_performers(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return each kind's top ``k`` entities above the median and bottom ``k`` below it."""
    classified_df = (
        classify_entities(stats).filter(col("half").isNotNull()).drop("place")
    )
    return top_per_group(
        classified_df, [KIND, "half"], [_extremity_sort_key("half"), "entity"], k
    )


def tail_performers(
    stats: DataFrame, low_share: float = LOW_SHARE, high_share: float = HIGH_SHARE
) -> DataFrame:
    """Rank the entities at or beyond a cutoff per ``side``, most extreme first, including ties."""
    sides = array_compact(
        array(when(col("in_high_tail"), "high"), when(col("in_low_tail"), "low"))
    )
    tails = classify_entities(stats, low_share, high_share).select(
        *stats.columns, explode(sides).alias("side")
    )
    order_by = [_extremity_sort_key("side"), "entity"]
    return add_running_totals(tails, [KIND, "side"], order_by, {"place": lit(1)})


def discrepancy_rates(scored_df: DataFrame) -> DataFrame:
    """Compute the rate and direction of large customer vs. predicted rating gaps per entity."""
    gap = col("gap")
    negative_count = count_if(gap.isin(*LARGE_NEGATIVE_GAPS))
    positive_count = count_if(gap.isin(*LARGE_POSITIVE_GAPS))
    return (
        explode_entities(
            scored_df.withColumn(
                "gap", signed_gap(CUSTOMER_SCORE_COL, PREDICTED_SCORE_COL)
            ),
            ["gap"],
        )
        .groupBy(*ENTITY_KEY)
        .agg(
            count("*").alias("responses"),
            negative_count.alias("harsher_responses"),
            positive_count.alias("kinder_responses"),
            ((negative_count + positive_count) / count("*")).alias("discrepancy_rate"),
            avg(gap).alias("mean_gap"),
        )
    )


def _mean_sort_order(ascending: bool) -> list[Column]:
    return [asc("exact_mean") if ascending else desc("exact_mean"), asc("entity")]


def _extremity_sort_key(side_col: str) -> Column:
    """Return a sort key that orders means descending on the high side and ascending on the low."""
    mean = col("exact_mean")
    return when(col(side_col) == "high", -mean).otherwise(mean)


def _share_of_mass(running_sum: Column) -> Column:
    return running_sum.cast("double") / col("mass_total").cast("double")
