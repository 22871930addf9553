"""DuckDB SQL equivalents of the queries in ``plans.performers``."""

from __future__ import annotations

from tonegauge.plans.common_sql import MEMBERSHIPS, pearson

# Per-entity statistics, including the mean as a scaled integer and the median split group.
ENTITY_STATS = f"""{MEMBERSHIPS},
figures AS (
    SELECT entity_kind, entity, count(*) AS responses, sum(predicted_sentiment_score) AS points,
           points / responses AS mean_score, points * 1000000000000 // responses AS scaled,
           stddev_samp(predicted_sentiment_score) AS stddev_score
    FROM memberships GROUP BY entity_kind, entity
), stats AS (
    SELECT *, median(scaled) OVER (PARTITION BY entity_kind) AS middle,
           CASE WHEN scaled > middle THEN 'high' WHEN scaled < middle THEN 'low' END AS half,
           row_number() OVER (PARTITION BY entity_kind ORDER BY scaled DESC, entity) AS place,
           CASE WHEN entity_kind = 'agent'
                THEN entity IN (SELECT team_manager FROM scored_feedback) END AS is_team_manager
    FROM figures
)"""

_CUT_POINTS = f"""{ENTITY_STATS},
shares AS (
    SELECT entity_kind, entity, row_number() OVER rising AS place, mean_score,
           sum(mean_score) OVER rising / sum(mean_score) OVER (PARTITION BY entity_kind)
               AS cumulative_share
    FROM figures WHERE entity_kind <> 'call_type'
    WINDOW rising AS (PARTITION BY entity_kind ORDER BY scaled, entity ROWS UNBOUNDED PRECEDING)
), cuts AS (
    SELECT entity_kind, count(*) AS entities,
           max(mean_score) FILTER (cumulative_share <= 0.05 + 1e-12) AS low_cut,
           min(mean_score) FILTER (cumulative_share >= 0.95 - 1e-12) AS high_cut
    FROM shares GROUP BY entity_kind
)"""

FEEDBACK_REPORT = f"""WITH {_CUT_POINTS}
SELECT entity_kind, entity, responses, mean_score, stddev_score, place, half,
       mean_score >= high_cut AS in_high_tail,
       CASE WHEN entity_kind <> 'call_type' THEN coalesce(mean_score <= low_cut, false) END
           AS in_low_tail,
       is_team_manager
FROM stats LEFT JOIN cuts USING (entity_kind)"""

ENTITY_RANKINGS = f"""WITH {ENTITY_STATS}
SELECT entity_kind, entity, responses, mean_score, stddev_score, place FROM stats"""

MEDIAN_SPLIT_PERFORMERS = f"""WITH {ENTITY_STATS}
SELECT entity_kind, entity, half, responses,
       round_even(points * 10000 / responses, 0) / 10000 AS mean_score,
       round_even(round(stddev_score * 10000, 8), 0) / 10000 AS stddev_score, is_team_manager
FROM stats WHERE half IS NOT NULL"""

TOP_BOTTOM_PERFORMERS = f"""WITH {ENTITY_STATS}
SELECT * FROM (
    SELECT entity_kind, half, (row_number() OVER (PARTITION BY entity_kind, half
               ORDER BY if(half = 'high', -scaled, scaled), entity))::INT AS place,
           entity, responses, mean_score
    FROM stats WHERE half IS NOT NULL)
WHERE place <= 10"""

CUMULATIVE_SCORE_SHARE = f"WITH {_CUT_POINTS} SELECT * FROM shares"

MASS_CUT_POINTS = f"WITH {_CUT_POINTS} SELECT * FROM cuts"

TAIL_PERFORMERS = f"""WITH {_CUT_POINTS}
SELECT entity_kind, 'high' AS side, entity, mean_score,
       row_number() OVER (PARTITION BY entity_kind ORDER BY scaled DESC, entity) AS place
FROM figures JOIN cuts USING (entity_kind) WHERE mean_score >= high_cut
UNION ALL
SELECT entity_kind, 'low', entity, mean_score,
       row_number() OVER (PARTITION BY entity_kind ORDER BY scaled, entity)
FROM figures JOIN cuts USING (entity_kind) WHERE mean_score <= low_cut"""

ENTITY_DISCREPANCY_RATES = f"""WITH {MEMBERSHIPS}
SELECT entity_kind, entity, count(*) AS responses,
       count(*) FILTER (gap IN (-4, -3)) AS harsher_responses,
       count(*) FILTER (gap IN (3, 4)) AS kinder_responses,
       (harsher_responses + kinder_responses) / responses AS discrepancy_rate, avg(gap) AS mean_gap
FROM (SELECT *, survey_score - predicted_sentiment_score AS gap FROM memberships)
GROUP BY entity_kind, entity"""

PREDICTION_AGREEMENT = f"""WITH {MEMBERSHIPS}
SELECT entity_kind, entity, count(*) AS responses,
       {pearson("predicted_sentiment_score", "survey_score")} AS correlation_with_survey_score,
       {pearson("predicted_sentiment_score", "sentiment_score")} AS correlation_with_sentiment_score
FROM memberships GROUP BY entity_kind, entity"""

RESPONSES_WITH_AGENT_VOLUME = """
SELECT id, agent_username, predicted_sentiment_score,
       count(*) OVER (PARTITION BY agent_username) AS agent_responses,
       agent_responses // 5 * 5 AS band_start_5, agent_responses // 10 * 10 AS band_start_10
FROM scored_feedback"""

VOLUME_BAND_STATS = f"""WITH bands AS (
    SELECT band_width, agent_responses // band_width * band_width AS band_start,
           count(DISTINCT agent_username) AS agents, count(*) AS responses,
           sum(predicted_sentiment_score) / count(*) AS mean_score
    FROM (SELECT *, unnest([5, 10]) AS band_width FROM ({RESPONSES_WITH_AGENT_VOLUME})) GROUP BY ALL
)
SELECT band_width, band_start, band_start || '-' || (band_start + band_width - 1) AS band_label,
       agents, responses, mean_score,
       (row_number() OVER (PARTITION BY band_width ORDER BY mean_score, band_start))::INT
           AS place_by_score,
       (row_number() OVER (PARTITION BY band_width ORDER BY agents, band_start))::INT
           AS place_by_agents
FROM bands"""

BAND_RECONCILIATION = f"""
SELECT *, banded_agents = distinct_agents AND banded_responses = total_responses AS balanced FROM (
    SELECT band_width, count(*) AS bands, sum(agents)::BIGINT AS banded_agents,
           (SELECT count(DISTINCT agent_username) FROM scored_feedback) AS distinct_agents,
           sum(responses)::BIGINT AS banded_responses,
           (SELECT count(*) FROM scored_feedback) AS total_responses
    FROM ({VOLUME_BAND_STATS}) GROUP BY band_width)"""
