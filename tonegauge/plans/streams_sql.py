"""DuckDB SQL equivalents of the queries in ``plans.streams``, where expressible in SQL."""

from __future__ import annotations

from tonegauge.plans.common_sql import CONTRADICTIONS
from tonegauge.plans.export_sql import PREPARED, SCREENED
from tonegauge.plans.features_sql import SEQUENCE_WORDS
from tonegauge.plans.performers_sql import ENTITY_RANKINGS, ENTITY_STATS

STREAM_PREPARE_FEEDBACK = f"""WITH {PREPARED}
SELECT id, created, comment, expanded_comment, survey_score, sentiment_score, new_sentiment_score,
       query_resolved, team_manager, agent_username, department, call_type
FROM prepared"""

STREAM_DAILY_DEPARTMENT_SCORES = f"""WITH {SCREENED}
SELECT created::DATE AS created_date, department, count(*) AS responses,
       avg(survey_score) AS mean_survey_score, avg(sentiment_score) AS mean_sentiment_score
FROM typed
WHERE created IS NOT NULL AND department IS NOT NULL AND survey_score IS NOT NULL
  AND sentiment_score <> 0
GROUP BY ALL"""

STREAM_ENTITY_STATS = f"""WITH {ENTITY_STATS}
SELECT entity_kind, entity, responses, mean_score, stddev_score FROM figures"""

STREAM_DISCREPANCY_ALERTS = f"""WITH {CONTRADICTIONS}
SELECT DISTINCT id, gap_group, agent_username, team_manager FROM contradictions"""

LATEST_FIRST = """updated DESC NULLS LAST, survey_score DESC NULLS LAST,
    sentiment_score DESC NULLS LAST, appealed DESC, comment DESC NULLS LAST,
    agent_username DESC NULLS LAST, created DESC NULLS LAST"""

# Score each distinct prepared text with the saved CNN. Padding-only convolution windows are
# identical, so max pooling needs just one of them.
_RATED = f"""texts AS (SELECT DISTINCT expanded_comment FROM prepared),
embedded AS (
    SELECT expanded_comment, list(embedding::DOUBLE[] ORDER BY pos)[-100:] AS vectors
    FROM (SELECT expanded_comment, unnest(list) AS term, generate_subscripts(list, 1) AS pos
          FROM (SELECT *, {SEQUENCE_WORDS} AS list FROM texts))
    JOIN cnn_embeddings USING (term) GROUP BY expanded_comment
), padded AS (
    SELECT expanded_comment, width, list_concat(
        [padding::DOUBLE[] FOR i IN range(least(width, 100 - coalesce(len(vectors), 0)))], vectors
    ) AS vectors
    FROM texts LEFT JOIN embedded USING (expanded_comment),
         (SELECT DISTINCT width FROM cnn_filters),
         (SELECT embedding AS padding FROM cnn_embeddings WHERE term = '')
), windows AS (
    SELECT expanded_comment, width,
           unnest([flatten(vectors[i - width + 1:i]) FOR i IN range(width, len(vectors) + 1)]) span
    FROM padded
), rated AS (
    SELECT expanded_comment, round_even(least(5, greatest(1, sum(response))), 0)::BIGINT
               AS predicted_sentiment_score
    FROM (SELECT expanded_comment,
                 out_weight * greatest(0, max(list_dot_product(span, kernel::DOUBLE[]) + bias))
                     AS response
          FROM windows JOIN cnn_filters USING (width)
          GROUP BY expanded_comment, filter_name, out_weight)
    GROUP BY expanded_comment
)"""


def current_rankings(predicate: str) -> str:
    """Build the rankings SQL over each id's latest export row among those matching ``predicate``."""
    return f"""WITH current_versions AS MATERIALIZED (
        WITH {SCREENED}
        SELECT * EXCLUDE (row_no) FROM raw WHERE row_no IN (
            SELECT row_no FROM typed WHERE row_no IN (SELECT row_no FROM raw WHERE {predicate})
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST},
                query_resolved DESC NULLS LAST, team_manager DESC NULLS LAST,
                department DESC NULLS LAST, call_type DESC NULLS LAST,
                interaction_type DESC NULLS LAST, call_response DESC NULLS LAST) = 1)
    ) FROM (
        WITH raw_feedback AS (FROM current_versions), {PREPARED}, {_RATED},
        scored_feedback AS (FROM prepared JOIN rated USING (expanded_comment))
        FROM ({ENTITY_RANKINGS})
    )"""


STREAM_CURRENT_RANKINGS = current_rankings("true")
