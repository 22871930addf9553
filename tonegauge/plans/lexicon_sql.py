"""DuckDB SQL equivalents of the queries in ``plans.lexicon``."""

from __future__ import annotations

from tonegauge.plans.common_sql import (
    TRAINING,
    box_plot,
    histogram,
    lexicon_rated,
    pearson,
)

_RATED = f"""{TRAINING},
rated AS (
    SELECT * FROM training JOIN {lexicon_rated("training", "expanded_comment")} USING (row_no)
),
gaps AS (
    SELECT *, 'abs_' || score_pair AS gap_name, abs(a::BIGINT - b) AS gap FROM (
        SELECT 'is_cs' AS score_pair, sentiment_score AS a, survey_score AS b FROM rated
        UNION ALL SELECT 'ns_cs', rating, survey_score FROM rated
        UNION ALL SELECT 'ns_is', rating, sentiment_score FROM rated)
),
scores AS (
    SELECT 'survey_score' AS score_name, survey_score AS score FROM rated
    UNION ALL SELECT 'sentiment_score', sentiment_score FROM rated
    UNION ALL SELECT 'new_sentiment_score', rating FROM rated
)"""

LEXICON_RATINGS = f"WITH {_RATED} SELECT id, hits, polarity, rating FROM rated"

LEXICON_BASELINE_COMPARISON = f"""WITH {_RATED}
SELECT score_pair, count(*) AS responses, avg(a) AS mean_first, avg(b) AS mean_second,
       avg(gap) AS mean_gap, stddev_samp(gap) AS stddev_gap, min(gap) AS min_gap,
       max(gap) AS max_gap, count(*) FILTER (a = b) AS equal_responses,
       {pearson("a", "b")} AS correlation
FROM gaps GROUP BY score_pair"""

NEGATION_RATING_SHIFTS = f"""WITH {_RATED}
SELECT rated.rating AS reduced_rating, whole.rating AS full_text_rating, count(*) AS responses,
       avg(survey_score) AS mean_survey_score
FROM rated JOIN {lexicon_rated("training", "comment")} whole USING (row_no) GROUP BY ALL"""

LEXICON_SCORE_MEANS = f"""WITH {_RATED}
SELECT score_name, avg(score) AS mean_score FROM scores GROUP BY score_name"""

LEXICON_GAP_COUNTS = f"""WITH {_RATED}
SELECT gap_name, gap, count(*) AS responses FROM gaps GROUP BY ALL"""

LEXICON_GAP_HISTOGRAMS = f"WITH {_RATED} {histogram('gaps')}"

LEXICON_BOX_STATS = f"WITH {_RATED} {box_plot('scores')}"

LEXICON_PAIR_COUNTS = f"""WITH {_RATED}
SELECT id, survey_score, sentiment_score, rating AS new_sentiment_score,
       count(*) OVER (PARTITION BY sentiment_score, survey_score) AS count_is_cs,
       count(*) OVER (PARTITION BY rating, survey_score) AS count_ns_cs,
       count(*) OVER (PARTITION BY rating, sentiment_score) AS count_ns_is
FROM rated"""
