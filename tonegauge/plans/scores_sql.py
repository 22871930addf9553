"""DuckDB SQL equivalents of the queries in ``plans.scores``."""

from __future__ import annotations

from itertools import product

from tonegauge.plans.common_sql import CONTRADICTIONS, box_plot, histogram, pearson

_SCORE_NAMES = ("survey_score", "sentiment_score", "predicted_sentiment_score")

SCORES_LONG = " UNION ALL ".join(
    f"SELECT id, '{name}' AS score_name, {name} AS score FROM scored_feedback"
    for name in _SCORE_NAMES
)

_GAPS = """named AS (
    SELECT survey_score AS cs, sentiment_score AS supplied, predicted_sentiment_score AS ps
    FROM scored_feedback
), gaps AS (
    SELECT 'cs_ps' AS gap_name, cs - ps AS gap FROM named
    UNION ALL SELECT 'is_ps', supplied - ps FROM named
    UNION ALL SELECT 'abs_is_cs', abs(supplied - cs) FROM named
    UNION ALL SELECT 'abs_ps_cs', abs(ps - cs) FROM named
    UNION ALL SELECT 'abs_ps_is', abs(ps - supplied) FROM named
)"""

_LABELLED = """labelled AS (
    SELECT least(5, greatest(1, survey_score))::INT AS truth,
           predicted_sentiment_score::INT AS guess
    FROM scored_feedback
), ratings AS (SELECT truth AS rating FROM labelled UNION SELECT guess FROM labelled)"""

SCORE_MEAN_STD = f"""
SELECT score_name, count(*) AS responses,
       round_even(sum(score) * 10000 / count(*), 0) / 10000 AS mean_score,
       round_even(round(stddev_samp(score) * 10000, 8), 0) / 10000 AS stddev_score
FROM ({SCORES_LONG}) GROUP BY score_name"""

ABSOLUTE_GAP_SUMMARY = f"""WITH {_GAPS}
SELECT gap_name, count(*) AS responses, avg(gap) AS mean_gap, stddev_samp(gap) AS stddev_gap,
       min(gap) AS min_gap, max(gap) AS max_gap
FROM gaps WHERE gap_name LIKE 'abs%' GROUP BY gap_name"""

SIGNED_GAP_QUARTILES = f"""WITH {_GAPS}
SELECT gap_name, count(*) AS responses, avg(gap) AS mean_gap, stddev_samp(gap) AS stddev_gap,
       min(gap) AS min_gap, quantile_cont(gap, 0.25) AS q1, quantile_cont(gap, 0.5) AS median,
       quantile_cont(gap, 0.75) AS q3, max(gap) AS max_gap
FROM gaps WHERE gap_name NOT LIKE 'abs%' GROUP BY gap_name"""

GAP_SHARES = f"""WITH {_GAPS}
SELECT gap_name, gap, responses, ((responses * 20000 + total) // (2 * total)) / 100 AS percentage
FROM (SELECT gap_name, gap, count(*) AS responses, (SELECT count(*) FROM named) AS total
      FROM gaps GROUP BY gap_name, gap)"""

SCORE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{col_a}' AS score_a, '{col_b}' AS score_b, count(*) AS responses,
               {pearson(col_a, col_b)} AS correlation
        FROM scored_feedback WHERE isfinite({col_a}::DOUBLE) AND isfinite({col_b}::DOUBLE)"""
    for col_a, col_b in product(
        (*_SCORE_NAMES, "gbt_predicted_sentiment_score"), repeat=2
    )
)

GAP_HISTOGRAMS = f"WITH {_GAPS} {histogram('gaps')}"

GAP_DENSITY = f"""WITH {_GAPS},
grid AS (
    SELECT gap_name, h, point_no, low + (high - low) * point_no / 199 AS x FROM (
        SELECT gap_name, min(gap) AS low, max(gap) AS high, unnest(range(200))::INT AS point_no,
               stddev_samp(gap) * pow(count(*), -0.2) AS h
        FROM gaps WHERE gap_name NOT LIKE 'abs%' GROUP BY gap_name HAVING low < high)
), curve AS (
    SELECT gap_name, point_no, x, avg(exp(-pow((x - gap) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS y
    FROM grid JOIN gaps USING (gap_name) GROUP BY ALL
)
SELECT gap_name, point_no, x, if(y < 1e-200, 0, y) AS density FROM curve"""

SCORE_BOX_STATS = f"WITH scores AS ({SCORES_LONG}) {box_plot('scores')}"

SCORE_PAIR_COUNTS = """
SELECT id, survey_score, sentiment_score, predicted_sentiment_score,
       count(*) OVER (PARTITION BY sentiment_score, survey_score) AS count_is_cs,
       count(*) OVER (PARTITION BY predicted_sentiment_score, survey_score) AS count_ps_cs,
       count(*) OVER (PARTITION BY predicted_sentiment_score, sentiment_score) AS count_ps_is
FROM scored_feedback"""

DISCREPANCY_RESPONSES = f"""WITH {CONTRADICTIONS}
SELECT gap_group, id, survey_score, predicted_sentiment_score, gap, department, agent_username,
       comment, expanded_comment
FROM contradictions"""

DISCREPANCY_EXAMPLES = f"""
SELECT gap_group, (row_number() OVER (PARTITION BY gap_group ORDER BY id, survey_score,
           predicted_sentiment_score, department, agent_username, comment, expanded_comment))::INT
           AS place,
       * EXCLUDE (gap_group)
FROM ({DISCREPANCY_RESPONSES}) QUALIFY place <= 10"""

PREDICTIONS_TO_RATINGS = """
SELECT id, CASE WHEN isfinite(p) THEN p END AS prediction,
       CASE WHEN isfinite(p) THEN round_even(least(5, greatest(1, p)), 0)::INT END AS rating
FROM (SELECT id, gbt_predicted_sentiment_score AS p FROM scored_feedback)"""

REGRESSION_METRICS = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, count(*) AS responses, avg(miss * miss) AS mse,
               sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
        FROM (SELECT {prediction}::DOUBLE - survey_score AS miss FROM scored_feedback)
        WHERE isfinite(miss)"""
    for model, prediction in (
        ("gbt", "gbt_predicted_sentiment_score"),
        ("cnn", "predicted_sentiment_score"),
        ("constant", "(SELECT avg(survey_score) FROM scored_feedback)"),
    )
)

CLASSIFICATION_METRICS = f"""WITH {_LABELLED},
counts AS (
    SELECT (SELECT count(*) FROM labelled WHERE truth = rating) AS support,
           (SELECT count(*) FROM labelled WHERE guess = rating) AS guessed,
           (SELECT count(*) FROM labelled WHERE truth = rating AND guess = rating) AS correct
    FROM ratings
), rates AS (
    SELECT *, if(guessed = 0, 0, correct / guessed) AS p, if(support = 0, 0, correct / support) AS r
    FROM counts
)
SELECT sum(support)::BIGINT AS responses, sum(correct) / responses AS accuracy,
       sum(support * p) / responses AS weighted_precision,
       sum(support * r) / responses AS weighted_recall,
       sum(support * if(p + r = 0, 0, 2 * p * r / (p + r))) / responses AS weighted_f1
FROM rates"""

CONFUSION_COUNTS = f"""WITH {_LABELLED}
SELECT *, (SELECT count(*) FROM labelled WHERE truth = true_label AND guess = predicted_label)
           AS responses
FROM (SELECT rating AS true_label, unnest((SELECT list(rating) FROM ratings)) AS predicted_label
      FROM ratings)"""
