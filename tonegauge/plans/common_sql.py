"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations


def lower(text: str) -> str:
    """Build SQL for full Unicode lowercasing; DuckDB mishandles dotted capital I and final sigma."""
    dotted_i_replaced = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_replaced}, '([\p{{Lu}}\p{{Ll}}])Σ($|\PL)', '\1ς\2', 'g'))"


def pieces(text: str, separators: str) -> str:
    """Build SQL that splits lowercased text into non-empty tokens on the ``separators`` regex."""
    return f"list_filter(regexp_split_to_array({lower(text)}, '{separators}'), lambda p: p <> '')"


def stop_list(name: str) -> str:
    """Build a subquery that selects the words in the named stop word list."""
    return f"(SELECT word FROM stop_words WHERE list_name = '{name}')"


def lexicon_rated(source: str, text: str) -> str:
    """Build a subquery with ``hits``, ``polarity`` and ``rating`` per ``row_no`` of ``source``."""
    tokens = pieces(text, r"[^\pL\pN]")
    return f"""(
        WITH words AS (
            SELECT row_no, unnest(list) AS word, generate_subscripts(list, 1) AS pos
            FROM (SELECT row_no, {tokens} AS list FROM {source})
        ), context AS (
            SELECT row_no, polarity,
                   lag(intensity) OVER w AS boost,
                   lag(word, 1, '') OVER w IN ('no', 'not', 'never') AS negation_before,
                   lag(word, 2, '') OVER w IN ('no', 'not', 'never') AS negation_two_before
            FROM words LEFT JOIN polarity_lexicon ON term = word
            WINDOW w AS (PARTITION BY row_no ORDER BY pos)
        ), totals AS (
            SELECT row_no, count(*) AS hits, sum(
                least(10000, greatest(-10000, polarity::BIGINT * coalesce(boost, 100)))
                * if(negation_before OR (boost IS NOT NULL AND negation_two_before), -1, 2)
            ) AS total
            FROM context WHERE polarity IS NOT NULL GROUP BY row_no
        )
        SELECT row_no, coalesce(hits, 0)::INT AS hits,
               coalesce(total / (hits * 20000), 0)::DOUBLE AS polarity,
               coalesce((total + hits * 20000) // (hits * 10000) + 1, 3)::INT AS rating
        FROM {source} LEFT JOIN totals USING (row_no)
    )"""


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that is null if either input is constant."""
    return f"""CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1
        THEN if(abs(corr({x}, {y})) <= 1e-12, 0, corr({x}, {y})) END"""


def histogram(source: str) -> str:
    """Build a histogram of ``gap`` per ``gap_name``: 5 equal-width bins if absolute, else 10."""
    return f"""
        SELECT gap_name, bin::INT AS bin,
               low + (high - low) * (bin - 1) / bins AS bin_low,
               low + (high - low) * bin / bins AS bin_high,
               (SELECT count(*) FROM {source} g WHERE g.gap_name = b.gap_name
                  AND (gap - low) * bins >= (high - low) * (bin - 1)
                  AND ((gap - low) * bins < (high - low) * bin OR bin = bins)) AS responses
        FROM (
            SELECT *, unnest(generate_series(1, bins)) AS bin FROM (
                SELECT gap_name, min(gap) AS low, max(gap) AS high,
                       if(min(gap) = max(gap), 1, if(gap_name LIKE 'abs%', 5, 10)) AS bins
                FROM {source} GROUP BY gap_name)) b"""


def box_plot(source: str) -> str:
    """Build a query for the box plot statistics of ``score`` per ``score_name``."""
    return f"""
        SELECT score_name, count(*) AS responses, q1, median, q3,
               least(q1, min(score) FILTER (score >= q1 - reach)) AS whisker_low,
               greatest(q3, max(score) FILTER (score <= q3 + reach)) AS whisker_high,
               count(*) FILTER (score < q1 - reach OR score > q3 + reach) AS outliers
        FROM {source} JOIN (
            SELECT score_name, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.75) AS q3,
                   quantile_cont(score, 0.5) AS median, 1.5 * (q3 - q1) AS reach
            FROM {source} GROUP BY score_name) USING (score_name)
        GROUP BY score_name, q1, median, q3"""


# Prepared responses with a row number and a train/validation/test split.
TRAINING = """training AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
           (('0x' || md5('42:' || id)[:8])::BIGINT % 100)::INT AS bucket,
           CASE WHEN bucket < 20 THEN 'test' WHEN bucket < 36 THEN 'validation' ELSE 'train' END
               AS split
    FROM training_feedback
)"""

# One row per scored response and associated entity.
MEMBERSHIPS = f"""memberships AS (
    SELECT 'agent' AS entity_kind, agent_username AS entity, * FROM scored_feedback
    UNION ALL SELECT 'manager', team_manager, * FROM scored_feedback
    UNION ALL SELECT 'department', department, * FROM scored_feedback
    UNION ALL SELECT 'call_type', {lower("call_type")}, * FROM scored_feedback
)"""

# Scored responses whose survey score and predicted sentiment differ by 3 or 4 points.
CONTRADICTIONS = """contradictions AS (
    SELECT *, survey_score - predicted_sentiment_score AS gap,
           if(gap < 0, 'rating_harsher', 'rating_kinder') AS gap_group
    FROM scored_feedback WHERE abs(survey_score - predicted_sentiment_score) IN (3, 4)
)"""
