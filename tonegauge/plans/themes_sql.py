"""DuckDB SQL equivalents of the queries in ``plans.themes``."""

from __future__ import annotations

from tonegauge.plans.common_sql import CONTRADICTIONS, MEMBERSHIPS, pieces, stop_list

_WORDS = pieces("expanded_comment", r"[^\pL\pN_]")
_TERMS = f"list_filter({_WORDS}, lambda w: length(w) > 1)"
_PHRASE_WORDS = pieces("expanded_comment", r"[^\pL\pN_'']")


def _top_terms_per_group(
    counts_table: str, group_cols: str, term_col: str, k: int
) -> str:
    return f"""
        SELECT *, (row_number() OVER (PARTITION BY {group_cols} ORDER BY occurrences DESC, {term_col}))::INT
                   AS place,
               occurrences / max(occurrences) OVER (PARTITION BY {group_cols}) AS weight
        FROM {counts_table} QUALIFY place <= {k}"""


def _normalize_plurals(forms_table: str) -> str:
    return f"""(
        SELECT a.gap, a.form, coalesce(b.form, a.form) AS standard, a.n
        FROM {forms_table} a LEFT JOIN {forms_table} b
          ON a.gap = b.gap AND a.form = b.form || 's' AND b.form NOT LIKE '%s')"""


def _log_likelihood(k: str, n: str) -> str:
    rate = f"({k}) / ({n})"
    return f"""(({k}) * ln(greatest({rate}, 1e-10))
        + (({n}) - ({k})) * ln(greatest(1 - {rate}, 1e-10)))"""


TOP_TERMS_BY_SENTIMENT = f"""WITH counts AS (
    SELECT segment, term, count(*) AS occurrences FROM (
        SELECT if(predicted_sentiment_score < 3, 'negative', 'positive') AS segment,
               unnest({_TERMS}) AS term
        FROM scored_feedback WHERE predicted_sentiment_score <> 3)
    WHERE term NOT IN {stop_list("terms")} GROUP BY ALL
) {_top_terms_per_group("counts", "segment", "term", 20)}"""

GAP_NGRAM_COUNTS = f"""WITH {CONTRADICTIONS},
sized AS (SELECT gap_group, {_TERMS} AS words, unnest([1, 2, 3]) AS n FROM contradictions)
SELECT gap_group, n, array_to_string(words[i : i + n - 1], ' ') AS ngram, count(*) AS occurrences
FROM (SELECT *, unnest(generate_series(1, len(words) - n + 1)) AS i FROM sized) GROUP BY ALL"""

GAP_NGRAM_WEIGHTS = _top_terms_per_group(
    f"({GAP_NGRAM_COUNTS})", "gap_group, n", "ngram", 200
)

_COLLOCATIONS = rf"""{CONTRADICTIONS},
worded AS (
    SELECT gap, list_filter(
        list_transform({_PHRASE_WORDS}, lambda w: regexp_replace(ltrim(w, ''''), '''s$', '')),
        lambda w: NOT regexp_full_match(w, '\pN*')) AS words
    FROM contradictions
), neighbours AS (
    SELECT gap, words[i] AS word, words[i + 1] AS following
    FROM (SELECT *, generate_subscripts(words, 1) AS i FROM worded)
    WHERE words[i] NOT IN {stop_list("cloud")}
), word_forms AS (SELECT gap, word AS form, count(*) AS n FROM neighbours GROUP BY ALL),
pair_forms AS (
    SELECT gap, word || ' ' || following AS form, count(*) AS n FROM neighbours
    WHERE following IS NOT NULL AND following NOT IN {stop_list("cloud")} GROUP BY ALL
), word_counts AS (
    SELECT *, sum(n) OVER (PARTITION BY gap, standard) AS merged,
           sum(n) OVER (PARTITION BY gap) AS total
    FROM {_normalize_plurals("word_forms")}
), pairs AS (
    SELECT p.gap, phrase, k, x.standard AS first_word, y.standard AS second_word,
           x.merged AS a, y.merged AS b, x.total
    FROM (SELECT gap, standard AS phrase, sum(n)::BIGINT AS k
          FROM {_normalize_plurals("pair_forms")} GROUP BY ALL) p
    JOIN word_counts x ON x.gap = p.gap AND x.form = split_part(phrase, ' ', 1)
    JOIN word_counts y ON y.gap = p.gap AND y.form = split_part(phrase, ' ', 2)
), collocations AS (
    SELECT *, 2 * ({_log_likelihood("k", "a")} + {_log_likelihood("b - k", "total - a")}
                   - {_log_likelihood("b", "total")}) AS score
    FROM pairs WHERE a <> total AND b <> total AND score > 30
)"""

GAP_COLLOCATIONS = f"""WITH {_COLLOCATIONS}
SELECT gap::INT AS gap, phrase, k AS occurrences, score FROM collocations"""

GAP_KEY_PHRASES = f"""WITH {_COLLOCATIONS},
counts AS (
    SELECT gap::INT AS gap, term, is_phrase, sum(n)::BIGINT AS occurrences FROM (
        SELECT gap, standard AS term, false AS is_phrase, n FROM word_counts
        UNION ALL SELECT gap, phrase, true, k FROM collocations
        UNION ALL SELECT gap, first_word, false, -k FROM collocations
        UNION ALL SELECT gap, second_word, false, -k FROM collocations)
    GROUP BY ALL HAVING occurrences > 0
) {_top_terms_per_group("counts", "gap", "term", 200)}"""

ENTITY_COMPLAINT_TERMS = f"""WITH {MEMBERSHIPS},
negative AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM memberships WHERE predicted_sentiment_score <= 2
), counts AS (
    SELECT entity_kind, entity, term, count(*) AS occurrences, count(DISTINCT row_no) AS responses
    FROM (SELECT entity_kind, entity, row_no, unnest({_TERMS}) AS term FROM negative)
    WHERE term NOT IN {stop_list("terms")} GROUP BY ALL
)
SELECT * EXCLUDE (weight) FROM ({_top_terms_per_group("counts", "entity_kind, entity", "term", 20)})"""
