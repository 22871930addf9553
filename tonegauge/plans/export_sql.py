"""DuckDB SQL reference implementations of the ``plans.export`` queries."""

from __future__ import annotations

from tonegauge.functions.text import TEXT_REPLACEMENTS
from tonegauge.operators.cleaning import REQUIRED_COLUMNS
from tonegauge.operators.preparation import PASSTHROUGH_COLUMNS
from tonegauge.plans.common_sql import lexicon_rated, lower, pieces, stop_list
from tonegauge.sources.schemas import RAW_FEEDBACK

_WHITE_SPACE = r"[\x09-\x0D\x1C-\x20]"
_NOT_ALPHANUMERIC = r"[^\pL\pN]"


def _trimmed(column: str) -> str:
    return rf"regexp_replace({column}, '^[\x09-\x0D ]+|[\x09-\x0D ]+$', '', 'g')"


def _strict_cast(column: str, pattern: str, data_type: str) -> str:
    text = _trimmed(column)
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {data_type}) END"


def _parse_integer(column: str) -> str:
    return f"{_strict_cast(column, '[-+]?[0-9]+', 'INT')} AS {column}"


def _parse_boolean(column: str) -> str:
    text = f"lower({_trimmed(column)})"
    return f"""CASE WHEN {text} IN ('t', 'true', 'y', 'yes', '1') THEN true
        WHEN {text} IN ('f', 'false', 'n', 'no', '0') THEN false END AS {column}"""


def _parse_timestamp(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    value = _strict_cast(column, pattern, "TIMESTAMP")
    return f"CASE WHEN {_trimmed(column)} NOT LIKE '0000%' THEN {value} END AS {column}"


def _normalized(text: str) -> str:
    for rule in TEXT_REPLACEMENTS:
        old, new = (part.replace("'", "''") for part in rule)
        text = f"replace({text}, '{old}', '{new}')"
    return text


_TYPED_COLUMNS = ", ".join(
    [
        *map(
            _parse_timestamp,
            ("created", "updated", "agent_start_date", "agent_leave_date"),
        ),
        *map(_parse_integer, ("survey_score", "sentiment_score", "csat_score_2")),
        *map(_parse_integer, ("query_resolved_2", "inquarter")),
        *map(_parse_boolean, ("query_resolved", "is_fca_auditable")),
        "coalesce(appealed = 'Dispute', false) AS appealed",
    ]
)
_FIRST_MISSING = " ".join(
    f"WHEN {name} IS NULL THEN '{name}'" for name in REQUIRED_COLUMNS
)

# CTEs for the numbered, cast and validated export rows and the deduplicated abbreviation table.
SCREENED = rf"""raw AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM raw_feedback),
typed AS (SELECT * REPLACE ({_TYPED_COLUMNS}) FROM raw),
screened AS (
    SELECT *, CASE WHEN missing_column IS NOT NULL THEN 'incomplete'
                   WHEN sentiment_score = 0 THEN 'zero_score'
                   WHEN regexp_matches(normalized, '[^\x00-\x7F£]') THEN 'charset'
                   ELSE 'kept' END AS status
    FROM (SELECT *, CASE {_FIRST_MISSING} END AS missing_column,
                 {_normalized("comment")} AS normalized FROM typed)
),
dictionary AS (
    SELECT word, max(meaning) AS meaning, count(DISTINCT meaning) AS distinct_meanings
    FROM (SELECT {lower("word")} AS word, {lower("meaning")} AS meaning FROM abbreviations)
    WHERE word IS NOT NULL AND meaning IS NOT NULL GROUP BY word
)"""


def _map_tokens(
    source: str,
    text: str,
    separators: str,
    token_expr: str,
    count_expr: str,
    clauses: str,
) -> str:
    """Build a subquery that maps each token of ``text`` to ``token_expr`` and concatenates them."""
    return f"""(
        WITH tokens AS (
            SELECT row_no, unnest(list) AS piece, generate_subscripts(list, 1) AS pos
            FROM (SELECT row_no, {pieces(text, separators)} AS list FROM {source})
        ), joined AS (
            SELECT row_no, string_agg({token_expr}, ' ' ORDER BY pos) AS words, count({count_expr}) AS n
            FROM tokens {clauses} GROUP BY row_no
        )
        SELECT row_no, CASE WHEN {text} IS NOT NULL THEN coalesce(words, '') END AS rewritten,
               CASE WHEN {text} IS NOT NULL THEN coalesce(n, 0)::INT END AS counted
        FROM {source} LEFT JOIN joined USING (row_no)
    )"""


def _expanded(source: str, text: str) -> str:
    lookup_join = "LEFT JOIN dictionary ON word = piece"
    return _map_tokens(
        source, text, _WHITE_SPACE, "coalesce(meaning, piece)", "meaning", lookup_join
    )


def _lemmatized(source: str, text: str) -> str:
    lookup_join = rf"""LEFT JOIN lemmas ON token = piece
        WHERE regexp_full_match(piece, '\pL+') AND piece NOT IN {stop_list("prepare")}"""
    return _map_tokens(
        source, text, _NOT_ALPHANUMERIC, "coalesce(lemma, piece)", "piece", lookup_join
    )


# CTEs for the prepared table, retaining the export's row numbers.
PREPARED = f"""{SCREENED},
kept AS (SELECT * REPLACE (normalized AS comment) FROM screened WHERE status = 'kept'),
expanded AS (SELECT row_no, rewritten AS expansion FROM {_expanded("kept", "comment")}),
reduced AS (
    SELECT row_no, rewritten AS expanded_comment FROM {_lemmatized("expanded", "expansion")}
),
prepared AS (
    SELECT row_no, {", ".join(PASSTHROUGH_COLUMNS)}, expanded_comment,
           string_split(comment, ' ') AS original_words,
           string_split(expansion, ' ') AS expanded_words,
           list_filter(expanded_words, lambda w, i:
               list_position(expanded_words, w) = i AND NOT list_contains(original_words, w))
               AS expanded_abbreviations,
           rating AS new_sentiment_score,
           abs(sentiment_score::BIGINT - survey_score) AS score_difference_is_cs,
           abs(rating::BIGINT - survey_score) AS score_difference_ns_cs,
           abs(rating::BIGINT - sentiment_score) AS score_difference_ns_is
    FROM kept JOIN expanded USING (row_no) JOIN reduced USING (row_no)
    JOIN {lexicon_rated("reduced", "expanded_comment")} USING (row_no)
)"""

PREPARE_FEEDBACK = f"WITH {PREPARED} SELECT * EXCLUDE (row_no) FROM prepared"

WORST_AGENTS_BY_LEXICON = f"""WITH {PREPARED}
SELECT (row_number() OVER (ORDER BY avg(new_sentiment_score), agent_username))::INT AS place,
       agent_username, count(*) AS responses, avg(new_sentiment_score) AS mean_score,
       stddev_samp(new_sentiment_score) AS stddev_score
FROM prepared GROUP BY agent_username QUALIFY place <= 10"""

TYPED_FEEDBACK = f"WITH {SCREENED} SELECT {', '.join(RAW_FEEDBACK.names)} FROM typed"

SCREEN_FEEDBACK = f"WITH {SCREENED} SELECT id, status, missing_column FROM screened"

NORMALIZE_COMMENTS = f"""WITH {SCREENED}
SELECT id, normalized AS normalized_comment, normalized <> comment AS changed FROM screened"""

AUDIT_RAW_EXPORT = f"""WITH {SCREENED}
SELECT entity_kind, entity, count(*) AS raw_rows,
       count(*) FILTER (status = 'incomplete') AS incomplete_rows,
       count(*) FILTER (status = 'zero_score') AS zero_score_rows,
       count(*) FILTER (status = 'charset') AS charset_rows,
       count(*) FILTER (status = 'kept') AS kept_rows,
       avg(survey_score) FILTER (status = 'kept') AS mean_kept_score,
       avg(survey_score) FILTER (status <> 'kept') AS mean_rejected_score
FROM (SELECT status, survey_score,
             unnest(['agent', 'manager', 'department', 'call_type']) AS entity_kind,
             unnest([agent_username, team_manager, department, {lower("call_type")}]) AS entity
      FROM screened)
WHERE entity IS NOT NULL GROUP BY entity_kind, entity"""

PREPARATION_FUNNEL = f"""WITH {PREPARED}
SELECT count(*) AS raw_rows,
       count(*) FILTER (status = 'incomplete') AS incomplete_rows,
       raw_rows - incomplete_rows AS complete_rows,
       count(*) FILTER (status = 'zero_score') AS zero_score_rows,
       complete_rows - zero_score_rows AS nonzero_rows,
       count(*) FILTER (status = 'charset') AS charset_rows,
       count(*) FILTER (status = 'kept') AS kept_rows,
       (SELECT count(*) FROM prepared WHERE len(expanded_abbreviations) > 0) AS expanded_rows
FROM screened"""

TABLE_SHAPES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS total_rows,
               (SELECT count(*)::INT FROM (DESCRIBE {name})) AS total_columns
        FROM {name}"""
    for name in ("raw_feedback", "training_feedback", "scored_feedback")
)

MISSING_VALUE_PROFILE = f"WITH {SCREENED} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows,
               {len(RAW_FEEDBACK)} AS total_columns,
               count(*) - count(r.{name}) AS null_rows,
               count(r.{name}) FILTER (s.{name} IS NULL) AS unreadable_rows,
               count(*) FILTER (s.{name} IS NULL AND status <> 'incomplete') AS nulls_after_filter
        FROM raw r JOIN screened s USING (row_no)""" for name in RAW_FEEDBACK.names
)

ZERO_SCORE_COMMENTS = f"""WITH {SCREENED}
SELECT comment, count(*) FILTER (status = 'zero_score') AS zero_score_rows, count(*) AS all_rows
FROM screened WHERE status <> 'incomplete' GROUP BY comment HAVING zero_score_rows > 0"""

CHARSET_FLAGGED_COMMENTS = rf"""WITH {SCREENED}
SELECT id, normalized AS comment, regexp_extract(normalized, '[^\x00-\x7F£]+') AS foreign_run,
       regexp_extract(normalized, '[^\x00-\x7F]') AS first_non_ascii
FROM screened WHERE status = 'charset'"""

CHARSET_BIAS_CHECK = f"""WITH {SCREENED}
SELECT count(*) AS all_rows, avg(sentiment_score) AS mean_all,
       count(*) FILTER (status = 'charset') AS flagged_rows,
       avg(sentiment_score) FILTER (status = 'charset') AS mean_flagged
FROM screened WHERE status IN ('kept', 'charset')"""

FOREIGN_CHAR_COUNTS = rf"""WITH {SCREENED},
runs AS (
    SELECT unnest(list) AS run, generate_subscripts(list, 1) AS run_no
    FROM (SELECT regexp_extract_all(normalized, '[^\x00-\x7F]+') AS list
          FROM screened WHERE status = 'charset')
)
SELECT symbol, count(*) FILTER (run_no = 1) AS first_run_count, count(*) AS total_count,
       (row_number() OVER (ORDER BY first_run_count DESC, unicode(symbol)))::INT AS place
FROM (SELECT run_no, unnest(regexp_extract_all(run, '.')) AS symbol FROM runs) GROUP BY symbol"""

EXPAND_ABBREVIATIONS = f"""WITH {SCREENED}
SELECT id, rewritten AS expanded_comment, counted AS replaced_tokens
FROM raw JOIN {_expanded("raw", "comment")} USING (row_no)"""

EXPANSION_AUDIT = f"""WITH {SCREENED},
expanded AS (
    SELECT *, {pieces("rewritten", _WHITE_SPACE)} AS list FROM {_expanded("raw", "comment")}
), added AS (
    SELECT row_no, word, min(pos) AS pos
    FROM (SELECT row_no, unnest(list) AS word, generate_subscripts(list, 1) AS pos FROM expanded)
    ANTI JOIN (SELECT row_no, unnest({pieces("comment", _WHITE_SPACE)}) AS word FROM raw)
        USING (row_no, word)
    GROUP BY ALL
)
SELECT id, comment, rewritten AS expanded_comment, new_words, new_word_count
FROM raw JOIN expanded USING (row_no) JOIN (
    SELECT row_no, string_agg(word, ' ' ORDER BY pos) AS new_words, count(*)::INT AS new_word_count
    FROM added GROUP BY row_no) USING (row_no)"""

ABBREVIATION_USAGE = f"""WITH {SCREENED}
SELECT word, meaning, distinct_meanings, count(row_no) AS occurrences,
       count(DISTINCT row_no) AS responses
FROM dictionary
LEFT JOIN (SELECT row_no, unnest({pieces("comment", _WHITE_SPACE)}) AS word FROM raw) USING (word)
GROUP BY ALL"""

LEMMATIZE_COMMENTS = f"""WITH {SCREENED}
SELECT id, rewritten AS lemmatized_comment, counted AS kept_tokens
FROM raw JOIN {_lemmatized("raw", "comment")} USING (row_no)"""
