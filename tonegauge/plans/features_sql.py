"""DuckDB SQL reference implementations of the ``plans.features`` queries that SQL can express."""

from __future__ import annotations

from tonegauge.plans.common_sql import TRAINING, pieces, stop_list
from tonegauge.plans.export_sql import PREPARED

# A prepared comment, tokenized for the neural network.
SEQUENCE_WORDS = pieces(
    "expanded_comment", r'[ \t\n!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]'
)

_BASELINE_WORDS = pieces("expanded_comment", r"[\x09-\x0D ]")

_ENCODED = f"""{TRAINING},
words AS (
    SELECT row_no, split, unnest(list) AS term, generate_subscripts(list, 1) AS pos
    FROM (SELECT row_no, split, {SEQUENCE_WORDS} AS list FROM training)
), vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS term_id,
           count(*) AS occurrences
    FROM words WHERE split <> 'test' GROUP BY term QUALIFY term_id < 20000
), encoded AS (
    SELECT training.*, coalesce(n, 0) AS total, coalesce(found, []) AS ids
    FROM training LEFT JOIN (
        SELECT row_no, count(*) AS n, list(term_id ORDER BY pos) FILTER (term_id > 0) AS found
        FROM words LEFT JOIN vocabulary USING (term) GROUP BY row_no) USING (row_no)
)"""

_PADDED = (
    "list_transform(range(len(ids) - 99, len(ids) + 1), lambda i: if(i > 0, ids[i], 0))"
)

ASSIGN_SPLIT = f"WITH {TRAINING} SELECT id, survey_score, bucket, split FROM training"

FIT_VOCABULARY = f"WITH {_ENCODED} SELECT * FROM vocabulary"

ENCODE_SEQUENCES = f"""WITH {_ENCODED}
SELECT id, split, survey_score, len(ids)::INT AS known_words, {_PADDED} AS term_ids FROM encoded"""

CATALOG_STAGE_HANDOFF = f"""WITH {PREPARED}, training_feedback AS (
    SELECT * EXCLUDE (row_no) FROM prepared
), {_ENCODED}
SELECT id, expanded_comment, survey_score, sentiment_score, split, {_PADDED} AS term_ids
FROM encoded"""

VOCABULARY_COVERAGE = f"""WITH {_ENCODED}
SELECT split, count(*) AS responses, sum(total)::BIGINT AS total_words,
       sum(total - len(ids))::BIGINT AS unknown_words,
       unknown_words / nullif(total_words, 0) AS unknown_share,
       count(*) FILTER (len(ids) = 0) AS empty_responses,
       count(*) FILTER (len(ids) > 100) AS truncated_responses,
       sum(len(ids[101:]))::BIGINT AS truncated_words
FROM encoded GROUP BY split"""

BASELINE_TOKENS = f"""WITH worded AS (
    SELECT id, {_BASELINE_WORDS} AS words,
           (SELECT coalesce(list(word), []) FROM {stop_list("baseline")}) AS stops
    FROM training_feedback
)
SELECT id, coalesce(array_to_string(kept, ' '), '') AS tokens, len(kept)::INT AS token_count
FROM (SELECT id, list_filter(words, lambda w: NOT list_contains(stops, w)) AS kept FROM worded)"""
