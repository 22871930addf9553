"""Queries that prepare the raw export and audit each preparation step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonegauge.columns import LEXICON_SCORE_COL, TEXT_COL
from tonegauge.functions.text import normalize_text
from tonegauge.jobs import prepare
from tonegauge.jobs.audit import Audit, write_audit
from tonegauge.jobs.word_tables import WordTables
from tonegauge.operators import cleaning, entities, language, profiling
from tonegauge.operators.cleaning import KEPT, has_status
from tonegauge.sources.inputs import Inputs, Tables
from tonegauge.sources.workspace import new_folder


def prepare_feedback(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Build the prepared table: cast, validate, normalize, expand, lemmatize and score the export.

    Returns one row per valid export row, read back from storage. ``comment`` is the cleaned text
    and ``expanded_comment`` its lemmatized form, which may be empty. The three ``score_difference``
    columns are the pairwise absolute differences between the survey, supplier and lexicon scores.
    """
    return prepare.prepare(
        Inputs.of(spark, data_dir), new_folder(spark, "prepared")
    ).table


def worst_agents_by_lexicon(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the ten agents with the most negative comments, without using a trained model.

    Agents are ranked by the mean lexicon score of their valid responses, with no minimum count.
    """
    inputs = Inputs.of(spark, data_dir)
    valid_rows = cleaning.screen(inputs.read_spread("raw_feedback")).filter(
        has_status(KEPT)
    )
    stats = entities.entity_stats(
        WordTables(inputs).prepare(valid_rows), LEXICON_SCORE_COL, ["agent"]
    )
    return entities.top_entities(stats, 10, ascending=True).select(
        "place", col("entity").alias("agent_username"), *entities.STAT_COLUMNS
    )


def typed_feedback(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Cast the export's integer, boolean and timestamp columns; malformed values become null.

    No rows are dropped. ``appealed`` is true only where the raw value is exactly ``Dispute``.
    """
    return cleaning.cast_columns(_read_raw_feedback(spark, data_dir))


def screen_feedback(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Write valid and rejected rows separately, and return each row's validation status.

    The first matching status applies: ``incomplete`` if a required value is missing or malformed,
    ``zero_score`` if the supplier did not score the row, ``charset`` if the cleaned comment
    contains an unsupported character, and otherwise ``kept``.
    """
    screened = prepare.set_rejects_aside(
        Inputs.of(spark, data_dir), new_folder(spark, "screened")
    )
    return screened.select("id", "status", "missing_column")


def normalize_comments(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Normalize typographic punctuation and the configured accents and symbols in each comment."""
    normalized = normalize_text("comment").alias("normalized_comment")
    return (
        _read_raw_feedback(spark, data_dir)
        .select("id", "comment", normalized)
        .withColumn("changed", col("normalized_comment") != col("comment"))
        .drop("comment")
    )


def audit_raw_export(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Report rejected responses per agent, manager, department and call type.

    Returns one row per entity, as written alongside the seven supporting audit tables. A large gap
    between ``mean_rejected_score`` and ``mean_kept_score`` means filtering biases its metrics.
    """
    return write_audit(Inputs.of(spark, data_dir), new_folder(spark, "audit"))


def preparation_funnel(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Count the rows removed by each preparation filter and the rows remaining.

    Returns a single row. ``expanded_rows`` counts the valid rows in which abbreviation expansion
    changed a word, even if only by lowercasing it.
    """
    return _build_audit(spark, data_dir).preparation_funnel()


def table_shapes(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the row and column counts of the raw, training and scored tables."""
    inputs = Inputs.of(spark, data_dir)
    raw, training, scored = (
        profiling.table_shape(inputs.read(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("raw_feedback", "training_feedback", "scored_feedback")
    )
    return raw.union(training).union(scored)


def missing_value_profile(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Profile the export's shape and the missing and malformed values in each column.

    Returns one row per column. ``nulls_after_filter`` counts the nulls remaining in complete rows.
    """
    return _build_audit(spark, data_dir).missing_value_profile()


def zero_score_comments(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the distinct comments that the supplier left unscored, with their frequencies.

    Only complete rows count, and comments must match exactly. Comparing ``zero_score_rows`` with
    ``all_rows`` shows whether the supplier skips a phrase always or only sometimes.
    """
    return _build_audit(spark, data_dir).zero_score_comments()


def charset_flagged_comments(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the rows rejected by the charset filter, with the offending characters.

    ``comment`` is the cleaned text. Unlike ``foreign_run``, ``first_non_ascii`` may be a pound
    sign.
    """
    return _build_audit(spark, data_dir).charset_flagged_comments()


def charset_bias_check(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Report whether the charset filter biases the mean supplier score."""
    return _build_audit(spark, data_dir).charset_bias_check()


def foreign_char_counts(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Count non-ASCII characters in rejected comments to identify missing replacement rules.

    Returns one row per code point, ranked by its count within each comment's first non-ASCII run.
    """
    return _build_audit(spark, data_dir).foreign_char_counts()


def expand_abbreviations(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Lowercase each comment and expand its abbreviations.

    Only whole whitespace-delimited tokens are replaced, so ``pls,`` is unchanged. Expansion is not
    recursive.
    """
    inputs = Inputs.of(spark, data_dir)
    abbreviations = WordTables(inputs).meanings
    raw = inputs.read_spread("raw_feedback")
    expanded = language.expand_terms(
        raw.select("id", "comment"), "comment", abbreviations, TEXT_COL
    )
    with_counts = language.count_shorthand(
        expanded, "comment", abbreviations, "replaced_tokens"
    )
    return with_counts.drop("comment")


def expansion_audit(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the comments changed by abbreviation expansion, with the words it added."""
    return _build_audit(spark, data_dir).expansion_audit()


def abbreviation_usage(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the abbreviation table deduplicated by word, with conflict and usage counts.

    ``distinct_meanings`` above 1 indicates a conflict, and ``occurrences`` of 0 indicates an
    unused entry.
    """
    inputs = Inputs.of(spark, data_dir)
    raw = inputs.read_spread("raw_feedback")
    return language.abbreviation_usage(raw, "comment", inputs.read("abbreviations"))


def lemmatize_comments(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Lemmatize the content words of each comment.

    Stop words and tokens with numbers are removed first. Words not in the lemma table are kept as is.
    """
    inputs = Inputs.of(spark, data_dir)
    word_tables = WordTables(inputs)
    raw = inputs.read_spread("raw_feedback")
    return language.lemmatize(
        raw,
        "comment",
        word_tables.preparation_stops,
        word_tables.lemmas,
        "lemmatized_comment",
    ).select("id", "lemmatized_comment", "kept_tokens")


def _read_raw_feedback(spark: SparkSession, data_dir: Tables) -> DataFrame:
    return Inputs.of(spark, data_dir).read("raw_feedback")


def _build_audit(spark: SparkSession, data_dir: Tables) -> Audit:
    return Audit.of(Inputs.of(spark, data_dir))
