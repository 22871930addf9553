"""Queries for model inputs: dataset splits, vocabulary, sequences and TF-IDF features."""

from __future__ import annotations

import uuid

from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col

from tonegauge.columns import CUSTOMER_SCORE_COL
from tonegauge.functions.arrays import pad_ids
from tonegauge.jobs import features, prepare, train
from tonegauge.jobs.word_tables import WordTables
from tonegauge.operators import sequences, splits, tfidf
from tonegauge.sources.inputs import Inputs, Tables
from tonegauge.sources.names import create_database
from tonegauge.sources.tables import read_table
from tonegauge.sources.workspace import new_folder


def assign_split(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Assign each prepared response to the train, validation or test split (64/16/20).

    The split is based on a hash of the id, so it is stable across runs and for duplicate rows.
    """
    responses = Inputs.of(spark, data_dir).read("training_feedback")
    return splits.assign_split(responses.select("id", CUSTOMER_SCORE_COL))


def training_shards(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Write the prepared texts and labels as eight balanced, deterministic shards."""
    return train.write_shards(Inputs.of(spark, data_dir), new_folder(spark, "shards"))


def fit_vocabulary(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Fit the neural network's vocabulary on the train and validation splits.

    Keeps the top 19,999 words at most, indexed from 1 by frequency and then alphabetically.
    """
    responses = train.split_responses(Inputs.of(spark, data_dir))
    return sequences.fit_vocabulary(splits.filter_train_validation(responses))


def encode_sequences(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Encode each prepared comment as a sequence of exactly 100 term ids.

    Out-of-vocabulary words are skipped. Longer sequences are truncated from the left, and shorter
    ones are left-padded with zeros.
    """
    padded = pad_ids(col("term_ids"), sequences.SEQUENCE_LENGTH).alias("term_ids")
    return _encode_responses(spark, data_dir).select(
        "id", "split", CUSTOMER_SCORE_COL, "known_words", padded
    )


def catalog_stage_handoff(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Build the network's training input from the export, in stages that share only table names.

    The first stage writes the prepared table to the catalog. The second reads it and writes the
    vocabulary and encoded tables. All three tables are created in a new database.
    """
    database = f"handoff_{uuid.uuid4().hex}"
    create_database(spark, database, new_folder(spark, "database"))
    prepared_table, vocabulary_table, encoded_table = (
        f"{database}.{t}" for t in ("prepared", "vocabulary", "encoded")
    )
    prepare.prepare(Inputs.of(spark, data_dir), prepared_table)
    features.write_sequences(
        Inputs(spark).replacing(training_feedback=prepared_table),
        vocabulary_table,
        encoded_table,
    )
    return read_table(spark, encoded_table)


def vocabulary_coverage(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Measure the text lost per split to the vocabulary limit and sequence truncation."""
    return sequences.vocabulary_coverage(_encode_responses(spark, data_dir), "split")


def baseline_tokens(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Tokenize each prepared comment for the baseline GBT model."""
    inputs = Inputs.of(spark, data_dir)
    responses = inputs.read_spread("training_feedback")
    return tfidf.baseline_tokens(responses, WordTables(inputs).baseline_stops).select(
        "id",
        array_join("tokens", " ").alias("tokens"),
        array_size("tokens").alias("token_count"),
    )


def hashed_idf_table(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute the IDF of each hashed feature over the train and validation splits.

    Returns one row for each of the 20,000 features, with
    ``idf`` = ln((responses + 1) / (``document_count`` + 1)).
    """
    return tfidf.idf_table(
        splits.filter_train_validation(_hashed_term_frequencies(spark, data_dir))
    )


def tf_idf_features(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute sparse hashed TF-IDF features for each prepared response.

    Returns one row per response and feature present in it. Test rows are weighted but not fitted on.
    """
    term_frequencies = _hashed_term_frequencies(spark, data_dir)
    return tfidf.tf_idf(
        term_frequencies,
        tfidf.idf_table(splits.filter_train_validation(term_frequencies)),
    )


def tf_idf_vectors(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Write each prepared response's TF-IDF vector and return it with its L2-normalized form.

    Returns one row per response, even without tokens. ``weights`` and ``unit_weights`` align with
    the ascending ``feature_nos``. Vectors are stored as Spark ML vectors and scaled by ``Normalizer``.
    """
    vectors = features.write_vectors(
        Inputs.of(spark, data_dir), new_folder(spark, "vectors")
    )
    normalized = Normalizer(inputCol="features", outputCol="unit").transform(vectors)
    for vector_col in ("features", "unit"):
        normalized = tfidf.with_entries(normalized, vector_col, vector_col)
    return normalized.select(
        "id",
        "split",
        CUSTOMER_SCORE_COL,
        col("features.feature_no").alias("feature_nos"),
        col("features.weight").alias("weights"),
        col("unit.weight").alias("unit_weights"),
    )


def _encode_responses(spark: SparkSession, data_dir: Tables) -> DataFrame:
    id_lookup = sequences.build_id_lookup(fit_vocabulary(spark, data_dir))
    return sequences.encode_tokens(
        train.split_responses(Inputs.of(spark, data_dir)), id_lookup
    )


def _hashed_term_frequencies(spark: SparkSession, data_dir: Tables) -> DataFrame:
    inputs = Inputs.of(spark, data_dir)
    return tfidf.hashed_tf(
        train.split_responses(inputs), WordTables(inputs).baseline_stops
    )
