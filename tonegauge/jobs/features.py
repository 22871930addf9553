"""Jobs that write model features for downstream stages and external tools."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from tonegauge.columns import CUSTOMER_SCORE_COL, SUPPLIER_SCORE_COL, TEXT_COL
from tonegauge.functions.arrays import pad_ids
from tonegauge.jobs.train import split_responses
from tonegauge.jobs.word_tables import WordTables
from tonegauge.models.vectors import fit_tf_idf
from tonegauge.operators.profiling import table_shape
from tonegauge.operators.sequences import (
    SEQUENCE_LENGTH,
    VOCABULARY_SIZE,
    encode_tokens,
    fit_vocabulary,
    build_id_lookup,
)
from tonegauge.operators.splits import filter_train_validation
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.tables import overwrite_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EncodingResult:
    """The written sequence and vocabulary tables, and the shape of the source table."""

    table: DataFrame
    vocabulary: DataFrame
    prepared_rows: int
    prepared_columns: int


def write_sequences(
    inputs: Inputs,
    vocabulary_output: str,
    output: str,
    vocabulary_size: int = VOCABULARY_SIZE,
    sequence_length: int = SEQUENCE_LENGTH,
) -> EncodingResult:
    """Overwrite two tables with the CNN vocabulary and the token IDs of each prepared response.

    The prepared table and both outputs can be catalog names, so this stage need not share a path
    with the upstream stage. The vocabulary is fitted on the non-test rows, and its stored copy is
    used for encoding. Each row gets its ``split`` and exactly ``sequence_length`` IDs, left-padded
    with zeros.
    """
    inputs.check("training_feedback", output=output)
    inputs.protect("training_feedback", output=vocabulary_output)
    num_rows, num_columns = table_shape(
        inputs.read_as_stored("training_feedback")
    ).first()
    log.info(
        "%s has %d rows and %d columns",
        inputs.location("training_feedback"),
        num_rows,
        num_columns,
    )

    responses_df = split_responses(inputs)
    vocabulary_df = fit_vocabulary(
        filter_train_validation(responses_df), size=vocabulary_size
    )
    stored_vocabulary_df = overwrite_table(vocabulary_df, vocabulary_output)
    term_ids = pad_ids(coalesce("term_ids", array()), sequence_length).alias("term_ids")
    encoded_df = encode_tokens(
        responses_df, build_id_lookup(stored_vocabulary_df)
    ).select("id", TEXT_COL, CUSTOMER_SCORE_COL, SUPPLIER_SCORE_COL, "split", term_ids)
    return EncodingResult(
        overwrite_table(encoded_df, output), stored_vocabulary_df, num_rows, num_columns
    )


def build_feature_vectors(inputs: Inputs) -> DataFrame:
    """Return each prepared response's ``split``, rating and sparse TF-IDF ``features`` vector.

    The weights are fitted on the non-test rows. Spark ML estimators accept the result directly.
    """
    responses_df = split_responses(inputs)
    tf_idf_model = fit_tf_idf(
        filter_train_validation(responses_df), WordTables(inputs).baseline_stops
    )
    return tf_idf_model.transform(responses_df).select(
        "id", "split", CUSTOMER_SCORE_COL, "features"
    )


def write_vectors(inputs: Inputs, output: str) -> DataFrame:
    """Overwrite ``output`` with the ``build_feature_vectors`` result and return it as written."""
    inputs.check("training_feedback", "stop_words", output=output)
    return overwrite_table(build_feature_vectors(inputs), output)
