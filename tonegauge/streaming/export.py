"""Streaming jobs that read the raw feedback export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from tonegauge.columns import (
    AGENT_COL,
    CUSTOMER_SCORE_COL,
    SUPPLIER_SCORE_COL,
    TEXT_COL,
)
from tonegauge.errors import LocationError
from tonegauge.functions.ratings import signed_gap
from tonegauge.jobs.refresh import Refresher, response_ledger, stored_rankings
from tonegauge.jobs.word_tables import WordTables
from tonegauge.models.scoring import load_text_cnn, score_text_cnn
from tonegauge.operators import cleaning
from tonegauge.sources import files
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.keyed import KeyedTable
from tonegauge.sources.tables import create_small_dataframe
from tonegauge.streaming.running import (
    RunningStream,
    StreamOptions,
    append_batches,
    apply_batches,
    merge_into,
)


def prepare_stream(
    inputs: Inputs, prepared_path: str, rejected_path: str, options: StreamOptions
) -> RunningStream:
    """Append prepared rows to ``prepared_path`` and rejects, with status, to ``rejected_path``."""
    for output in (prepared_path, rejected_path):
        inputs.protect("raw_feedback", output=output)
    word_tables = WordTables(inputs)
    is_valid = cleaning.has_status(cleaning.KEPT)
    outputs = {
        prepared_path: lambda batch: word_tables.prepare(batch.filter(is_valid)),
        rejected_path: lambda batch: batch.filter(~is_valid),
    }
    return append_batches(_read_screened_stream(inputs, options), outputs, options)


def score_stream(inputs: Inputs, output: str, options: StreamOptions) -> RunningStream:
    """Score valid incoming rows with the saved text CNN and append them to ``output``."""
    inputs.protect("raw_feedback", output=output)
    word_tables = WordTables(inputs)
    model = load_text_cnn(inputs)
    gap = signed_gap(CUSTOMER_SCORE_COL, "rating")

    def score_batch(batch: DataFrame) -> DataFrame:
        return score_text_cnn(word_tables.reduce(batch), model).select(
            "id",
            AGENT_COL,
            CUSTOMER_SCORE_COL,
            TEXT_COL,
            "prediction",
            "rating",
            gap.alias("gap"),
        )

    valid_df = _read_screened_stream(inputs, options).filter(
        cleaning.has_status(cleaning.KEPT)
    )
    # Select columns up front because Spark cannot push column pruning through foreachBatch.
    return append_batches(
        valid_df.select("id", AGENT_COL, CUSTOMER_SCORE_COL, "comment"),
        {output: score_batch},
        options,
    )


def rankings_stream(
    inputs: Inputs, folder: str, options: StreamOptions, trees: str | None = None
) -> RunningStream:
    """Incrementally update the scored responses and rankings in ``folder`` from the export.

    An updated response retracts its previous rating, however late it arrives. The folder's ledger
    is the only state, so the stream can resume from a folder written by batch refreshes or
    rescoring. A checkpoint with committed batches cannot be used with a new folder.
    """
    spark = inputs.spark
    inputs.protect("raw_feedback", output=folder)
    has_commits = not files.is_empty(spark, f"{options.checkpoint}/commits")
    if has_commits and not response_ledger(spark, folder).revision:
        raise LocationError(
            f"{folder} lacks the batches that {options.checkpoint} has passed"
        )
    refresher = Refresher(inputs, folder, trees=trees)
    raw_df = inputs.stream("raw_feedback", options.files_per_batch)

    def read_rankings() -> DataFrame:
        if response_ledger(spark, folder).revision:
            return stored_rankings(spark, folder)
        return refresher.apply(create_small_dataframe(spark, [], raw_df.schema))

    return apply_batches(raw_df, refresher.apply, read_rankings, options)


def daily_department_scores(typed_df: DataFrame) -> DataFrame:
    """Aggregate response counts and mean scores by response date and department."""
    complete_df = cleaning.drop_incomplete(
        typed_df, ["created", "department", CUSTOMER_SCORE_COL, SUPPLIER_SCORE_COL]
    )
    return (
        cleaning.drop_sentinel(complete_df)
        .groupBy(col("created").cast("date").alias("created_date"), "department")
        .agg(
            count("*").alias("responses"),
            avg(CUSTOMER_SCORE_COL).alias("mean_survey_score"),
            avg(SUPPLIER_SCORE_COL).alias("mean_sentiment_score"),
        )
    )


def daily_scores_stream(
    inputs: Inputs, output: str, options: StreamOptions
) -> RunningStream:
    """Upsert ``daily_department_scores``. Late rows always count toward their event date."""
    inputs.protect("raw_feedback", output=output)
    raw_df = inputs.stream("raw_feedback", options.files_per_batch)
    daily_scores_df = daily_department_scores(cleaning.cast_columns(raw_df))
    table = KeyedTable(
        inputs.spark, output, daily_scores_df.schema, ["created_date", "department"]
    )
    return merge_into(daily_scores_df, table, options)


def _read_screened_stream(inputs: Inputs, options: StreamOptions) -> DataFrame:
    return cleaning.screen(inputs.stream("raw_feedback", options.files_per_batch))
