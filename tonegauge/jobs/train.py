"""Jobs that train the CNN and GBT models on the prepared table, save them and score test rows."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct, when

from tonegauge.columns import (
    CUSTOMER_SCORE_COL,
    PREDICTED_SCORE_COL,
    SUPPLIER_SCORE_COL,
    TEXT_COL,
    GBT_SCORE_COL,
)
from tonegauge.functions.ratings import prediction_to_rating
from tonegauge.jobs.word_tables import WordTables
from tonegauge.models.cnn import CnnFit, fit_text_cnn
from tonegauge.models.persistence import save_pipeline
from tonegauge.models.progress import training_history
from tonegauge.models.settings import CnnSettings, EarlyStopping, Sharding
from tonegauge.models.trees import TreeSettings, fit_gbt_baseline
from tonegauge.operators.gaps import signed_gaps
from tonegauge.operators.metrics import regression_metrics
from tonegauge.operators.profiling import require_values
from tonegauge.operators.splits import (
    SHARDS,
    TEST,
    TRAIN,
    assign_shard,
    assign_split,
    filter_train_validation,
    held_out,
)
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.schemas import TRAINING_FEEDBACK
from tonegauge.sources.tables import (
    DEFAULT_FORMAT,
    overwrite_table,
    read_version,
    create_small_dataframe,
    get_current_table_version,
)
from tonegauge.sources.workspace import materialize
from tonegauge.together import run_concurrently

log = logging.getLogger(__name__)

# Side tables written with the scored table.
HISTORY_TABLE = "history"
ERRORS_TABLE = "test_errors"

_TEST_ERRORS_SCHEMA = (
    "model string, fitted_rows bigint, test_rows bigint, test_mse double, test_rmse double,"
    " test_mae double"
)


@dataclass(frozen=True)
class TrainingOptions:
    """Settings for both models. If ``state_folder`` is set, interrupted runs resume from it."""

    network: CnnSettings = CnnSettings()
    stopping: EarlyStopping = EarlyStopping()
    trees: TreeSettings = TreeSettings()
    state_folder: str | None = None
    sharding: Sharding = Sharding()


@dataclass(frozen=True)
class ScoringResult:
    """The written scored table, the CNN training result and each model's test error metrics."""

    table: DataFrame
    fit: CnnFit
    test_errors: dict[str, dict[str, float]]


def split_responses(inputs: Inputs) -> DataFrame:
    """Read the prepared responses and assign each to a ``split``."""
    return assign_split(inputs.read_spread("training_feedback")).drop("bucket")


def fit_network(inputs: Inputs, options: TrainingOptions = TrainingOptions()) -> CnnFit:
    """Train the CNN with early stopping."""
    settings = (options.network, options.stopping, options.sharding)
    cnn_fit = fit_text_cnn(
        split_responses(inputs), *settings, state_folder=options.state_folder
    )
    log.info(
        "best epoch: %d, with validation loss %.4f",
        cnn_fit.best.epoch,
        cnn_fit.best.val_loss,
    )
    return cnn_fit


def fit_trees(
    inputs: Inputs, options: TrainingOptions = TrainingOptions()
) -> PipelineModel:
    """Train the GBT baseline on the train and validation splits."""
    stop_words = WordTables(inputs).baseline_stops
    return fit_gbt_baseline(
        filter_train_validation(split_responses(inputs)), stop_words, options.trees
    )


def fit_network_and_trees(
    inputs: Inputs, options: TrainingOptions = TrainingOptions()
) -> tuple[CnnFit, Model]:
    """Train the CNN and the GBT baseline concurrently."""
    cnn_fit, gbt_model = run_concurrently(
        inputs.spark,
        lambda: fit_network(inputs, options),
        lambda: fit_trees(inputs, options),
    )
    return cnn_fit, gbt_model


def attach_predictions(df: DataFrame, **models: Model) -> DataFrame:
    """Add a prediction column named after each model. Transforms are chained to avoid a join."""
    for name, model in models.items():
        df = model.transform(df).withColumnRenamed("prediction", name)
    return df


def train_and_score(
    inputs: Inputs,
    output: str,
    options: TrainingOptions = TrainingOptions(),
    fmt: str = DEFAULT_FORMAT,
) -> ScoringResult:
    """Train both models and overwrite the scored table with their test set predictions.

    The training history and both models' test metrics are stored with it; see ``read_run_record``.
    """
    inputs.check("training_feedback", "stop_words", output=output)
    cnn_fit, gbt_model = fit_network_and_trees(inputs, options)
    predictions_df = materialize(
        attach_predictions(
            held_out(split_responses(inputs)), cnn=cnn_fit.model, gbt=gbt_model
        )
    )
    prediction_cols = {model: col(model) for model in ("cnn", "gbt")}
    metrics = regression_metrics(
        predictions_df, CUSTOMER_SCORE_COL, prediction_cols
    ).collect()
    test_errors = {row.model: {"mae": row.mae, "rmse": row.rmse} for row in metrics}
    log.info("test errors: %s", test_errors)

    scored_df = predictions_df.select(
        *TRAINING_FEEDBACK.names,
        prediction_to_rating(col("cnn")).alias(PREDICTED_SCORE_COL),
        col("gbt").alias(GBT_SCORE_COL),
    ).withColumns(signed_gaps(prefix="score_difference_"))
    require_values(
        scored_df,
        [CUSTOMER_SCORE_COL, SUPPLIER_SCORE_COL, PREDICTED_SCORE_COL, GBT_SCORE_COL],
    )
    split_counts = Counter(
        dict(split_responses(inputs).groupBy("split").count().collect())
    )
    fitted_rows = {
        "cnn": split_counts[TRAIN],
        "gbt": split_counts.total() - split_counts[TEST],
    }
    summary_rows = [
        (
            row.model,
            fitted_rows[row.model],
            split_counts[TEST],
            row.mse,
            row.rmse,
            row.mae,
        )
        for row in metrics
    ]

    side_tables = {
        HISTORY_TABLE: training_history(inputs.spark, cnn_fit.records),
        ERRORS_TABLE: create_small_dataframe(
            inputs.spark, summary_rows, _TEST_ERRORS_SCHEMA
        ),
    }
    return ScoringResult(
        overwrite_table(scored_df, output, fmt, side_tables=side_tables),
        cnn_fit,
        test_errors,
    )


def read_run_record(spark: SparkSession, output: str) -> DataFrame:
    """Read the run metrics that ``train_and_score`` wrote to ``output``, one row per model.

    Each row has the model's test errors. The CNN row also has the training history in epoch order.
    """
    version = get_current_table_version(spark, output)
    metric_names = ("loss", "mae", "val_loss", "val_mae")
    epochs = sort_array(collect_list(struct("epoch", *metric_names)))
    history_df = read_version(spark, version, HISTORY_TABLE).agg(
        lit("cnn").alias("model"),
        F.min(when(col("is_best"), col("epoch"))).alias("best_epoch"),
        *[epochs[name].alias(name) for name in metric_names],
    )
    return read_version(spark, version, ERRORS_TABLE).join(history_df, "model", "left")


def fit_and_save(
    inputs: Inputs, model_dir: str, options: TrainingOptions = TrainingOptions()
) -> DataFrame:
    """Train the CNN, save it to ``model_dir`` with its training history, and return the history.

    The weights and history are replaced atomically, so scoring jobs can run concurrently and
    restoring a version of the directory restores the complete model.
    """
    inputs.check("training_feedback", output=model_dir)
    cnn_fit = fit_network(inputs, options)
    history_df = training_history(inputs.spark, cnn_fit.records)
    cnn_fit.model.save(model_dir, **{HISTORY_TABLE: history_df})
    return history_df


def fit_and_save_trees(
    inputs: Inputs, location: str, options: TrainingOptions = TrainingOptions()
) -> PipelineModel:
    """Train the GBT baseline and atomically overwrite the pipeline saved at ``location``."""
    inputs.check("training_feedback", "stop_words", output=location)
    gbt_model = fit_trees(inputs, options)
    save_pipeline(inputs.spark, gbt_model, location)
    return gbt_model


def write_shards(
    inputs: Inputs, output: str, num_shards: int = SHARDS, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Write the texts and labels, partitioned by shard.

    Each task writes its own part of every shard, so the shard count does not limit parallelism.
    """
    inputs.check("training_feedback", output=output)
    examples_df = inputs.read("training_feedback").select(
        "id", TEXT_COL, CUSTOMER_SCORE_COL
    )
    return overwrite_table(
        assign_shard(examples_df, num_shards), output, fmt, ["shard"]
    )
