"""Model training and scoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from tonegauge.columns import CUSTOMER_SCORE_COL, SUPPLIER_SCORE_COL, TEXT_COL
from tonegauge.jobs import aspects, end_to_end, refresh, score, train, tune
from tonegauge.jobs.word_tables import WordTables
from tonegauge.models.progress import training_history
from tonegauge.models.scoring import load_text_cnn, score_text_cnn, with_network
from tonegauge.models.settings import EarlyStopping
from tonegauge.models.tuning import Grid
from tonegauge.operators import metrics
from tonegauge.operators.language import lexicon_polarity
from tonegauge.operators.splits import filter_train_validation, held_out
from tonegauge.sources.inputs import Inputs, Tables
from tonegauge.sources.workspace import new_folder
from tonegauge.together import run_concurrently

_EPOCHS_BEFORE_PAUSE = 2
_SHAPES = Grid(dropout_rates=[0.5], batch_sizes=[8], epochs=3)


def train_and_score(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Train both models and return the 20% test split with CNN ratings and GBT predictions.

    Test rows are excluded from vocabulary building, training and early stopping.
    """
    return train.train_and_score(
        Inputs.of(spark, data_dir), new_folder(spark, "scored")
    ).table


def training_run_record(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Train both models and read back the saved test errors and CNN learning curve.

    Errors are computed on unclipped predictions, using the CNN's best epoch.
    """
    output_dir = new_folder(spark, "scored")
    train.train_and_score(Inputs.of(spark, data_dir), output_dir)
    return train.read_run_record(spark, output_dir)


def tune_text_cnn(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Run 16 CNN hyperparameter trials and report each one's agreement with the source scores.

    Each trial trains for ten epochs. The best trial has the highest correlation with customer
    ratings on the test set.
    """
    return tune.tune(Inputs.of(spark, data_dir), new_folder(spark, "trials"))


def tune_then_train(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Pause and resume a 16-trial grid search, then train a CNN with the best hyperparameters.

    The first run stops after two of each trial's ten epochs. The second finishes the trials from
    the checkpoint alone, then trains, saves and evaluates the final model.
    """
    inputs = Inputs.of(spark, data_dir)
    tuning_dir = tune.TuningFolder(new_folder(spark, "tuning"))
    initial_grid = Grid(epochs=_EPOCHS_BEFORE_PAUSE)
    tune.tune(
        inputs, tuning_dir.trials, initial_grid, state_folder=tuning_dir.search_state
    )
    trials_df = tune.tune_then_train(inputs, tuning_dir.path)
    first_run_epochs = array_size(F.filter("epoch_runs", lambda run_no: run_no == 1))
    trial_cols = (
        "trial_id",
        "filter_sizes",
        "num_filters",
        "dropout_rate",
        "batch_size",
    )
    return trials_df.select(
        *trial_cols,
        first_run_epochs.alias("epochs_first_run"),
        (array_size("epoch_runs") - first_run_epochs).alias("epochs_second_run"),
        *trials_df.drop(*trial_cols, "epochs", "epoch_runs").columns,
    )


def cross_validated_cnn(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the error and its spread across three folds for each of four CNN architectures.

    Spark ML's CrossValidator trains each for three epochs per fold. Test rows are excluded.
    """
    return tune.cross_validate(
        Inputs.of(spark, data_dir), new_folder(spark, "trials"), _SHAPES
    )


def raw_to_rankings(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Run preprocessing, training and scoring on the raw export and return entity rankings.

    Rankings use only the test responses, since the CNN was not trained on their ratings.
    """
    return end_to_end.raw_to_rankings(
        Inputs.of(spark, data_dir), new_folder(spark, "stages")
    )


def cnn_training_history(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Train the CNN with early stopping and return its learning curve, flagging the best epoch.

    ``loss`` and ``mae`` are measured during each epoch with dropout enabled. The ``val`` metrics
    are measured after the epoch.
    """
    fit_result = train.fit_network(Inputs.of(spark, data_dir))
    return training_history(spark, fit_result.records).drop("run_no")


def cnn_resume_training(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Pause training after two epochs, resume from the checkpoint and return the learning curve.

    The curve matches an uninterrupted run. ``run_no`` identifies the run that trained each epoch.
    """
    inputs = Inputs.of(spark, data_dir)
    state_dir = new_folder(spark, "training")
    stopping = EarlyStopping(max_epochs=_EPOCHS_BEFORE_PAUSE)
    train.fit_network(
        inputs, train.TrainingOptions(stopping=stopping, state_folder=state_dir)
    )
    fit_result = train.fit_network(
        inputs, train.TrainingOptions(state_folder=state_dir)
    )
    return training_history(spark, fit_result.records).select(
        "epoch", "run_no", "val_loss", "is_best"
    )


def cnn_fit_and_score_all(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Train, save and reload the CNN, then score every prepared response."""
    inputs = Inputs.of(spark, data_dir)
    model_dir = new_folder(spark, "network")
    train.fit_and_save(inputs, model_dir)
    scored_df = score_text_cnn(
        train.split_responses(inputs), load_text_cnn(Inputs(spark, model_dir))
    )
    return scored_df.select("id", "split", CUSTOMER_SCORE_COL, "prediction", "rating")


def score_with_saved_cnn(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Score every prepared comment with the saved CNN, without retraining."""
    inputs = Inputs.of(spark, data_dir)
    texts_df = inputs.read_spread("training_feedback").select("id", TEXT_COL)
    return score_text_cnn(texts_df, load_text_cnn(inputs)).drop(TEXT_COL)


def retrained_ranking_moves(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return the ranking changes that would result from replacing the saved CNN with a new one.

    The saved model produces rankings from the export. The candidate then rescores that run's stored
    responses without rereading the export. Every entity whose mean or rank changes is returned.
    """
    inputs = Inputs.of(spark, data_dir)
    base_dir = new_folder(spark, "retraining")
    live_dir, model_dir, candidate_dir = (
        f"{base_dir}/{name}" for name in ("live", "network", "candidate")
    )
    run_concurrently(
        spark,
        lambda: refresh.refresh_rankings(inputs, live_dir),
        lambda: train.fit_and_save(inputs, model_dir),
    )
    refresh.rescore_rankings(with_network(inputs, model_dir), live_dir, candidate_dir)
    return refresh.moves_between(spark, live_dir, candidate_dir)


def aspect_sentiment(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Score each comment's sentiment on quality, delivery and service with the saved CNN.

    Returns one row per response and mentioned aspect. Only sentences containing an aspect keyword
    are scored, so positive sentiment on one aspect does not mask a complaint about another.
    """
    return aspects.rate_aspects(
        Inputs.of(spark, data_dir), new_folder(spark, "aspects")
    )


def gbt_baseline_scores(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Train the GBT baseline and return its predictions on the test set."""
    inputs = Inputs.of(spark, data_dir)
    scored_df = train.fit_trees(inputs).transform(
        held_out(train.split_responses(inputs))
    )
    return scored_df.select("id", CUSTOMER_SCORE_COL, "prediction")


def score_export_with_saved_models(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Score the export's valid responses with saved models and return the full scored table.

    The GBT model is trained on the prepared table and saved. The scoring job then loads it along
    with the CNN and does not read any training data.
    """
    inputs = Inputs.of(spark, data_dir)
    gbt_dir = new_folder(spark, "trees")
    train.fit_and_save_trees(inputs, gbt_dir)
    return score.score_export(inputs, gbt_dir, new_folder(spark, "scored"))


def model_comparison(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compare CNN and GBT test metrics with the lexicon, supplier and constant baselines."""
    inputs = Inputs.of(spark, data_dir)
    responses_df = train.split_responses(inputs)
    cnn_fit, gbt_model = train.fit_network_and_trees(inputs)
    test_df = lexicon_polarity(
        held_out(responses_df), TEXT_COL, WordTables(inputs).lexicon
    )
    prediction_cols = {
        "constant": metrics.mean_of(
            filter_train_validation(responses_df), CUSTOMER_SCORE_COL
        ),
        "supplied": col(SUPPLIER_SCORE_COL),
        "lexicon": col("rating"),
        "gbt": col("gbt"),
        "cnn": col("cnn"),
    }
    scored_df = train.attach_predictions(test_df, cnn=cnn_fit.model, gbt=gbt_model)
    return metrics.regression_metrics(
        scored_df, CUSTOMER_SCORE_COL, prediction_cols
    ).select("model", col("responses").alias("test_rows"), "mae", "rmse", "correlation")
