"""Tests for distributed CNN training and saved model scoring on Spark."""

from __future__ import annotations

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext

from tests.helpers import settings
from tests.plain_network import nearest_rating, predict_with_saved_network
from tonegauge.errors import DataQualityError
from tonegauge.jobs import train
from tonegauge.limits import MAX_FILTER_WEIGHTS
from tonegauge.models.epochs import Network, train_epoch
from tonegauge.models.examples import distribute_round_robin, store_examples
from tonegauge.models.scoring import (
    JoinedCnnModel,
    TextCnnModel,
    load_text_cnn,
    score_text_cnn,
)
from tonegauge.models.settings import CnnSettings, EarlyStopping, Sharding
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.tables import create_small_dataframe
from tonegauge.sources.workspace import shared_folder

TEXT, LABEL = "expanded_comment", "survey_score"
SMALL_CNN_SETTINGS = CnnSettings(
    embedding_dim=8, filter_sizes=(1, 3), num_filters=6, learning_rate=0.02
)
THREE_EPOCHS = EarlyStopping(max_epochs=3)
THREE_SHARDS = Sharding(min_shard_rows=10, min_tasks=3)
TWO_WAVES = Sharding(
    max_shards_per_wave=3, min_tasks=3, min_shard_rows=10, max_shard_rows=40
)


@pytest.fixture(scope="module")
def responses(spark, small_dir):
    return train.split_responses(Inputs(spark, small_dir))


def predict_responses(model, responses):
    return model.transform(responses.select("id", TEXT))


def test_multi_wave_epoch_processes_each_training_row_once(responses, tmp_path):
    frozen_settings = replace(SMALL_CNN_SETTINGS, learning_rate=0, dropout_rate=0)
    sharding = Sharding(
        min_shard_rows=1, max_shard_rows=40, min_tasks=1, max_shards_per_wave=2
    )
    examples = store_examples(
        responses, TEXT, LABEL, frozen_settings, sharding, str(tmp_path)
    )
    network = Network.untrained(frozen_settings, examples)
    (result,) = train_epoch(examples, [network], epoch=1)

    scored_df = TextCnnModel.of(network, examples).transform(
        responses.filter("split = 'train'")
    )
    errors = np.array([row.prediction - row[LABEL] for row in scored_df.collect()])
    assert examples.waves > 1
    assert result.loss == pytest.approx(np.mean(errors**2), rel=1e-5)
    assert result.mae == pytest.approx(np.mean(np.abs(errors)), rel=1e-5)
    assert np.array_equal(result.network.weights, network.weights)


def test_shards_per_wave_scale_with_row_count_within_size_limit():
    sharding, shard_counts = Sharding(), []
    for num_rows in (20_000, 10**6, 10**8, 10**10):
        num_waves = sharding.waves(num_rows)
        shard_counts.append(sharding.shards(math.ceil(num_rows / num_waves)))
        assert num_rows / num_waves / shard_counts[-1] <= sharding.max_shard_rows
    assert shard_counts == [8, 16, 153, 1558]


def test_high_frequency_example_is_distributed_evenly_across_shards(spark):
    schema = "term_ids array<int>, label double, copies bigint"
    sharded_rows = distribute_round_robin(
        create_small_dataframe(spark, [([1], 5.0, 10**12 + 3)], schema),
        8,
        "shard",
        salt=1,
    ).collect()
    assert sorted(row.shard for row in sharded_rows) == list(range(8))
    assert (
        sorted(row.copies for row in sharded_rows)
        == [10**12 // 8] * 5 + [10**12 // 8 + 1] * 3
    )


def check_saved_network(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    model = load_text_cnn(inputs)
    rows = score_text_cnn(inputs.read("training_feedback"), model).collect()
    expected = predict_with_saved_network(data_dir, [row[TEXT] for row in rows])
    assert len(rows) == inputs.read("training_feedback").count()
    assert [row.prediction for row in rows] == pytest.approx(expected, rel=1e-9)
    assert [row.rating for row in rows] == [nearest_rating(value) for value in expected]
    return model


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_saved_network_matches_reference_implementation(spark, request, tables):
    assert isinstance(
        check_saved_network(spark, request.getfixturevalue(tables)), TextCnnModel
    )


@pytest.mark.usefixtures("large_table_plans")
def test_embeddings_too_large_to_broadcast_are_joined(spark, awkward_dir):
    assert isinstance(check_saved_network(spark, awkward_dir), JoinedCnnModel)


def patch_default_parallelism(monkeypatch, num_cores):
    monkeypatch.setattr(
        SparkContext, "defaultParallelism", property(lambda _: num_cores)
    )


def test_trained_weights_are_independent_of_core_and_network_counts(
    responses, tmp_path, monkeypatch
):
    examples = store_examples(
        responses, TEXT, LABEL, SMALL_CNN_SETTINGS, TWO_WAVES, str(tmp_path)
    )
    assert (examples.waves, examples.shards) == (2, 3)
    networks = [
        Network.untrained(replace(SMALL_CNN_SETTINGS, num_filters=n), examples)
        for n in range(1, 17)
    ]

    def train_weights(num_networks, num_cores):
        patch_default_parallelism(monkeypatch, num_cores)
        return [
            r.network.weights.tobytes()
            for r in train_epoch(examples, networks[:num_networks], 1)
        ]

    baseline_weights = train_weights(16, 2)
    for num_networks, num_cores in ((1, 2), (2, 2), (2, 64), (16, 64)):
        assert train_weights(num_networks, num_cores) == baseline_weights[:num_networks]


def test_examples_are_scanned_once_for_all_networks(responses, tmp_path, monkeypatch):
    examples = store_examples(
        responses, TEXT, LABEL, SMALL_CNN_SETTINGS, THREE_SHARDS, str(tmp_path)
    )
    rows_read = responses.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_examples = replace(
        examples, table=examples.table.mapInArrow(count_rows, examples.table.schema)
    )
    patch_default_parallelism(monkeypatch, 12)
    train_epoch(
        instrumented_examples, [Network.untrained(SMALL_CNN_SETTINGS, examples)] * 8, 1
    )
    assert rows_read.value == examples.table.count()


def test_networks_are_scheduled_in_separate_tasks_longest_first(
    responses, tmp_path, monkeypatch
):
    def map_in_arrow_spy(df, func, schema):
        if partial_args := getattr(func, "args", None):
            network_groups.append(
                [network_index for network_index, *_ in partial_args[0]]
            )
        return map_in_arrow(df, func, schema)

    examples = store_examples(
        responses, TEXT, LABEL, SMALL_CNN_SETTINGS, THREE_SHARDS, str(tmp_path)
    )
    settings_grid = [
        replace(SMALL_CNN_SETTINGS, num_filters=n, batch_size=size)
        for n in (2, 8)
        for size in (8, 4)
    ]
    network_groups = []
    map_in_arrow = type(responses).mapInArrow
    monkeypatch.setattr(type(responses), "mapInArrow", map_in_arrow_spy)
    # With one task per shard, one of the two cores would be idle for half of the wave.
    patch_default_parallelism(monkeypatch, 2)
    train_epoch(
        examples,
        [Network.untrained(cnn_settings, examples) for cnn_settings in settings_grid],
        1,
    )
    assert network_groups == [[3], [2], [1], [0]]


def test_filter_weight_limit_error_includes_config_key(spark, small_dir):
    with settings(spark, {MAX_FILTER_WEIGHTS.key: 10}):
        with pytest.raises(DataQualityError, match=MAX_FILTER_WEIGHTS.key):
            load_text_cnn(Inputs(spark, small_dir))
