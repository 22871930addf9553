"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.helpers import rows_of
from tonegauge import cli
from tonegauge.plans import learning
from tonegauge.sources.tables import (
    overwrite_table,
    read_path,
    read_version,
    get_current_table_version,
)
from tonegauge.sources.versions import current_folder


@pytest.mark.parametrize(
    ("command", "table", "column"),
    [
        ("prepare", "", "new_sentiment_score"),
        ("screen", "outcome=rejected", "missing_column"),
        ("refresh", "rankings", "place"),
        ("aspects --aspect speed=quick,slow", "", "aspect_text"),
        ("evaluate", "scorecard", "weighted_f1"),
        ("shards --shards 2", "shard=1", "expanded_comment"),
        (
            "fit --max-epochs 1 --filter-sizes 1,2 --num-filters 2",
            "cnn_filters.parquet",
            "kernel",
        ),
        (
            "tune --epochs 1 --filter-sizes 2 --num-filters 2 --batch-sizes 8",
            "",
            "is_best",
        ),
        ("stream prepare --checkpoint {folder}/checkpoint", "rejected", "status"),
        ("query confusion_counts", "", "true_label"),
    ],
)
def test_command_writes_output_table(
    spark, small_dir, tmp_path, command, table, column
):
    args = [arg.format(folder=tmp_path) for arg in command.split()]
    assert (
        cli.main([*args, "--inputs", small_dir, "--output", str(tmp_path / "out")]) == 0
    )
    output_df = read_path(
        spark, f"{current_folder(spark, str(tmp_path / 'out'))}/{table}"
    )
    assert column in output_df.columns
    assert not output_df.isEmpty()


def test_publish_overwrites_existing_table(spark, small_dir, tmp_path):
    scored_path = str(tmp_path / "scored")
    published_path = str(tmp_path / "published")
    spark.range(3).toDF("older").write.parquet(published_path)
    score_args = ["score", "--inputs", small_dir, "--output-format", "orc"]
    publish_args = [
        "publish",
        "--table",
        f"scored_feedback={scored_path}",
        "--input-format",
        "orc",
    ]
    assert cli.main([*score_args, "--output", scored_path]) == 0
    assert cli.main([*publish_args, "--output", published_path]) == 0

    published_df = spark.read.option("mergeSchema", "true").parquet(
        current_folder(spark, published_path)
    )
    assert "older" not in published_df.columns
    expected_df = learning.score_with_saved_cnn(spark, small_dir).select("id", "rating")
    assert rows_of(published_df.select("id", "predicted_sentiment_score")) == rows_of(
        expected_df
    )


def test_training_run_can_be_evaluated_from_output(spark, small_dir, tmp_path, capsys):
    scored_path = str(tmp_path / "scored")
    matrix_path = str(tmp_path / "matrix")
    train_args = ["--max-epochs", "2", "--filter-sizes", "1", "--num-filters", "2"]
    assert (
        cli.main(["train", *train_args, "--inputs", small_dir, "--output", scored_path])
        == 0
    )
    history_df = read_version(
        spark, get_current_table_version(spark, scored_path), "history"
    )
    assert rows_of(history_df.select("epoch")) == [(1,), (2,)]
    assert cli.main(["record", scored_path]) == 0
    assert capsys.readouterr().out.count("test_rmse") == 2

    table_arg = f"scored_feedback={scored_path}"
    assert (
        cli.main(
            ["query", "confusion_counts", "--table", table_arg, "--output", matrix_path]
        )
        == 0
    )
    total_responses = sum(
        row.responses for row in read_path(spark, matrix_path).collect()
    )
    assert total_responses == read_path(spark, scored_path).count()


def test_lists_locates_and_restores_versions(spark, tmp_path, capsys):
    def run_command(command, *options):
        assert cli.main([command, str(tmp_path), *options]) == 0
        return capsys.readouterr().out.splitlines()

    for num_rows in (1, 2):
        overwrite_table(spark.range(num_rows), str(tmp_path))
    v1_dir, v2_dir = (line.split("\t")[-1] for line in run_command("versions"))
    assert run_command("locate") == [v2_dir]
    assert run_command("restore", "1") == []
    assert (run_command("locate"), run_command("versions", "--unused-beyond", "1")) == (
        [v1_dir],
        [v2_dir],
    )
    assert rows_of(spark.read.parquet(v1_dir)) == [(0,)]


@pytest.mark.usefixtures("spark")
def test_lists_queries_and_prints_results(small_dir, capsys):
    assert cli.main(["list"]) == 0
    assert "entity_rankings" in capsys.readouterr().out
    assert cli.main(["query", "score_mean_std", "--inputs", small_dir]) == 0
    assert "stddev_score" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_command_fails_on_input_schema_mismatch(small_dir, tmp_path):
    table_arg = f"scored_feedback={small_dir}/lemmas.parquet"
    assert (
        cli.main(["publish", "--table", table_arg, "--output", str(tmp_path / "out")])
        == 1
    )
    assert not (tmp_path / "out").exists()
