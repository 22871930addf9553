"""Table sets, such as the tables of a saved network or a report, are updated atomically."""

from __future__ import annotations

from functools import partial
from itertools import count

import pytest
from pyspark.sql.functions import lit

from tests.helpers import rows_of
from tests.plain_network import predict_with_saved_network
from tests.test_atomic_replacement import inject_crash_at
from tonegauge import cli
from tonegauge.errors import DataQualityError, LocationError
from tonegauge.jobs import report
from tonegauge.models.scoring import load_text_cnn
from tonegauge.sources import versions
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.tables import (
    FILE_FORMATS,
    overwrite_table,
    overwrite_tables,
    read_path,
    restore_table,
    create_small_dataframe,
)

TABLE_NAMES = ("left", "right")
TEXTS = ["good service", "rude agent slow refund", ""]


def single(spark, value):
    return spark.range(value, value + 1, numPartitions=1)


def store(spark, folder, value, table_names=TABLE_NAMES):
    builders = dict.fromkeys(table_names, partial(single, spark, value))
    return overwrite_tables(spark, builders, str(folder))


def values(spark, folder):
    return [
        row.id
        for name in TABLE_NAMES
        for row in read_path(spark, f"{folder}/{name}").collect()
    ]


def collect_predictions(spark, model):
    texts_df = create_small_dataframe(
        spark, list(enumerate(TEXTS)), "place int, expanded_comment string"
    )
    return [row.prediction for row in sorted(model.transform(texts_df).collect())]


@pytest.mark.parametrize("earlier", ["set", "versioned", "plain"])
def test_overwrite_is_atomic_on_crash_at_any_step(spark, tmp_path, earlier):
    observed_values = []
    for step in count():
        folder = tmp_path / str(step)
        if earlier == "set":
            store(spark, folder, 1)
        for path in (f"{folder}/{name}" for name in TABLE_NAMES):
            if earlier == "versioned":
                overwrite_table(single(spark, 1), path)
            elif earlier == "plain":
                single(spark, 1).write.parquet(path)
        with pytest.MonkeyPatch.context() as patch:
            inject_crash_at(patch, step)
            try:
                store(spark, folder, 2)
                break
            except InterruptedError:
                observed_values.append(values(spark, folder))
        store(spark, folder, 3)
        assert values(spark, folder) == [3, 3]
        assert not list(folder.glob("*/part-*"))
    assert observed_values == sorted(observed_values)
    assert set(map(tuple, observed_values)) == {(1, 1), (2, 2)}


@pytest.mark.parametrize("fmt", FILE_FORMATS)
def test_member_table_is_readable_by_path_in_any_format(spark, tmp_path, fmt):
    notes_df = create_small_dataframe(
        spark, [(1, ' "a"\nb '), (2, ""), (3, None)], "id tinyint, note string"
    )
    builders = {"notes": lambda: notes_df, "empty": lambda: notes_df.limit(0)}
    overwrite_tables(spark, builders, str(tmp_path), fmt)
    for name, build in builders.items():
        stored_df = read_path(spark, f"{tmp_path}/{name}/")
        assert (stored_df.dtypes, rows_of(stored_df)) == (
            notes_df.dtypes,
            rows_of(build()),
        )


def test_table_set_restores_as_a_unit_and_rejects_single_table_changes(spark, tmp_path):
    for value in (1, 2):
        store(spark, tmp_path, value)
    with pytest.raises(LocationError, match="only with the other tables"):
        overwrite_table(single(spark, 3), str(tmp_path / "left"))
    with pytest.raises(LocationError, match="only with the other tables"):
        restore_table(spark, str(tmp_path / "left"), 1)
    assert values(spark, tmp_path) == [2, 2]
    restore_table(spark, str(tmp_path), 1)
    assert values(spark, tmp_path) == [1, 1]


def test_table_set_does_not_overwrite_unrelated_data(spark, tmp_path):
    overwrite_table(single(spark, 1), str(tmp_path / "versioned"))
    single(spark, 1).write.parquet(str(tmp_path / "plain"))
    for table in ("versioned", "plain"):
        with pytest.raises(LocationError, match="other than a set"):
            store(spark, tmp_path / table, 2)
    with pytest.raises(ValueError, match="plain names"):
        store(spark, tmp_path, 2, ["../outside"])

    store(spark, tmp_path, 2)
    with pytest.raises(LocationError, match="another set, with the tables right"):
        store(spark, tmp_path, 3, ["left", "middle"])
    with pytest.raises(LocationError, match="other than a table"):
        overwrite_table(single(spark, 3), str(tmp_path))
    assert values(spark, tmp_path) == [2, 2]
    for table in ("versioned", "plain"):
        assert rows_of(read_path(spark, str(tmp_path / table))) == [(1,)]


def test_version_lookup_retries_after_concurrent_write(spark, tmp_path, monkeypatch):
    store(spark, tmp_path, 1)
    original_lookup = versions.current_version
    call_counter = count()

    def lookup_with_concurrent_write(*args):
        if next(call_counter) == 1:
            store(spark, tmp_path, 2)
        return original_lookup(*args)

    monkeypatch.setattr(versions, "current_version", lookup_with_concurrent_write)
    table_versions = versions.current_versions(
        spark, [f"{tmp_path}/{name}" for name in TABLE_NAMES]
    )
    assert [version.number for version in table_versions] == [2, 2]


def test_network_load_uses_snapshot_during_overwrite(
    spark, small_dir, awkward_dir, tmp_path
):
    old_model, new_model = (
        load_text_cnn(Inputs(spark, folder)) for folder in (small_dir, awkward_dir)
    )
    old_model.save(str(tmp_path))
    model_inputs = Inputs(spark, str(tmp_path))
    original_read = Inputs.read

    def read_with_concurrent_overwrite(inputs, name):
        if name == "cnn_filters":
            new_model.save(str(tmp_path))
        return original_read(inputs, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Inputs, "read", read_with_concurrent_overwrite)
        snapshot_model = load_text_cnn(model_inputs)
    for model, folder in (
        (snapshot_model, small_dir),
        (load_text_cnn(model_inputs), awkward_dir),
    ):
        assert collect_predictions(spark, model) == pytest.approx(
            predict_with_saved_network(folder, TEXTS)
        )


def test_scoring_uses_restored_network_version(spark, small_dir, awkward_dir, tmp_path):
    network_path = str(tmp_path / "network")
    scored_path = str(tmp_path / "scored")
    for folder in (awkward_dir, small_dir):
        load_text_cnn(Inputs(spark, folder)).save(network_path)
    assert cli.main(["restore", network_path, "1"]) == 0
    assert (
        cli.main(
            [
                "score",
                "--inputs",
                small_dir,
                "--network",
                network_path,
                "--output",
                scored_path,
            ]
        )
        == 0
    )
    rows = read_path(spark, scored_path).collect()
    expected = predict_with_saved_network(
        awkward_dir, [row.expanded_comment for row in rows]
    )
    assert [row.prediction for row in rows] == pytest.approx(expected)


def test_report_is_not_published_if_reconciliation_fails(
    spark, minimal_dir, tmp_path, monkeypatch
):
    unbalanced_df = spark.range(1).withColumn("balanced", lit(False))
    monkeypatch.setattr(report.volume, "reconcile_entities", lambda *_: unbalanced_df)
    with pytest.raises(DataQualityError, match="do not add up"):
        report.write_report(Inputs(spark, minimal_dir), str(tmp_path))
    assert [path.name for path in tmp_path.rglob("*")] == [versions.VERSIONS_FOLDER]
