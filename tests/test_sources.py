"""Tests for table reads, overwrites and the shared working directory."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles

from tests.helpers import assert_same_rows, rows_of, settings
from tonegauge.errors import DataQualityError, LocationError
from tonegauge.sources import workspace
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.tables import (
    FILE_FORMATS,
    overwrite_table,
    read_path,
    create_small_dataframe,
)
from tonegauge.sources.versions import current_version, find_unused_folders

VERSIONED_SCHEMA = "id bigint, version int, note string"


@pytest.mark.parametrize("fmt", FILE_FORMATS)
@pytest.mark.parametrize("name", ["raw_feedback", "scored_feedback"])
def test_tables_round_trip_in_every_file_format(
    spark, awkward_dir, tmp_path, fmt, name
):
    source_df = Inputs(spark, awkward_dir).read(name)
    target_inputs = Inputs(spark, str(tmp_path), fmt=fmt)
    overwrite_table(source_df, target_inputs.location(name), fmt)
    assert_same_rows(target_inputs.read(name), source_df)


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    def write_rows(*rows):
        df = create_small_dataframe(spark, rows, "value int, part string")
        return overwrite_table(df, str(tmp_path), partition_by=["part"])

    write_rows((1, "a"), (2, "b"))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert rows_of(write_rows((3, "a"))) == [(3, "a")]


def test_failed_write_or_validation_preserves_existing_table(spark, tmp_path):
    def fail_validation(_):
        raise DataQualityError("refused")

    path = str(tmp_path / "table")
    overwrite_table(spark.range(2), path)
    with pytest.raises(Exception, match="on purpose"):
        overwrite_table(
            spark.range(5).filter("assert_true(id < 4, 'on purpose') IS NULL"), path
        )
    with pytest.raises(DataQualityError, match="refused"):
        overwrite_table(spark.range(5), path, verify=fail_validation)
    assert rows_of(read_path(spark, path)) == [(0,), (1,)]
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


def test_overwrite_rejects_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(LocationError, match="other than a table"):
        overwrite_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_catalog_table_is_conformed_to_declared_schema(spark, awkward_dir):
    source_df = Inputs(spark, awkward_dir).read("scored_feedback")
    nonconforming_df = source_df.withColumn("id", source_df.id.cast("string")).toDF(
        *map(str.title, source_df.columns)
    )
    nonconforming_df.write.mode("overwrite").saveAsTable("scored_copy")
    catalog_inputs = Inputs(spark, locations={"scored_feedback": "default.scored_copy"})
    assert_same_rows(catalog_inputs.read("scored_feedback"), source_df)


def test_rejects_table_missing_required_column(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path))
    overwrite_table(
        create_small_dataframe(spark, [("thx",)], "word string"),
        inputs.location("abbreviations"),
    )
    with pytest.raises(DataQualityError, match="lacks the columns meaning"):
        inputs.check("abbreviations", output=str(tmp_path / "out"))


@pytest.mark.parametrize(
    "output", ["", "lemmas.parquet", "lemmas.parquet/inner", "x/.."]
)
def test_rejects_output_path_overlapping_input(spark, tmp_path, output):
    with pytest.raises(LocationError, match="overlaps"):
        Inputs(spark, str(tmp_path)).protect("lemmas", output=f"{tmp_path}/{output}")


def test_read_spread_repartitions_only_underpartitioned_tables(
    spark, small_dir, sample_dir, tmp_path
):
    tiny, single_file, multi_file = (
        Inputs(spark, str(path)) for path in (small_dir, sample_dir, tmp_path)
    )
    repartitioned_df = single_file.read_spread("raw_feedback")
    num_cores = spark.sparkContext.defaultParallelism
    assert repartitioned_df.rdd.getNumPartitions() == min(3, num_cores)
    overwrite_table(
        repartitioned_df.repartition(num_cores), multi_file.location("raw_feedback")
    )
    for inputs in (tiny, multi_file):
        assert inputs.read_spread("raw_feedback").sameSemantics(
            inputs.read("raw_feedback")
        )


def test_working_directories_are_unique_under_configured_root(spark):
    shared_root = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    first, second = (workspace.new_folder(spark, "step") for _ in range(2))
    assert first != second
    assert first.startswith(f"{shared_root}/step-")


def test_cluster_requires_configured_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.usefixtures("spark")
def test_local_mode_falls_back_to_spark_files_directory():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_root = workspace.shared_folder(
        SimpleNamespace(sparkContext=context, conf={})
    )
    assert checkpoint_dirs == [shared_root]
    assert shared_root.startswith(SparkFiles.getRootDirectory())


def merge(table, *rows):
    table.merge(create_small_dataframe(table.spark, rows, VERSIONED_SCHEMA))
    return rows_of(table.read())
