"""Tests for writing catalog tables and passing them between pipeline stages by name."""

from __future__ import annotations

import uuid

import pytest

from tests.helpers import assert_same_rows, rows_of, run_sql
from tonegauge import cli
from tonegauge.errors import DataQualityError, LocationError
from tonegauge.jobs.features import write_sequences
from tonegauge.plans import export_sql, features_sql
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.names import create_database
from tonegauge.sources.tables import (
    FILE_FORMATS,
    overwrite_table,
    restore_table,
    create_small_dataframe,
)


@pytest.fixture
def database(spark, tmp_path):
    """Create a database at a path that needs quoting and set it as the current database."""
    name = f"names_{uuid.uuid4().hex}"
    create_database(spark, name, str(tmp_path / "it's here"))
    spark.catalog.setCurrentDatabase(name)
    yield name
    spark.catalog.setCurrentDatabase("default")


@pytest.mark.parametrize(
    "holder", ["TABLE held USING parquet", "VIEW held", "TEMPORARY VIEW held", None]
)
def test_overwrite_replaces_table_or_view_and_invalidates_cache(
    spark, database, holder
):
    if holder:
        spark.sql(f"CREATE {holder} AS SELECT 'old' AS older")
    else:
        overwrite_table(spark.sql("SELECT 'old' AS older"), "held")
    for num_rows in (2, 3):
        spark.catalog.cacheTable("held")
        spark.table("held").collect()
        overwrite_table(spark.range(num_rows), "held")
        assert_same_rows(spark.sql("SELECT * FROM held"), spark.range(num_rows))

    backup_tables = [
        t.name for t in spark.catalog.listTables(database, "held_replaced_*")
    ]
    expected_backups = [[("old",)]] if holder and "USING" in holder else []
    assert [rows_of(spark.table(name)) for name in backup_tables] == expected_backups


@pytest.mark.usefixtures("database")
def test_catalog_table_supports_all_formats_and_partitioning(spark):
    # Synthetic comments with values that require quoting in CSV.
    rows = [(' a "b",\nc ', 1, "1"), ("", None, "2"), (None, 3, "2")]
    df = create_small_dataframe(spark, rows, "comment string, score int, part string")
    for fmt in FILE_FORMATS:
        for partition_by in (["part"], []):
            overwrite_table(df, "stored", fmt, partition_by)
            assert_same_rows(spark.table("stored"), df)


def test_catalog_table_is_unchanged_by_failed_write_and_can_be_restored(
    spark, database
):
    def fail_validation(_):
        raise DataQualityError("refused")

    overwrite_table(spark.range(1), "stored")
    overwrite_table(spark.range(2).toDF("other"), f"{database.upper()}.Stored")
    with pytest.raises(DataQualityError):
        overwrite_table(spark.range(3), "stored", verify=fail_validation)
    assert_same_rows(spark.table("stored"), spark.range(2).toDF("other"))
    restore_table(spark, f"spark_catalog.{database}.stored", 1)
    assert_same_rows(spark.table("stored"), spark.range(1))


def test_rejects_missing_database_and_output_overlapping_input(spark, database):
    with pytest.raises(LocationError, match="does not exist"):
        overwrite_table(spark.range(1), "no_such_database.stored")
    inputs = Inputs(spark, locations={"lemmas": "lemmas"})
    inputs.protect("lemmas", output="lemmas_2")
    with pytest.raises(LocationError, match="overlaps"):
        inputs.protect("lemmas", output=f"{database}.LEMMAS")


@pytest.mark.usefixtures("database")
def test_stages_pass_tables_by_name_and_are_idempotent(spark, awkward_dir):
    expected = run_sql(features_sql.CATALOG_STAGE_HANDOFF, awkward_dir)
    assert cli.main(["prepare", "--inputs", awkward_dir, "--output", "prepared"]) == 0
    assert_same_rows(
        spark.table("prepared"), run_sql(export_sql.PREPARE_FEEDBACK, awkward_dir)
    )
    encode_command = (
        "encode --table training_feedback=prepared --vocabulary words --output encoded"
    )
    assert cli.main(encode_command.split()) == 0
    assert_same_rows(spark.table("encoded"), expected)

    catalog_inputs = Inputs(spark, locations={"training_feedback": "prepared"})
    rerun_result = write_sequences(catalog_inputs, "words", "encoded")
    assert (rerun_result.prepared_rows, rerun_result.prepared_columns) == (
        len(expected),
        25,
    )
    assert_same_rows(spark.table("encoded"), expected)
    assert_same_rows(spark.table("words"), rerun_result.vocabulary)
