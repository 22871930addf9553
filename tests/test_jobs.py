"""Tests for batch job outputs."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.helpers import assert_same_rows, run_sql, write_table
from tests.test_queries_match_sql import QUERIES
from tonegauge.jobs import audit, report
from tonegauge.plans import features
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.tables import read_path, read_version, get_current_table_version
from tonegauge.sources.versions import VERSIONS_FOLDER


def test_shards_are_balanced_and_preserve_all_rows(spark, sample_dir):
    shards_df = features.training_shards(spark, sample_dir)
    source_df = Inputs(spark, sample_dir).read("training_feedback")
    assert_same_rows(
        shards_df.drop("shard"),
        source_df.select("id", "expanded_comment", "survey_score"),
    )
    assignments = shards_df.select("id", "shard").distinct().toPandas()
    assert assignments.id.is_unique
    assert sorted(assignments.shard.unique()) == list(range(8))
    assert assignments.shard.value_counts(normalize=True).between(0.09, 0.16).all()


def test_report_writes_all_side_tables(spark, awkward_dir, tmp_path):
    table_names = set(report.write_report(Inputs(spark, awkward_dir), str(tmp_path)))
    assert {path.name for path in tmp_path.iterdir()} == {*table_names, VERSIONS_FOLDER}
    assert len(table_names) == 7
    for name in table_names - {"scorecard"}:
        _, sql = QUERIES[name]
        assert_same_rows(
            read_path(spark, str(tmp_path / name)), run_sql(sql, awkward_dir)
        )


def test_audit_of_named_view_overwrites_previous_audit(
    spark, small_dir, awkward_dir, tmp_path
):
    audit.write_audit(Inputs(spark, small_dir), str(tmp_path))
    Inputs(spark, awkward_dir).read("raw_feedback").createOrReplaceTempView(
        "audited_export"
    )
    view_inputs = Inputs(spark, awkward_dir).replacing(raw_feedback="audited_export")
    audit.write_audit(view_inputs, str(tmp_path))

    version = get_current_table_version(spark, str(tmp_path))
    assert len(version.notes["side_tables"]) == 7
    for name in (None, *version.notes["side_tables"]):
        _, sql = QUERIES[name or "audit_raw_export"]
        assert_same_rows(read_version(spark, version, name), run_sql(sql, awkward_dir))
