"""Tests for atomic overwrites: readers see a complete table no matter where a write fails."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.helpers import rows_of, inject_crash_at
from tonegauge.errors import ConflictError, LocationError
from tonegauge.sources import versions
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.tables import (
    FILE_FORMATS,
    overwrite_table,
    read_path,
    read_version,
    restore_table,
    create_small_dataframe,
    get_current_table_version,
)

OLD_ROWS = [(0,), (1,)]
NEW_ROWS = [(5, "new"), (6, "new"), (7, "new")]


def make_replacement_df(spark):
    return spark.range(5, 8, numPartitions=3).withColumn("note", lit("new"))


@pytest.mark.parametrize("is_plain", [False, True])
def test_crash_at_any_step_leaves_complete_table_and_allows_retry(
    spark, tmp_path, is_plain
):
    snapshots = []
    for step in count():
        path, old_df = str(tmp_path / str(step)), spark.range(2, numPartitions=1)
        if is_plain:
            old_df.write.parquet(path)
        else:
            overwrite_table(old_df, path)
        with pytest.MonkeyPatch.context() as patch:
            inject_crash_at(patch, step)
            try:
                overwrite_table(
                    make_replacement_df(spark),
                    path,
                    side_tables={"ids": spark.range(1)},
                )
                break
            except InterruptedError:
                snapshots.append(rows_of(read_path(spark, path)))
        if snapshots[-1] == NEW_ROWS:
            assert rows_of(
                read_version(spark, get_current_table_version(spark, path), "ids")
            ) == [(0,)]
        overwrite_table(make_replacement_df(spark), path)
        assert rows_of(read_path(spark, path)) == NEW_ROWS
        assert [entry.name for entry in Path(path).iterdir()] == [
            versions.VERSIONS_FOLDER
        ]
    assert snapshots == [OLD_ROWS] * 5 + [NEW_ROWS] * (len(snapshots) - 5)
    assert NEW_ROWS in snapshots


def test_overwrite_computes_and_writes_rows_once(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    overwrite_table(spark.range(2), str(tmp_path))
    existing_files = set(tmp_path.rglob("*.parquet"))
    df = make_replacement_df(spark)
    overwrite_table(df.mapInArrow(count_rows, df.schema), str(tmp_path), verify=rows_of)
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert row_counter.value == 3
    assert rows_of(spark.read.parquet(*map(str, new_files))) == NEW_ROWS


def test_reads_during_writes_see_consistent_snapshots_in_order(spark, tmp_path):
    def write_version(num_rows):
        overwrite_table(
            spark.range(num_rows, numPartitions=4).toDF(f"of_{num_rows}"), str(tmp_path)
        )

    write_version(10)
    initial_df = read_path(spark, str(tmp_path))
    row_counts = []
    with ThreadPoolExecutor(1) as pool:
        futures = [pool.submit(write_version, num_rows) for num_rows in range(11, 17)]
        while not futures[-1].done():
            df = read_path(spark, str(tmp_path))
            row_counts.append(df.count())
            assert df.columns == [f"of_{row_counts[-1]}"]
    assert [future.exception() for future in futures] == [None] * 6
    assert row_counts == sorted(row_counts) != []
    assert initial_df.count() == 10


def test_overwrite_can_read_from_target_table(spark, tmp_path):
    df = overwrite_table(spark.range(2), str(tmp_path))
    assert rows_of(overwrite_table(df.union(df), str(tmp_path))) == sorted(OLD_ROWS * 2)


@pytest.mark.parametrize("fmt", FILE_FORMATS)
def test_read_resolves_format_and_schema_from_path(spark, tmp_path, fmt):
    schema = "id int, share double, flag boolean, absent string"
    for rows in ([(1, 0.5, True, None)], []):
        df = create_small_dataframe(spark, rows, schema)
        overwrite_table(df, str(tmp_path), fmt)
        stored_df = read_path(spark, str(tmp_path))
        assert (stored_df.dtypes, rows_of(stored_df)) == (df.dtypes, rows)


def test_restores_earlier_version_and_lists_unused_folders(spark, tmp_path):
    path = str(tmp_path)
    for df in (spark.range(2), make_replacement_df(spark), spark.range(9)):
        overwrite_table(df, path)
    assert restore_table(spark, path, 1).number == 4
    assert rows_of(read_path(spark, path)) == OLD_ROWS

    _, v2, v3, _ = versions.history(spark, path)
    assert rows_of(read_version(spark, v2)) == NEW_ROWS
    assert versions.find_unused_folders(spark, path) == [v2.folder]
    assert versions.find_unused_folders(spark, path, keep=1) == sorted(
        [v2.folder, v3.folder]
    )
    Path(v2.folder).rename(tmp_path / "_elsewhere")
    for version_number, reason in ((2, "are gone"), (5, "no version 5")):
        with pytest.raises(LocationError, match=reason):
            restore_table(spark, path, version_number)


def test_current_version_returns_latest_commit(spark, tmp_path):
    assert versions.current_version(spark, str(tmp_path)) is None
    for version_number in range(1, 20):
        with versions.new_version(spark, str(tmp_path)) as pending_version:
            pending_version.notes["written"] = version_number
        latest = versions.current_version(spark, str(tmp_path))
        assert (latest.number, latest.notes) == (
            version_number,
            {"written": version_number},
        )


def test_last_concurrent_writer_wins_unless_base_version_is_stale(spark, tmp_path):
    def commit_concurrent_write(_):
        overwrite_table(spark.range(2), str(tmp_path))

    overwrite_table(
        make_replacement_df(spark), str(tmp_path), verify=commit_concurrent_write
    )
    assert rows_of(read_path(spark, str(tmp_path))) == NEW_ROWS
    with pytest.raises(ConflictError), versions.new_version(
        spark, str(tmp_path), 2
    ) as pending_version:
        commit_concurrent_write(spark.range(1).write.parquet(pending_version.folder))
    assert rows_of(read_path(spark, str(tmp_path))) == OLD_ROWS
    assert not Path(pending_version.folder).exists()


def test_overwrite_moves_unversioned_table_to_hidden_folder(spark, tmp_path):
    spark.range(2).write.mode("append").parquet(str(tmp_path))
    overwrite_table(make_replacement_df(spark), str(tmp_path))
    assert spark.read.schema("id long").parquet(str(tmp_path)).isEmpty()
    (backup_dir,) = versions.find_unused_folders(spark, str(tmp_path))
    assert rows_of(spark.read.parquet(backup_dir)) == OLD_ROWS


def test_overwrite_rejects_single_file_target(spark, tmp_path):
    (tmp_path / "table.parquet").write_text("keep me")
    with pytest.raises(LocationError, match="single file"):
        overwrite_table(spark.range(1), str(tmp_path / "table.parquet"))
    assert (tmp_path / "table.parquet").read_text() == "keep me"


def test_inputs_resolve_to_current_version(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path))
    seen_versions = []
    for lemma in ("go", "wend"):
        lemmas_df = create_small_dataframe(
            spark, [("went", lemma)], "token string, lemma string"
        )
        overwrite_table(lemmas_df, inputs.location("lemmas"))
        seen_versions.append(inputs.version("lemmas"))
    assert seen_versions[0] != seen_versions[1]
    stream_writer = (
        inputs.stream("lemmas")
        .writeStream.format("memory")
        .queryName("streamed_lemmas")
    )
    stream_writer.trigger(availableNow=True).start().awaitTermination()
    assert rows_of(spark.table("streamed_lemmas")) == [("went", "wend")]
