"""Stream results do not depend on batch boundaries, arrival order, restarts or batch replays."""

from __future__ import annotations

import os
import random
import time

import pytest

from tests.helpers import (
    assert_same_rows,
    make_raw_response,
    read_rows,
    run_sql,
    write_table,
)
from tests.plain_network import nearest_rating, predict_with_saved_network
from tonegauge.errors import LocationError
from tonegauge.plans import export_sql, streams_sql
from tonegauge.sources.inputs import Inputs
from tonegauge.streaming import export, scored
from tonegauge.streaming.running import StreamOptions, append_batches


def backdate(path, days=45):
    timestamp = time.time() - days * 86_400
    os.utime(path, (timestamp, timestamp))


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path):
    """Run a stream over a table shuffled into two files, restarting it between the files.

    The second file is a backfill: it is dated 45 days before the first.
    """

    def run(name, start_stream):
        rows = read_rows(awkward_dir, name)
        random.Random(5).shuffle(rows)
        inputs = Inputs(spark, awkward_dir).replacing(
            **{name: f"{tmp_path}/{name}.parquet"}
        )
        options = StreamOptions(str(tmp_path / "checkpoint"), files_per_batch=1)

        write_table(tmp_path, name, rows[::2], part="first")
        start_stream(inputs, str(tmp_path / "output"), options).result()
        # Clear the commit log so that the first batch is replayed after the restart.
        for commit in (tmp_path / "checkpoint" / "commits").iterdir():
            commit.unlink()
        write_table(tmp_path, name, rows[1::2], part="second")
        backdate(tmp_path / f"{name}.parquet" / "second.parquet")
        start_stream(inputs, str(tmp_path / "output"), options).result()
        return start_stream(inputs, str(tmp_path / "output"), options).result()

    return run


def test_rows_are_prepared_or_rejected_exactly_once(
    spark, awkward_dir, tmp_path, run_with_a_stop
):
    rejected_path = str(tmp_path / "rejected")
    prepared_df = run_with_a_stop(
        "raw_feedback",
        lambda inputs, output, options: export.prepare_stream(
            inputs, output, rejected_path, options
        ),
    )
    assert_same_rows(prepared_df, run_sql(export_sql.PREPARE_FEEDBACK, awkward_dir))
    assert_same_rows(
        spark.read.parquet(rejected_path).select("id", "status", "missing_column"),
        run_sql(
            f"FROM ({export_sql.SCREEN_FEEDBACK}) WHERE status <> 'kept'", awkward_dir
        ),
    )


def test_valid_rows_are_scored_exactly_once(awkward_dir, run_with_a_stop):
    scored_df = run_with_a_stop("raw_feedback", export.score_stream)
    passthrough_cols = ["id", "agent_username", "survey_score", "expanded_comment"]
    prepared_df = run_sql(export_sql.PREPARE_FEEDBACK, awkward_dir)
    assert_same_rows(
        scored_df.select(passthrough_cols), prepared_df.select(passthrough_cols)
    )
    rows = scored_df.collect()
    expected = predict_with_saved_network(
        awkward_dir, [row.expanded_comment for row in rows]
    )
    assert [row.prediction for row in rows] == pytest.approx(expected)
    assert all(
        row.survey_score - row.gap == nearest_rating(row.prediction) for row in rows
    )


@pytest.mark.parametrize(
    ("name", "start", "sql"),
    [
        (
            "raw_feedback",
            export.daily_scores_stream,
            streams_sql.STREAM_DAILY_DEPARTMENT_SCORES,
        ),
        (
            "scored_feedback",
            scored.entity_stats_stream,
            streams_sql.STREAM_ENTITY_STATS,
        ),
        (
            "scored_feedback",
            scored.alerts_stream,
            streams_sql.STREAM_DISCREPANCY_ALERTS,
        ),
    ],
    ids=["daily_scores", "entity_stats", "alerts"],
)
def test_state_is_recovered_after_restart(
    awkward_dir, run_with_a_stop, name, start, sql
):
    assert_same_rows(run_with_a_stop(name, start), run_sql(sql, awkward_dir))


def test_restart_keeps_committed_files_and_excludes_uncommitted_files(spark, tmp_path):
    spark.range(5).coalesce(1).write.parquet(str(tmp_path / "source"))
    table_paths = [tmp_path / "finished", tmp_path / "stopped"]

    def run_stream():
        stream_df = spark.readStream.schema("id long").parquet(str(tmp_path / "source"))
        outputs = {str(path): lambda batch_df: batch_df for path in table_paths}
        return append_batches(
            stream_df, outputs, StreamOptions(str(tmp_path / "checkpoint"))
        ).result()

    pre_restart_df = run_stream()
    initial_files = {
        file.name for path in table_paths for file in path.rglob("*.parquet")
    }
    # Simulate a crash while the stream was writing its second table.
    for marker in [
        *(tmp_path / "checkpoint" / "commits").iterdir(),
        *table_paths[1].rglob("_SUCCESS"),
    ]:
        marker.unlink()
    run_stream()
    assert initial_files < {
        file.name for path in table_paths for file in path.rglob("*.parquet")
    }
    for df in (
        pre_restart_df,
        *(spark.read.parquet(str(path)) for path in table_paths),
    ):
        assert_same_rows(df.select("id"), spark.range(5))


def test_alerts_are_deduplicated_across_batches(spark, awkward_dir, tmp_path):
    row = read_rows(awkward_dir, "scored_feedback")[0]
    discrepancy_row = row | {"survey_score": 5, "predicted_sentiment_score": 1}
    for part in ("first", "second"):
        write_table(tmp_path, "scored_feedback", [discrepancy_row] * 500, part)
    options = StreamOptions(str(tmp_path / "checkpoint"), files_per_batch=1)
    stream = scored.alerts_stream(
        Inputs(spark, str(tmp_path)), str(tmp_path / "alerts"), options
    )
    assert stream.result().count() == 1
    assert [progress.numInputRows for progress in stream.query.recentProgress] == [
        500,
        500,
    ]


def test_batch_writes_only_updated_entities(spark, awkward_dir, tmp_path):
    row = read_rows(awkward_dir, "scored_feedback")[0]
    output = tmp_path / "stats"

    def ingest_batch(part, num_agents):
        rows = [row | {"agent_username": f"agent{i}"} for i in range(num_agents)]
        write_table(tmp_path, "scored_feedback", rows, part)
        options = StreamOptions(str(tmp_path / "checkpoint"))
        stream = scored.entity_stats_stream(
            Inputs(spark, str(tmp_path)), str(output), options
        )
        return stream, stream.result(), set(output.rglob("*.parquet"))

    _, _, files_before = ingest_batch("first", 20_000)
    stream, stats_df, files_after = ingest_batch("second", 100)
    assert files_before < files_after
    assert spark.read.parquet(*map(str, files_after - files_before)).count() == 103
    assert stats_df.filter("responses = 2").count() == 100
    (state,) = stream.query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (20_003, 103)
    assert any("rocksdb" in metric for metric in state.customMetrics)


def test_each_batch_is_read_once_and_partitioned_by_size(spark, awkward_dir, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    inputs = Inputs(spark, awkward_dir).replacing(
        raw_feedback=f"{tmp_path}/raw_feedback.parquet"
    )
    write_table(tmp_path, "raw_feedback", [make_raw_response()] * 10, "small")
    write_table(
        tmp_path, "raw_feedback", [make_raw_response()] * 2_500 * cores, "_arriving"
    )
    options = StreamOptions(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    stream = export.prepare_stream(
        inputs, f"{tmp_path}/kept", f"{tmp_path}/rejected", options
    )
    try:
        stream.query.processAllAvailable()
        staged_file = tmp_path / "raw_feedback.parquet" / "_arriving.parquet"
        staged_file.rename(staged_file.with_stem("large"))
        stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    input_row_counts = [
        progress.numInputRows for progress in stream.query.recentProgress
    ]
    assert list(filter(None, input_row_counts)) == [10, 2_500 * cores]
    assert [len(list(tmp_path.glob(f"kept/batch={n}/*.parquet"))) for n in (0, 1)] == [
        1,
        cores,
    ]


def test_new_checkpoint_rejects_non_empty_output(spark, awkward_dir, tmp_path):
    def run_stream(checkpoint):
        options = StreamOptions(str(tmp_path / checkpoint))
        scored.alerts_stream(
            Inputs(spark, awkward_dir), str(tmp_path / "alerts"), options
        ).result()

    run_stream("first")
    with pytest.raises(LocationError, match="not empty"):
        run_stream("second")


def test_streams_partitioned_export(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, "raw_feedback")
    for day in (0, 1):
        write_table(tmp_path, "raw_feedback", rows[day::2], part=f"day={day}/part")
    inputs = Inputs(spark, str(tmp_path))
    options = StreamOptions(str(tmp_path / "checkpoint"))
    assert "day" not in inputs.read("raw_feedback").columns
    daily_df = export.daily_scores_stream(
        inputs, str(tmp_path / "days"), options
    ).result()
    assert_same_rows(
        daily_df, run_sql(streams_sql.STREAM_DAILY_DEPARTMENT_SCORES, awkward_dir)
    )


def test_streams_catalog_table_with_processing_time_trigger(
    spark, awkward_dir, tmp_path
):
    Inputs(spark, awkward_dir).read("scored_feedback").write.saveAsTable("arriving")
    inputs = Inputs(spark, locations={"scored_feedback": "arriving"})
    options = StreamOptions(str(tmp_path / "checkpoint"), interval="1 second")
    stream = scored.alerts_stream(inputs, str(tmp_path / "alerts"), options)
    try:
        stream.query.processAllAvailable()
        assert stream.query.isActive
    finally:
        stream.query.stop()
    assert_same_rows(
        stream.read(), run_sql(streams_sql.STREAM_DISCREPANCY_ALERTS, awkward_dir)
    )


def test_catalog_table_stream_reads_backfilled_file(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, "scored_feedback")
    folder = tmp_path / "scored_feedback.parquet"
    write_table(tmp_path, "scored_feedback", rows[::2], "first")
    spark.catalog.createTable("backfilled", str(folder))
    inputs = Inputs(spark, locations={"scored_feedback": "backfilled"})
    options = StreamOptions(str(tmp_path / "checkpoint"))
    scored.entity_stats_stream(inputs, str(tmp_path / "stats"), options).result()
    write_table(tmp_path, "scored_feedback", rows[1::2], "second")
    backdate(folder / "second.parquet")
    stats_df = scored.entity_stats_stream(
        inputs, str(tmp_path / "stats"), options
    ).result()
    assert_same_rows(stats_df, run_sql(streams_sql.STREAM_ENTITY_STATS, awkward_dir))


def test_rankings_stream_counts_latest_response_versions_once(
    awkward_dir, run_with_a_stop
):
    rankings_df = run_with_a_stop("raw_feedback", export.rankings_stream)
    assert_same_rows(
        rankings_df, run_sql(streams_sql.STREAM_CURRENT_RANKINGS, awkward_dir)
    )


def test_rankings_stream_rejects_output_missing_checkpointed_batches(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "raw_feedback.parquet").mkdir()
    inputs = Inputs(spark, awkward_dir).replacing(
        raw_feedback=f"{tmp_path}/raw_feedback.parquet"
    )
    options = StreamOptions(str(tmp_path / "checkpoint"))
    assert (
        export.rankings_stream(inputs, str(tmp_path / "live"), options)
        .result()
        .isEmpty()
    )
    write_table(tmp_path, "raw_feedback", [make_raw_response()], part="first")
    assert (
        export.rankings_stream(inputs, str(tmp_path / "live"), options).result().count()
        == 4
    )
    with pytest.raises(LocationError, match="lacks the batches"):
        export.rankings_stream(inputs, str(tmp_path / "other"), options)
