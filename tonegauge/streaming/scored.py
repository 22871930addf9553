"""Streaming jobs that read scored responses."""

from __future__ import annotations

from tonegauge.columns import AGENT_COL
from tonegauge.operators.entities import ENTITY_KEY, STAT_COLUMNS, entity_stats
from tonegauge.operators.gaps import contradictions
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.keyed import KeyedTable
from tonegauge.streaming.running import (
    RunningStream,
    StreamOptions,
    append_deduplicated,
    merge_into,
)


def entity_stats_stream(
    inputs: Inputs, output: str, options: StreamOptions
) -> RunningStream:
    """Upsert each entity's rating statistics. The state is one small row per entity."""
    inputs.protect("scored_feedback", output=output)
    scored_df = inputs.stream("scored_feedback", options.files_per_batch)
    stats_df = entity_stats(scored_df).select(*ENTITY_KEY, *STAT_COLUMNS)
    table = KeyedTable(inputs.spark, output, stats_df.schema, ENTITY_KEY)
    return merge_into(stats_df, table, options)


def alerts_stream(inputs: Inputs, output: str, options: StreamOptions) -> RunningStream:
    """Append one alert per response whose rating contradicts its text.

    Duplicate responses never raise a second alert, however late they arrive.
    """
    inputs.protect("scored_feedback", output=output)
    scored_df = inputs.stream("scored_feedback", options.files_per_batch)
    alerts_df = contradictions(scored_df).select(
        "id", "gap_group", AGENT_COL, "team_manager"
    )
    return append_deduplicated(alerts_df, output, "id", options)
