"""Test conversation repair against a reference edit script search. All chat turns are synthetic."""

from __future__ import annotations

import gc
import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, spark_partition_id, when

from tests import helpers
from tests.helpers import rows_of
from tests.llm import plain_repair
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tonegauge.llm import survivors
from tonegauge.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
    transcript_digests,
)
from tonegauge.llm.dialogue_grammar import END, START, EditCosts, best_row_transitions
from tonegauge.llm.survivors import SurvivorPaths
from tonegauge.sources.tables import create_small_dataframe
from tonegauge.sources.workspace import materialize

SCHEMA = "conv_id long, turn long, role string, text string"
TURN_KINDS = [*product("sua-", (None, "truncated")), ("u", "blank")]


def decode(kinds, costs=EditCosts()):
    decoder = SurvivorPaths(START, costs.slack)
    targets = [None] * (len(kinds) - 1) + [END]
    steps = (
        best_row_transitions(costs, *kind, target)
        for kind, target in zip(kinds, targets)
    )
    edits = [edit for transitions in steps for edit in decoder.advance(transitions)]
    return sum(edit.cost for edit in edits), "".join(edit.letters for edit in edits)


def make_turns(kinds):
    templates = {None: "{}.", "truncated": "{}", "blank": ""}
    return [
        (n, role_code, templates[fault].format(n))
        for n, (role_code, fault) in enumerate(kinds)
    ]


def test_all_short_conversations_match_reference_cost_and_edit_script():
    for kinds in (
        kinds for length in (1, 2, 3) for kinds in product(TURN_KINDS, repeat=length)
    ):
        assert decode(kinds) == plain_repair.repair(make_turns(kinds))[:2]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(TURN_KINDS), min_size=1, max_size=25),
    st.just(EditCosts()) | st.builds(EditCosts, *[st.integers(1, 6)] * 4),
)
def test_longer_conversations_and_custom_costs_match_reference(kinds, costs):
    assert decode(kinds, costs) == plain_repair.repair(make_turns(kinds), costs)[:2]


def test_tie_is_broken_at_start_of_long_unresolved_suffix():
    # With an odd number of user turns any one can be deleted, but parity is only known at the end.
    assert decode([("u", None)] * 1001)[1] == "D" + "KR" * 500
    assert decode([("u", None)] * 1000)[1] == "KR" * 500


def test_resolved_edits_are_pruned_from_survivor_tree():
    costs = EditCosts()
    rng = random.Random(0)
    max_unresolved = 0
    transitions = {
        kind: best_row_transitions(costs, *kind, None) for kind in TURN_KINDS
    }
    decoder = SurvivorPaths(START, costs.slack)
    for i in range(20_000):
        kind = rng.choice(TURN_KINDS) if rng.random() < 0.2 else ("ua"[i % 2], None)
        decoder.advance(transitions[kind])
        max_unresolved = max(max_unresolved, decoder.unresolved_steps)
    assert max_unresolved < 30
    assert sum(type(obj) is survivors._Node for obj in gc.get_objects()) < 4 * 30


def make_malformed_conversations():
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "Sure?\x0b\n",
        "Fine. ",
        *(f"Turn {n}!" for n in range(25)),
    ]
    conversations = {
        conv_id: [
            (
                rng.choice([None, n, n, n, n - 1, 3 * n]),
                rng.choice(roles),
                rng.choice(texts),
            )
            for n in range(rng.randint(1, 14))
        ]
        for conv_id in [None, *range(150)]
    }
    conversations[None] += [(5, "user", "Again.")] * 4
    conversations[-1] = [
        (-(2**61), "user", "Long " * 200_000 + "."),
        (2**61, "user", "Short."),
    ]
    return conversations


@pytest.mark.parametrize(
    ("block_rows", "costs"),
    [(10_000, EditCosts()), (3, EditCosts()), (2, EditCosts(4, 6, 1, 0))],
)
def test_repairs_malformed_conversations_for_any_block_size(spark, block_rows, costs):
    conversations = make_malformed_conversations()
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA)
    ).repartition(3)
    with helpers.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        edits = materialize(repair_conversations(df, costs, block_rows))
        digests = dict(transcript_digests(repaired_turns(edits)).collect())

    reports = {row[0]: row[1:] for row in repair_report(edits, block_rows).collect()}
    expected_rows = []
    for conv_id, turns in conversations.items():
        *metrics, digest = plain_repair.report(turns, costs)
        expected_turns = plain_repair.repair(turns, costs)[2]
        assert list(reports.pop(conv_id)) == metrics
        assert digests.get(conv_id) == (digest if expected_turns else None)
        expected_rows += [(conv_id, i, *turn) for i, turn in enumerate(expected_turns)]
    assert not reports
    assert rows_of(repaired_turns(edits)) == rows_of(
        create_small_dataframe(spark, expected_rows, SCHEMA)
    )


def test_skewed_conversation_is_split_across_tasks(spark):
    # Half of the rows are duplicates of the first turn.
    turn = when(col("id") < 6000, col("id")).otherwise(0)
    role = when(turn % 2 == 0, "user").otherwise("assistant")
    df = spark.range(12_000).select(lit("one"), turn, role, concat(turn, lit(".")))
    large_cluster_conf = {
        "spark.tonegauge.rowsPerTask": 1500,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with helpers.settings(spark, large_cluster_conf):
        edits = repair_conversations(
            df.toDF("conv_id", "turn", "role", "text"), block_rows=200
        )
        edits = materialize(edits.withColumn("task", spark_partition_id()))
    assert max(size for _, size in edits.groupBy("task").count().collect()) < 12_000 / 3
    assert repair_report(edits).first().audit == "K" + "D" * 6000 + "K" * 5999


def test_empty_input_returns_no_rows(spark):
    edits = repair_conversations(create_small_dataframe(spark, [], SCHEMA))
    assert repair_report(edits).collect() == []
    assert transcript_digests(repaired_turns(edits)).collect() == []
