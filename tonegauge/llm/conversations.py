"""Repair conversation structure with minimum-cost edits.

``repair_conversations`` computes the edits, ``repaired_turns`` applies them, and ``repair_report``
aggregates them per conversation. Materialize the edits first if you need both outputs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    floor,
    lag,
    lead,
    left,
    length,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    replace,
    right,
    rtrim,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tonegauge.llm import dialogue_search as search
from tonegauge.llm.dialogue_grammar import (
    BLANK,
    DUPLICATE,
    END,
    FAULTS,
    NO_ROLE,
    ROLE_NAMES,
    START,
    TRUNCATED,
    EditCosts,
    build_transition_table,
)
from tonegauge.llm.frames import limit_batch_bytes, filter_by_keys, text_or_empty
from tonegauge.operators.ranking import add_running_totals
from tonegauge.operators.sizing import materialize_with_size
from tonegauge.sources.workspace import materialize

BLOCK_ROWS = 10_000

_ORDER_COLS = ("turn", "role", "text")
_BLOCK_KEYS = ["conversation", "block"]
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    ``turns`` has ``conv_id``, an integer ``turn``, ``role`` and ``text``. A row's ``fault`` is the
    first that applies: ``blank`` (only ASCII whitespace), ``duplicate`` (same role and text as an
    earlier row in the conversation) or ``truncated`` (does not end in one of ``.!?``). Blank and
    duplicate rows are always deleted. Cost ties are broken lexicographically by edit codes.

    The result has one row per edit: ``conv_id``, a zero-based ``step``, ``edit`` (``D`` delete,
    ``I`` insert an empty turn, ``K`` keep, ``R`` change the role), its ``cost``, the input row's
    ``turn``, ``given_role``, ``fault`` and ``text``, and the ``position`` and ``role`` in the
    repaired conversation. The last two are null for a deletion.

    Rows are ordered by turn (nulls first), then role and text. A null role or text is treated as
    empty, rows with a null ``conv_id`` form one conversation, and repeated rows are duplicates.
    Texts are used in full, other columns are ignored, and empty input returns no rows.
    Conversations with more than ``block_rows`` rows are split into blocks and distributed across
    tasks, which does not affect the result.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be positive")
    limit_batch_bytes(turns.sparkSession)
    df = turns.select(
        # Wrap the id in a struct so that nulls join and group like any other key.
        struct("conv_id").alias("conversation"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    sizes = df.groupBy("conversation").count()
    long_keys = materialize_with_size(
        sizes.filter(col("count") > block_rows).select("conversation")
    )
    transitions = build_transition_table(costs)
    if not long_keys.rows:
        return _decode_edits(_build_single_blocks(df), transitions, costs)
    short_df, long_df = (
        filter_by_keys(df, df.conversation, long_keys, how) for how in ("anti", "semi")
    )
    blocks = _build_chained_blocks(long_df, transitions, costs.slack, block_rows)
    return _decode_edits(_build_single_blocks(short_df), transitions, costs).union(
        _decode_edits(blocks, transitions, costs)
    )


def repaired_turns(edits: DataFrame) -> DataFrame:
    """Apply the edits and return the turns, renumbered consecutively from 0 per conversation."""
    retained = edits.filter(col("edit") != "D")
    return retained.select("conv_id", col("position").alias("turn"), "role", "text")


def repair_report(edits: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return one row per conversation with issue counts, ``cost`` and all edit codes as ``audit``.

    ``gaps`` counts missing turn numbers between the first and last turn, the three fault columns
    count rows, and ``illegal`` counts adjacent pairs whose original roles are not su, ua or au.
    Edits are pre-aggregated by block, so only a long conversation's edit codes and role initials
    are collected in a single task.
    """

    def concat_ordered(order_col: str, value: Column) -> Column:
        sorted_parts = sort_array(
            collect_list(struct(order_col, value.alias("letters")))
        )
        return array_join(sorted_parts["letters"], "")

    conversation = struct("conv_id").alias("conversation")
    sum_cols = (*FAULTS, "cost")
    blocks = edits.groupBy(
        conversation, floor(col("step") / block_rows).alias("block")
    ).agg(
        *[count_if(col("fault") == fault).alias(fault) for fault in FAULTS],
        F.sum("cost").alias("cost"),
        concat_ordered("step", col("edit")).alias("audit"),
        concat_ordered(
            "step", when(col("edit") != "I", _role_initial("given_role"))
        ).alias("initials"),
    )
    totals = blocks.groupBy("conversation").agg(
        *[F.sum(name).alias(name) for name in sum_cols],
        *[
            concat_ordered("block", col(name)).alias(name)
            for name in ("audit", "initials")
        ],
    )
    span = F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1
    gaps = zeroifnull(span - count_distinct("turn")).try_cast("long").alias("gaps")
    num_legal_pairs = regexp_count("initials", lit("s(?=u)|u(?=a)|a(?=u)"))
    return totals.join(edits.groupBy(conversation).agg(gaps), "conversation").select(
        "conversation.conv_id",
        "gaps",
        *FAULTS,
        (length("initials") - 1 - num_legal_pairs).cast("long").alias("illegal"),
        "cost",
        "audit",
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute each conversation's ``sha256`` over its ``role:text`` lines in turn order.

    SHA-256 is sequential, so each conversation streams through one task, a batch at a time.
    """

    def hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = hashlib.sha256()
        for batch in batches:
            digests = []
            for line, is_last in zip(
                batch["line"].to_pylist(), batch["is_last"].to_pylist()
            ):
                hasher.update(line if is_last else line + b"\n")
                if is_last:
                    digests.append(hasher.hexdigest())
                    hasher = hashlib.sha256()
            ids = batch["conv_id"].filter(batch["is_last"])
            yield pa.record_batch(
                {"conv_id": ids, "sha256": pa.array(digests, pa.string())}
            )

    line = concat(text_or_empty("role"), lit(":"), text_or_empty("text")).cast("binary")
    is_last = lead(lit(False), 1, True).over(
        Window.partitionBy("conv_id").orderBy(*_ORDER_COLS)
    )
    lines = turns.select("conv_id", line.alias("line"), is_last.alias("is_last"))
    return lines.mapInArrow(
        hash_transcripts, _extend_schema(lines.select("conv_id"), "sha256 string")
    )


def _build_single_blocks(df: DataFrame) -> DataFrame:
    """Treat each conversation as one block. Building and decoding these takes a single shuffle."""
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "place"
    )
    row_number = F.row_number().over(
        Window.partitionBy("conversation").orderBy(*_ORDER_COLS)
    )
    boundary = struct(*map(lit, (START, END, 0, 0))).cast(
        f"struct<{search.BOUNDARY_FIELDS}>"
    )
    return df.withColumns(
        {"place": row_number, "block": lit(0), "border": boundary}
    ).withColumn("fault", _classify_fault(F.row_number().over(duplicate_window) > 1))


def _build_chained_blocks(
    df: DataFrame, transitions: search.TransitionTable, slack: int, block_rows: int
) -> DataFrame:
    """Split long conversations into blocks, with boundary states from the optimal full repair."""
    # Break ties between identical rows with a generated id, which is materialized before use.
    with_id = df.withColumn("arrival", monotonically_increasing_id())
    numbered = add_running_totals(
        with_id, ["conversation"], [*_ORDER_COLS, "arrival"], {"place": lit(1)}
    )
    first_occurrences = (
        numbered.groupBy("conversation", "role", sha2("text", 256))
        .agg(F.min("place").alias("place"))
        .select("conversation", "place", lit(True).alias("is_first"))
    )
    blocks = materialize(
        numbered.join(first_occurrences, ["conversation", "place"], "left").withColumns(
            {
                "block": floor((col("place") - 1) / block_rows),
                "fault": _classify_fault(col("is_first").isNull()),
            }
        )
    )

    exit_state = when(col("place") == col("place_total"), END).alias("exit")
    search_input = blocks.select(
        *_BLOCK_KEYS,
        "place",
        _role_initial("role").alias("initial"),
        "fault",
        exit_state,
    )
    block_paths = search_input.groupBy(*_BLOCK_KEYS).applyInArrow(
        lambda block: search.find_block_paths(transitions, slack, block),
        _extend_schema(
            search_input.select(_BLOCK_KEYS),
            f"crossings array<struct<{search.BLOCK_PATH_FIELDS}>>",
        ),
    )
    sorted_paths = (
        block_paths.repartition("conversation")
        .sortWithinPartitions(_BLOCK_KEYS)
        .select(struct(*_BLOCK_KEYS).alias("row"), "crossings")
    )
    boundaries = sorted_paths.mapInArrow(
        partial(search.chain_blocks, slack),
        _extend_schema(sorted_paths.select("row"), search.BOUNDARY_FIELDS),
    )
    boundary = struct(*boundaries.columns[1:]).alias("border")
    return blocks.join(boundaries.select("row.*", boundary), _BLOCK_KEYS)


def _decode_edits(
    blocks: DataFrame, transitions: search.TransitionTable, costs: EditCosts
) -> DataFrame:
    """Decode each block between its boundary states and return one row per edit."""
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("place")
    with_boundaries = blocks.withColumns(
        {
            "border": when(lag("place").over(block_window).isNull(), col("border")),
            "exit": when(lead("place").over(block_window).isNull(), col("border.exit")),
        }
    )
    search_input = with_boundaries.sortWithinPartitions(*_BLOCK_KEYS, "place").select(
        struct("conversation.conv_id", *_ORDER_COLS, "fault").alias("row"),
        "border",
        _role_initial("role").alias("initial"),
        "fault",
        "exit",
    )
    schema = _extend_schema(search_input.select("row"), search.EDIT_FIELDS)
    decoded = search_input.mapInArrow(
        partial(search.edit_rows, transitions, costs.slack), schema
    )

    edit, edit_index = col("edit"), col("number")
    # An inserted turn does not inherit values from the adjacent input row.
    row = when(edit != "I", col("row"))
    base_cost = _map_lookup(
        {"D": costs.delete, "I": costs.insert, "K": 0, "R": costs.rerole}, edit
    )
    truncation_penalty = when(
        (edit != "D") & (row["fault"] == TRUNCATED), costs.truncated
    )
    turns_before = length(replace(left("letters", edit_index), lit("D")))
    new_role = _map_lookup(ROLE_NAMES, substring("roles", edit_index + 1, 1))
    return decoded.select(
        "*", posexplode(split("letters", "")).alias("number", "edit")
    ).select(
        "row.conv_id",
        (col("step") + edit_index).alias("step"),
        "edit",
        (base_cost + zeroifnull(truncation_penalty)).cast("long").alias("cost"),
        row["turn"].alias("turn"),
        row["role"].alias("given_role"),
        row["fault"].alias("fault"),
        coalesce(row["text"], lit("")).alias("text"),
        when(edit != "D", col("position") + turns_before).alias("position"),
        when(edit == "K", row["role"]).otherwise(new_role).alias("role"),
    )


def _classify_fault(is_duplicate: Column) -> Column:
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    return (
        when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*_SENTENCE_ENDS), TRUNCATED)
    )


def _role_initial(role_col: str) -> Column:
    initial = left(role_col, lit(1))
    return when(initial.isin("s", *ROLE_NAMES), initial).otherwise(NO_ROLE)


def _map_lookup(mapping: dict, key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit([*mapping]), lit([*mapping.values()])), key
    )


def _extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(fields_ddl)])
