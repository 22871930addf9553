"""Temperature-based source mixing using only DataFrame operations.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``. An exponent of 1
preserves the corpus distribution, and 0 weights all sources equally.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    percentile,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tonegauge.llm.frames import unique_column_name, words_of
from tonegauge.operators.joins import join_totals
from tonegauge.operators.sizing import materialize_with_size

# A single aggregation evaluates every midpoint reachable in this many bisection steps.
_BISECTIONS_PER_PASS = 8
_PASSES = 4


@dataclass(frozen=True)
class MixTarget:
    """Configuration for the target mixture.

    ``evenness`` sets the target entropy of the weights, from 0 (the corpus distribution) to 1
    (uniform). ``entropy_bits`` overrides it with an explicit value. The mixture has
    ``budget_share`` times as many tokens as the corpus. No source is used more than ``max_epochs``
    times, and this limit takes precedence over the target entropy.

    With ``budget_share=None``, the weights meet the target entropy and the mixture is as large as
    ``max_epochs`` allows at those weights. To prevent a tiny source from collapsing the budget, the
    smallest sources, up to a combined ``minor_share`` of the tokens, do not constrain it: they are
    capped at ``max_epochs`` and are underrepresented relative to their weights.
    """

    evenness: float = 0.9
    entropy_bits: float | None = None
    budget_share: float | None = 1.0
    max_epochs: float = 4.0
    blocks_per_source: int = 4096
    seed: int = 0
    minor_share: float = 0.01

    def __post_init__(self) -> None:
        budget_share = (
            self.max_epochs if self.budget_share is None else self.budget_share
        )
        if not 0 < budget_share <= self.max_epochs < math.inf:
            raise ValueError(
                "budget_share must be positive and at most the finite max_epochs"
            )
        if not 0 <= self.evenness <= 1 or self.blocks_per_source < 1:
            raise ValueError(
                "evenness must lie in [0, 1] and blocks_per_source be positive"
            )
        if not 0 <= self.minor_share < 1:
            raise ValueError("minor_share must lie in [0, 1)")


@dataclass(frozen=True)
class Mixture:
    """The mixed ``rows``, and ``weights`` with each source's token count, weight and budget."""

    rows: DataFrame
    weights: DataFrame
    exponent: float


def mix_sources(
    docs_df: DataFrame,
    target: MixTarget = MixTarget(),
    id_col: str = "doc_id",
    source_col: str = "source",
    tokens: Column | None = None,
) -> Mixture:
    """Upsample or downsample documents so that each source meets its token budget.

    ``tokens`` is the document size and defaults to the word count of ``text``. Each source is split
    into blocks by ID hash. Every epoch reads the blocks in a new permutation, stopping at the block
    boundary nearest to the budget. Only block totals are shuffled or sorted, so a skewed source
    costs no more than any other.

    A row is returned each time it is sampled, with a zero-based ``epoch``, its ``source_weight``
    and a ``position`` in [0, 1). Sorting by position interleaves the sources by weight. These three
    columns overwrite input columns with the same names; other columns pass through.

    Null is treated as a regular source. Null or negative sizes count as 0, and a source with no
    tokens gets no weight and no rows. Rows with the same ID, including null, share a block and all
    count. Documents are never truncated. Empty input returns no rows.
    """
    doc_size = greatest(
        (size(words_of("text")) if tokens is None else tokens).cast("long"), lit(0)
    )
    block_number = pmod(
        xxhash64(lit(target.seed), col(id_col)), lit(target.blocks_per_source)
    )
    # Null struct fields compare as equal, so wrapping the source makes the join null-safe.
    block_key = struct(
        struct(col(source_col).alias("name")).alias("source"),
        block_number.alias("number"),
    )
    blocks_df = docs_df.select(
        block_key.alias("block"), doc_size.alias("size")
    ).groupBy("block")
    blocks_df = materialize_with_size(
        blocks_df.agg(F.sum("size").alias("size"), count("*").alias("rows"))
    ).table
    blocks_df = blocks_df.withColumn("source", col("block.source"))

    sources_df = blocks_df.groupBy("source").agg(F.sum("size").alias("tokens"))
    sources_df = materialize_with_size(sources_df.filter(col("tokens") > 0)).table
    exponent, normalizer, total_tokens = _solve_exponent(sources_df, target)
    weight = F.pow(col("tokens") / total_tokens, exponent) / normalizer
    budget_share = target.budget_share
    if budget_share is None:
        limiting_size = sources_df.agg(
            percentile("tokens", target.minor_share, col("tokens"))
        ).first()
        budget_share = (
            target.max_epochs
            * normalizer
            * ((limiting_size[0] or total_tokens) / total_tokens) ** (1 - exponent)
        )
    budget = least(
        weight * total_tokens * budget_share, col("tokens") * target.max_epochs
    )
    weights_df = sources_df.withColumns({"weight": weight, "budget": budget})

    block_col, row_count_col, samples_col, sample_col = (
        unique_column_name(docs_df, name) for name in ("block", "rows", "uses", "use")
    )
    schedule = materialize_with_size(
        _schedule_blocks(blocks_df.join(weights_df, "source"), target.seed).toDF(
            block_col, row_count_col, samples_col
        )
    )
    sampled_df = join_totals(
        docs_df.withColumn(block_col, block_key), schedule, [block_col], row_count_col
    )
    output_cols = {
        name: col(sample_col)[name] for name in ("epoch", "source_weight", "position")
    }
    mixed_df = (
        sampled_df.withColumn(sample_col, explode(samples_col))
        .withColumns(output_cols)
        .drop(block_col, row_count_col, samples_col, sample_col)
    )
    return Mixture(
        mixed_df, weights_df.withColumn("source", col("source.name")), exponent
    )


def _solve_exponent(
    sources_df: DataFrame, target: MixTarget
) -> tuple[float, float, int]:
    """Return the smallest feasible exponent, its sum of raw weights, and the total token count.

    Entropy and epoch count both fall as the exponent grows, so bisection applies. Sources are never
    collected to the driver. Without a fixed budget, only the entropy constraint applies.
    """
    num_sources, total_tokens, min_tokens = sources_df.agg(
        count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    if num_sources < 2:
        return 1.0, 1.0, total_tokens or 1

    token_share = col("tokens") / total_tokens
    raw_weight = F.pow(token_share, col("exponent"))
    entropy = log2(F.sum(raw_weight)) - F.sum(raw_weight * log2(raw_weight)) / F.sum(
        raw_weight
    )
    low = 0.0
    high = 1.0
    normalizer = 1.0
    target_entropy = target.entropy_bits
    num_intervals = 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        grid_df = sources_df.select(
            "tokens", explode(sequence(lit(0), lit(num_intervals))).alias("at")
        )
        grid_df = grid_df.withColumn(
            "exponent", low + col("at") * ((high - low) / num_intervals)
        )
        stats_by_exponent = {
            row[0]: row[1:]
            for row in grid_df.groupBy("exponent")
            .agg(F.sum(raw_weight), entropy)
            .collect()
        }
        if target_entropy is None:
            corpus_entropy = stats_by_exponent[1.0][1]
            target_entropy = corpus_entropy + target.evenness * (
                math.log2(num_sources) - corpus_entropy
            )
        for _ in range(_BISECTIONS_PER_PASS):
            mid = (low + high) / 2
            weight_sum, entropy_bits = stats_by_exponent[mid]
            epochs = (
                (target.budget_share or 0)
                * (min_tokens / total_tokens) ** (mid - 1)
                / weight_sum
            )
            if entropy_bits > target_entropy or epochs > target.max_epochs:
                low = mid
            else:
                high, normalizer = mid, weight_sum
    return high, normalizer, total_tokens


def _schedule_blocks(blocks_df: DataFrame, seed: int) -> DataFrame:
    """Return each sampled block with its row count and an array of its scheduled samples."""
    last_epoch = ceil(col("budget") / col("tokens")).cast("int") - 1
    epoch_window = (
        Window.partitionBy("source", "epoch")
        .orderBy(xxhash64(lit(seed), "epoch", "block"), "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    token_offset = col("epoch") * col("tokens") + zeroifnull(
        F.sum("size").over(epoch_window)
    )
    sample_struct = struct(
        "epoch",
        col("weight").alias("source_weight"),
        (col("before") / col("budget")).alias("position"),
    )
    return (
        blocks_df.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("before", token_offset)
        .filter(col("before") + col("size") / 2 < col("budget"))
        .groupBy("block", "rows")
        .agg(sort_array(collect_list(sample_struct)))
    )
