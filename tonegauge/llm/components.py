"""Connected components by iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tonegauge.llm.frames import broadcast_if_small
from tonegauge.operators.joins import join_totals
from tonegauge.operators.sizing import SizedTable, materialize_with_size


def connected_components(edges: DataFrame) -> SizedTable:
    """Return each ``node`` of the ``(left, right)`` edges with its component's minimum as ``label``.

    In each iteration, every node merges into the lowest-ranked of itself and its neighbours. The
    first iteration ranks nodes by value, which resolves stars in one pass. Later iterations rank
    by a reseeded hash, so even a long chain shrinks by a constant factor each time. Every
    iteration is materialized in the shared folder, and the edges of a high-degree node are never
    shuffled to a single task.
    """
    merge_history: list[SizedTable] = []
    remaining = materialize_with_size(edges.select("left", "right"))
    for iteration in count():
        merge_history.append(_find_merge_targets(remaining.table, iteration))
        remaining = materialize_with_size(
            _contract_edges(remaining.table, merge_history[-1])
        )
        if not remaining.rows:
            break

    roots = merge_history[0].reduced_to(merge_history[0].table.select("node", "label"))
    if len(merge_history) == 1:
        return roots
    for targets in merge_history[1:]:
        roots = materialize_with_size(relabel(roots.table, targets))
    component_stats = roots.table.groupBy("label").agg(
        F.min("node").alias("least"), F.count("*").alias("n")
    )
    labelled = join_totals(
        roots.table, materialize_with_size(component_stats), ["label"], "n"
    )
    return materialize_with_size(labelled.select("node", col("least").alias("label")))


def relabel(df: DataFrame, components: SizedTable) -> DataFrame:
    """Replace each row's ``label`` with that node's label in ``components``, if present.

    The join is skew-aware, so the rows of a large component are not shuffled to a single task.
    """
    label_map = (
        broadcast_if_small(components).select("node", "label").toDF("label", "new")
    )
    if components.fits_broadcast:
        joined = df.join(label_map, "label", "left")
    else:
        sizes = (
            df.groupBy("label")
            .agg(F.count("*").alias("n"))
            .join(label_map, "label", "left")
        )
        joined = join_totals(df, materialize_with_size(sizes), ["label"], "n")
    return joined.withColumn("label", coalesce("new", "label")).select(df.columns)


def _find_merge_targets(edges: DataFrame, iteration: int) -> SizedTable:
    def rank(node_col: str) -> Column:
        priority = xxhash64(node_col, lit(iteration)) if iteration else col(node_col)
        return struct(priority.alias("draw"), col(node_col).alias("node"))

    endpoints = edges.select(
        explode(array("left", "right")).alias("node"),
        least(rank("left"), rank("right")).alias("first"),
    )
    target = min_by("first.node", "first.draw").alias("label")
    return materialize_with_size(
        endpoints.groupBy("node").agg(target, F.count("*").alias("degree"))
    )


def _contract_edges(edges: DataFrame, targets: SizedTable) -> DataFrame:
    for endpoint, other in (("left", "right"), ("right", "left")):
        joined = join_totals(
            edges.withColumnRenamed(endpoint, "node"), targets, ["node"], "degree"
        )
        edges = joined.select(col("label").alias(endpoint), other)
    canonical_edges = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return canonical_edges.filter(col("left") != col("right")).distinct()
