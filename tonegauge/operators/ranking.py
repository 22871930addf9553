"""Ranks, running totals and top-k selection for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, zeroifnull

from tonegauge.operators.sizing import materialize_with_size
from tonegauge.sources.workspace import materialize

Ordering = Sequence[Column | str]

_SLICE = "_slice"
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_rows(df: DataFrame, order_by: Ordering, n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank as ``place``. Each task emits at most ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their rank as ``place``.

    Spark keeps only each task's top ``k`` rows per group before the shuffle, so no task receives
    an entire group. If ``k`` is too large for that optimization, an explicit pass does the same.
    """

    def select_top_k(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return input_df.withColumn("place", rank).filter(col("place") <= k)

    if k >= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = select_top_k(
            materialize(df.withColumn(_SLICE, spark_partition_id())),
            *group_cols,
            _SLICE,
        )
    return select_top_k(df, *group_cols).drop(_SLICE)


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Ordering,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running sum ``<name>`` and total ``<name>_total`` within each group.

    ``order_by`` must be unique within a group, and ``group_cols`` must be non-null. A running
    sum of ones gives the row number. The input is computed once. If it is too large for one task,
    it is range-partitioned; each partition's running sums are offset by all earlier partitions.
    """
    sized = materialize_with_size(df)
    group_window = Window.partitionBy(*group_cols)
    if sized.tasks == 1:
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return sized.table.select(
            "*",
            *[
                F.sum(expr).over(running_window).alias(name)
                for name, expr in measures.items()
            ],
            *[
                F.sum(expr).over(group_window).alias(f"{name}_total")
                for name, expr in measures.items()
            ],
        )

    # Range boundaries are sampled, so materialize to give both join sides the same partition ids.
    ranged_df = sized.table.repartitionByRange(sized.tasks, *group_cols, *order_by)
    partitioned_df = materialize(ranged_df.withColumn(_SLICE, spark_partition_id()))
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*group_cols, _SLICE)
        .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()])
        .select(
            *group_cols,
            _SLICE,
            *[
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_before")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.join(offsets, [*group_cols, _SLICE]).select(
        *df.columns,
        *[
            (col(f"{name}_before") + F.sum(expr).over(running_window)).alias(name)
            for name, expr in measures.items()
        ],
        *[f"{name}_total" for name in measures],
    )
