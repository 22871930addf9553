"""Approximate aggregates using mergeable sketches, for when exact ones would shuffle too much.

Each task summarizes its rows in a fixed-size sketch. A group's sketches are merged in two stages,
first within salt buckets and then across them, so no task merges one from every input partition.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

_SALT_BUCKETS = 256

# 2**14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# Keeps the rank error within 0.02% at 99% confidence.
_KLL_SIZE = 16_384

# A frequent-items sketch with m counters has an error of at most 3.5/m of the total count.
_COUNTERS_PER_ITEM = 10


def approx_distincts(
    df: DataFrame, group_cols: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Return each group's exact row count and a named approximate distinct count per column."""
    # Hash the values first so that empty strings are counted; the sketch otherwise ignores them.
    hashes = {
        name: when(isnotnull(col), xxhash64(col)) for name, col in columns.items()
    }
    sketches = [
        hll_sketch_agg(hashes[name], _HLL_REGISTER_BITS).alias(name) for name in columns
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns
    ]
    return _aggregate_in_two_stages(df, group_cols, sketches, estimates)


def approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of ``value`` per group, returning an observed value for each ``pct``.

    Nulls are excluded from both the percentiles and the ``rows`` count.
    """
    non_null_df = df.select(*group_cols, value.cast("double").alias("value")).filter(
        isnotnull("value")
    )
    sketch = kll_sketch_agg_double("value", _KLL_SIZE).alias("sketch")
    merge_agg = kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch")
    merged_df = _aggregate_in_two_stages(non_null_df, group_cols, [sketch], [merge_agg])
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    quantile_rows = inline(arrays_zip(lit(list(percentiles)), quantiles)).alias(
        "pct", "value"
    )
    return merged_df.select(*group_cols, "rows", quantile_rows)


def approx_frequent(
    df: DataFrame, group_cols: Sequence[str], item_col: str, support: float
) -> DataFrame:
    """Return the frequent values of ``item_col`` per group with their ``estimated_occurrences``.

    Values with a relative frequency of at least ``support`` are always included, and those below
    half of it never are. The frequency error is less than a quarter of ``support``.
    """
    max_items = math.ceil(2 / support)
    num_counters = lit(_COUNTERS_PER_ITEM * max_items)
    sketch = call_function(
        "approx_top_k_accumulate", F.col(item_col), num_counters
    ).alias("sketch")
    merge_agg = call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    ).alias("sketch")
    merged_df = _aggregate_in_two_stages(df, group_cols, [sketch], [merge_agg])
    top_items = call_function("approx_top_k_estimate", F.col("sketch"), lit(max_items))
    return (
        merged_df.select(
            *group_cols,
            "rows",
            inline(top_items).alias(item_col, "estimated_occurrences"),
        )
        .filter(F.col("estimated_occurrences") >= F.col("rows") * support * 0.75)
        .drop("rows")
    )


def _aggregate_in_two_stages(
    df: DataFrame,
    group_cols: Sequence[str],
    partial_aggs: Sequence[Column],
    merge_aggs: Sequence[Column],
) -> DataFrame:
    return (
        df.withColumn("_lane", spark_partition_id() % _SALT_BUCKETS)
        .groupBy(*group_cols, "_lane")
        .agg(count("*").alias("rows"), *partial_aggs)
        .groupBy(*group_cols)
        .agg(F.sum("rows").alias("rows"), *merge_aggs)
    )
