"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tonegauge.limits import MAX_BROADCAST_BYTES
from tonegauge.operators.sizing import SizedTable


def join_totals(
    df: DataFrame, totals: SizedTable, join_keys: Sequence[str], weight: str
) -> DataFrame:
    """Inner-join ``df`` to ``totals``, which has one row per join key.

    ``weight`` names the column of ``totals`` holding an upper bound on each key's row count in
    ``df``. If ``totals`` is small enough, it is broadcast. Otherwise only the hot keys are
    broadcast, to avoid shuffling their rows, and the remaining keys use a shuffle join.
    """
    join_keys = list(join_keys)
    if totals.fits_broadcast:
        return df.join(broadcast(totals.table), join_keys)

    # Fewer than `max_hot_keys` keys can each exceed 1/max_hot_keys of the total weight,
    # so the hot keys fit within the broadcast limit.
    max_hot_keys = max(
        1, MAX_BROADCAST_BYTES.value(df.sparkSession) // totals.widest_row_bytes
    )
    total_weight = totals.table.agg(F.sum(weight)).first()[0] or 0
    is_hot_key = col(weight) > total_weight / max_hot_keys
    hot_totals = totals.table.filter(is_hot_key)
    cold_totals = totals.table.filter(~is_hot_key)
    cold_df = df.join(broadcast(hot_totals.select(join_keys)), join_keys, "left_anti")
    return df.join(broadcast(hot_totals), join_keys).unionByName(
        cold_df.join(cold_totals, join_keys)
    )


def flag_membership(
    df: DataFrame, join_key: str, lookup_df: DataFrame, lookup_key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking whether each row's ``join_key`` is in ``lookup_df``."""
    distinct_keys = (
        lookup_df.select(col(lookup_key).alias(join_key))
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return df.join(distinct_keys, join_key, "left").select(
        *df.columns, col(flag_col).isNotNull().alias(flag_col)
    )
