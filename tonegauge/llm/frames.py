"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tonegauge.errors import DataQualityError
from tonegauge.operators.sizing import SizedTable, materialize_with_size

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 1024 * 1024
# A group is skewed if it exceeds this multiple of the target size.
_SKEW_FACTOR = 2


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session sets its own limit.

    With the 64 MB default, every running task holds several copies of a batch in both the JVM and
    Python. The setting persists for the session and does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


def text_or_empty(col_name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def integer_column(df: DataFrame, col_name: str) -> Column:
    """Cast an integer column to long, rejecting other types up front rather than in a task."""
    (field,) = df.select(col_name).schema
    if not isinstance(field.dataType, IntegralType):
        raise DataQualityError(
            f"{col_name} must hold integers, not {field.dataType.simpleString()}"
        )
    return col(col_name).cast("long")


def words_of(col_name: str) -> Column:
    """Split a text column into an ordered array of words. Null yields an empty array."""
    return regexp_extract_all(text_or_empty(col_name), lit(WORD_PATTERN), 0)


def ascii_lower(col_name: str) -> Column:
    """Lowercase only A-Z in a word column. Most words have no uppercase and skip the conversion."""
    lowercased = translate(col_name, string.ascii_uppercase, string.ascii_lowercase)
    return when(col(col_name).rlike("[A-Z]"), lowercased).otherwise(col(col_name))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def broadcast_if_small(sized_table: SizedTable) -> DataFrame:
    """Return the table with a broadcast hint if it is small enough, and unchanged otherwise."""
    return (
        broadcast(sized_table.table)
        if sized_table.fits_broadcast
        else sized_table.table
    )


def filter_by_keys(df: DataFrame, key: Column, keys: SizedTable, how: str) -> DataFrame:
    """Keep rows whose ``key`` is in (``semi``) or not in (``anti``) the one-column table ``keys``.

    A small key table is broadcast to avoid a shuffle.
    """
    join_key_col = unique_column_name(df, "listed")
    return df.join(
        broadcast_if_small(keys).toDF(join_key_col), key == col(join_key_col), how
    )


def assign_hash_groups(
    materialized_df: DataFrame,
    row_hash: Column,
    row_size: Column,
    target_group_size: int,
) -> tuple[DataFrame, int]:
    """Return ``(group, row)`` rows in groups of about ``target_group_size``, and the group count.

    ``row_hash`` determines a row's group, independently of partitioning. If duplicate hashes skew a
    group, its rows are redistributed across all groups by row position instead. The input must
    therefore be materialized so that task retries produce the same assignment.
    """
    df = materialized_df.select(
        row_hash.alias("draw"), row_size.alias("load"), struct("*").alias("row")
    )
    num_groups = max(
        1, math.ceil((df.agg(F.sum("load")).first()[0] or 0) / target_group_size)
    )
    df = df.withColumn("group", pmod("draw", lit(num_groups)))
    group_id = col("group")
    if num_groups > _SKEW_FACTOR:
        group_sizes_df = df.groupBy("group").agg(F.sum("load").alias("crowd"))
        skewed_groups = materialize_with_size(
            group_sizes_df.filter(col("crowd") > _SKEW_FACTOR * target_group_size)
        )
        if skewed_groups.rows:
            fallback_group_id = pmod(
                xxhash64(monotonically_increasing_id()), lit(num_groups)
            )
            df = df.withColumn("by_place", fallback_group_id).join(
                broadcast_if_small(skewed_groups), "group", "left"
            )
            group_id = when(col("crowd").isNull(), group_id).otherwise(col("by_place"))
    return df.select(group_id.alias("group"), "row"), num_groups
