"""Deterministic assignment of responses to dataset splits and shards by hashing their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

SEED = 42
SHARDS = 8


def assign_split(
    df: DataFrame,
    key_col: str = "id",
    test_percent: int = 20,
    validation_percent: int = 16,
    seed: int = SEED,
) -> DataFrame:
    """Add a hash ``bucket`` from 0 to 99 and the corresponding ``split``.

    Rows with the same key share a split, so a duplicate response cannot leak into the test set.
    """
    digest = md5(concat(lit(f"{seed}:"), col(key_col).cast("string")))
    bucket = (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")
    split = (
        when(col("bucket") < test_percent, TEST)
        .when(col("bucket") < test_percent + validation_percent, VALIDATION)
        .otherwise(TRAIN)
    )
    return df.withColumn("bucket", bucket).withColumn("split", split)


def held_out(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(col("split") == TEST)


def filter_train_validation(df: DataFrame) -> DataFrame:
    """Return the train and validation splits, the only rows that may be used to fit a model."""
    return df.filter(col("split") != TEST)


def assign_shard(
    df: DataFrame, num_shards: int = SHARDS, key_col: str = "id"
) -> DataFrame:
    """Add a hash-based ``shard`` number that distributes the keys evenly."""
    return df.withColumn("shard", pmod(xxhash64(key_col), num_shards).cast("int"))
