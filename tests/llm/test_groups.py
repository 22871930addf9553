"""Test that hash groups stay small enough for one task when a third of the rows are identical."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.helpers import rows_of
from tonegauge.llm.frames import assign_hash_groups
from tonegauge.sources.workspace import materialize


@pytest.mark.parametrize("load", [1, 7])
def test_duplicates_are_spread_across_groups_without_row_loss(spark, load):
    key = when(col("id") % 3 > 0, col("id"))
    input_df = materialize(
        spark.range(3000, numPartitions=3).select(key.alias("group"))
    )
    assigned_df, n_groups = assign_hash_groups(
        input_df, xxhash64("group"), lit(load), 100 * load
    )
    sizes = dict(assigned_df.groupBy("group").count().collect())
    assert sorted(sizes) == list(range(n_groups)) == list(range(30))
    assert max(sizes.values()) < 150
    assert rows_of(assigned_df.select("row.*")) == rows_of(input_df)
