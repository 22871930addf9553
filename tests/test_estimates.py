"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, when

from tests.helpers import read_rows
from tonegauge.operators import sketches
from tonegauge.plans import estimates


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_error_quantiles(spark, folder):
    errors = defaultdict(list)
    for row in read_rows(folder, "scored_feedback"):
        prediction = row["gbt_predicted_sentiment_score"]
        if prediction is not None and math.isfinite(prediction):
            errors[row["department"]].append(abs(prediction - row["survey_score"]))
    rows = estimates.approx_error_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (department, pct) for department in errors for pct in estimates.ERROR_PERCENTS
    )
    for row in rows:
        exact = sorted(errors[row.department])
        min_rank = bisect_left(exact, row.abs_error) + 1
        max_rank = bisect_right(exact, row.abs_error)
        tolerance = 0.001 * len(exact) + 1
        assert row.responses == len(exact)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(exact) * row.pct / 100 <= max_rank + tolerance
        )


def test_department_distinct_counts(spark, folder):
    rows_by_department = defaultdict(list)
    for row in read_rows(folder, "raw_feedback"):
        rows_by_department[row["department"]].append(row)
    rows = estimates.approx_department_distincts(spark, folder).collect()
    assert {row.department for row in rows} == set(rows_by_department) - {None}
    for department, row_count, *approx_counts in rows:
        assert row_count == len(rows_by_department[department])
        for estimate, column in zip(approx_counts, ("id", "agent_username", "comment")):
            exact = len(
                {row[column] for row in rows_by_department[department]} - {None}
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_frequent_ngrams(spark, folder):
    exact_counts = defaultdict(Counter)
    for row in read_rows(folder, "scored_feedback"):
        rating, words = (
            row["predicted_sentiment_score"],
            row["expanded_comment"].lower(),
        )
        words = re.findall(r"\w{2,}", words) if rating != 3 else []
        for n in (2, 3):
            ngrams = (" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
            exact_counts["negative" if rating < 3 else "positive", n].update(ngrams)
    rows = estimates.approx_frequent_ngrams(spark, folder).collect()
    approx_counts = {row[:3]: row.estimated_occurrences for row in rows}
    assert approx_counts
    for (segment, n, ngram), estimate in approx_counts.items():
        counts = exact_counts[segment, n]
        assert counts[ngram] >= 0.001 * counts.total() >= abs(estimate - counts[ngram])
    for group, counts in exact_counts.items():
        threshold = 0.002 * counts.total()
        assert all(
            (*group, ngram) in approx_counts
            for ngram in counts
            if counts[ngram] >= threshold
        )


def test_sketches_stay_within_error_bounds_after_compaction(spark):
    num_rows, id_col = 300_000, col("id")
    # Values 0-9 each occur in 0.2% of rows, 10-19 in under 0.1%, and all others are unique.
    item_col = (
        when(id_col % 500 < 10, id_col % 500)
        .when((id_col % 1500).between(10, 19), id_col % 1500)
        .otherwise(id_col + 100)
    )
    df = spark.range(num_rows, numPartitions=12).select(
        lit("g").alias("group"),
        id_col,
        item_col.cast("string").alias("item"),
        lit("").alias("blank"),
        lit(None).cast("string").alias("absent"),
    )

    for row in sketches.approx_quantiles(df, ["group"], id_col, [1, 50, 99]).collect():
        assert row.value == pytest.approx(
            num_rows * row.pct / 100, abs=0.001 * num_rows
        )
    columns = {name: name for name in ("id", "blank", "absent")}
    distinct_counts = sketches.approx_distincts(df, ["group"], columns).first()
    assert distinct_counts[1:] == (num_rows, pytest.approx(num_rows, rel=0.05), 1, 0)
    frequent_items = (
        sketches.approx_frequent(df, ["group"], "item", 0.002).drop("group").collect()
    )
    assert dict(frequent_items) == pytest.approx(
        {str(n): 600 for n in range(10)}, abs=0.0005 * num_rows
    )


def test_sketches_over_many_groups_are_correct_after_spill(spark):
    num_groups, id_col = 400, col("id")
    df = spark.range(5 * num_groups, numPartitions=2).select(
        (id_col % num_groups).alias("group"), floor(id_col / num_groups).alias("x")
    )
    medians = sketches.approx_quantiles(df, ["group"], col("x"), [50]).collect()
    assert [row[1:] for row in medians] == [(5, 50, 2.0)] * num_groups
    distinct_counts = sketches.approx_distincts(
        df, ["group"], {"values": "x"}
    ).collect()
    assert [row[1:] for row in distinct_counts] == [(5, 5)] * num_groups
    assert sketches.approx_frequent(df, ["group"], "x", 0.2).count() == 5 * num_groups
