"""Tests that each query with a SQL equivalent returns the same rows as that SQL."""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.helpers import assert_same_rows, run_concurrently, run_sql

QUERY_MODULES = (
    "export",
    "lexicon",
    "scores",
    "performers",
    "themes",
    "features",
    "streams",
)

# Together, these queries cover every operator that has a separate plan for large tables.
SIZE_DEPENDENT_QUERIES = (
    "prepare_feedback",
    "abbreviation_usage",
    "signed_gap_quartiles",
    "score_pair_counts",
    "median_split_performers",
    "cumulative_score_share",
    "tail_performers",
    "responses_with_agent_volume",
    "gap_key_phrases",
    "encode_sequences",
)


def discover_queries_with_sql() -> dict[str, tuple]:
    """Map each query name to its function and matching SQL constant."""
    queries = {}
    for module_name in QUERY_MODULES:
        query_module = importlib.import_module(f"tonegauge.plans.{module_name}")
        sql_module = importlib.import_module(f"tonegauge.plans.{module_name}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if not name.startswith("_") and hasattr(sql_module, name.upper()):
                queries[name] = query, getattr(sql_module, name.upper())
    return queries


QUERIES = discover_queries_with_sql()


def check(spark, name, data_dir):
    """Assert that the query matches its reference SQL and return the expected rows."""
    query, sql = QUERIES[name]
    expected = run_sql(sql, data_dir)
    assert_same_rows(query(spark, data_dir), expected)
    return expected


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return run_concurrently(lambda name: check(spark, name, data_dir), QUERIES)


@pytest.fixture(scope="module")
def minimal_comparisons(spark, minimal_dir):
    return run_concurrently(lambda name: check(spark, name, minimal_dir), QUERIES)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_full_tables(comparisons, name):
    assert len(comparisons[name].result()) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_minimal_tables(minimal_comparisons, name):
    minimal_comparisons[name].result()


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_table_plans(spark, awkward_dir, name):
    check(spark, name, awkward_dir)
