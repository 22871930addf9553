"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tonegauge.sources import files, versions
from tonegauge.sources.schemas import INPUT_SCHEMAS
from tonegauge.sources.tables import create_small_dataframe

# A valid synthetic response.
RAW_RESPONSE = {
    "id": 1,
    "created": "2024-03-01 10:00:00",
    "updated": "2024-03-01 10:05:00",
    "comment": "Good service",
    "survey_score": "5",
    "sentiment_score": "4",
    "query_resolved": "Yes",
    "team_manager": "manager1",
    "agent_username": "agent1",
    "department": "Returns",
    "call_type": "Refund",
    "interaction_type": "Call",
    "call_response": "SMS",
}


def make_raw_response(**overrides: object) -> dict:
    return RAW_RESPONSE | overrides


def write_table(
    folder: Path | str, name: str, rows: Sequence[Mapping], part: str = ""
) -> None:
    """Write an input table as a single Parquet file or, with ``part``, add a part file to it."""
    path = Path(folder) / f"{name}.parquet"
    if part:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name])), path
    )


def write_responses(folder: Path | str, comments: Sequence[str]) -> None:
    """Write the raw, training and scored tables with one default response per comment."""
    raw_rows = [
        make_raw_response(id=i, comment=comment) for i, comment in enumerate(comments)
    ]
    scores = {"survey_score": 5, "sentiment_score": 4, "predicted_sentiment_score": 1}
    typed_rows = [
        row | scores | {"query_resolved": True, "expanded_comment": row["comment"]}
        for row in raw_rows
    ]
    write_table(folder, "raw_feedback", raw_rows)
    write_table(folder, "training_feedback", typed_rows)
    write_table(folder, "scored_feedback", typed_rows)


def read_rows(folder: Path | str, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted so that their order is independent of the query plan."""
    return _sort_rows(map(tuple, df.collect()))


def evaluate(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str
) -> list:
    """Evaluate ``expression`` on each of ``values``, supplied as the column ``x``."""
    df = create_small_dataframe(
        spark, list(enumerate(values)), f"position int, x {data_type}"
    )
    return [row[1] for row in sorted(df.select("position", expression).collect())]


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                file_glob = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS FROM '{file_glob}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    tables = [t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)]
    assert _column_types(tables[0]) == _column_types(tables[1])
    left, right = (_sort_rows(zip(*t.to_pydict().values())) for t in tables)
    assert len(left) == len(right)
    for left_row, right_row in zip(left, right):
        assert all(
            map(_close, left_row, right_row)
        ), f"{left_row} differs from {right_row}"


def run_concurrently(
    func: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run ``func`` on each name concurrently. Small queries mostly wait, so this saves minutes."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(func, name) for name in names}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inject_crash_at(monkeypatch, crash_point):
    """Simulate the writer being killed at ``crash_point``, with no cleanup.

    Crash points are numbered from 0, with one before and one after each storage operation.
    """
    counter = count()

    def with_crash_points(operation):
        def wrapper(*args):
            if next(counter) == crash_point:
                raise InterruptedError
            result = operation(*args)
            if next(counter) == crash_point:
                raise InterruptedError
            return result

        return wrapper

    monkeypatch.setattr(versions.PendingVersion, "discard", lambda _: None)
    monkeypatch.setattr(
        DataFrameWriter, "save", with_crash_points(DataFrameWriter.save)
    )
    for name in ("create_whole", "rename"):
        monkeypatch.setattr(files, name, with_crash_points(getattr(files, name)))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"array<{data_type.value_type}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(rows: Iterator[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [
            f"{value:.6f}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
