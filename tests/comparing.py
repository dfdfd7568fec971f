"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import csv
import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from siteledger.definitions import definition
from siteledger.sources.schemas import INPUT_SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in the directory."""
    conn = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return conn


def fetch_rows(input_dir: str, query: str) -> list[tuple]:
    with connect(input_dir) as conn:
        return conn.sql(query).fetchall()


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, input_dir: str
) -> None:
    """Assert that schema and rows match the reference SQL, in order if it ends with ORDER BY."""
    query = definition(query_name)
    with connect(input_dir) as conn:
        expected = conn.sql(query)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        is_ordered = re.search(r"^ORDER BY .*\n(LIMIT .*\n)?\Z", query, re.MULTILINE)
        assert_same_rows(
            result_df.collect(), expected.fetchall(), ordered=bool(is_ordered)
        )


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows are equal within floating-point tolerance."""
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        is_match = actual_row == expected_row or all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert is_match, f"got {actual_row}, expected {expected_row}"


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-13)
    return actual == expected


def collect_by_key(frame: DataFrame, key: str, *columns: str) -> dict:
    """Collect columns into a dict by unique key. Values are tuples, or scalars for one column."""
    rows = frame.select(key, *columns).collect()
    values = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(values) == len(rows), f"{key} repeats"
    return values


def read_csv_records(csv_dir: str | Path) -> list[dict[str, str]]:
    """Read the records from a directory of CSV part files, in order, with Python's CSV reader."""
    records = []
    for part_file in sorted(Path(csv_dir).glob("part-*")):
        with part_file.open(encoding="utf-8", newline="") as file:
            records.extend(csv.DictReader(file, strict=True))
    return records


def executed_plan(frame: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final adaptive (AQE) plan."""
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
