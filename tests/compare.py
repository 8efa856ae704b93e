"""Helpers for comparing job output with its reference SQL query."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from shopscout.definitions import build_sql_definition
from shopscout.sources.schemas import SCHEMAS
from shopscout.sources.tables import table_path


def run_sql(data_dir: str, query: str) -> list[dict[str, Any]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def run_reference_query(data_dir: str, name: str) -> list[dict[str, Any]]:
    """Run the named reference SQL query and return its rows."""
    return run_sql(data_dir, build_sql_definition(name))


def collect_as_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame as a list of dicts, converting nested rows recursively."""
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(
    actual: list[dict[str, Any]], expected: list[dict[str, Any]]
) -> None:
    """Assert that the rows match, ignoring row order and allowing a small floating-point tolerance."""
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert list(got) == list(
            wanted
        ), f"columns {list(got)}, expected {list(wanted)}"
        assert _values_match(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _sort_key(row: dict[str, Any]) -> str:
    return repr(
        [value for value in row.values() if not isinstance(value, (float, list))]
    )


def _values_match(got: Any, wanted: Any) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, dict):
        return got.keys() == wanted.keys() and all(
            _values_match(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
