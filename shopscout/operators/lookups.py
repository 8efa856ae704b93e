"""Key lookups on large sorted tables using predicate pushdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

_MAX_PUSHDOWN_KEYS = 10_000


def build_pushdown_filter(column: str, keys: DataFrame) -> Column:
    """Build an IN predicate from a single column of integer or string keys. Always true if there are too many keys.

    A Parquet scan checks the predicate against its statistics and skips the parts of a sorted table with no match.
    """
    rows = keys.dropna().head(_MAX_PUSHDOWN_KEYS + 1)
    if len(rows) > _MAX_PUSHDOWN_KEYS:
        return lit(True)
    # Sending one SQL string to the JVM is much faster than sending thousands of individual literals.
    literals = {
        f"string(X'{key.encode().hex()}')" if isinstance(key, str) else f"{key}L"
        for (key,) in rows
    }
    return (
        expr(f"{column} IN ({', '.join(sorted(literals))})") if literals else lit(False)
    )


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``table`` with the single-column DataFrame ``keys`` on that column."""
    (column,) = keys.columns
    return table.filter(build_pushdown_filter(column, keys)).join(
        keys, column, "left_semi"
    )
