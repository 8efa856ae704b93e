"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projection's expressions, once per reference.
    It does not push the filter below a generator, so the columns are emitted by a single-row generator.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
