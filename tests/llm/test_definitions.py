"""Tests that jobs expressible in plain SQL match their reference queries."""

from __future__ import annotations

import duckdb
import pytest

from shopscout.definitions import build_sql_definition
from shopscout.llm.jobs import benchmark_contamination, near_duplicate_components
from shopscout.sources.tables import table_path


@pytest.mark.parametrize("job", [benchmark_contamination, near_duplicate_components])
def test_job_matches_reference_query(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(sample_dir, name)).create_view(name)
        reference = connection.sql(build_sql_definition(job.__name__))
        columns = reference.columns
        expected = reference.fetchall()
    result_df = job(spark, sample_dir)
    assert result_df.columns == columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
