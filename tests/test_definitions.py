"""Test that every deterministic job returns the same rows as its SQL definition."""

from __future__ import annotations

from functools import partial

import pytest

from shopscout.definitions import has_sql_definition
from shopscout.jobs import JOBS
from shopscout.session import run_concurrently
from tests.compare import assert_same_rows, run_reference_query, collect_as_dicts


def check(spark, name, data_dir):
    expected = run_reference_query(data_dir, name)
    try:
        assert_same_rows(collect_as_dicts(JOBS[name](spark, data_dir)), expected)
    except Exception as error:
        error.add_note(f"{name} on {data_dir}")
        raise
    return len(expected)


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_definition(name)])
def test_job_matches_sql_definition(spark, sample_dir, odd_dir, empty_dir, name):
    sample_row_count, odd_row_count, _ = run_concurrently(
        spark,
        *(
            partial(check, spark, name, data_dir)
            for data_dir in (sample_dir, odd_dir, empty_dir)
        ),
    )
    assert sample_row_count > 0
    assert odd_row_count > 0
