"""Test that results are unchanged when completed shuffle output is lost and recomputed."""

from __future__ import annotations

import threading
from contextlib import contextmanager

import pytest

from shopscout.jobs import JOBS
from tests.compare import assert_same_rows, run_reference_query, collect_as_dicts


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output at increasing intervals."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        interval_seconds = 0.2
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval_seconds *= 1.1

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name", ["shop_bulk_insert", "search_relevance", "change_latest"]
)
def test_job_recovers_from_lost_shuffle_output(spark, sample_dir, name):
    with losing_shuffle_output(spark):
        rows = collect_as_dicts(JOBS[name](spark, sample_dir))
    assert_same_rows(rows, run_reference_query(sample_dir, name))
