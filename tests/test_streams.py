"""Test streaming jobs with out-of-order data, duplicate deliveries, crashes and restarts."""

from __future__ import annotations

import json
import shutil
import time
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from shopscout.sources.outputs import VersionedFolder
from shopscout.sources.tables import read_table
from shopscout.streaming.changes import change_feed_parse, shop_replica_stream
from shopscout.streaming.members import user_register_stream
from tests.compare import run_reference_query
from tests.tables import make_change_event, shop, read_input_rows, write_file


def deliver(source_dir, table, rows):
    write_file(source_dir / f"{len(list(source_dir.glob('*')))}.parquet", table, rows)


def split_into_overlapping_batches(data_dir, table):
    """Split the table's rows, in random order, into two batches that share 20% of the rows."""
    rows = read_input_rows(data_dir, table)
    Random(5).shuffle(rows)
    return rows[: len(rows) * 3 // 5], rows[len(rows) * 2 // 5 :]


def run_until_crash(run_job, table, crash_point):
    """Run a job and inject a failure just before or after a batch is written to ``table``."""
    original_publish = VersionedFolder.publish

    def failing_publish(folder, write, kind="full", batch=None):
        if batch is None or not folder.path.endswith(f"/{table}"):
            return original_publish(folder, write, kind, batch)
        if crash_point == "after":
            original_publish(folder, write, kind, batch)
        raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(VersionedFolder, "publish", failing_publish)
        run_job()


def expected_keys(job_name, data_dir):
    """Return the keys a stream must emit exactly once regardless of batching, and the key column name."""
    if job_name == "click_scoring_stream":
        return [
            row["impression_id"]
            for row in run_reference_query(data_dir, "usable_impressions")
        ], "impression_id"
    registrations = run_reference_query(data_dir, "user_register")
    return [
        row["telphone"] for row in registrations if row["status"] == "created"
    ], "telphone"


def copy_without(data_dir, table, target_dir):
    return shutil.copytree(
        data_dir, target_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )


def test_modified_source_file_fails_job(spark, tmp_path):
    rows = [make_change_event(seq, "shop", "INSERT", shop(seq)) for seq in (1, 2)]
    path = tmp_path / "row_changes.parquet" / "0.parquet"
    write_file(path, "row_changes", rows[:1])
    change_feed_parse(spark, tmp_path, tmp_path / "out")
    write_file(path, "row_changes", rows)
    with pytest.raises(ValueError, match="0.parquet has changed"):
        change_feed_parse(spark, tmp_path, tmp_path / "out")
