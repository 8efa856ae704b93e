"""Tests for stored tables and scratch directories."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import explode, lit

from shopscout.sources import outputs
from shopscout.sources.outputs import StoredTable, VersionedFolder
from shopscout.sources.scratch import materialize, scratch_scope, get_shared_root


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table", ["id"])


@pytest.fixture
def rows(spark):
    return lambda ids, value: spark.range(1).select(
        explode(lit(ids)).alias("id"), lit(value).alias("value")
    )


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def test_merge_upserts_and_deletes_by_key(spark, table, rows):
    table.replace(rows([1, 2, 2, 3], "first"))
    table.merge(rows([2, 4, 4], "second"), covering=rows([2, 3], ""))
    table.append(rows([5], "third"))
    table.merge(rows([3], "fourth"), covering=rows([5], ""))

    expected = [
        (1, "first"),
        (2, "second"),
        (3, "fourth"),
        (4, "second"),
        (4, "second"),
    ]
    assert collect_sorted(table.read()) == expected
    assert (
        collect_sorted(StoredTable(spark, table.folder.path, ["id"]).read()) == expected
    )
    with pytest.raises(ValueError, match="needs its keys"):
        StoredTable(spark, table.folder.path).read()


def test_batch_writes_are_idempotent_and_support_time_travel(table, rows):
    table.replace(rows([1, 2], "old"))
    table.merge(rows([2], "new"), batch="a")
    table.merge(rows([1], "replayed"), batch="a")

    assert collect_sorted(table.read()) == [(1, "old"), (2, "new")]
    assert collect_sorted(table.read(before="a")) == [(1, "old"), (2, "old")]
    assert collect_sorted(table.written_by("a")) == [(2, "new")]


def test_uncommitted_write_is_not_visible(table, rows):
    table.replace(rows([1], "old"))

    def fail_before_commit(path):
        rows([2], "half").write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.folder.publish(fail_before_commit)
    assert collect_sorted(table.read()) == [(1, "old")]
    assert collect_sorted(table.replace(rows([3], "new")).read()) == [(3, "new")]


def test_schema_mismatch_is_rejected_before_write(table, rows):
    table.replace(rows([1], "text"))
    with pytest.raises(ValueError, match="has the columns"):
        table.merge(rows([1], 5))
    assert collect_sorted(table.read()) == [(1, "text")]


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.replace(rows([1], "old")).read()
    table.replace(rows([2], "new"))
    assert collect_sorted(snapshot_df) == [(1, "old")]


def test_compaction_bounds_read_amplification(table, rows, monkeypatch):
    monkeypatch.setitem(outputs.WRITES_BEFORE_COMPACTION, outputs.MERGE, 2)
    table.replace(rows([0, 1], "first"))
    for step in range(1, 6):
        table.merge(
            rows([step + 1], f"step {step}"), covering=rows([step], ""), batch=str(step)
        )

    assert collect_sorted(table.read()) == [(0, "first"), (6, "step 5")]
    assert collect_sorted(table.read(before="5")) == [(0, "first"), (5, "step 4")]
    assert len({Path(name).parent for name in table.read().inputFiles()}) == 2
    assert table.holds("1")


def test_missing_output_raises_unless_schema_is_declared(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path / "nothing").read()
    with pytest.raises(FileNotFoundError):
        VersionedFolder(spark, tmp_path / "nothing").latest()
    assert (
        StoredTable(spark, tmp_path / "nothing", columns="id bigint").read().collect()
        == []
    )


def test_cluster_requires_shared_directory():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_root(session)


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(3))
    unscoped_file, scoped_file = (
        Path(urlparse(df.inputFiles()[0]).path) for df in (unscoped_df, scoped_df)
    )

    assert unscoped_file.is_relative_to(
        urlparse(checkpoint_dir or spark.sparkContext.getCheckpointDir()).path
    )
    assert unscoped_file.exists()
    assert not scoped_file.exists()
