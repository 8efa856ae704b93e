"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A result that is written there outlives any executor. Only the uniquely named folders that this
module creates are ever removed, and only by the application that created them.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shopscout.sources.files import join_path, resolve_hadoop_path

_current_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopscout-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else on application exit."""
    return join_path(
        _current_scope.get() or _get_application_folder(spark), uuid.uuid4().hex
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so they do not accumulate in streaming jobs."""
    scratch_dir = _create_folder(spark)
    token = _current_scope.set(scratch_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage.

    Unlike a cache or an RDD checkpoint, the Parquet copy has accurate size statistics and supports
    column pruning, so downstream plans choose join strategies from actual sizes. Pass ``session``
    to read a materialized micro-batch outside its stream's cloned session.
    """
    spark = session or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def _create_folder(spark: SparkSession) -> str:
    scratch_dir = join_path(get_shared_root(spark), f"shopscout-{uuid.uuid4().hex}")
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    return scratch_dir


def _get_application_folder(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_shared_root(spark))
    if cache_key not in _application_folders:
        scratch_dir = _create_folder(spark)
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.deleteOnExit(hadoop_path)
        _application_folders[cache_key] = scratch_dir
    return _application_folders[cache_key]
