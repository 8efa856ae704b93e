"""Spark helpers shared by the operators: document columns, bounded sampling and materialization."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    length,
    lit,
    xxhash64,
)

from shopscout.session import run_concurrently
from shopscout.sources.files import join_path, get_size_bytes
from shopscout.sources.scratch import materialize, new_scratch_path, scratch_scope
from shopscout.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}

# Spark does not split files up to the first size, and partitions below the second are not worth a task.
_MAX_UNSPLIT_BYTES = 4 << 20
_MIN_PARTITION_BYTES = 1 << 19

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class LabelledSample(NamedTuple):
    """Sampled documents for labels 0 and 1, and the total document count per label."""

    rows: tuple[list[Row], list[Row]]
    totals: tuple[int, int]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with at least the columns in ``SCHEMAS``, repartitioning it if too small to use all cores.

    Also sets a small Arrow batch size unless the session already configures one. Spark's default would
    hold several copies of ten thousand documents per task in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    size_bytes = get_size_bytes(spark, path)
    cores = spark.sparkContext.defaultParallelism
    n_partitions = min(size_bytes // _MIN_PARTITION_BYTES, cores)
    return (
        df.repartition(n_partitions, df.columns[0])
        if n_partitions > 1 and size_bytes < cores * _MAX_UNSPLIT_BYTES
        else df
    )


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def text_variant_id() -> Column:
    """Return a hash that distinguishes different texts with the same ``doc_id``."""
    return F.hash(text_bytes(), col("doc_id").isNull())


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``variant`` and binary ``text``, to avoid conflicts with other columns."""
    return docs.select(
        col("doc_id").cast("bigint"),
        text_variant_id().alias("variant"),
        text_bytes().alias("text"),
    )


def staged(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a single result using ``materialize_tables``."""
    return materialize_tables(spark, lambda: [build()])[0]


def materialize_tables(
    spark: SparkSession, build: Callable[[], Sequence[DataFrame]]
) -> list[DataFrame]:
    """Materialize the results of a multi-step computation and clean up its intermediate data.

    Each step writes its output to the shared directory, so its shuffle files can be deleted as soon as it finishes.
    """
    path = new_scratch_path(spark)
    original_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            results = {
                join_path(path, str(index)): df for index, df in enumerate(build())
            }
            for output_path, df in results.items():
                df.write.parquet(output_path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_cleanup)
    return [
        spark.read.schema(df.schema).parquet(output_path)
        for output_path, df in results.items()
    ]


def sample_documents(
    docs: DataFrame, eligible: DataFrame, max_docs: int, max_bytes: int
) -> list[Row]:
    """Sample up to ``max_docs`` rows of ``eligible`` with their full document ``text``, up to ``max_bytes`` in total.

    The sample and its order depend only on the ids, not on partitioning. Empty texts and texts larger
    than a quarter of ``max_bytes`` are excluded.
    """
    sort_keys = [xxhash64("doc_id").alias("_draw"), "doc_id"]
    candidates = eligible.distinct().orderBy(*sort_keys).limit(max_docs)
    texts = select_text_columns(docs).filter(length("text").between(1, max_bytes // 4))
    with scratch_scope(docs.sparkSession):
        joined_df = texts.join(broadcast(candidates), "doc_id")
        sample_df = materialize(
            joined_df.groupBy(*eligible.columns).agg(F.min("text").alias("text"))
        )
        sizes = sorted(sample_df.select(*sort_keys, length("text")).collect())
        n_within_budget = sum(
            total <= max_bytes for total in accumulate(size for *_, size in sizes)
        )
        if not n_within_budget:
            return []
        return sorted(
            sample_df.select(sort_keys[0], "*")
            .filter(col("_draw") <= sizes[n_within_budget - 1][0])
            .collect()
        )


def sample_by_label(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> LabelledSample:
    """Draw a sample stratified by ``label``, applying the limits to each class.

    Labels other than 0 and 1, and labels with no matching document, are ignored.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    with scratch_scope(docs.sparkSession):
        valid_labels = materialize(valid_labels)
        negatives, positives, totals = run_concurrently(
            docs.sparkSession,
            lambda: sample_documents(
                docs, valid_labels.filter("label = 0"), max_docs, max_bytes
            ),
            lambda: sample_documents(
                docs, valid_labels.filter("label = 1"), max_docs, max_bytes
            ),
            lambda: dict(
                valid_labels.groupBy("label").agg(count_distinct("doc_id")).collect()
            ),
        )
    return LabelledSample((negatives, positives), (totals.get(0, 0), totals.get(1, 0)))
