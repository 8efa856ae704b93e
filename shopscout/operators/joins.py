"""Join and repartitioning helpers for skewed data.

A plain join with a stored table does not need these helpers: Spark broadcasts the table if its files are
small, and otherwise splits skewed partitions at run time. The joins here cover the three
cases where that is not enough.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64

from shopscout.functions.constants import lookup_constant
from shopscout.sources.files import get_size_bytes
from shopscout.sources.scratch import materialize

# Target input size per task for stages that multiply their rows, and for stages that only parse them.
_COMPUTE_HEAVY_BYTES_PER_TASK = 1 << 20
_SCAN_BYTES_PER_TASK = 16 << 20

# A salted join counts rows in this many hash buckets per task. A bucket above _SKEW_FACTOR times the
# mean is split into pieces small enough that several can land in one task without causing skew.
_BUCKETS_PER_TASK = 32
_SKEW_FACTOR = 8

_MAX_PARTITIONS = 2**31 - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions for a full-size shuffle in this session."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_input_bytes(df: DataFrame, max_bytes: int) -> int:
    """Return the total size of the input files of ``df``, capped at ``max_bytes``."""
    total = 0
    for uri in df.inputFiles():
        if total >= max_bytes:
            break
        total += get_size_bytes(df.sparkSession, unquote(uri))
    return min(total, max_bytes)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a compute-heavy stage.

    Spark sizes tasks by input bytes, so it would otherwise run the stage on only a few cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_partitions = get_shuffle_partitions(df.sparkSession)
    partitions_by_size = (
        estimate_input_bytes(df, max_partitions * _COMPUTE_HEAVY_BYTES_PER_TASK)
        // _COMPUTE_HEAVY_BYTES_PER_TASK
        if max_partitions > cores
        else 0
    )
    return df.repartition(max(partitions_by_size, cores), *keys)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table that is too small to give every core an input split. Larger tables are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_bytes = cores * _SCAN_BYTES_PER_TASK
    return (
        df.repartition(cores, key)
        if estimate_input_bytes(df, min_bytes) < min_bytes
        else df
    )


def join_aggregated(
    df: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` with ``aggregated``, which was grouped or ranked by the join key.

    Spark would reuse the aggregated side's partitioning, which prevents it from splitting skewed partitions.
    A no-op coalesce hides that partitioning, so both sides get a shuffle that can be split.
    """
    return df.join(aggregated.coalesce(_MAX_PARTITIONS), _normalize_join_keys(on), how)


def join_exploded(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an exploded ``df`` with a selection from a stored ``table``.

    Spark estimates exploded rows to be no larger than their input, and might broadcast them. Here only the
    table is ever broadcast, and only if its files are within ``spark.sql.autoBroadcastJoinThreshold``.
    """
    if _is_broadcastable(table):
        return df.join(broadcast(table), _normalize_join_keys(on), how)
    return join_aggregated(df, table.hint("merge"), on, how)


def salted_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join like ``join_exploded``, salting hot keys whose rows each have many matches.

    Spark detects skew from a join's input size, so it can miss keys with high fan-out. Unless the table is
    broadcast, each hot key's rows are salted across several tasks and the matching table rows are replicated
    to all of them. Keys are counted by hash bucket, so the number of counts is bounded at any key cardinality.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"only inner and left joins can be salted, not {how!r}")
    keys = _normalize_join_keys(on)
    if _is_broadcastable(table):
        return df.join(broadcast(table), keys, how)
    df, num_buckets = materialize(df), _BUCKETS_PER_TASK * get_shuffle_partitions(
        df.sparkSession
    )
    bucket = pmod(
        xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys)),
        lit(num_buckets),
    )
    counts = dict(df.groupBy(bucket).count().collect())
    mean = max(sum(counts.values()) / num_buckets, 1)
    salts_by_bucket = {
        bucket_id: math.ceil(count / mean)
        for bucket_id, count in counts.items()
        if count > _SKEW_FACTOR * mean
    }

    num_salts = lookup_constant(
        [salts_by_bucket.get(bucket_id, 1) for bucket_id in range(num_buckets)], bucket
    )
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), num_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _is_broadcastable(table: DataFrame) -> bool:
    setting = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    threshold_bytes = int(number) << 10 * ("", "k", "m", "g", "t", "p").index(unit)
    return 0 < estimate_input_bytes(table, threshold_bytes + 1) <= threshold_bytes
