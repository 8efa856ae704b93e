"""Helpers for measuring the shuffle bytes written by a Spark action."""

from __future__ import annotations

from typing import Any, NamedTuple


class ShuffleMetrics(NamedTuple):
    result: Any
    shuffled_bytes: int


def measure_shuffle(spark, action) -> ShuffleMetrics:
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_bytes_written() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        sources = jvm_context.env().metricsSystem().getSourcesByName("executor")
        return sources.head().metricRegistry().counter("shuffleBytesWritten").getCount()

    bytes_before = get_shuffle_bytes_written()
    return ShuffleMetrics(action(), get_shuffle_bytes_written() - bytes_before)
