"""Detect the writes in a log that would violate a unique constraint.

Whether a write succeeds depends on which earlier writes did. However, most rows competing for a value are
*claimants*: they request only that value and hold no requested value. Between two releases of the value
only the first claim can succeed, so claimants that are never first are rejected in bulk.

The remaining rows interact only through values that more than one of them holds or requests. Rows linked by
such values form a connected component, and only those components' writes are replayed in order, as a stream.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    shiftright,
    when,
)

from shopscout.operators.components import connected_components
from shopscout.operators.writes import DELETE, INSERT, PATCH
from shopscout.sources.scratch import materialize

# Sentinel that sorts after every write_id.
_NEVER = 2**63 - 1


def find_unique_violations(
    existing_df: DataFrame, writes: DataFrame, column: str
) -> DataFrame:
    """Return the ``write_id`` of each insert or patch that would introduce a duplicate in the string ``column``.

    A null value in an insert is treated as the empty string. Existing rows may already contain duplicates.
    """
    value = when(col("op") == INSERT, coalesce(column, lit(""))).when(
        col("op") == PATCH, col(column)
    )
    is_relevant = value.isNotNull() | (col("op") == DELETE)
    events = materialize(
        writes.filter(is_relevant).select("id", "write_id", "op", value.alias("value"))
    )
    holders = existing_df.select("id", col(column).alias("value"))
    contenders = _get_claimants_and_holders(events, holders)
    if _find_contested_values(contenders).isEmpty():
        return events.select("write_id").limit(0)
    rejected_claims = _find_unsatisfiable_claims(
        _build_claim_timeline(events, holders, contenders)
    )
    remaining_events = materialize(
        events.join(rejected_claims.select("id").distinct(), "id", "left_anti")
    )
    return rejected_claims.select("write_id").union(
        _find_violations_by_replay(remaining_events, holders)
    )


def _get_claimants_and_holders(events: DataFrame, holders: DataFrame) -> DataFrame:
    """Return each requested ``value`` with every ``id`` that requests it or initially ``holds`` it.

    Holders with no writes never release their value, so one representative per value is enough.
    """
    requested = events.filter(col("value").isNotNull()).select("id", "value").distinct()
    written_ids = events.select("id").distinct()
    unchanged_holders = (
        holders.join(written_ids, "id", "left_anti")
        .groupBy("value")
        .agg(F.min("id").alias("id"))
    )
    held = holders.join(written_ids, "id", "left_semi").unionByName(unchanged_holders)
    matched = held.join(
        requested.select("value").distinct(), "value", "left_semi"
    ).withColumn("holds", lit(True))
    return materialize(requested.withColumn("holds", lit(False)).unionByName(matched))


def _find_contested_values(contenders: DataFrame) -> DataFrame:
    """Return each ``value`` held or requested by multiple ids, with the smallest id as ``left``."""
    return (
        contenders.groupBy("value")
        .agg(F.min("id").alias("left"), F.max("id").alias("last"))
        .filter("left < last")
    )


def _find_unsatisfiable_claims(timeline: DataFrame) -> DataFrame:
    """Return the ``id`` and ``write_id`` of every claim by a claimant that can never acquire its value."""
    claims = timeline.filter("is_claim")
    unblocked = timeline.filter(~col("is_claim") | ~col("is_taken"))
    candidate_ids = claims.select("id").distinct()
    candidate_count = candidate_ids.count()
    # Deleting a rejected claimant releases nothing, so each pass may reject more. The replay handles the rest.
    while candidate_count:
        events = unblocked.join(candidate_ids, "id", "left_semi").unionByName(
            unblocked.filter(~col("is_claimant"))
        )
        candidate_ids = materialize(_get_first_claims(events).select("id").distinct())
        previous_count = candidate_count
        candidate_count = candidate_ids.count()
        if candidate_count > 0.9 * previous_count:
            break
    return materialize(
        claims.join(candidate_ids, "id", "left_anti").select("id", "write_id")
    )


def _build_claim_timeline(
    events: DataFrame, holders: DataFrame, contenders: DataFrame
) -> DataFrame:
    """Return the claims on each high-contention value and the writes that may release it.

    A value is high-contention (``is_crowded``) if its claimants outnumber its other contenders' patches and
    deletes. This also prevents a row with many values from fanning out all its writes to each of them.
    """
    op = col("op")
    write_id = col("write_id")
    is_claimant = col("is_claimant")
    claimant_flags = contenders.groupBy("id").agg(
        ((count("*") == 1) & ~bool_or("holds")).alias("is_claimant")
    )
    history = events.unionByName(holders, allowMissingColumns=True)
    row_stats = history.groupBy("id").agg(
        bool_or(op.isNull()).alias("is_stored"),
        F.min(when(op == DELETE, write_id).otherwise(_NEVER)).alias("first_delete"),
        F.min(when(op != INSERT, write_id).otherwise(_NEVER)).alias("first_move"),
        count_if(op != INSERT).alias("moves"),
    )
    contenders = materialize(
        contenders.join(claimant_flags, "id").join(row_stats, "id")
    )
    has_excess_claimants = count_if(is_claimant) > F.sum(
        when(is_claimant, 0).otherwise(col("moves"))
    )
    value_stats = contenders.groupBy("value").agg(
        ((count("*") > 1) & has_excess_claimants).alias("is_crowded"),
        F.max(when(col("holds"), col("first_move"))).alias("held_until"),
    )
    contended = materialize(
        contenders.join(materialize(value_stats.filter("is_crowded")), "value")
    )

    # An existing row claims through patches until it is deleted. After that it is absent or already has the value.
    is_claim = op == when(
        col("is_stored") & (write_id < col("first_delete")), PATCH
    ).otherwise(INSERT)
    claimant_events = (
        events.drop("value")
        .join(contended.filter(is_claimant), "id")
        .filter(is_claim | (op == DELETE))
    )
    release_events = (
        events.drop("value")
        .filter(op != INSERT)
        .join(contended.filter(~is_claimant), "id")
    )
    flags = {
        "is_claim": is_claimant & is_claim,
        "is_taken": (write_id < col("held_until")).eqNullSafe(True),
    }
    timeline = claimant_events.unionByName(release_events).withColumns(flags)
    return materialize(
        timeline.select("id", "write_id", "value", "is_claimant", *flags)
    )


def _get_first_claims(events: DataFrame) -> DataFrame:
    """Return the first claim on each value and the first claim after each release.

    Runs of consecutive claims or releases collapse to their first event within progressively larger
    ``write_id`` buckets. This spreads the claims on a skewed value across many tasks.
    """
    for bucket_cols in ([shiftright("write_id", 14)], [shiftright("write_id", 28)], []):
        previous = lag("is_claim").over(
            Window.partitionBy("value", *bucket_cols).orderBy("write_id")
        )
        events = events.withColumn(
            "starts_run", ~previous.eqNullSafe(col("is_claim"))
        ).filter("starts_run")
    return events.filter("is_claim")


def _find_violations_by_replay(events: DataFrame, holders: DataFrame) -> DataFrame:
    """Return the ``write_id`` of each violation in ``events`` by replaying each connected component in one task."""
    contenders = _get_claimants_and_holders(events, holders)
    contested = _find_contested_values(contenders)
    labels = connected_components(
        contenders.join(materialize(contested), "value").select(
            "left", col("id").alias("right")
        )
    )
    components = materialize(
        labels.union(labels.select("component", "component").distinct()).toDF(
            "id", "circle"
        )
    )

    def replay_writes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_component = None
        value_by_id = {}
        value_counts = Counter()
        for batch in batches:
            violations = []
            for component, write_id, op, row_id, new_value in zip(
                *batch.to_pydict().values(), strict=True
            ):
                if component != current_component:
                    current_component = component
                    value_by_id = {}
                    value_counts = Counter()
                if (row_id in value_by_id) != (op in (PATCH, DELETE)):
                    continue
                if (
                    op in (INSERT, PATCH)
                    and value_counts[new_value]
                    and value_by_id.get(row_id) != new_value
                ):
                    violations.append(write_id)
                    continue
                if row_id in value_by_id:
                    value_counts[value_by_id.pop(row_id)] -= 1
                if op != DELETE:
                    value_by_id[row_id] = new_value
                    value_counts[new_value] += 1
            yield pa.record_batch({"write_id": pa.array(violations, pa.int64())})

    # Existing rows become events with a null write_id, so they sort before all writes.
    history = events.unionByName(holders, allowMissingColumns=True).join(
        components, "id"
    )
    sorted_df = history.repartition("circle").sortWithinPartitions("circle", "write_id")
    return sorted_df.select("circle", "write_id", "op", "id", "value").mapInArrow(
        replay_writes, "write_id bigint"
    )
