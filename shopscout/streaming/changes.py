"""CDC streams that decode, compact and replicate changes. Each quarantines bad rows in ``unreadable_changes/<job>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shopscout.operators.changes import ROUTED, effective_cells, route, routed_changes
from shopscout.sources.outputs import Outputs
from shopscout.streaming.feed import Feed, Stream, unseen
from shopscout.streaming.mirror import Mirror, for_each_change_batch

_CHANGE_SCHEMA = "table_name string, row_id bigint, seq bigint, event_type string, executed_at timestamp_ntz"
_DECODED_SCHEMA = (
    "seq bigint, table_name string, event_type string, status string, row_id bigint, "
    "cells array<struct<name: string, value: string>>"
)


def change_feed_parse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Deduplicate change events and decode each into its catalog routing status, row ID and new values.

    Appends to ``decoded_changes``.
    """
    outputs = Outputs(spark, out_dir)
    stream = Stream("change_feed_parse", outputs, feed)
    decoded_table = outputs.table("decoded_changes", columns=_DECODED_SCHEMA)
    cells = when(col("status") == ROUTED, effective_cells(col("after_columns"))).alias(
        "cells"
    )

    def decode_batch(changes: DataFrame, batch: str) -> None:
        new_changes = unseen(changes, "seq", decoded_table, batch)
        decoded_table.append(
            route(new_changes).select(
                "seq", "table_name", "event_type", "status", "row_id", cells
            ),
            batch,
        )

    for_each_change_batch(stream, stream.read(data_dir, "row_changes"), decode_batch)
    return decoded_table.read()


def change_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain the latest change event and the change count for each catalog row.

    Merges into ``latest_changes``. ``counted_changes`` tracks processed events to avoid double counting.
    """
    outputs = Outputs(spark, out_dir)
    stream = Stream("change_latest", outputs, feed)
    counted_table = outputs.table("counted_changes", columns=_CHANGE_SCHEMA)
    latest_table = outputs.table(
        "latest_changes",
        "table_name",
        "row_id",
        columns=f"{_CHANGE_SCHEMA}, changes bigint",
    )

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        aggregates = df.groupBy(*latest_table.keys).agg(
            F.max(struct("seq", "event_type", "executed_at")).alias("last"),
            F.sum("changes").alias("changes"),
        )
        return aggregates.select(*latest_table.keys, "last.*", "changes")

    def compact_batch(changes: DataFrame, batch: str) -> None:
        catalog_changes = routed_changes(changes).select(
            *latest_table.keys, "seq", "event_type", "executed_at"
        )
        counted_table.append(
            unseen(catalog_changes, "seq", counted_table, batch), batch
        )
        batch_aggregates = aggregate_by_key(
            counted_table.written_by(batch).withColumn("changes", lit(1))
        )
        previous_aggregates = latest_table.read(before=batch).join(
            batch_aggregates, latest_table.keys, "left_semi"
        )
        latest_table.merge(
            aggregate_by_key(batch_aggregates.unionByName(previous_aggregates)),
            batch=batch,
        )

    for_each_change_batch(stream, stream.read(data_dir, "row_changes"), compact_batch)
    return latest_table.read()


def shop_replica_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain a typed replica of the shops table from the change feed.

    Merges into ``shops`` under ``mirrors/shop_replica_stream``, which can be used as an input directory.
    """
    mirror = Mirror(Stream("shop_replica_stream", Outputs(spark, out_dir), feed))
    mirror.follow(data_dir)
    return mirror.rows("shops")
