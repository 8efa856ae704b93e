"""Streaming jobs that process search and recommendation requests exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shopscout.operators.candidates import Candidates, with_search_id
from shopscout.operators.hits import ranked_hits
from shopscout.operators.lookups import build_pushdown_filter
from shopscout.operators.recall_lists import DEFAULT_USER, latest_rows, with_lists
from shopscout.operators.requests import (
    RECOMMEND,
    SEARCH,
    get_rejected_requests,
    rejection_reason,
    get_search_requests,
)
from shopscout.plans.search import open_index
from shopscout.session import run_concurrently
from shopscout.sources.outputs import Outputs
from shopscout.sources.scratch import materialize
from shopscout.sources.tables import read_catalog, read_table
from shopscout.streaming.feed import Feed, Stream, unseen


def search_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Run search requests against the index in ``index_dir``, or against one built at startup.

    Appends to ``search_hits`` and merges into ``rejected_searches``.
    """
    outputs = Outputs(spark, out_dir)
    stream = Stream("search_stream", outputs, feed)
    hits_table = outputs.table(
        "search_hits",
        columns="request_id bigint, pos int, shop_id bigint, distance_m int",
    )
    rejected_table = outputs.table("rejected_searches", "request_id")
    index, request_log = run_concurrently(
        spark,
        lambda: open_index(
            spark, data_dir, read_catalog(spark, data_dir), index_dir
        ).searchable(),
        lambda: stream.read(data_dir, "shop_requests"),
    )

    def write_search_hits(batch_df: DataFrame, batch: str) -> None:
        new_requests = unseen(
            get_search_requests(batch_df), "request_id", hits_table, batch
        )
        requests = materialize(with_search_id(new_requests), session=spark)
        hits_table.append(
            ranked_hits(Candidates.find(index, requests), requests).drop("score"), batch
        )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        run_concurrently(
            spark,
            lambda: write_search_hits(batch_df, batch),
            lambda: rejected_table.merge(
                get_rejected_requests(batch_df, SEARCH), batch=batch
            ),
        )

    stream.for_each_batch(request_log, process_batch)
    return hits_table.read()


def recommend_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Look up the user's recall list for each recommendation request, using the default list for unknown users.

    Appends to ``recommended_lists``. Requests without coordinates are marked as rejected. Recall lists are
    snapshotted at startup, deduplicated and sorted by user, so each micro-batch reads only the lists it needs.
    """
    outputs = Outputs(spark, out_dir)
    stream = Stream("recommend_stream", outputs, feed)
    responses_table = outputs.table(
        "recommended_lists",
        columns="request_id bigint, source string, shop_ids array<bigint>",
    )
    latest_lists = latest_rows(read_table(spark, data_dir, "recall_lists"))
    recall_lists = materialize(
        latest_lists.repartitionByRange("user_id").sortWithinPartitions("user_id")
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        requests = batch_df.filter(col("endpoint") == RECOMMEND).withColumn(
            "accepted", rejection_reason().isNull()
        )
        new_requests = unseen(
            requests.select("request_id", "user_id", "accepted"),
            "request_id",
            responses_table,
            batch,
        )
        is_accepted = col("accepted")
        user_filter = build_pushdown_filter(
            "user_id", requests.select("user_id").distinct()
        ) | (col("user_id") == DEFAULT_USER)
        responses = with_lists(new_requests, recall_lists.filter(user_filter)).select(
            "request_id",
            when(is_accepted, col("source")).otherwise("rejected").alias("source"),
            when(is_accepted, col("ids")).alias("shop_ids"),
        )
        responses_table.append(responses, batch)

    stream.for_each_batch(stream.read(data_dir, "shop_requests"), process_batch)
    return responses_table.read()
