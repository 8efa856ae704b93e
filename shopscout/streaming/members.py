"""Streaming user registration from form submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopscout.operators.inserts import (
    ORIGIN_COLUMN,
    filter_valid_submissions,
    build_insert_rows,
    get_rejected_submissions,
    validate_submissions,
)
from shopscout.operators.validation import protect_passwords
from shopscout.plans.forms import get_writable_table
from shopscout.session import run_concurrently
from shopscout.sources.outputs import Outputs
from shopscout.streaming.feed import Feed, Stream


def user_register_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Register users, accepting the first valid submission to arrive for each unregistered phone number.

    Appends to a copy of ``members``, merges into ``rejected_members`` and returns the created users.
    """
    outputs = Outputs(spark, out_dir)
    stream = Stream("user_register_stream", outputs, feed)
    rejected_table = outputs.table("rejected_members", ORIGIN_COLUMN)
    members_table, form_posts = run_concurrently(
        spark,
        lambda: get_writable_table(outputs, data_dir, "members"),
        lambda: stream.read(data_dir, "form_posts", protect_passwords),
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        submissions = validate_submissions(batch_df, "register")
        members_table.append(
            build_insert_rows(
                members_table.read(),
                filter_valid_submissions(submissions),
                unique="telphone",
            ),
            batch,
        )
        rejected_table.merge(
            get_rejected_submissions(submissions, members_table.read()).distinct(),
            batch=batch,
        )

    stream.for_each_batch(form_posts, process_batch)
    new_members = members_table.read().filter(col(ORIGIN_COLUMN).isNotNull())
    return new_members.select(
        "telphone", "id", col(ORIGIN_COLUMN).alias("post_id"), "nick_name", "gender"
    )
