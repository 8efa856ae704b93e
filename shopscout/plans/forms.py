"""Process form submissions for members, sellers and categories.

Input tables are never modified. Each job writes to a copy in its output directory, created on first use,
so changes accumulate across jobs that share an output directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shopscout.operators.inserts import (
    INVALID,
    ORIGIN_COLUMN,
    filter_valid_submissions,
    build_insert_rows,
    get_submission_outcomes,
    get_rejected_submissions,
    validate_submissions,
    with_null_origin,
)
from shopscout.operators.joins import join_aggregated
from shopscout.operators.validation import (
    REQUIRED_FIELDS,
    protect_passwords,
    with_bad_fields,
)
from shopscout.operators.writes import get_latest_flags, get_status_updates
from shopscout.session import run_concurrently
from shopscout.sources.outputs import Outputs, StoredTable
from shopscout.sources.tables import read_table


def get_writable_table(outputs: Outputs, data_dir: str, name: str) -> StoredTable:
    """Return the writable copy of an input table, creating it on first use."""
    return outputs.table(name, "id").seed(
        lambda: with_null_origin(read_table(outputs.spark, data_dir, name))
    )


def insert_submissions(
    outputs: Outputs,
    data_dir: str,
    name: str,
    submissions: DataFrame,
    unique: str | None = None,
) -> DataFrame:
    """Append accepted submissions to table ``name``, write the rest to ``rejected_<name>`` and return all outcomes."""
    table = get_writable_table(outputs, data_dir, name)
    updated_df = table.append(
        build_insert_rows(table.read(), filter_valid_submissions(submissions), unique)
    ).read()
    outputs.table(f"rejected_{name}").replace(
        get_rejected_submissions(submissions, updated_df)
    )
    return get_submission_outcomes(submissions, updated_df)


def user_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register users, accepting the first valid submission for each unused phone number.

    Appends to ``members`` and writes ``rejected_members``.
    """
    forms = validate_submissions(
        protect_passwords(read_table(spark, data_dir, "form_posts")), "register"
    )
    return insert_submissions(
        Outputs(spark, out_dir), data_dir, "members", forms, unique="telphone"
    ).select(
        col(ORIGIN_COLUMN).alias("post_id"),
        "status",
        "bad_fields",
        "id",
        "telphone",
        "password",
        "nick_name",
        "gender",
        "created_at",
    )


def seller_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create an enabled, unrated seller for every submission that provides a name.

    Appends to ``sellers`` and writes ``rejected_sellers``.
    """
    forms = validate_submissions(
        read_table(spark, data_dir, "form_posts"), "seller_create"
    )
    return insert_submissions(
        Outputs(spark, out_dir), data_dir, "sellers", forms
    ).select(
        col(ORIGIN_COLUMN).alias("post_id"),
        "status",
        "id",
        "name",
        "remark_score",
        "disabled_flag",
        "created_at",
        "updated_at",
    )


def category_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create categories, accepting the first valid submission for each unused name.

    Appends to ``categories`` and writes ``rejected_categories``.
    """
    forms = validate_submissions(
        read_table(spark, data_dir, "form_posts"), "category_create"
    )
    return insert_submissions(
        Outputs(spark, out_dir), data_dir, "categories", forms, unique="name"
    ).select(
        col(ORIGIN_COLUMN).alias("post_id"),
        "status",
        "id",
        "name",
        "icon_url",
        "sort_weight",
        "created_at",
    )


def login_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each login attempt's phone number and password against the members table.

    Credentials are not trimmed. Unknown phone numbers and wrong passwords fail alike to prevent account enumeration.
    """
    credentials = REQUIRED_FIELDS["login"]
    posts = protect_passwords(read_table(spark, data_dir, "form_posts"))
    attempts = with_bad_fields(
        posts.filter(col("form") == "login").select("post_id", *credentials),
        credentials,
    )
    accounts = (
        read_table(spark, data_dir, "members")
        .groupBy(*credentials)
        .agg(F.min(struct("id", "nick_name")).alias("member"))
    )
    is_valid = col("bad_fields").isNull()
    member = when(is_valid, col("member"))
    return join_aggregated(attempts, accounts, credentials, "left").select(
        "post_id",
        when(~is_valid, INVALID)
        .when(member.isNull(), "failed")
        .otherwise("ok")
        .alias("status"),
        member["id"].alias("user_id"),
        member["nick_name"].alias("nick_name"),
    )


def seller_status_change(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each seller's latest disable or enable request, and flag the sellers whose status changed.

    Merges into ``sellers`` and writes ``rejected_status_orders``.
    """
    outputs = Outputs(spark, out_dir)
    table = get_writable_table(outputs, data_dir, "sellers")
    sellers = table.read()
    updates = get_status_updates(read_table(spark, data_dir, "form_posts"))

    flag = coalesce("new_flag", "disabled_flag")
    result_df = sellers.join(
        get_latest_flags(updates).withColumnRenamed("seller_id", "id"), "id", "left"
    ).withColumns({"changed": flag != col("disabled_flag"), "disabled_flag": flag})
    seller_ids = sellers.select(col("id").alias("seller_id"), "id")
    unmatched_df = updates.join(seller_ids, "seller_id", "left").filter(
        col("id").isNull()
    )
    run_concurrently(
        spark,
        lambda: table.merge(result_df.filter("changed").select(*sellers.columns)),
        lambda: outputs.table("rejected_status_orders").replace(
            unmatched_df.select(*updates.columns, lit("seller_missing").alias("reason"))
        ),
    )
    return result_df.drop(ORIGIN_COLUMN, "new_flag")
