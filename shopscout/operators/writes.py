"""Apply an ordered write log to a table using aggregations.

A log has ``write_id``, ``op``, the target ``id`` and any of the table's value columns. If present,
``submitted_at`` sets the row's timestamps; otherwise they are treated as ordinary value columns.

* ``delete`` removes the row.
* ``patch`` overwrites the columns for which it has non-null values.
* ``replace`` requires all values and overwrites them.
* ``upsert`` is a patch that first creates a missing row with default values.
* ``insert`` creates a missing row as an upsert does, and is a no-op if the row exists.

Writes are never replayed sequentially. A row's result depends only on its last delete, the first upsert or
insert after that and the latest value per column, all of which are partially aggregated before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    create_map,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from shopscout.operators.documents import DISABLED, ENABLED
from shopscout.operators.inserts import ORIGIN_COLUMN
from shopscout.operators.joins import join_aggregated
from shopscout.operators.validation import trim_text
from shopscout.sources.schemas import default_value

REPLACE = "replace"
PATCH = "patch"
UPSERT = "upsert"
DELETE = "delete"
INSERT = "insert"
EDIT_OPS = (REPLACE, PATCH, UPSERT, DELETE)

# Maps each seller status form to the flag value it sets.
STATUS_FORMS = {"seller_down": DISABLED, "seller_up": ENABLED}

_LOG_COLUMNS = ("write_id", "submitted_at", "op", "id")

# In new rows, these columns default to null instead of 0.
_OPTIONAL_NUMERIC_COLUMNS = ("age", ORIGIN_COLUMN)


def get_incomplete_replacements(writes: DataFrame) -> DataFrame:
    """Return the ``replace`` writes that have a null in any value column."""
    return writes.filter(_is_incomplete(writes))


def filter_applicable_writes(writes: DataFrame) -> DataFrame:
    """Keep writes with a supported ``op`` and a non-null ``id``, excluding incomplete replacements."""
    return writes.filter(
        col("op").isin(*EDIT_OPS, INSERT)
        & col("id").isNotNull()
        & ~_is_incomplete(writes)
    )


def compute_final_rows(existing_df: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the final row for each id targeted by an applicable write, omitting ids that end up with no row."""
    value_cols = _value_columns(writes)
    has_timestamp = "submitted_at" in writes.columns
    writes = trim_text(filter_applicable_writes(writes), value_cols)
    update_cols = insert_cols = value_cols
    if has_timestamp:
        writes = writes.withColumns(
            dict.fromkeys(["created_at", "updated_at"], col("submitted_at"))
        )
        update_cols = [*value_cols, "updated_at"]
        insert_cols = [*value_cols, "updated_at", "created_at"]
    write_id, op = col("write_id"), col("op")

    def get_latest_update(name: str) -> Column:
        overwrites = ~op.isin(DELETE, INSERT) & col(name).isNotNull()
        return F.max(
            when(overwrites, struct(write_id, col(name).alias("value")))
        ).alias(name)

    summary = writes.groupBy("id").agg(
        bool_or(op == DELETE).alias("was_deleted"), *map(get_latest_update, update_cols)
    )
    last_deletes = (
        writes.filter(op == DELETE)
        .groupBy("id")
        .agg(F.max(write_id).alias("last_delete"))
    )
    first_inserts = (
        join_aggregated(
            writes.filter(op.isin(UPSERT, INSERT)), last_deletes, "id", "left"
        )
        .filter(col("last_delete").isNull() | (write_id > col("last_delete")))
        .groupBy("id")
        .agg(F.min(struct(write_id, *insert_cols)).alias("birth"))
    )
    old_rows = existing_df.join(summary, "id", "left_semi").select(
        "id", struct("*").alias("old")
    )

    old_row, new_row = col("old"), col("birth")
    is_retained = old_row.isNotNull() & ~col("was_deleted")
    columns = []
    for field in existing_df.schema:
        if field.name == "id":
            columns.append(col("id"))
            continue
        default = (
            lit(None)
            if field.name in _OPTIONAL_NUMERIC_COLUMNS
            else default_value(field.dataType)
        )
        insert_value = (
            coalesce(new_row[field.name], default)
            if field.name in insert_cols
            else default
        )
        value = when(is_retained, old_row[field.name]).otherwise(insert_value)
        if field.name in update_cols:
            latest = col(field.name)
            value = coalesce(
                when(
                    is_retained | (latest["write_id"] > new_row["write_id"]),
                    latest["value"],
                ),
                value,
            )
        columns.append(value.alias(field.name))
    joined = summary.join(old_rows, "id", "left").join(first_inserts, "id", "left")
    return joined.filter(is_retained | new_row.isNotNull()).select(*columns)


def get_status_updates(posts: DataFrame) -> DataFrame:
    """Return the posts that disable or enable a seller, with the requested status as ``new_flag``."""
    flags = create_map(*(lit(item) for pair in STATUS_FORMS.items() for item in pair))
    updates = posts.filter(col("form").isin(*STATUS_FORMS))
    return updates.select(
        "post_id",
        "submitted_at",
        "form",
        "seller_id",
        flags[col("form")].alias("new_flag"),
    )


def get_latest_flags(updates: DataFrame) -> DataFrame:
    """Return the ``new_flag`` of the latest status update for each ``seller_id``."""
    return updates.groupBy("seller_id").agg(
        max_by("new_flag", "post_id").alias("new_flag")
    )


def _value_columns(writes: DataFrame) -> list[str]:
    return [name for name in writes.columns if name not in _LOG_COLUMNS]


def _is_incomplete(writes: DataFrame) -> Column:
    return (col("op") == REPLACE) & reduce(
        or_, (isnull(name) for name in _value_columns(writes))
    )
