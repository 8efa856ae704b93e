"""Idempotent inserts that convert submissions into table rows with generated ids.

Each inserted row stores its submission id in ``origin_id``. A single write therefore persists both the
row and the record that its submission was processed, so a rerun cannot insert it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shopscout.operators.ranking import number_rows, top_k
from shopscout.operators.validation import REQUIRED_FIELDS, trim_text, with_bad_fields
from shopscout.sources.schemas import default_value

ORIGIN_COLUMN = "origin_id"
CREATED = "created"
INVALID = "invalid"
DUPLICATE = "duplicate"


def with_null_origin(df: DataFrame) -> DataFrame:
    """Prepare an input table for inserts by adding ``origin_id``, null because its rows have no submission."""
    return df.withColumn(ORIGIN_COLUMN, lit(None).cast("bigint"))


def validate_submissions(posts: DataFrame, form: str) -> DataFrame:
    """Select the posts for ``form``, trim their fields and add the ``bad_fields`` and ``problem`` columns."""
    fields = REQUIRED_FIELDS[form]
    submissions = posts.filter(col("form") == form).select(
        col("post_id").alias(ORIGIN_COLUMN), "submitted_at", *fields
    )
    validated = trim_text(with_bad_fields(submissions, fields), fields)
    return validated.withColumn("problem", when(col("bad_fields").isNotNull(), INVALID))


def build_insert_rows(
    target: DataFrame, submissions: DataFrame, unique: str | None = None
) -> DataFrame:
    """Build the rows to append to ``target`` for submissions that have not been inserted yet.

    Ids continue from the maximum existing id, in ``origin_id`` order. Both timestamps are set to
    ``submitted_at``, and null or missing columns get their defaults. Submissions are deduplicated on the
    ``unique`` column, keeping the first, and are skipped if the value already exists in ``target``.
    """
    pending = submissions.join(target.select(ORIGIN_COLUMN), ORIGIN_COLUMN, "left_anti")
    if unique:
        deduplicated = top_k(pending, [unique], [ORIGIN_COLUMN], 1).drop("pos")
        pending = deduplicated.join(
            target.select(unique).distinct(), unique, "left_anti"
        )

    max_id = target.agg(coalesce(F.max("id"), lit(0))).scalar()
    generated = {
        "id": max_id + col("number"),
        **dict.fromkeys(["created_at", "updated_at"], col("submitted_at")),
    }
    new_rows = number_rows(pending, [ORIGIN_COLUMN]).rows.withColumns(generated)
    new_rows = new_rows.withColumns(
        {name: lit(None) for name in target.columns if name not in new_rows.columns}
    )
    defaults = {field.name: default_value(field.dataType) for field in target.schema}
    return new_rows.select(
        *(coalesce(name, default).alias(name) for name, default in defaults.items())
    )


def filter_valid_submissions(submissions: DataFrame) -> DataFrame:
    """Return the submissions whose ``problem`` is null."""
    return submissions.filter(col("problem").isNull())


def get_rejected_submissions(submissions: DataFrame, target: DataFrame) -> DataFrame:
    """Return the submissions that were not inserted, adding a ``reason`` and dropping any password column."""
    rejected = submissions.join(
        target.select(ORIGIN_COLUMN), ORIGIN_COLUMN, "left_anti"
    )
    return rejected.withColumn("reason", coalesce("problem", lit(DUPLICATE))).drop(
        "problem", "password"
    )


def get_submission_outcomes(submissions: DataFrame, target: DataFrame) -> DataFrame:
    """Return each submission's ``status`` and ``bad_fields``, with the row it inserted, if any."""
    joined = submissions.select(ORIGIN_COLUMN, "problem", "bad_fields").join(
        target, ORIGIN_COLUMN, "left"
    )
    status = when(col("id").isNotNull(), CREATED).otherwise(
        coalesce("problem", lit(DUPLICATE))
    )
    return joined.withColumn("status", status).drop("problem")
