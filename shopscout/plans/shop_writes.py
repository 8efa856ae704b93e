"""Jobs that apply write requests to the shops table.

Each job operates on a copy of ``shops`` in its output directory and writes only the changed rows.
Writes to that table are atomic, so an interrupted run never leaves it partially updated.

Applied edits are logged in ``shop_edits``, and pre-edit row snapshots in ``shops_before_edits``. A new edit
replays its shop's history from the snapshot, so reruns are idempotent and edits may arrive in any ``write_id`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from shopscout.operators.documents import parent_validation_error, with_parents
from shopscout.operators.inserts import INVALID, ORIGIN_COLUMN, build_insert_rows
from shopscout.operators.validation import REQUIRED_FIELDS, trim_text, with_bad_fields
from shopscout.operators.writes import (
    DELETE,
    EDIT_OPS,
    PATCH,
    REPLACE,
    UPSERT,
    filter_applicable_writes,
    get_incomplete_replacements,
    compute_final_rows,
)
from shopscout.plans.forms import insert_submissions, get_writable_table
from shopscout.session import run_concurrently
from shopscout.sources.outputs import Outputs, StoredTable
from shopscout.sources.schemas import SHOP_VALUES
from shopscout.sources.tables import read_catalog, read_table


def shop_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a shop for each complete form whose seller is active and whose category exists.

    New shops have no tags or review score. Also writes ``rejected_shops``.
    """
    catalog = read_catalog(spark, data_dir)
    fields = REQUIRED_FIELDS["shop_create"]
    forms = with_bad_fields(
        _read_inserts(spark, data_dir, "create").select(
            ORIGIN_COLUMN, "submitted_at", *fields
        ),
        fields,
    )
    validation_error = when(col("bad_fields").isNotNull(), INVALID).otherwise(
        parent_validation_error()
    )
    validated = with_parents(forms, catalog).select(
        *forms.columns, validation_error.alias("problem")
    )

    return with_parents(
        insert_submissions(Outputs(spark, out_dir), data_dir, "shops", validated),
        catalog,
    ).select(
        col(ORIGIN_COLUMN).alias("write_id"),
        "status",
        "bad_fields",
        "id",
        "name",
        "tags",
        "created_at",
        "seller_name",
        "category_name",
    )


def shop_bulk_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert imported shops without validation, generating ids and filling missing values with defaults."""
    table = get_writable_table(Outputs(spark, out_dir), data_dir, "shops")
    return (
        table.append(
            build_insert_rows(table.read(), _read_inserts(spark, data_dir, "import"))
        )
        .read()
        .drop(ORIGIN_COLUMN)
    )


def shop_update_full(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite each shop with its latest complete replacement.

    Also writes ``rejected_writes``.
    """
    return _edit_shops(spark, data_dir, out_dir, REPLACE)


def shop_update_selective(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply partial updates to shops, keeping the latest value provided for each column."""
    return _edit_shops(spark, data_dir, out_dir, PATCH)


def shop_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert shops by id, initializing new rows from default values."""
    return _edit_shops(spark, data_dir, out_dir, UPSERT)


def shop_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete shops by id."""
    return _edit_shops(spark, data_dir, out_dir, DELETE)


def shop_writes_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply replacements, patches, upserts and deletes as if they ran sequentially.

    Also writes ``rejected_writes``.
    """
    return _edit_shops(spark, data_dir, out_dir, *EDIT_OPS)


def _read_inserts(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    writes = read_table(spark, data_dir, "shop_writes").filter(col("op") == op)
    return trim_text(
        writes.select(
            col("write_id").alias(ORIGIN_COLUMN), "submitted_at", *SHOP_VALUES
        ),
        list(SHOP_VALUES),
    )


def _edit_shops(
    spark: SparkSession, data_dir: str, out_dir: str | None, *ops: str
) -> DataFrame:
    outputs = Outputs(spark, out_dir)
    writes = (
        read_table(spark, data_dir, "shop_writes")
        .filter(col("op").isin(*ops))
        .withColumnRenamed("shop_id", "id")
    )
    steps = [
        lambda: _apply_edits(
            outputs,
            get_writable_table(outputs, data_dir, "shops"),
            filter_applicable_writes(writes),
        )
    ]
    if REPLACE in ops:
        rejected = get_incomplete_replacements(writes).withColumn(
            "reason", lit("incomplete")
        )
        steps.append(lambda: outputs.table("rejected_writes").replace(rejected))
    return run_concurrently(spark, *steps)[0].read().drop(ORIGIN_COLUMN)


def _apply_edits(outputs: Outputs, shops: StoredTable, edits: DataFrame) -> StoredTable:
    """Merge new edits into ``shops`` before logging them as applied, so an interrupted run is safe to retry.

    A form or import may use the id of a shop that was deleted or never existed. The new shop is distinguished
    by its ``origin_id``, so it does not inherit that id's edit history.
    """
    edit_log = outputs.table("shop_edits")
    snapshot_table = outputs.table("shops_before_edits", "id")
    new_edits = (
        edits.join(edit_log.read(), "write_id", "left_anti")
        if edit_log.exists()
        else edits
    )
    affected_ids = new_edits.select("id").distinct()
    current_rows = affected_ids.join(
        shops.read().select("id", struct("*").alias("row")), "id", "left"
    )
    origin = col(f"row.{ORIGIN_COLUMN}")
    if snapshot_table.exists():
        snapshot_keys = snapshot_table.read().select(
            col("id").alias("known_id"), origin.alias("known_origin")
        )
        has_snapshot = (col("id") == col("known_id")) & (
            origin.isNull() | (origin == col("known_origin"))
        )
        snapshots = (
            snapshot_table.merge(
                current_rows.join(snapshot_keys, has_snapshot, "left_anti")
            )
            .read()
            .join(affected_ids, "id", "left_semi")
        )
    else:
        snapshots = snapshot_table.replace(current_rows).read()

    origins = snapshots.select("id", origin.alias("current_origin"))
    history = new_edits
    if edit_log.exists():
        prior_edits = (
            edit_log.read()
            .join(origins, "id")
            .filter(col(ORIGIN_COLUMN).eqNullSafe(col("current_origin")))
        )
        history = new_edits.unionByName(prior_edits.select(*new_edits.columns))
    shops.merge(
        compute_final_rows(
            snapshots.filter(col("row").isNotNull()).select("row.*"), history
        ),
        affected_ids,
    )
    edit_log.append(new_edits.join(origins.toDF("id", ORIGIN_COLUMN), "id"))
    return shops
