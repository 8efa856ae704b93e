"""Apply the change feed to sellers, categories and members as a validated write log."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopscout.operators.changes import as_writes, routed_changes
from shopscout.operators.inserts import ORIGIN_COLUMN
from shopscout.operators.uniqueness import find_unique_violations
from shopscout.operators.writes import compute_final_rows
from shopscout.plans.forms import get_writable_table
from shopscout.session import run_concurrently
from shopscout.sources.outputs import Outputs
from shopscout.sources.scratch import materialize
from shopscout.sources.tables import read_table

# Maps each table to its name in the feed and the column, if any, in which writes must not introduce duplicates.
_TABLES = {
    "sellers": ("seller", None),
    "categories": ("category", "name"),
    "members": ("user", "telphone"),
}


def catalog_writes_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to sellers, categories and members as if run sequentially.

    Updates overwrite only the values they provide, and inserts require an unused id. A write that would
    duplicate a member's phone number or a category's name at that point in the log is rejected entirely.

    Merges into copies of the three tables and writes ``rejected_changes/<table>``. Every run starts from the
    snapshot that the first run saved in ``before_changes``, so changes may arrive out of order.
    """
    outputs = Outputs(spark, out_dir)
    tables = run_concurrently(
        spark,
        *(partial(_apply_table_changes, outputs, data_dir, name) for name in _TABLES),
    )
    merged = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    leading_cols = ["table_name", "id", "created_at", "updated_at"]
    return merged.select(*leading_cols, *merged.drop(*leading_cols).columns)


def _apply_table_changes(outputs: Outputs, data_dir: str, name: str) -> DataFrame:
    feed_name, unique_col = _TABLES[name]
    table = get_writable_table(outputs, data_dir, name)
    snapshot = outputs.table(f"before_changes/{name}").seed(table.read).read()
    changes = routed_changes(
        read_table(outputs.spark, data_dir, "row_changes"), [feed_name]
    )
    accepted = writes = materialize(as_writes(changes, name))
    if unique_col:
        violations = materialize(find_unique_violations(snapshot, writes, unique_col))
        rejected = writes.join(violations, "write_id", "left_semi").withColumn(
            "reason", lit(f"{unique_col}_taken")
        )
        outputs.table(f"rejected_changes/{name}").replace(rejected.drop("password"))
        accepted = writes.join(violations, "write_id", "left_anti")
    # Restore rows whose writes are now all rejected, since an earlier run may have applied one of them.
    target_ids = writes.select("id").distinct()
    restored = snapshot.join(
        target_ids.subtract(accepted.select("id").distinct()), "id", "left_semi"
    )
    table.merge(
        compute_final_rows(snapshot, accepted).unionByName(restored), target_ids
    )
    return table.read().drop(ORIGIN_COLUMN).withColumn("table_name", lit(feed_name))
