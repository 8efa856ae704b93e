"""Jobs that build, refresh and audit the search documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    when,
)

from shopscout.operators.changes import (
    FEED_TABLES,
    apply_changes,
    changed_ids,
    routed_changes,
)
from shopscout.operators.documents import (
    ENABLED,
    filter_affected_shops,
    diff_documents,
    get_indexed_shops,
    build_search_documents,
)
from shopscout.operators.hits import SCORING_DETAILS, relevance_hits
from shopscout.operators.requests import uses_default_order
from shopscout.operators.writes import get_latest_flags, get_status_updates
from shopscout.plans.search import load_logged_searches
from shopscout.session import run_concurrently
from shopscout.sources.outputs import Outputs, StoredTable
from shopscout.sources.scratch import materialize
from shopscout.sources.tables import read_catalog, read_table


def get_document_table(outputs: Outputs) -> StoredTable:
    """Return the ``documents`` table shared by the batch and streaming index jobs."""
    return outputs.table("documents", "id")


def index_documents_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Denormalize each shop with its seller and category into a search document.

    Shops with a missing seller or category are skipped.

    Overwrites ``documents``.
    """
    return (
        get_document_table(Outputs(spark, out_dir))
        .replace(build_search_documents(read_catalog(spark, data_dir)))
        .read()
    )


def index_delta_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the documents of shops affected by the change feed.

    The feed only supplies ids; values are read from the catalog tables. Upserts into ``documents``, which
    is built first if it does not exist.
    """
    catalog = read_catalog(spark, data_dir)
    changes = routed_changes(read_table(spark, data_dir, "row_changes"))
    document_table = get_document_table(Outputs(spark, out_dir))
    refreshed_documents, _ = run_concurrently(
        spark,
        lambda: materialize(
            build_search_documents(filter_affected_shops(catalog, changed_ids(changes)))
        ),
        lambda: document_table.seed(lambda: build_search_documents(catalog)),
    )
    document_table.merge(refreshed_documents)
    return refreshed_documents


def seller_status_reindex(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply seller status updates to the documents and report the effect on each shop's visibility.

    Upserts into ``documents``, which is built first if it does not exist.
    """
    documents = build_search_documents(read_catalog(spark, data_dir))
    document_table = get_document_table(Outputs(spark, out_dir)).seed(lambda: documents)
    latest_flags = materialize(
        get_latest_flags(get_status_updates(read_table(spark, data_dir, "form_posts")))
    )
    old_flag = col("seller_disabled_flag")
    new_flag = col("new_flag")
    updates = materialize(documents.join(latest_flags, "seller_id"))
    # Also check the stored flag: an earlier run's update may since have been reverted, which the catalog cannot show.
    stored_flags = document_table.read().select("id", old_flag.alias("shown_flag"))
    outdated = updates.join(stored_flags, "id", "left").filter(
        (old_flag != new_flag) | (col("shown_flag") != new_flag)
    )
    document_table.merge(
        outdated.withColumn("seller_disabled_flag", new_flag).select(*documents.columns)
    )

    changed = updates.filter(old_flag != new_flag)
    effect = (
        when(new_flag == ENABLED, "shown")
        .when(old_flag == ENABLED, "hidden")
        .otherwise("none")
    )
    return changed.select(
        col("id").alias("shop_id"),
        "seller_id",
        old_flag.alias("old_flag"),
        new_flag,
        effect.alias("effect"),
    )


def change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the document rewrites each changed row would cause if changes were indexed individually.

    A few large sellers and categories account for most rewrites, which is why the index sync is batched.
    """
    change_counts = (
        routed_changes(read_table(spark, data_dir, "row_changes"))
        .groupBy("table_name", "row_id")
        .agg(count_distinct("seq").alias("changes"))
    )
    join_keys = {"shops": "id", "sellers": "seller_id", "categories": "category_id"}
    source_ids = create_map(
        *(
            item
            for table, key in join_keys.items()
            for item in (lit(FEED_TABLES[table]), key)
        )
    )
    document_counts = (
        get_indexed_shops(read_catalog(spark, data_dir))
        .select(explode(source_ids).alias("table_name", "row_id"))
        .groupBy("table_name", "row_id")
        .agg(count("*").alias("documents"))
    )
    fanout = change_counts.join(
        document_counts, ["table_name", "row_id"], "left"
    ).fillna({"documents": 0})
    return fanout.withColumn("rewrites", col("changes") * col("documents"))


def index_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document index drift that would result from not applying the change feed.

    A document is missing if it exists only in the updated catalog, obsolete if it exists only in the stored
    catalog, and stale if its ``fields`` differ.
    """
    catalog = read_catalog(spark, data_dir)
    updated_catalog = apply_changes(catalog, read_table(spark, data_dir, "row_changes"))
    return diff_documents(
        build_search_documents(catalog), build_search_documents(updated_catalog)
    )


def search_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change feed to the catalog, then rank shops as ``search_relevance`` does.

    This is the batch equivalent of running the streaming index sync and then searching the index.
    """
    updated_catalog = apply_changes(
        read_catalog(spark, data_dir), read_table(spark, data_dir, "row_changes")
    )
    hits = relevance_hits(
        *load_logged_searches(
            spark,
            data_dir,
            updated_catalog,
            uses_default_order(),
            details=SCORING_DETAILS,
        )
    )
    enriched_hits = hits.join(
        updated_catalog.shops.select(col("id").alias("shop_id"), "name"), "shop_id"
    )
    return enriched_hits.select(
        "request_id", "pos", "shop_id", "name", "score", "distance_m"
    )
