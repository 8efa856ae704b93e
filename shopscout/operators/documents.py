"""Join shops with their parent seller and category to build search documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, explode, lit, struct, when

from shopscout.functions.geo import format_location
from shopscout.functions.text import distinct_tags
from shopscout.sources.tables import Catalog

# Values of a seller's disabled_flag. Only ENABLED is searchable; only DISABLED blocks new shops.
ENABLED = 0
DISABLED = 1


def with_parents(df: DataFrame, catalog: Catalog, how: str = "left") -> DataFrame:
    """Add ``seller_name``, ``seller_remark_score``, ``seller_disabled_flag`` and ``category_name``."""
    sellers = catalog.sellers.select(
        *(
            col(name).alias(f"seller_{name}")
            for name in ("id", "name", "remark_score", "disabled_flag")
        )
    )
    categories = catalog.categories.select(
        col("id").alias("category_id"), col("name").alias("category_name")
    )
    return df.join(sellers, "seller_id", how).join(categories, "category_id", how)


def with_shops(df: DataFrame, catalog: Catalog, *columns: str) -> DataFrame:
    """Left join the given shop columns on ``shop_id``, plus the seller and category columns; null if unmatched."""
    shops = catalog.shops.select(
        col("id").alias("shop_id"), "seller_id", "category_id", *columns
    )
    return with_parents(df.join(shops, "shop_id", "left"), catalog)


def with_nested_parents(shops: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the parent rows as ``seller`` and ``category`` structs. A missing parent makes the whole struct null."""
    sellers = catalog.sellers.select(
        col("id").alias("seller_id"), struct("*").alias("seller")
    )
    categories = catalog.categories.select(
        col("id").alias("category_id"), struct("*").alias("category")
    )
    return shops.join(sellers, "seller_id", "left").join(
        categories, "category_id", "left"
    )


def parent_validation_error() -> Column:
    """Return the reason a ``with_parents`` row would be rejected as a new shop, or null if it is valid."""
    return (
        when(col("seller_disabled_flag").isNull(), "seller_missing")
        .when(col("seller_disabled_flag") == DISABLED, "seller_disabled")
        .when(col("category_name").isNull(), "category_missing")
    )


def get_indexed_shops(catalog: Catalog, *columns: str) -> DataFrame:
    """Return shops whose seller and category exist, with ``id``, the given columns and the parent columns."""
    shops = catalog.shops.select("id", "seller_id", "category_id", *columns)
    return with_parents(shops, catalog, "inner")


def is_searchable() -> Column:
    """Return whether a ``get_indexed_shops`` row is visible in search results."""
    return col("seller_disabled_flag") == ENABLED


def build_search_documents(catalog: Catalog) -> DataFrame:
    """Build one flat document per indexed shop, ready for ingestion by a search server."""
    return get_indexed_shops(
        catalog,
        "name",
        "tags",
        "latitude",
        "longitude",
        "remark_score",
        "price_per_man",
    ).select(
        "id",
        "name",
        "tags",
        format_location(col("latitude"), col("longitude")).alias("location"),
        col("remark_score").cast("double"),
        "price_per_man",
        "category_id",
        "category_name",
        "seller_id",
        col("seller_remark_score").cast("double"),
        "seller_disabled_flag",
    )


def explode_category_tags(catalog: Catalog) -> DataFrame:
    """Return one (``category_id``, ``tag``) row per distinct tag of each searchable shop."""
    searchable = get_indexed_shops(catalog, "tags").filter(is_searchable())
    return searchable.select(
        "category_id", explode(distinct_tags(col("tags"))).alias("tag")
    )


def filter_affected_shops(catalog: Catalog, changes: Catalog) -> Catalog:
    """Filter the catalog to shops whose own, seller or category ``id`` appears in ``changes``."""

    def flag_changed(ids: DataFrame, join_key: str) -> DataFrame:
        return ids.select(
            col("id").alias(join_key), lit(True).alias(f"{join_key}_changed")
        )

    shops = catalog.shops.join(
        flag_changed(changes.categories, "category_id"), "category_id", "left"
    )
    shops = shops.join(flag_changed(changes.sellers, "seller_id"), "seller_id", "left")
    shops = shops.join(flag_changed(changes.shops, "id"), "id", "left")
    is_affected = coalesce("id_changed", "seller_id_changed", "category_id_changed")
    return catalog._replace(
        shops=shops.filter(is_affected).select(*catalog.shops.columns)
    )


def diff_documents(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the ids that differ between two document tables, with the ``drift`` type and the changed ``fields``."""
    fields = sorted(set(old_df.columns) - {"id"})
    joined = old_df.select("id", struct(*fields).alias("old")).join(
        new_df.select("id", struct(*fields).alias("new")), "id", "full"
    )
    old_doc, new_doc = col("old"), col("new")
    drift = (
        when(old_doc.isNull(), "missing")
        .when(new_doc.isNull(), "obsolete")
        .otherwise("stale")
    )
    changed_fields = concat_ws(
        ",", *(when(~old_doc[name].eqNullSafe(new_doc[name]), name) for name in fields)
    )
    return joined.filter(~old_doc.eqNullSafe(new_doc)).select(
        "id",
        drift.alias("drift"),
        when(drift == "stale", changed_fields).alias("fields"),
    )
