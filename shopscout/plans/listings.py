"""Read-only admin views of the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from shopscout.operators.documents import (
    parent_validation_error,
    with_nested_parents,
    with_parents,
)
from shopscout.operators.ranking import PAGE_SIZE, paginate
from shopscout.sources.tables import read_catalog, read_table


def shop_listing_pages(
    spark: SparkSession,
    data_dir: str,
    page_size: int = PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """List shops by id with their seller and category names. Returns all pages unless ``page`` is set."""
    catalog = read_catalog(spark, data_dir)
    display_columns = ["name", "remark_score", "price_per_man"]
    paginated = paginate(
        catalog.shops.select("id", "seller_id", "category_id", *display_columns),
        ["id"],
        page_size,
        page,
    )
    return with_parents(paginated, catalog).select(
        "id",
        "page",
        "pos",
        *display_columns,
        "seller_name",
        "category_name",
        "total",
        "pages",
    )


def seller_listing_pages(
    spark: SparkSession,
    data_dir: str,
    page_size: int = PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """List sellers by id. Returns all pages unless ``page`` is set."""
    display_columns = ["name", "remark_score", "disabled_flag"]
    paginated = paginate(
        read_table(spark, data_dir, "sellers").select("id", *display_columns),
        ["id"],
        page_size,
        page,
    )
    return paginated.select("id", "page", "pos", *display_columns, "total", "pages")


def category_listing(
    spark: SparkSession,
    data_dir: str,
    page_size: int = PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """List categories in menu order; ``pos`` does not reset between pages."""
    display_columns = ["name", "icon_url", "sort_weight"]
    categories = read_table(spark, data_dir, "categories").select(
        "id", *display_columns
    )
    paginated = paginate(
        categories, [-col("sort_weight").cast("bigint"), "id"], page_size, page
    )
    return paginated.select(
        "id",
        col("number").cast("int").alias("pos"),
        col("page").cast("int"),
        *display_columns,
    )


def dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the four catalog tables as a single row for the admin dashboard."""
    tables = {
        "user_count": "members",
        "shop_count": "shops",
        "category_count": "categories",
        "seller_count": "sellers",
    }
    rows = reduce(
        DataFrame.union,
        (
            read_table(spark, data_dir, name).select(lit(name).alias("table"))
            for name in tables.values()
        ),
    )
    return rows.agg(
        *(
            count_if(col("table") == name).alias(column)
            for column, name in tables.items()
        )
    )


def shop_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the details of every shop with an impression, with its seller and category as structs."""
    catalog = read_catalog(spark, data_dir)
    impression_shop_ids = (
        read_table(spark, data_dir, "impressions")
        .select(col("shop_id").alias("id"))
        .distinct()
    )
    columns = ["id", "name", "remark_score", "price_per_man", "tags", "address"]
    shops = catalog.shops.select(*columns, "seller_id", "category_id").join(
        impression_shop_ids, "id", "left_semi"
    )
    pruned_catalog = catalog._replace(
        sellers=catalog.sellers.drop("created_at", "updated_at"),
        categories=catalog.categories.drop("created_at", "updated_at"),
    )
    return with_nested_parents(shops, pruned_catalog).select(
        *columns, "seller", "category"
    )


def shop_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing shops that now fail seller or category validation, and flag whether they are still indexed."""
    catalog = read_catalog(spark, data_dir)
    shops = catalog.shops.select(col("id").alias("shop_id"), "seller_id", "category_id")
    is_indexed = (
        col("seller_disabled_flag").isNotNull() & col("category_name").isNotNull()
    )
    return (
        with_parents(shops, catalog)
        .select(
            *shops.columns,
            parent_validation_error().alias("reason"),
            is_indexed.alias("indexed"),
        )
        .filter(col("reason").isNotNull())
    )
