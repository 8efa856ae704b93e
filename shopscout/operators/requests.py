"""Validation and filtering of the request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

SEARCH = "search"
RECOMMEND = "recommend"


def rejection_reason() -> Column:
    """Return the reason a request is invalid, or null if it is valid. A whitespace-only keyword is valid."""
    missing_keyword = (col("endpoint") == SEARCH) & (
        col("keyword").isNull() | (col("keyword") == "")
    )
    missing_position = col("latitude").isNull() | col("longitude").isNull()
    return when(missing_keyword, "keyword_missing").when(
        missing_position, "position_missing"
    )


def uses_default_order() -> Column:
    """Return whether a search request uses the default sort order."""
    return col("orderby").isNull()


def get_rejected_requests(log_df: DataFrame, endpoint: str) -> DataFrame:
    """Return the distinct invalid requests to an endpoint, with the rejection ``reason``."""
    invalid_df = log_df.filter(
        (col("endpoint") == endpoint) & rejection_reason().isNotNull()
    )
    return invalid_df.distinct().withColumn("reason", rejection_reason())


def get_search_requests(log_df: DataFrame) -> DataFrame:
    """Return the valid search requests, deduplicated by ``request_id``."""
    return _get_valid_requests(
        log_df, SEARCH, "keyword", "category_id", "tags", "orderby"
    )


def get_recommend_requests(log_df: DataFrame) -> DataFrame:
    """Return the valid recommendation requests, deduplicated by ``request_id``."""
    return _get_valid_requests(log_df, RECOMMEND, "user_id")


def get_distinct_keywords(df: DataFrame) -> DataFrame:
    """Return the distinct non-null keywords."""
    return df.select("keyword").filter(col("keyword").isNotNull()).distinct()


def _get_valid_requests(log_df: DataFrame, endpoint: str, *columns: str) -> DataFrame:
    valid_df = log_df.filter(
        (col("endpoint") == endpoint) & rejection_reason().isNull()
    )
    return valid_df.select(
        "request_id", "latitude", "longitude", *columns
    ).dropDuplicates(["request_id"])
