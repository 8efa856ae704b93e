"""Substring search over a request log. Reads the shops table directly, regardless of seller status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shopscout.operators.documents import with_shops
from shopscout.operators.requests import get_search_requests
from shopscout.operators.substring import (
    rank_substring_matches,
    find_substring_matches,
    with_list_id,
)
from shopscout.sources.tables import read_catalog, read_table


def search_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 shops whose name contains each request's keyword.

    ``total`` counts all matches, for pagination. Sorts by the blended proximity score, or by price if ``orderby`` is 1.
    """
    catalog = read_catalog(spark, data_dir)
    hits = rank_substring_matches(
        get_search_requests(read_table(spark, data_dir, "shop_requests")), catalog.shops
    )
    return with_shops(hits, catalog, "name", "price_per_man").select(
        "request_id",
        "pos",
        "shop_id",
        "name",
        "category_name",
        "seller_name",
        "price_per_man",
        "distance_m",
        "score",
        "total",
    )


def search_substring_tag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the substring matches for each distinct search, grouped by the full ``tags`` string.

    Each distinct search is identified by its lowest ``request_id``.
    """
    requests = get_search_requests(read_table(spark, data_dir, "shop_requests"))
    searches = with_list_id(
        requests.groupBy("keyword", "category_id", "tags").agg(
            F.min("request_id").alias("request_id")
        )
    )
    matches = find_substring_matches(searches, read_table(spark, data_dir, "shops"))
    tag_counts = matches.groupBy("list_id", "tags").agg(count("*").alias("num"))
    request_tag_counts = tag_counts.join(
        searches.select("list_id", "request_id"), "list_id"
    )
    return request_tag_counts.select("request_id", "tags", "num")
