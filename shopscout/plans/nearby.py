"""Location-based recommendations that rank all shops by a blend of proximity and review score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopscout.functions.scoring import BLEND, blend_review_boost
from shopscout.operators.documents import with_shops
from shopscout.operators.proximity import Tolerance, best_nearby
from shopscout.operators.requests import (
    RECOMMEND,
    get_recommend_requests,
    get_rejected_requests,
)
from shopscout.session import run_concurrently
from shopscout.sources.outputs import Outputs
from shopscout.sources.scratch import materialize
from shopscout.sources.tables import read_catalog, read_table

SHOPS_PER_POSITION = 20

# The top 18 of 20 ranks are exact; the rest score at most 0.01 below the exact result.
RELAXED_TOLERANCE = Tolerance(exact_places=18, score_loss=0.01)


def recommend_nearby(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend the top 20 shops for each request's location.

    Writes ``rejected_recommendations``.
    """
    catalog = read_catalog(spark, data_dir)
    request_log = read_table(spark, data_dir, "shop_requests")
    rejected_table = Outputs(spark, out_dir).table("rejected_recommendations")
    top_shops, _ = run_concurrently(
        spark,
        lambda: _rank_nearby_shops(request_log, catalog.shops),
        lambda: rejected_table.replace(get_rejected_requests(request_log, RECOMMEND)),
    )
    return with_shops(top_shops, catalog, "name").select(
        "request_id",
        "pos",
        "shop_id",
        "name",
        "category_name",
        "seller_name",
        "distance_m",
        "score",
    )


def recommend_nearby_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 shops per location, allowing approximate results for the last two ranks."""
    top_shops = _rank_nearby_shops(
        read_table(spark, data_dir, "shop_requests"),
        read_table(spark, data_dir, "shops"),
        RELAXED_TOLERANCE,
    )
    return top_shops.select("request_id", "pos", "shop_id", "distance_m", "score")


def _rank_nearby_shops(
    request_log: DataFrame, shops: DataFrame, tolerance: Tolerance | None = None
) -> DataFrame:
    global_list_id = lit(0).alias("list_id")
    requests = materialize(
        get_recommend_requests(request_log).select(
            "request_id", global_list_id, "latitude", "longitude"
        )
    )
    review_boost = blend_review_boost(col("remark_score")).alias("merit")
    candidates = shops.select(
        global_list_id,
        col("id").alias("shop_id"),
        "latitude",
        "longitude",
        review_boost,
    )
    return best_nearby(requests, candidates, BLEND, SHOPS_PER_POSITION, tolerance)
