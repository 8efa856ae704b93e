"""Personalized recommendations: stored recall lists of candidate shops, re-ranked for each user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    try_divide,
)

from shopscout.functions.parsing import encode_ids
from shopscout.operators.documents import DISABLED, with_shops
from shopscout.operators.inner_products import top_k_inner_products
from shopscout.operators.joins import repartition_if_small
from shopscout.operators.least_squares import SHOP, USER
from shopscout.operators.recall_lists import (
    LIST_LENGTH,
    OWN,
    default_list,
    latest_lists,
    list_entries,
    rerank,
    with_click_features,
    with_lists,
)
from shopscout.operators.requests import (
    RECOMMEND,
    get_recommend_requests,
    get_rejected_requests,
)
from shopscout.plans.clicks import load_or_train_click_model, train_click_model
from shopscout.plans.recall import LIKED_RATING, train_recall_model
from shopscout.plans.training_data import read_ratings
from shopscout.session import run_concurrently
from shopscout.sources.outputs import Outputs
from shopscout.sources.scratch import materialize
from shopscout.sources.tables import read_catalog, read_table


def recall_lists_compact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the appended runs to the latest recall list per user, dropping tokens that are not valid ids.

    Writes ``compact_recall_lists``.
    """
    lists = latest_lists(read_table(spark, data_dir, "recall_lists")).withColumn(
        "shop_ids", encode_ids(col("ids"))
    )
    return Outputs(spark, out_dir).table("compact_recall_lists").replace(lists).read()


def recall_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's stored recall list, falling back to the default list."""
    return _read_member_recall_lists(spark, data_dir).select(
        "user_id", "source", col("ids").alias("shop_ids")
    )


def recall_hydrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each stored recall list and join shop details. Unknown shops keep their position."""
    entries = list_entries(
        latest_lists(read_table(spark, data_dir, "recall_lists")).drop("written_at")
    )
    display_columns = ["name", "remark_score", "price_per_man"]
    return with_shops(entries, read_catalog(spark, data_dir), *display_columns).select(
        "user_id",
        col("recall_pos").alias("pos"),
        "shop_id",
        col("name").isNotNull().alias("found"),
        *display_columns,
        "seller_name",
        "category_name",
    )


def recall_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each list's unknown and disabled shops, and compute precision and recall against its user's likes.

    Lists go stale as the catalog and user preferences change; these metrics show when to regenerate them.
    """
    lists = latest_lists(read_table(spark, data_dir, "recall_lists"))
    entries = lists.select(
        "user_id", explode_outer(array_distinct("ids")).alias("shop_id")
    )
    entry_flags = with_shops(entries, read_catalog(spark, data_dir)).select(
        "user_id",
        "shop_id",
        col("shop_id").isNotNull().alias("is_listed"),
        (col("shop_id").isNotNull() & col("seller_id").isNull()).alias("is_unknown"),
        (col("seller_disabled_flag") == DISABLED).alias("is_disabled"),
    )
    likes = (
        read_ratings(spark, data_dir)
        .filter(col("rating") >= LIKED_RATING)
        .select("user_id", "shop_id", lit(True).alias("is_liked"))
    )
    user_shop_flags = (
        entry_flags.unionByName(likes, allowMissingColumns=True)
        .groupBy("user_id", "shop_id")
        .agg(
            *(
                bool_or(flag).alias(flag)
                for flag in ("is_listed", "is_unknown", "is_disabled", "is_liked")
            )
        )
    )
    user_counts = user_shop_flags.groupBy("user_id").agg(
        (count("is_listed") > 0).alias("has_list"),
        count_if("is_listed").alias("listed"),
        count_if("is_unknown").alias("unknown_shops"),
        count_if("is_disabled").alias("disabled_shops"),
        count_if("is_liked").alias("liked"),
        count_if(col("is_listed") & col("is_liked")).alias("hits"),
    )
    metrics = {
        "hit_share": try_divide("hits", "listed"),
        "liked_share": try_divide("hits", "liked"),
    }
    return user_counts.filter("has_list").drop("has_list").withColumns(metrics)


def rerank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build click model features for each (member, candidate shop) pair.

    The score is normalized using a fixed range of 0 to 5. Unknown shops have no features.
    """
    entries = list_entries(_read_member_recall_lists(spark, data_dir).drop("source"))
    return _with_features(spark, data_dir, entries).select(
        "user_id", "recall_pos", "shop_id", "features"
    )


def rerank_by_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank each member's recall list by the shops' historical click-through rate.

    This requires no model, so it serves as a fallback and a baseline for the click model.
    """
    click_rates = materialize(
        read_table(spark, data_dir, "impressions")
        .filter(col("is_click").isin(0, 1))
        .groupBy("shop_id")
        .agg(avg("is_click").alias("score"))
    )
    entries = list_entries(
        _read_member_recall_lists(spark, data_dir).select("user_id", "ids")
    )
    ranked = rerank(entries.join(click_rates, "shop_id", "left"), "user_id", "score")
    return ranked.select("user_id", "recall_pos", "shop_id", "score", "pos")


def recommend_personal(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the user's recall list for each recommendation request, re-ranked by click probability.

    Loads the click model from ``model_dir`` if set; otherwise trains one on first use. Writes
    ``recommendations`` and ``rejected_recommendations``.
    """
    outputs = Outputs(spark, out_dir)
    request_log = read_table(spark, data_dir, "shop_requests")

    def build_candidates() -> DataFrame:
        requests = get_recommend_requests(request_log).select("request_id", "user_id")
        enriched_requests = requests.join(
            _read_user_profiles(spark, data_dir), "user_id", "left"
        )
        entries = list_entries(
            with_lists(enriched_requests, read_table(spark, data_dir, "recall_lists"))
        )
        enriched_entries = with_shops(
            entries,
            read_catalog(spark, data_dir),
            "name",
            "remark_score",
            "price_per_man",
        )
        return with_click_features(enriched_entries)

    model, entries, _ = run_concurrently(
        spark,
        lambda: load_or_train_click_model(outputs, data_dir, model_dir),
        build_candidates,
        lambda: outputs.table("rejected_recommendations").replace(
            get_rejected_requests(request_log, RECOMMEND)
        ),
    )
    scored = entries.withColumn("probability", model.probability(col("features")))
    ranked = rerank(scored, "request_id", "probability").select(
        "request_id",
        "recall_pos",
        "shop_id",
        (col("source") != OWN).alias("used_default"),
        "name",
        "category_name",
        "seller_name",
        "probability",
        "pos",
    )
    return outputs.table("recommendations").replace(ranked).read()


def recommend_offline_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the recall and click models and generate a ranked list for every member in a single run.

    Cold-start members (unknown to the recall model) get the default list. Writes ``ranked_lists``,
    ``recall_model``, ``click_model`` and the quarantined training lines.
    """
    outputs = Outputs(spark, out_dir)
    members = _read_user_profiles(spark, data_dir)

    def build_candidates() -> DataFrame:
        recall_model, _ = train_recall_model(outputs, data_dir)
        user_vectors = recall_model.vectors(USER).join(
            members.select(col("user_id").alias("id")), "id", "left_semi"
        )
        top_shops = top_k_inner_products(
            user_vectors, recall_model.vectors(SHOP), LIST_LENGTH, as_lists=True
        )
        default_ids = default_list(read_table(spark, data_dir, "recall_lists"))
        list_columns = {
            "used_default": col("shop_ids").isNull(),
            "ids": coalesce("shop_ids", default_ids),
        }
        return list_entries(
            members.join(top_shops, "user_id", "left")
            .withColumns(list_columns)
            .drop("shop_ids", "scores")
        )

    entries, (click_model, _) = run_concurrently(
        spark, build_candidates, lambda: train_click_model(outputs, data_dir)
    )
    probability = click_model.probability(col("features"))
    scored = _with_features(spark, data_dir, entries).withColumn(
        "probability", probability
    )
    ranked = rerank(scored, "user_id", "probability").select(
        "user_id", "recall_pos", "shop_id", "used_default", "probability", "pos"
    )
    return outputs.table("ranked_lists").replace(ranked).read()


def _read_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members").select(
        col("id").alias("user_id"), "age", "gender"
    )


def _read_member_recall_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    members = repartition_if_small(_read_user_profiles(spark, data_dir), "user_id")
    return with_lists(members, read_table(spark, data_dir, "recall_lists"))


def _with_features(spark: SparkSession, data_dir: str, entries: DataFrame) -> DataFrame:
    shops = read_table(spark, data_dir, "shops").select(
        col("id").alias("shop_id"), "remark_score", "price_per_man"
    )
    return with_click_features(entries.join(shops, "shop_id", "left"))
