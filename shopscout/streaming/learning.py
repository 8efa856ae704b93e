"""Streaming jobs for training data ingestion and model scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shopscout.functions.features import FeatureEncoding, scale_review_score
from shopscout.operators.click_model import usable_impressions
from shopscout.operators.training_lines import (
    RATINGS,
    get_invalid_lines,
    get_valid_rows,
    parse_lines,
)
from shopscout.plans.clicks import load_or_train_click_model
from shopscout.plans.training_data import get_quarantine_table
from shopscout.session import run_concurrently
from shopscout.sources.outputs import Outputs
from shopscout.sources.scratch import materialize
from shopscout.streaming.feed import Feed, Stream, unseen

_TOTALS_SCHEMA = "shop_id bigint, ratings bigint, zero_ratings bigint, rating_sum bigint, last_line_id bigint"


def ratings_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Ingest a stream of rating lines and maintain running totals per shop.

    Appends to ``ratings`` and ``bad_rating_lines``, and merges into ``shop_rating_totals``.
    """
    outputs = Outputs(spark, out_dir)
    stream = Stream("ratings_ingest_stream", outputs, feed)
    ratings_table = outputs.table(
        "ratings", columns="line_id bigint, user_id bigint, shop_id bigint, rating int"
    )
    quarantine_table = get_quarantine_table(outputs, RATINGS)
    totals_table = outputs.table(
        "shop_rating_totals", "shop_id", columns=_TOTALS_SCHEMA
    )

    def ingest_ratings(valid_ratings: DataFrame, batch: str) -> None:
        ratings_table.append(
            unseen(valid_ratings, "line_id", ratings_table, batch), batch
        )
        batch_totals = (
            ratings_table.written_by(batch)
            .groupBy("shop_id")
            .agg(
                count("*").alias("ratings"),
                count_if(col("rating") == 0).alias("zero_ratings"),
                F.sum("rating").alias("rating_sum"),
                F.max("line_id").alias("last_line_id"),
            )
        )
        previous_totals = totals_table.read(before=batch).join(
            batch_totals, "shop_id", "left_semi"
        )
        updated_totals = (
            batch_totals.unionByName(previous_totals)
            .groupBy("shop_id")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("ratings", "zero_ratings", "rating_sum")
                ),
                F.max("last_line_id").alias("last_line_id"),
            )
        )
        totals_table.merge(updated_totals, batch=batch)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        parsed = materialize(batch_df, session=spark)
        run_concurrently(
            spark,
            lambda: ingest_ratings(get_valid_rows(parsed), batch),
            lambda: quarantine_table.append(
                unseen(get_invalid_lines(parsed), "line_id", quarantine_table, batch),
                batch,
            ),
        )

    stream.for_each_batch(
        parse_lines(stream.read(data_dir, "training_lines"), RATINGS), process_batch
    )
    mean_rating = (col("rating_sum") / col("ratings")).alias("mean_rating")
    return totals_table.read().select(
        "shop_id", "ratings", "zero_ratings", mean_rating, "last_line_id"
    )


def click_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: Feed | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score valid impressions with the click model as they arrive.

    Loads the model from ``model_dir`` if given, otherwise trains one on first use. Appends to
    ``click_scores``, deduplicated by ``impression_id``.
    """
    outputs = Outputs(spark, out_dir)
    stream = Stream("click_scoring_stream", outputs, feed)
    model, impressions = run_concurrently(
        spark,
        lambda: load_or_train_click_model(outputs, data_dir, model_dir),
        lambda: stream.read(data_dir, "impressions"),
    )
    features = FeatureEncoding().features(
        col("age"),
        col("gender"),
        scale_review_score(col("remark_score")),
        col("price_per_man"),
    )
    scores = (
        usable_impressions(impressions)
        .withColumn("features", features)
        .select(
            "impression_id",
            "is_click",
            model.probability(col("features")).alias("probability"),
        )
        .withColumn("prediction", (col("probability") > 0.5).cast("int"))
    )
    scores_table = outputs.table("click_scores", columns=scores.schema.toDDL())
    stream.for_each_batch(
        scores,
        lambda df, batch: scores_table.append(
            unseen(df, "impression_id", scores_table, batch), batch
        ),
    )
    return scores_table.read()
