"""Click feature engineering and click model training."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from decimal import Decimal
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    try_element_at,
    when,
)

from shopscout.functions.features import (
    AGE_EDGES,
    FEATURE_COUNT,
    PRICE_EDGES,
    FeatureEncoding,
    bucketize,
    scale_review_score,
)
from shopscout.operators.click_model import (
    ClickModel,
    area_under_roc,
    encode_examples,
    get_invalid_impressions,
    usable_impressions,
)
from shopscout.operators.training_lines import (
    ENCODED_FEATURES,
    RAW_FEATURES,
    get_valid_rows,
    with_holdout,
)
from shopscout.plans.training_data import parse_and_quarantine_lines
from shopscout.session import run_concurrently
from shopscout.sources.outputs import Outputs, StoredTable, VersionedFolder
from shopscout.sources.scratch import materialize
from shopscout.sources.tables import read_table
from shopscout.sources.text_files import write_quoted

logger = logging.getLogger(__name__)

# Hyperparameter grid for tuning.
TUNING_REGULARISATIONS = (Decimal("0.01"), Decimal("0.10"), Decimal("0.30"))
TUNING_L1_RATIOS = (Decimal("0.0"), Decimal("0.8"))

# The relative rank error of a quartile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def train_click_model(
    outputs: Outputs, data_dir: str, model_dir: str | None = None
) -> tuple[ClickModel, DataFrame]:
    """Fit the model on the 80% training split and save it. Return the reloaded model and the split examples."""
    model_dir = model_dir or outputs.path("click_model")
    examples = _split_examples(outputs, data_dir)
    ClickModel.fit(examples.filter(~col("is_test"))).save(outputs.spark, model_dir)
    return ClickModel.load(outputs.spark, model_dir), examples


def load_or_train_click_model(
    outputs: Outputs, data_dir: str, model_dir: str | None
) -> ClickModel:
    """Load the model from ``model_dir`` if given; otherwise use the output directory's model, trained on first use."""
    default_folder = outputs.folder("click_model")
    if model_dir or default_folder.versions():
        return ClickModel.load(outputs.spark, model_dir or default_folder.path)
    return train_click_model(outputs, data_dir)[0]


def click_model_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the click model, score every example and report accuracy on the 20% holdout set.

    Saves the model to ``model_dir`` (default: ``click_model``) and writes ``bad_encoded_feature_lines``.
    """
    model, examples = train_click_model(Outputs(spark, out_dir), data_dir, model_dir)
    accuracy = examples.filter("is_test").agg(model.accuracy()).first()[0]
    logger.info("click model: test accuracy %s", accuracy)
    return examples.withColumn(
        "probability", model.probability(col("features"))
    ).select(
        "line_id",
        "label",
        "is_test",
        "probability",
        (col("probability") > 0.5).cast("double").alias("prediction"),
        lit(accuracy).cast("double").alias("test_accuracy"),
    )


def click_model_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Grid-search the regularisation parameters on one split and report each model's test accuracy and weights.

    Saves the best model to ``model_dir`` (default: ``click_model``).
    """
    outputs = Outputs(spark, out_dir)
    examples = _split_examples(outputs, data_dir)
    train_df = examples.filter(~col("is_test"))
    grid = list(product(TUNING_REGULARISATIONS, TUNING_L1_RATIOS))
    train_count, *models = run_concurrently(
        spark,
        train_df.count,
        *(
            partial(ClickModel.fit, train_df, float(reg), float(l1_ratio))
            for reg, l1_ratio in grid
        ),
    )
    test_metrics = examples.filter("is_test").agg(
        count("*"), *(model.accuracy() for model in models)
    )
    test_count, *accuracies = test_metrics.first()

    best_index = max(range(len(grid)), key=lambda i: accuracies[i] or 0.0)
    models[best_index].save(spark, model_dir or outputs.path("click_model"))
    reports = [
        struct(
            lit(reg).cast("decimal(3,2)").alias("reg"),
            lit(l1_ratio).cast("decimal(2,1)").alias("l1_share"),
            lit(train_count).cast("bigint").alias("train_rows"),
            lit(test_count).cast("bigint").alias("test_rows"),
            lit(models[i].intercept).alias("intercept"),
            lit(models[i].weights).alias("weights"),
            lit(accuracies[i]).cast("double").alias("test_accuracy"),
            lit(i == best_index).alias("best"),
        )
        for i, (reg, l1_ratio) in enumerate(grid)
    ]
    return spark.tvf.inline(array(*reports))


def click_ranking_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate the click model on logged impressions: predicted versus observed clicks, ROC AUC and log loss.

    Re-ranking depends on ordering quality, which classification accuracy does not measure. Returns one row
    per combination of model inputs. Loads the model from ``model_dir``; if that is omitted, a model is
    trained on first use.
    """
    model = load_or_train_click_model(Outputs(spark, out_dir), data_dir, model_dir)
    age, price = col("age"), col("price_per_man")
    inputs = [
        bucketize(age, AGE_EDGES).alias("age_bucket"),
        "gender",
        bucketize(price, PRICE_EDGES).alias("price_bucket"),
    ]
    # All ages and prices in a bucket encode to the same features, so the minimum is representative.
    features = FeatureEncoding().features(
        F.min(age), col("gender"), scale_review_score(col("remark_score")), F.min(price)
    )
    counts = (
        usable_impressions(read_table(spark, data_dir, "impressions"))
        .groupBy(*inputs, "remark_score")
        .agg(
            count("*").alias("shown"),
            F.sum("is_click").alias("clicked"),
            features.alias("features"),
        )
    )
    scored = materialize(
        counts.withColumn("probability", model.probability(col("features"))).drop(
            "features"
        )
    )
    clicked = col("clicked")
    probability = col("probability")
    loss = -clicked * log(probability) - (col("shown") - clicked) * log1p(-probability)
    log_loss = scored.agg(F.sum(loss) / F.sum("shown")).scalar()
    return scored.withColumns({"auc": area_under_roc(scored), "log_loss": log_loss})


def click_features_encode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    age_edges: Sequence[int] = AGE_EDGES,
    price_edges: Sequence[int] = PRICE_EDGES,
) -> DataFrame:
    """Encode valid impressions as training examples, scaling the review score by its observed range.

    Writes the training file ``click_features`` and ``unusable_impressions``.
    """
    outputs = Outputs(spark, out_dir)
    impressions = read_table(spark, data_dir, "impressions")
    encoded = encode_examples(
        impressions, "impression_id", FeatureEncoding(age_edges, price_edges)
    )
    _write_examples(
        encoded,
        outputs.folder("click_features"),
        impressions,
        outputs.table("unusable_impressions"),
    )
    return encoded


def raw_features_encode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    age_edges: Sequence[int] = AGE_EDGES,
    price_edges: Sequence[int] = PRICE_EDGES,
) -> DataFrame:
    """Encode the raw click feature file as training examples, as ``click_features_encode`` does for impressions.

    Writes the training file ``raw_click_features``, ``unusable_raw_features`` and ``bad_raw_feature_lines``.
    """
    outputs = Outputs(spark, out_dir)
    impressions = get_valid_rows(
        parse_and_quarantine_lines(outputs, data_dir, RAW_FEATURES)
    )
    encoded = encode_examples(
        impressions, "line_id", FeatureEncoding(age_edges, price_edges)
    )
    _write_examples(
        encoded,
        outputs.folder("raw_click_features"),
        impressions,
        outputs.table("unusable_raw_features"),
    )
    return encoded


def click_rate_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate and majority-class accuracy for each combination of feature buckets.

    Shows which features are predictive and roughly how accurate a model using these buckets can be.
    """
    counts = (
        usable_impressions(read_table(spark, data_dir, "impressions"))
        .groupBy(
            bucketize(col("age"), AGE_EDGES).alias("age_bucket"),
            "gender",
            bucketize(col("price_per_man"), PRICE_EDGES).alias("price_bucket"),
            floor("remark_score").cast("int").alias("score_bucket"),
        )
        .agg(count("*").alias("shown"), F.sum("is_click").alias("clicked"))
    )
    rate = col("clicked") / col("shown")
    return counts.withColumns(
        {"click_rate": rate, "majority_accuracy": greatest(rate, 1 - rate)}
    )


def feature_bucket_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest age and price bucket edges from the approximate quartiles of the impressions.

    Passing them to ``click_features_encode`` gives four buckets of roughly equal size.
    """
    summaries = []
    for feature in ("age", "price_per_man"):
        value = when(col(feature) >= 0, col(feature))
        edges = percentile_approx(value, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
        summaries.append(
            struct(
                lit(feature).alias("feature"),
                edges.alias("edges"),
                count(value).alias("n"),
            )
        )
    return (
        read_table(spark, data_dir, "impressions")
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .withColumn("quartile", explode(lit([1, 2, 3])))
        .select(
            "feature",
            "quartile",
            try_element_at("edges", "quartile").alias("edge"),
            "n",
        )
    )


def _write_examples(
    encoded: DataFrame,
    folder: VersionedFolder,
    impressions: DataFrame,
    quarantine: StoredTable,
) -> None:
    flattened = encoded.select(
        *(col("features")[i] for i in range(FEATURE_COUNT)), "label"
    )
    run_concurrently(
        encoded.sparkSession,
        lambda: folder.publish(partial(write_quoted, flattened)),
        lambda: quarantine.replace(get_invalid_impressions(impressions)),
    )


def _split_examples(outputs: Outputs, data_dir: str) -> DataFrame:
    return with_holdout(
        get_valid_rows(parse_and_quarantine_lines(outputs, data_dir, ENCODED_FEATURES))
    )
