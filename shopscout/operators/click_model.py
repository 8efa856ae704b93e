"""The click model: a logistic regression over the eleven encoded features."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, floor, lit, try_divide, when

from shopscout.functions.features import FeatureEncoding
from shopscout.functions.scoring import TOP_REVIEW_SCORE
from shopscout.operators.ranking import number_rows
from shopscout.sources.outputs import VersionedFolder

# Maximum iterations, regularisation strength and elastic net mixing parameter (L1 ratio).
ITERATIONS = 10
REGULARISATION = 0.3
ELASTIC_NET_PARAM = 0.8

_SCORES_PER_RANGE = 1 << 16


@dataclass(frozen=True)
class ClickModel:
    """A fitted click model that scores with native column expressions, in both batch and streaming queries."""

    fitted: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        regularisation: float = REGULARISATION,
        l1_share: float = ELASTIC_NET_PARAM,
    ) -> ClickModel:
        """Train on rows with a ``features`` array and a ``label`` of 0 or 1."""
        estimator = LogisticRegression(
            family="multinomial",
            maxIter=ITERATIONS,
            regParam=regularisation,
            elasticNetParam=l1_share,
        )
        # Declare both labels so the model stays binary even if the training data contains only one class.
        label = col("label").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
        return cls(
            estimator.fit(
                examples.select(array_to_vector("features").alias("features"), label)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ClickModel:
        """Load the latest model version from ``model_dir``."""
        return cls(
            LogisticRegressionModel.read()
            .session(spark)
            .load(VersionedFolder(spark, model_dir).latest())
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model in Spark ML format."""
        VersionedFolder(spark, model_dir).publish(
            self.fitted.write().session(spark).save
        )

    @cached_property
    def intercept(self) -> float:
        """The log-odds of a click when all features are 0."""
        no_click, click = self.fitted.interceptVector.toArray()
        return float(click - no_click)

    @cached_property
    def weights(self) -> list[float]:
        """The coefficient of each feature in the log-odds of a click."""
        no_click, click = self.fitted.coefficientMatrix.toArray()
        return (click - no_click).tolist()

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds of a click, or null if ``features`` is null."""
        terms = [
            features[i] * weight for i, weight in enumerate(self.weights) if weight
        ]
        return when(features.isNotNull(), sum(terms, lit(self.intercept)))

    def probability(self, features: Column) -> Column:
        """Return the probability of a click, or null if ``features`` is null."""
        return 1 / (1 + exp(-self.log_odds(features)))

    def accuracy(self) -> Column:
        """Return an aggregate expression for the fraction of correctly classified examples."""
        predicted = (self.log_odds(col("features")) > 0).cast("double")
        return avg((predicted == col("label")).cast("double"))


def area_under_roc(predictions: DataFrame) -> Column:
    """Compute ROC AUC: the fraction of click/non-click pairs in which the click has the higher ``probability``.

    Ties count as half. ``shown`` and ``clicked`` hold each row's impression counts. Pairs within a
    probability bucket are counted in that bucket's partition, and pairs across buckets from one summary
    row per bucket. The result is null if there are no pairs.
    """
    clicks = col("clicks")
    non_clicks = col("misses")
    score_counts = predictions.groupBy("probability").agg(
        F.sum("clicked").cast("double").alias("clicks"),
        F.sum(col("shown") - col("clicked")).alias("misses"),
    )
    bucketed = number_rows(score_counts, ["probability"]).rows.withColumn(
        "range", floor(col("number") / _SCORES_PER_RANGE)
    )
    non_clicks_below = (
        F.sum(non_clicks).over(Window.partitionBy("range").orderBy("number"))
        - non_clicks / 2
    )
    buckets = bucketed.withColumn("wins", clicks * non_clicks_below).groupBy("range")
    bucket_totals = buckets.agg(
        *(F.sum(name).alias(name) for name in ("clicks", "misses", "wins"))
    )
    running_totals = bucket_totals.withColumn(
        "lower", F.sum(non_clicks).over(Window.orderBy("range")) - non_clicks
    )
    concordant_pairs = F.sum(col("wins") + clicks * col("lower"))
    return running_totals.agg(
        try_divide(concordant_pairs, F.sum(clicks) * F.sum(non_clicks))
    ).scalar()


def first_invalid_field() -> Column:
    """Return the name of the first impression field that fails validation, or null if all are valid."""
    rules = {
        "age": col("age") >= 0,
        "gender": col("gender").isin("M", "F"),
        "remark_score": col("remark_score").between(0, TOP_REVIEW_SCORE),
        "price_per_man": col("price_per_man") >= 0,
        "is_click": col("is_click").isin(0, 1),
    }
    return coalesce(
        *(when(~is_valid.eqNullSafe(True), name) for name, is_valid in rules.items())
    )


def usable_impressions(impressions: DataFrame) -> DataFrame:
    """Return the impressions that pass validation and can be encoded."""
    return impressions.filter(first_invalid_field().isNull())


def get_invalid_impressions(impressions: DataFrame) -> DataFrame:
    """Return the impressions that fail validation, with the first invalid field in ``bad_field``."""
    return impressions.withColumn("bad_field", first_invalid_field()).filter(
        col("bad_field").isNotNull()
    )


def encode_examples(
    impressions: DataFrame, key_col: str, encoding: FeatureEncoding
) -> DataFrame:
    """Encode valid impressions as ``key_col``, ``features`` and ``label``, min-max scaling the review score."""
    valid_impressions = usable_impressions(impressions)
    min_score, max_score = valid_impressions.agg(
        F.min("remark_score"), F.max("remark_score")
    ).first()
    scaled_score = (
        lit(0.0)
        if min_score == max_score
        else (col("remark_score") - min_score) / (max_score - min_score)
    )
    features = encoding.features(
        col("age"), col("gender"), scaled_score, col("price_per_man")
    )
    return valid_impressions.select(
        key_col,
        features.alias("features"),
        col("is_click").cast("double").alias("label"),
    )
