"""Tests for the click model and the recommendations it ranks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array, col, lit

from shopscout.operators.click_model import ClickModel
from shopscout.plans import clicks, recommend
from shopscout.sources.outputs import Outputs
from shopscout.streaming.learning import click_scoring_stream
from tests.compare import assert_same_rows, run_reference_query, collect_as_dicts
from tests.tables import read_input_rows


def load_examples(data_dir):
    return pd.DataFrame(
        row
        for row in run_reference_query(data_dir, "encoded_features_file_load")
        if row["status"] == "ok"
    )


def read_rows_by_id(data_dir, table):
    return {row["id"]: row for row in read_input_rows(data_dir, table)}


def make_reference_scorer(model):
    """Return a function that scores an age, gender, review score and price directly with Spark ML."""
    cache = {}

    def one_hot_bucket(value, edges):
        return [
            value is not None and np.searchsorted(edges, value, "right") == bucket
            for bucket in range(4)
        ]

    def predict_probability(age, gender, score, price):
        scaled_score = min(max(float(score) / 5, 0), 1)
        gender_flags = (gender in (1, "M"), gender in (2, "F"))
        features = (
            *one_hot_bucket(age, [20, 35, 50]),
            *gender_flags,
            scaled_score,
            *one_hot_bucket(price, [50, 100, 200]),
        )
        if features not in cache:
            cache[features] = float(
                model.fitted.predictProbability(Vectors.dense(features))[1]
            )
        return cache[features]

    return predict_probability


def expected_reranking(shop_ids, member, shops, scorer):
    def score_shop(shop):
        profile = (member.get("age"), member.get("gender"))
        return shop and scorer(*profile, shop["remark_score"], shop["price_per_man"])

    entries = [
        {
            "recall_pos": pos,
            "shop_id": shop_id,
            "probability": score_shop(shops.get(shop_id)),
        }
        for pos, shop_id in enumerate(shop_ids, 1)
    ]
    entries.sort(key=lambda entry: -(entry["probability"] or 0))
    return [entry | {"pos": pos} for pos, entry in enumerate(entries, 1)]


def assert_rows(df, expected):
    assert_same_rows(
        collect_as_dicts(df),
        [{name: row[name] for name in df.columns} for row in expected],
    )


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("click") / "model")
    return (
        clicks.click_model_train(spark, sample_dir, model_dir=model_dir).toPandas(),
        model_dir,
    )


@pytest.fixture(scope="module")
def dense_model_dir(spark, sample_dir, tmp_path_factory):
    """Save a model whose weights are all nonzero, so a misplaced one-hot feature changes the score."""
    model_dir = str(tmp_path_factory.mktemp("click") / "dense")
    model = ClickModel.fit(
        spark.createDataFrame(load_examples(sample_dir)),
        regularisation=0.01,
        l1_share=0.0,
    )
    assert all(model.weights)
    model.save(spark, model_dir)
    return model_dir


def test_training_is_accurate_on_held_out_examples(trained, sample_dir):
    predictions, _ = trained
    test_set = predictions[predictions.is_test]

    assert sorted(predictions.line_id) == sorted(load_examples(sample_dir).line_id)
    assert abs(predictions.is_test.mean() - 0.2) < 5 * np.sqrt(0.16 / len(predictions))
    assert (predictions.prediction == (predictions.probability > 0.5)).all()
    assert predictions.test_accuracy.unique() == pytest.approx(
        [(test_set.prediction == test_set.label).mean()]
    )
    assert predictions.test_accuracy[0] > 0.7


def test_column_scoring_matches_saved_model(spark, trained, sample_dir):
    predictions, model_dir = trained
    fitted = ClickModel.load(spark, model_dir).fitted
    for row in (
        predictions.merge(load_examples(sample_dir), on="line_id").head(50).itertuples()
    ):
        assert row.probability == pytest.approx(
            fitted.predictProbability(Vectors.dense(row.features))[1]
        )


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_single_class_training_predicts_that_class(spark, label):
    examples_df = spark.range(10).select(
        array(col("id") / 10).alias("features"), lit(label).alias("label")
    )
    assert examples_df.agg(ClickModel.fit(examples_df).accuracy()).first()[0] == 1


def test_tuning_reports_valid_weights_and_saves_best_model(spark, sample_dir, tmp_path):
    examples = load_examples(sample_dir)
    report = clicks.click_model_tuning(spark, sample_dir, tmp_path).toPandas()
    ranked = report.sort_values(
        ["test_accuracy", "reg", "l1_share"], ascending=[False, True, True]
    )

    assert ranked.best.tolist() == [True] + [False] * 5
    assert (report.train_rows + report.test_rows == len(examples)).all()
    for row in report.itertuples():
        accuracy = (
            (np.stack(examples.features) @ row.weights + row.intercept > 0)
            == examples.label
        ).mean()
        assert row.weights[6] > 0
        assert accuracy > 0.65
        assert row.test_accuracy == pytest.approx(accuracy, abs=0.06)
    assert ClickModel.load(spark, tmp_path / "click_model").weights == list(
        ranked.weights.iloc[0]
    )


def test_scoring_stream_scores_each_valid_impression_once(
    spark, odd_dir, dense_model_dir, tmp_path
):
    scorer = make_reference_scorer(ClickModel.load(spark, dense_model_dir))
    expected = run_reference_query(odd_dir, "usable_impressions")
    for row in expected:
        row["probability"] = scorer(
            row["age"], row["gender"], row["remark_score"], row["price_per_man"]
        )
        row["prediction"] = int(row["probability"] > 0.5)

    for _ in range(2):
        assert_rows(
            click_scoring_stream(spark, odd_dir, tmp_path, model_dir=dense_model_dir),
            expected,
        )


def test_personal_recommendations_rerank_stored_candidates(
    spark, odd_dir, dense_model_dir, tmp_path
):
    scorer = make_reference_scorer(ClickModel.load(spark, dense_model_dir))
    members = read_rows_by_id(odd_dir, "members")
    shops = {
        row["id"]: row for row in run_reference_query(odd_dir, "shops_with_parents")
    }
    members_by_request = {
        row["request_id"]: members.get(row["user_id"], {})
        for row in read_input_rows(odd_dir, "shop_requests")
    }
    responses = run_reference_query(odd_dir, "recommend_stream")
    expected = [
        shops.get(
            entry["shop_id"], dict.fromkeys(["name", "category_name", "seller_name"])
        )
        | entry
        | {
            "request_id": response["request_id"],
            "used_default": response["source"] == "default",
        }
        for response in responses
        for entry in expected_reranking(
            response["shop_ids"] or [],
            members_by_request[response["request_id"]],
            shops,
            scorer,
        )
    ]

    assert_rows(
        recommend.recommend_personal(spark, odd_dir, tmp_path, dense_model_dir),
        expected,
    )
    rejected_df = Outputs(spark, tmp_path).table("rejected_recommendations").read()
    assert (
        rejected_df.count()
        == sum(response["source"] == "rejected" for response in responses)
        > 0
    )


def test_ranking_report_matches_brute_force_metrics(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("shopscout.operators.click_model._SCORES_PER_RANGE", 7)
    report = clicks.click_ranking_quality(spark, sample_dir, tmp_path).toPandas()
    scored = click_scoring_stream(
        spark, sample_dir, model_dir=tmp_path / "click_model"
    ).toPandas()
    positives, negatives = (
        scored.probability[scored.is_click == label].value_counts() for label in (1, 0)
    )

    assert (
        report.groupby("probability").clicked.sum()[positives.index].tolist()
        == positives.tolist()
    )
    assert report.shown.sum() == len(scored)
    concordance = (
        np.sign(
            np.subtract.outer(positives.index.to_numpy(), negatives.index.to_numpy())
        )
        + 1
    ) / 2
    assert report.auc.unique() == pytest.approx(
        [positives @ concordance @ negatives / (positives.sum() * negatives.sum())]
    )
    assert report.auc[0] > 0.8
    losses = -np.log(
        np.where(scored.is_click == 1, scored.probability, 1 - scored.probability)
    )
    assert report.log_loss.unique() == pytest.approx([losses.mean()])
