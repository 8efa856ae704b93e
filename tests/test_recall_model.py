"""Test the recall model's accuracy on held-out ratings and its top-k results against brute-force scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shopscout.operators.inner_products import assign_cones, top_k_inner_products
from shopscout.plans.training_data import read_ratings
from shopscout.sources.scratch import materialize
from shopscout.sources.tables import read_table
from tests.compare import run_reference_query


def valid_ratings(data_dir):
    return pd.DataFrame(run_reference_query(data_dir, "valid_ratings"))


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def vectors(factors, side):
    side_factors = factors[factors.side == side]
    return pd.DataFrame(np.stack(side_factors.factors), index=side_factors.id)


def compute_score_matrix(model):
    factors = model.factors.toPandas()
    return vectors(factors, "user") @ vectors(factors, "shop").T


def compute_rating_lift(recommendations, ratings):
    return (
        ratings.merge(recommendations[["user_id", "shop_id"]]).rating.mean()
        - ratings.rating.mean()
    )


def assert_user_factors_minimise_loss(ratings, user_factors, shop_factors):
    for user_id, user_ratings in ratings.groupby("user_id"):
        rated_factors = shop_factors.loc[user_ratings.shop_id].to_numpy()
        optimum = np.linalg.solve(
            rated_factors.T @ rated_factors + 0.01 * len(user_ratings) * np.eye(5),
            rated_factors.T @ user_ratings.rating,
        )
        assert np.linalg.norm(optimum - user_factors.loc[user_id]) < 0.001


def matrix_to_df(spark, matrix):
    table = pd.DataFrame(
        {"id": 2**60 + np.arange(len(matrix)), "factors": list(matrix)}
    )
    return materialize(spark.createDataFrame(pa.Table.from_pandas(table)))


@pytest.mark.parametrize(
    ("shape", "shops_per_task"),
    [
        ("cloud", 9999),
        ("cloud", 32),
        ("sphere", 32),
        ("flat", 32),
        ("copies", 32),
        ("few", 32),
    ],
)
def test_pruned_top_k_matches_brute_force(spark, shape, shops_per_task):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 4))
    shops = {
        "cloud": points @ rng.normal(size=(4, 4)) + 5,
        "sphere": points / np.linalg.norm(points, axis=1, keepdims=True),
        "flat": points * (1, 1, 0, 0),
        "copies": np.repeat(points[:3], 500, axis=0),
        "few": points[:4],
    }[shape]
    users = np.vstack([rng.normal(size=(200, 4)), np.zeros(4)])

    top_k = top_k_inner_products(
        matrix_to_df(spark, users),
        matrix_to_df(spark, shops),
        10,
        shops_per_task=shops_per_task,
    ).toPandas()

    top_k = top_k.sort_values(["user_id", "pos"])
    top_scores = top_k.score.to_numpy().reshape(len(users), min(10, len(shops)))
    all_scores = users @ shops.T
    assert not top_k.duplicated(["user_id", "shop_id"]).any()
    np.testing.assert_allclose(
        top_k.score, all_scores[top_k.user_id - 2**60, top_k.shop_id - 2**60], atol=1e-9
    )
    np.testing.assert_allclose(top_scores, -np.sort(-all_scores)[:, :10], atol=1e-9)


def test_candidates_per_user_grow_sublinearly_and_shrink_with_approximation(spark):
    rng = np.random.default_rng(4)
    users = rng.normal(size=(5000, 5)) + (2, 0, 0, 0, 0)
    shops = rng.standard_t(8, size=(100_000, 5))
    users_df, shop_subset_df, all_shops_df = (
        matrix_to_df(spark, matrix) for matrix in (users, shops[:10_000], shops)
    )

    def mean_candidate_count(shops_df, min_recall):
        assignments_df, candidates_df, cones = assign_cones(
            users_df, shops_df, 20, min_recall
        )
        counts_by_cone = dict(candidates_df.groupBy("cone").count().collect())
        return np.mean(
            [
                len(cones.seeds_of[row.cone]) + counts_by_cone.get(row.cone, 0)
                for row in assignments_df.collect()
            ]
        )

    subset_count = mean_candidate_count(shop_subset_df, 1.0)
    full_count = mean_candidate_count(all_shops_df, 1.0)
    approx_count = mean_candidate_count(all_shops_df, 0.9)
    assert full_count / 100_000 < 0.4 * subset_count / 10_000
    assert approx_count < 0.3 * full_count

    top_k = (
        top_k_inner_products(users_df, all_shops_df, 20, 0.9)
        .where(col("user_id") < 2**60 + 200)
        .toPandas()
    )
    kth_scores = np.array(
        [np.partition(shops @ user, -20)[-20] for user in users[:200]]
    )
    assert (top_k.score >= kth_scores[top_k.user_id - 2**60] - 1e-9).mean() >= 0.9
