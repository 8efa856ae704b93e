"""Test the pruned top-k search for nearby shops against brute-force scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shopscout.functions.scoring import RELEVANCE
from shopscout.plans.nearby import recommend_nearby_approx
from tests.compare import run_reference_query, collect_as_dicts

K = 5
CLUSTER_CENTRES = np.array(
    [(30, 120), (30.5, 120.5), (-17, 180), (90, 0), (120, 30), (0, 0)]
)


def random_positions(rng, count):
    """Generate positions: a third at (0, 0), the rest in clusters covering the pole, antimeridian and swapped lat/lon."""
    positions = CLUSTER_CENTRES[
        rng.integers(len(CLUSTER_CENTRES), size=count)
    ] + rng.normal(0, 0.05, (count, 2))
    positions[:, 1] = (positions[:, 1] + 180) % 360 - 180
    positions[: count // 3] = 0
    return pd.DataFrame(positions.round(6), columns=["latitude", "longitude"])


@pytest.fixture(scope="module")
def members():
    rng = np.random.default_rng(1)
    count = 30_000
    return random_positions(rng, count).assign(
        shop_id=rng.permutation(count),
        list_id=rng.choice(4, count, p=[0.9, 0.09, 0.0099, 0.0001]),
        merit=rng.integers(0, 6, count) / 100,
    )


@pytest.fixture(scope="module")
def requests(members):
    rng = np.random.default_rng(2)
    remote_positions = pd.DataFrame(
        rng.uniform(-90, 90, (20, 2)) * (1, 2), columns=["latitude", "longitude"]
    )
    positions = pd.concat(
        [
            random_positions(rng, 45),
            remote_positions,
            members[["latitude", "longitude"]].tail(15),
        ],
        ignore_index=True,
    )
    return pd.concat(
        [
            positions.assign(request_id=positions.index, list_id=list_id)
            for list_id in range(5)
        ]
    )


def brute_force_top_k(request, members, distance_decay):
    candidates = members[members.list_id == request.list_id]
    delta_lat = np.radians(request.latitude - candidates.latitude)
    delta_lon = np.radians(request.longitude - candidates.longitude)
    cos_lat_product = np.cos(np.radians(request.latitude)) * np.cos(
        np.radians(candidates.latitude)
    )
    central_angle = 2 * np.arcsin(
        np.sqrt(
            (
                np.sin(delta_lat / 2) ** 2
                + cos_lat_product * np.sin(delta_lon / 2) ** 2
            ).clip(0, 1)
        )
    )
    if distance_decay is RELEVANCE:
        distance_score = 9 * 0.5 ** ((central_angle * 6371.0087714 / 100) ** 2)
    else:
        metres = np.ceil(1 + central_angle * 6378137)
        distance_score = 0.95 / np.log10(metres.where(metres > 1))
    scored = candidates.assign(
        order=-(candidates.merit + distance_score).round(distance_decay.decimals)
    )
    return scored.sort_values(["order", "shop_id"]).shop_id.head(K).tolist()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approximate_search_stays_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {
        (row["request_id"], row["pos"]): row
        for row in run_reference_query(data_dir, "recommend_nearby")
    }
    approximate = {
        (row["request_id"], row["pos"]): row
        for row in collect_as_dicts(recommend_nearby_approx(spark, data_dir))
    }

    assert approximate.keys() == exact.keys()
    assert len(
        {(row["request_id"], row["shop_id"]) for row in approximate.values()}
    ) == len(approximate)
    for key, row in approximate.items():
        assert (row["score"] or 0) >= (exact[key]["score"] or 0) - 0.01
        assert row["pos"] > 18 or row["shop_id"] == exact[key]["shop_id"]
