"""Test search scores and counts against hand-calculated values for a five-shop catalog."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shopscout.plans import analysis, search
from tests.tables import (
    make_category,
    make_search_request,
    make_seller,
    shop,
    write_tables,
)

# Shop names have 2, 4, 1, 3 and 5 tokens (mean 3). Document frequency (df) is 3 for "noodle", 2 for "red", 1 for "bar".
# The IDF weights ln(1 + (5 - df + 0.5) / (df + 0.5)) are therefore ln(12 / 7), ln(2.4) and ln(4).
NOODLE = 0.538996501
RED = 0.875468737
BAR = 1.386294361

# BM25 scaled by 0.1: sum over matching terms of idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * token_count / 3)).
NAME_SCORES = {
    1: 0.1 * (RED + NOODLE) * 2.2 / 1.9,
    2: 0.1 * (NOODLE * 4.4 / 3.5 + (RED + BAR) * 2.2 / 2.5),
    3: 0.1 * NOODLE * 2.2 / 1.6,
}

# 0.2 * shop rating (4.0) + 0.1 * seller rating (3.0), plus a distance decay score:
# 9 at the request location, or 9 * 0.5 ^ (1.11195080 ^ 2) one degree north.
AT_THE_SPOT, A_DEGREE_AWAY = 10.1, 1.1 + 3.81978


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    catalog_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        sellers=[make_seller(1), make_seller(2, disabled_flag=1)],
        categories=[make_category(1), make_category(2)],
        lexicon=[{"word": "sleepy", "category_id": 2}],
        shops=[
            shop(1, name="Red Noodle", tags="new cheap"),
            shop(2, name="Noodle Noodle Red Bar", tags="new new late"),
            shop(
                3, name="Noodle", tags="cheap new", category_id=2, latitude=Decimal(31)
            ),
            shop(4, name="Old Town Inn", tags="quiet", category_id=2),
            shop(
                5, name="A Very Old Closed Inn", tags="new", category_id=2, seller_id=2
            ),
        ],
        shop_requests=[make_search_request(1, "sleepy red noodle bar")],
    )
    search.search_index_build(spark, catalog_dir, catalog_dir)
    return catalog_dir


def collect_by_position(df, *columns):
    return [tuple(row) for row in df.orderBy("pos").select(*columns).collect()]


def test_name_scores(spark, data_dir):
    actual = collect_by_position(
        analysis.name_match_scores(spark, data_dir, data_dir), "shop_id", "text_score"
    )
    assert actual == [
        (shop_id, pytest.approx(NAME_SCORES[shop_id])) for shop_id in (2, 1, 3)
    ]


def test_relevance_includes_inferred_category_shops_without_name_match(spark, data_dir):
    expected_scores = {
        2: NAME_SCORES[2] + AT_THE_SPOT,
        1: NAME_SCORES[1] + AT_THE_SPOT,
        4: AT_THE_SPOT,
    }
    expected_scores[3] = NAME_SCORES[3] + A_DEGREE_AWAY
    actual = collect_by_position(
        search.search_relevance(spark, data_dir, data_dir), "shop_id", "score"
    )
    assert actual == [
        (shop_id, pytest.approx(score, abs=1e-4))
        for shop_id, score in expected_scores.items()
    ]


def test_category_boost_adds_three_points_without_adding_candidates(spark, data_dir):
    assert collect_by_position(
        search.search_category_boost(spark, data_dir, data_dir),
        "shop_id",
        "boost",
        "score",
    ) == [
        (2, 0, pytest.approx(NAME_SCORES[2] + AT_THE_SPOT)),
        (1, 0, pytest.approx(NAME_SCORES[1] + AT_THE_SPOT)),
        (3, 3, pytest.approx(NAME_SCORES[3] + A_DEGREE_AWAY + 3, abs=1e-4)),
    ]


def test_candidates_matching_multiple_terms_are_counted_once(spark, data_dir):
    assert tuple(search.search_candidates(spark, data_dir, data_dir).first()) == (
        1,
        3,
        1,
        4,
        1,
        4,
    )
    facets = collect_by_position(
        search.search_tag_facets(spark, data_dir, data_dir), "tag", "num"
    )
    assert facets == [("new", 3), ("cheap", 2), ("late", 1), ("quiet", 1)]
