"""Test that substring search ranks its matches after a single shuffle."""

from __future__ import annotations

from decimal import Decimal
from random import Random

import pytest

from shopscout.operators import substring, tiles
from shopscout.plans.substring import search_substring
from tests.compare import assert_same_rows, run_reference_query, collect_as_dicts
from tests.tables import (
    make_category,
    make_search_request,
    make_seller,
    shop,
    write_tables,
)
from tests.traffic import measure_shuffle

SHOPS, NAME = 1000, "noodlehouse"
KEYWORDS = sorted(
    {NAME[start:end] for end in range(len(NAME) + 1) for start in range(end)}
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write tables in which all keywords but one match every shop."""
    rng = Random(3)

    def random_position():
        return {
            axis: Decimal(rng.randrange(10**7)) / 10**6
            for axis in ("latitude", "longitude")
        }

    return write_tables(
        tmp_path_factory.mktemp("substrings"),
        sellers=[make_seller(1)],
        categories=[make_category(1)],
        shops=[
            shop(key, name=f"{NAME} {key}", **random_position()) for key in range(SHOPS)
        ],
        shop_requests=[
            make_search_request(key, keyword)
            for key, keyword in enumerate([*KEYWORDS, "7"])
        ],
    )


def test_ranking_avoids_extra_sort_and_join(spark, data_dir):
    rows, shuffled_bytes = measure_shuffle(
        spark, lambda: collect_as_dicts(search_substring(spark, data_dir))
    )

    assert_same_rows(rows, run_reference_query(data_dir, "search_substring"))
    assert shuffled_bytes < 15 * SHOPS * len(KEYWORDS)


def test_ranking_of_oversized_lists_matches_reference(spark, data_dir, monkeypatch):
    monkeypatch.setattr(substring, "MOST_SHOPS_IN_TILES", SHOPS // 2)
    assert_same_rows(
        collect_as_dicts(search_substring(spark, data_dir)),
        run_reference_query(data_dir, "search_substring"),
    )


def test_names_are_not_shuffled_per_keyword_for_shared_ngrams(
    shuffling_spark, tmp_path, monkeypatch
):
    """Each keyword's rarest n-gram occurs in nearly every name and spans several tiles."""
    monkeypatch.setattr(tiles, "ROWS_PER_TILE", 1500)
    rng, shop_count = Random(5), 4 * SHOPS
    keywords = [
        f"a{'_' * first_gap}b{'_' * second_gap}a"
        for first_gap in range(1, 13)
        for second_gap in range(1, 13)
    ]
    names = ["".join(rng.choices("abcdef", k=28)) for _ in range(shop_count)]
    input_dir = write_tables(
        tmp_path,
        sellers=[make_seller(1)],
        categories=[make_category(1)],
        shops=[
            shop(key, name=name, price_per_man=rng.randrange(99))
            for key, name in enumerate(names)
        ],
        shop_requests=[
            make_search_request(key, keyword, orderby=key % 3 or None)
            for key, keyword in enumerate(keywords)
        ],
    )
    rows, shuffled_bytes = measure_shuffle(
        shuffling_spark,
        lambda: collect_as_dicts(search_substring(shuffling_spark, input_dir)),
    )

    assert_same_rows(rows, run_reference_query(input_dir, "search_substring"))
    assert shuffled_bytes < 3 * shop_count * len(keywords)


def test_long_pattern_is_matched_in_full(spark, tmp_path):
    prefix = "a.(\n" * 100
    input_dir = write_tables(
        tmp_path,
        shops=[
            shop(1, name=f"{prefix}-x🍜z"),
            shop(2, name=f"{prefix}-xz"),
            shop(3, name="xyz"),
        ],
        shop_requests=[
            make_search_request(1, f"{prefix}%x_z"),
            make_search_request(2, "_" * 404),
            make_search_request(3, "x_z"),
        ],
    )
    hits_df = search_substring(spark, input_dir).select("request_id", "shop_id")
    assert sorted(hits_df.collect()) == [(1, 1), (2, 1), (3, 1), (3, 3)]
