"""Test that search cost scales with the input table sizes rather than their product."""

from __future__ import annotations

from random import Random

import pytest

from shopscout.plans import listings, search
from shopscout.sources.tables import read_catalog
from tests.tables import (
    make_category,
    make_search_request,
    make_seller,
    shop,
    write_tables,
)

SIZE = 1000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write tables in which every keyword is distinct and matches every shop in three ways."""
    return write_tables(
        tmp_path_factory.mktemp("popular"),
        sellers=[make_seller(1)],
        categories=[make_category(1)],
        lexicon=[{"word": "hungry", "category_id": 1}],
        shops=[shop(key, name=f"brand{key} golden noodles") for key in range(SIZE)],
        shop_requests=[
            make_search_request(key, f"hungry golden brand{key} noodles")
            for key in range(SIZE)
        ],
    )


def test_searches_share_posting_lists_for_frequent_terms(spark, data_dir):
    candidates, _ = search.load_logged_searches(
        spark, data_dir, read_catalog(spark, data_dir)
    )

    assert [row.total for row in candidates.counts().collect()] == [SIZE] * SIZE
    assert candidates.members().count() <= 11 * SIZE


def test_searches_share_posting_lists_for_frequent_term_pairs(spark, tmp_path):
    """Each name and keyword combines one shared word, one of twenty trades and one of thirty streets."""

    def count_postings(size):
        rng = Random(size)
        texts = [
            f"shop trade{rng.randrange(20)} street{rng.randrange(30)}"
            for _ in range(size + size // 10)
        ]
        input_dir = write_tables(
            tmp_path / str(size),
            sellers=[make_seller(1)],
            categories=[make_category(1)],
            shops=[shop(key, name=text) for key, text in enumerate(texts[:size])],
            shop_requests=[
                make_search_request(key, text) for key, text in enumerate(texts[size:])
            ],
        )
        candidates, _ = search.load_logged_searches(
            spark, input_dir, read_catalog(spark, input_dir)
        )
        return candidates.members().count(), candidates.unscored().members().count()

    (small_count, _), (large_count, unscored_count) = count_postings(
        SIZE
    ), count_postings(10 * SIZE)
    # A three-word name appears in at most three single-term lists, three term-pair lists and one residual list.
    assert large_count <= min(7 * 10 * SIZE, 16 * small_count)
    assert unscored_count <= 3 * 10 * SIZE


def test_rare_term_match_ranks_first_among_otherwise_tied_shops(spark, data_dir):
    hits_df = (
        search.search_relevance(spark, data_dir)
        .filter("request_id = 500")
        .orderBy("pos")
    )
    assert [row.shop_id for row in hits_df.collect()] == [500, *range(9)]


def test_scan_prunes_unused_columns(spark, data_dir, capsys):
    listings.shop_reference_audit(spark, data_dir).explain("formatted")
    assert (
        "ReadSchema: struct<id:bigint,category_id:bigint,seller_id:bigint>"
        in capsys.readouterr().out
    )
