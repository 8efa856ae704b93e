"""Test that jobs prune unused shop columns before shuffling."""

from __future__ import annotations

from decimal import Decimal
from functools import partial
from random import Random
from shopscout.operators.tiles import map_by_key
from tests.tables import (
    make_category,
    make_change_event,
    make_search_request,
    make_seller,
    shop,
    write_tables,
)
from tests.test_search_traffic import check
from tests.traffic import measure_shuffle

SHOPS = 2000


def position(random):
    return {
        axis: Decimal(random.randrange(10**7)) / 10**6
        for axis in ("latitude", "longitude")
    }


def write_catalog(data_dir, values=lambda _: {}, **tables):
    random = Random(4)
    return write_tables(
        data_dir,
        sellers=[make_seller(1)],
        categories=[make_category(1)],
        lexicon=[{"word": word, "synonym_group": 1} for word in ("noodles", "ramen")],
        shops=[
            shop(shop_id, name="golden noodles", **values(random))
            for shop_id in range(SHOPS)
        ],
        shop_requests=[
            make_search_request(1, "ramen"),
            make_search_request(2, "golden noodles"),
            make_search_request(3, "tea"),
        ],
        **tables,
    )


def measure_extra_shuffle_bytes(
    spark, job_name, base_dir, values=lambda _: {}, **tables
):
    """Return the extra bytes a job shuffles when the given shop values or tables are added to the baseline."""
    data_dirs = write_catalog(base_dir / "plain"), write_catalog(
        base_dir / "varied", values, **tables
    )
    baseline_bytes, variant_bytes = (
        measure_shuffle(spark, partial(check, spark, job_name, data_dir)).shuffled_bytes
        for data_dir in data_dirs
    )
    return variant_bytes - baseline_bytes


def test_candidate_counts_do_not_shuffle_coordinates(spark, tmp_path):
    assert (
        measure_extra_shuffle_bytes(spark, "search_candidates", tmp_path, position)
        < SHOPS
    )


def test_ranking_by_score_does_not_shuffle_prices(spark, tmp_path):
    def generate_price(random):
        return {"price_per_man": random.randrange(2**31)}

    assert (
        measure_extra_shuffle_bytes(
            spark, "search_category_boost", tmp_path, generate_price
        )
        < SHOPS
    )


def test_change_events_are_shuffled_as_typed_rows_not_raw_cells(spark, tmp_path):
    random = Random(7)
    rows = [
        shop(shop_id, name="golden noodles", other_column=random.randbytes(100).hex())
        for shop_id in range(SHOPS)
    ]
    change_events = [
        make_change_event(seq, "shop", "UPDATE", row) for seq, row in enumerate(rows)
    ]
    assert (
        measure_extra_shuffle_bytes(
            spark, "search_after_changes", tmp_path, row_changes=change_events
        )
        < 60 * SHOPS
    )


def test_tag_facets_do_not_shuffle_coordinates_or_prices(spark, tmp_path):
    def generate_price_and_coordinates(random):
        return {"price_per_man": random.randrange(2**31), **position(random)}

    assert (
        measure_extra_shuffle_bytes(
            spark, "search_tag_facets", tmp_path, generate_price_and_coordinates
        )
        < SHOPS
    )
