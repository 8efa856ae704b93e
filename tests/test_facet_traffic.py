"""Test that facet counts are exact without shuffling rare tags."""

from __future__ import annotations

from random import Random
from shopscout.plans.search import (
    load_logged_searches,
    search_response,
    search_tag_facets,
)
from tests.compare import assert_same_rows, run_reference_query, collect_as_dicts
from tests.tables import (
    make_category,
    make_search_request,
    make_seller,
    shop,
    write_tables,
)
from tests.traffic import measure_shuffle

SHOPS, WORDS = 1000, 8


def test_rare_tags_are_not_shuffled_per_word_pair(shuffling_spark, tmp_path):
    rng = Random(2)

    def random_text(prefix):
        return " ".join(f"{prefix}{number}" for number in rng.sample(range(16), WORDS))

    data_dir = write_tables(
        tmp_path,
        sellers=[make_seller(1)],
        categories=[make_category(1)],
        shops=[
            shop(
                key,
                name=random_text("word"),
                tags=f"{random_text('tag')} own{key} rare{key}",
            )
            for key in range(SHOPS)
        ],
        shop_requests=[
            make_search_request(key, random_text("word")) for key in range(20)
        ],
    )
    rows, shuffled_bytes = measure_shuffle(
        shuffling_spark,
        lambda: collect_as_dicts(search_tag_facets(shuffling_spark, data_dir)),
    )

    assert_same_rows(rows, run_reference_query(data_dir, "search_tag_facets"))
    assert shuffled_bytes < 350 * SHOPS * WORDS


def test_search_response_handles_nulls_and_duplicate_rows(spark, tmp_path):
    duplicate_shop = shop(1, name="noodles", tags="wifi wifi patio")
    other_shops = [
        shop(2, name="noodles", tags=None),
        shop(3, name="noodles", tags=" "),
        shop(4, name=None, tags="wifi"),
    ]
    keywords = {1: "noodles", 2: "hungry noodles", 3: "tea", 4: " ", 5: None}
    data_dir = write_tables(
        tmp_path,
        sellers=[make_seller(1)],
        categories=[make_category(1)],
        lexicon=[{"word": "hungry", "category_id": 1}],
        shops=[
            duplicate_shop,
            duplicate_shop,
            *other_shops,
            shop(5, name="tea"),
            shop(6, name="noodles", tags="lost", category_id=None),
        ],
        shop_requests=2
        * [make_search_request(key, keyword) for key, keyword in keywords.items()],
    )
    responses_df = search_response(spark, data_dir).select(
        "request_id", "shop_ids", "tags", "tag_counts"
    )
    assert sorted(responses_df.collect()) == [
        (1, [1, 2, 3], ["patio", "wifi"], [2, 2]),
        (2, [1, 2, 3, 4, 5], ["wifi", "patio"], [3, 2]),
        (3, [5], [], []),
        (4, [], [], []),
        (5, None, None, None),
    ]
