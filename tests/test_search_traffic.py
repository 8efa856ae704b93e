"""Test that search shuffles a shop once per word in its name, not once per combination of words and tags."""

from __future__ import annotations

from functools import partial
from random import Random

import pytest

from shopscout.jobs import JOBS
from shopscout.operators import postings
from tests.compare import assert_same_rows, run_reference_query, collect_as_dicts
from tests.tables import (
    make_category,
    make_search_request,
    make_seller,
    shop,
    write_tables,
)
from tests.traffic import measure_shuffle

SHOPS, WORDS = 1500, 6


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory):
    """Write names and keywords using six of twenty words, so most shop-keyword pairs share several words."""
    rng = Random(1)

    def random_text(prefix):
        return " ".join(f"{prefix}{number}" for number in rng.sample(range(20), WORDS))

    return write_tables(
        tmp_path_factory.mktemp("wordy"),
        sellers=[make_seller(1)],
        categories=[make_category(1)],
        shops=[
            shop(key, name=random_text("word"), tags=random_text("tag"))
            for key in range(SHOPS)
        ],
        shop_requests=[
            make_search_request(key, random_text("word")) for key in range(30)
        ],
    )


def check(spark, name, data_dir):
    assert_same_rows(
        collect_as_dicts(JOBS[name](spark, data_dir)),
        run_reference_query(data_dir, name),
    )


def assert_few_bytes_per_word(spark, name, data_dir):
    assert (
        measure_shuffle(spark, partial(check, spark, name, data_dir)).shuffled_bytes
        < 250 * SHOPS * WORDS
    )


@pytest.mark.parametrize("name", ["search_candidates", "search_relevance"])
def test_word_combinations_are_not_shuffled(shuffling_spark, wordy_dir, name):
    assert_few_bytes_per_word(shuffling_spark, name, wordy_dir)
