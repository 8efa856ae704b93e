"""Tests for searching an index persisted by an upstream job."""

from __future__ import annotations
from shopscout.plans.analysis import name_postings, tag_postings, term_statistics
from shopscout.plans.search import search_index_build, search_relevance, search_response
from shopscout.streaming.requests import search_stream
from tests.compare import assert_same_rows, run_reference_query, collect_as_dicts
from tests.test_streams import deliver


def test_index_built_from_stored_postings_matches_reference(spark, odd_dir, tmp_path):
    name_postings(spark, odd_dir, tmp_path)
    tag_postings(spark, odd_dir, tmp_path)
    search_index_build(
        spark, odd_dir, tmp_path, name_postings_dir=tmp_path, tag_postings_dir=tmp_path
    )

    responses_df = search_response(spark, odd_dir, index_dir=tmp_path)

    assert_same_rows(
        collect_as_dicts(responses_df), run_reference_query(odd_dir, "search_response")
    )
