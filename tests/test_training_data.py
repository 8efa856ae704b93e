"""Tests for training data import and export, feature bucketing and approximate statistics."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from shopscout.functions.features import FeatureEncoding
from shopscout.plans import clicks, training_data
from shopscout.sources.outputs import Outputs
from tests.compare import assert_same_rows, run_reference_query, collect_as_dicts
from tests.tables import read_input_rows, write_tables


def test_load_writes_valid_ratings_and_quarantines_bad_lines(spark, odd_dir, tmp_path):
    training_data.ratings_file_load(spark, odd_dir, tmp_path)
    outputs = Outputs(spark, tmp_path)

    lines_by_id = {
        row["line_id"]: row["line"]
        for row in read_input_rows(odd_dir, "training_lines")
    }
    expected_bad_lines = [
        {
            "line_id": row["line_id"],
            "line": lines_by_id[row["line_id"]],
            "reason": row["status"],
        }
        for row in run_reference_query(odd_dir, "ratings_file_load")
        if row["status"] != "ok"
    ]
    assert_same_rows(
        collect_as_dicts(outputs.table("ratings").read()),
        run_reference_query(odd_dir, "valid_ratings"),
    )
    assert_same_rows(
        collect_as_dicts(outputs.table("bad_rating_lines").read()), expected_bad_lines
    )


def test_strict_load_fails_only_on_bad_lines(spark, odd_dir, tmp_path):
    with pytest.raises(training_data.BadLineError):
        training_data.ratings_file_load(spark, odd_dir, tmp_path / "out", strict=True)
    assert not Outputs(spark, tmp_path / "out").table("ratings").exists()

    clean_dir = write_tables(
        tmp_path / "clean",
        training_lines=[{"line_id": 1, "file_kind": "rating", "line": "1,2,3"}],
    )
    assert training_data.ratings_file_load(spark, clean_dir, strict=True).count() == 1


def test_export_import_round_trip_preserves_data(spark, odd_dir, tmp_path):
    outputs = Outputs(spark, tmp_path / "out")
    training_data.ratings_file_export(spark, odd_dir, outputs.root)
    encoded_df = clicks.click_features_encode(spark, odd_dir, outputs.root)
    ratings_dir = outputs.folder("ratings_export").latest()
    import_dir = str(tmp_path / "again")
    features_dir = outputs.folder("click_features").latest()
    training_data.training_files_import(
        spark, import_dir, ratings_dir, encoded_features=features_dir
    )

    for path in Path(ratings_dir).glob("part-*"):
        assert re.fullmatch(rb'("-?\d+","-?\d+","\d"\r\n)*', path.read_bytes())
    before, after = (
        training_data.read_ratings(spark, data_dir).drop("line_id").collect()
        for data_dir in (odd_dir, import_dir)
    )
    assert Counter(after) == Counter(before)
    loaded_df = training_data.encoded_features_file_load(spark, import_dir)
    assert sorted(loaded_df.select("features", "label").collect()) == sorted(
        encoded_df.select("features", "label").collect()
    )


def test_bucket_edges_are_configurable(spark, tmp_path):
    impression = {
        "impression_id": 1,
        "age": 30,
        "gender": "F",
        "remark_score": 3.0,
        "price_per_man": 30,
        "is_click": 1,
    }
    data_dir = write_tables(tmp_path, impressions=[impression])

    encoded_df = clicks.click_features_encode(
        spark, data_dir, age_edges=(10, 20, 30), price_edges=(10, 30, 50)
    )

    assert encoded_df.first().features == [0, 0, 0, 1, 0, 1, 0, 0, 0, 1, 0]
    with pytest.raises(ValueError, match="ascending"):
        FeatureEncoding(age_edges=(30, 20, 10))


def test_quartile_edges_are_within_rank_error_bound(spark, sample_dir, empty_dir):
    impressions = read_input_rows(sample_dir, "impressions")
    edges = clicks.feature_bucket_edges(spark, sample_dir).collect()

    assert len(edges) == 6
    for row in edges:
        values = np.array(
            [
                impression[row.feature]
                for impression in impressions
                if impression[row.feature] is not None
            ]
        )
        values = values[values >= 0]
        assert row.n == len(values)
        assert row.edge in values
        assert (
            (values < row.edge).mean() - 0.001
            <= row.quartile / 4
            <= (values <= row.edge).mean() + 0.001
        )
    assert [
        (row.edge, row.n)
        for row in clicks.feature_bucket_edges(spark, empty_dir).collect()
    ] == [(None, 0)] * 6


def test_rating_matrix_profile_approximates_exact_counts(spark, sample_dir, empty_dir):
    ratings = run_reference_query(sample_dir, "valid_ratings")
    profile = training_data.rating_matrix_profile(spark, sample_dir).collect()

    assert sorted(row.scope for row in profile) == [*"012345", "all"]
    for row in profile:
        pairs = [
            (record["user_id"], record["shop_id"])
            for record in ratings
            if row.scope in ("all", str(record["rating"]))
        ]
        exact_counts = [
            len({user for user, _ in pairs}),
            len({shop for _, shop in pairs}),
            len(set(pairs)),
        ]
        assert row.ratings == len(pairs)
        assert [row.user_count, row.shop_count, row.pair_count] == pytest.approx(
            exact_counts, rel=0.02
        )
    assert training_data.rating_matrix_profile(spark, empty_dir).collect() == [
        ("all", 0, 0, 0, 0)
    ]
