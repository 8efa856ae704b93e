"""Tests for the compression-based quality classifier."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from shopscout.llm.calibration import fit_calibration
from shopscout.llm.corpus import read_corpus_table, sample_by_label
from shopscout.llm.jobs import quality_scores
from shopscout.llm.quality import fit_quality_model, quality_score
from tests.llm.made_up import documents, make_labels_df, random_text, words


def random_low_quality_text(rng: random.Random, num_words: int) -> str:
    return " ".join(f"{word.upper()}$$$" for word in words(rng, num_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (i, random_text(rng, 80) if i % 4 else random_low_quality_text(rng, 80))
        for i in range(160)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(160)] + [
        (0, 0),
        (None, 1),
        (5, None),
        (6, 7),
        (999, 0),
    ]
    return fit_quality_model(
        documents(spark, [*rows, rows[1], (None, "no id")]),
        make_labels_df(spark, labels),
    )


def compute_quality_scores(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, [(None, text) for text in texts])
        .select(quality_score(model))
        .collect()
    ]


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    assert (
        min(
            compute_quality_scores(
                spark, model, [random_text(rng, 60) for _ in range(20)]
            )
        )
        > 0.8
    )
    assert (
        max(
            compute_quality_scores(
                spark, model, [random_low_quality_text(rng, 60) for _ in range(20)]
            )
        )
        < 0.2
    )


def test_long_text_score_reflects_entire_document(spark, model):
    rng = random.Random(3)
    good_prefix_text = random_text(rng, 2000) + random_low_quality_text(rng, 200_000)
    bad_prefix_text = random_low_quality_text(rng, 2000) + random_text(rng, 200_000)
    mostly_bad_score, mostly_good_score = compute_quality_scores(
        spark, model, [good_prefix_text, bad_prefix_text]
    )
    assert mostly_bad_score < 0.3 < mostly_good_score


def test_empty_texts_get_class_prior_and_duplicates_get_equal_scores(spark, model):
    null_score, empty_score, first_score, second_score = compute_quality_scores(
        spark, model, [None, "", "ba de ki", "ba de ki"]
    )
    assert null_score == empty_score == pytest.approx(121 / 162)
    assert first_score == second_score


@pytest.mark.parametrize(
    ("marks", "share"),
    [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 0), (3, 1)], 1 / 2)],
)
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, marks, share):
    fitted_model = fit_quality_model(
        documents(spark, [(1, "ba de"), (2, "ki lo"), (3, None)]),
        make_labels_df(spark, marks),
    )
    assert compute_quality_scores(
        spark, fitted_model, ["mu na", None]
    ) == pytest.approx([share, share])


def test_empty_input_returns_no_scores(spark):
    assert (
        compute_quality_scores(
            spark,
            fit_quality_model(documents(spark, []), make_labels_df(spark, [])),
            [],
        )
        == []
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [(i, "x" * (10 if i % 2 else 50)) for i in range(100)])
    labels_df = make_labels_df(spark, [(i, i % 2) for i in range(100)])
    sample = sample_by_label(docs_df, labels_df, max_docs=12, max_bytes=220)
    assert ([len(rows) for rows in sample.rows], sample.totals) == ([4, 12], (50, 50))
    assert (
        sample_by_label(
            docs_df.repartition(7), labels_df.repartition(3), max_docs=12, max_bytes=220
        )
        == sample
    )


def test_calibration_recovers_true_odds_from_balanced_sample():
    noise = np.random.default_rng(0).normal(size=(2, 20_000, 1))
    calibration = fit_calibration(noise[0] - 1, noise[1] + 1, totals=(900, 100))
    assert (calibration.weights[0], calibration.bias) == pytest.approx(
        (2, np.log(1 / 9)), abs=0.06
    )


def test_job_predicts_held_out_labels(spark, sample_dir):
    scored_df = quality_scores(spark, sample_dir)
    rows = scored_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_corpus_table(spark, sample_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in rows
                if row.held_out and row.quality is not None
            ]
        )
        > 0.95
    )
