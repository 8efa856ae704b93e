"""Tests for the linear-chain CRF and the toxicity model built on it."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest

from shopscout.llm.chain_crf import CrfWeights, fit_crf, compute_marginals
from shopscout.llm.corpus import read_corpus_table
from shopscout.llm.jobs import toxicity_scores
from shopscout.llm.toxicity import fit_toxicity_model, predict_toxicity
from tests.llm.made_up import documents, make_labels_df, random_text, words

# Synthetic insults, invented for these tests.
INSULTS = ("grobnik", "xantwerp", "fjurgle")


def random_toxic_text(rng: random.Random, word_count: int) -> str:
    tokens = words(rng, word_count)
    for _ in range(3):
        tokens.insert(rng.randrange(word_count), rng.choice(INSULTS))
    return " ".join(tokens)


def found_in(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, [(None, text) for text in texts])
        .select(predict_toxicity(model))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, 60) if doc_id % 4 else random_toxic_text(rng, 60))
        for doc_id in range(200)
    ]
    # Many near-duplicates of one toxic text must not make its harmless words score as toxic.
    duplicate_text = random_toxic_text(rng, 60)
    rows += [
        (
            doc_id,
            f"{duplicate_text} {random_text(rng, 1)} harmless {random_text(rng, 1)}",
        )
        for doc_id in range(200, 360, 4)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (1, None),
        (4, 1),
    ]
    return fit_toxicity_model(
        documents(spark, [*rows, (8, None)]), make_labels_df(spark, labels)
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    weights = CrfWeights(rng.normal(0, 2, 6), -0.5, rng.normal(0, 2, (2, 2)))
    offsets = np.array([0, 1, 1, 8, 10, 19, 19])
    features = rng.integers(0, 6, (2, 19))
    emissions = weights.bias + weights.features[features].sum(axis=0)
    expected = []
    for start, end in itertools.pairwise(np.unique(offsets)):
        tags = np.array(list(itertools.product((0, 1), repeat=end - start)))
        potentials = np.exp(
            tags @ emissions[start:end]
            + weights.transitions[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        )
        expected += list(potentials @ tags / potentials.sum())
    assert compute_marginals(weights, features, offsets) == pytest.approx(expected)


def test_crf_learns_to_tag_ambiguous_tokens_from_neighbours():
    features = np.array([[1, 2, 2, 3, 2, 2] * 100])
    tags = np.array([True, True, True, False, False, False] * 100)
    weights = fit_crf(
        features, tags, np.arange(0, 601, 3), n_features=4, penalty=0.05, iterations=80
    )
    assert compute_marginals(
        weights, features[:, :6], np.array([0, 3, 6])
    ) == pytest.approx([1, 1, 1, 0, 0, 0], abs=0.02)


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    assert (
        min(
            row.score
            for row in found_in(
                spark, model, [random_toxic_text(rng, 90) for _ in range(20)]
            )
        )
        > 0.8
    )
    clean_predictions = found_in(
        spark, model, [f"{random_text(rng, 90)} harmless" for _ in range(20)]
    )
    assert max(row.score for row in clean_predictions) < 0.1
    assert not any(row.spans for row in clean_predictions)


def test_spans_use_character_offsets_and_respect_document_boundaries(spark, model):
    texts = ["vé😀zö ba, GROBNIK! de ki xantwerp", "fjurgle zözö lo"]
    spans = [row.spans for row in found_in(spark, model, texts)]
    span_texts = [
        [text[span.start : span.end] for span in doc_spans]
        for text, doc_spans in zip(texts, spans, strict=True)
    ]
    assert span_texts == [["GROBNIK", "xantwerp"], ["fjurgle"]]


def test_long_texts_cause_no_false_negatives_or_false_positives(spark, model):
    rng = random.Random(3)
    long_text = random_text(rng, 300_000)
    clean, toxic = found_in(
        spark, model, [long_text, f"{long_text} {random_toxic_text(rng, 10)}"]
    )
    assert clean.score < 0.3 < toxic.score
    assert toxic.spans[0].start > len(long_text)


def test_texts_without_words_are_clean_and_duplicates_score_equally(spark, model):
    null, empty, punctuation_only, first, second = found_in(
        spark, model, [None, "", " ?! ", "ba grobnik", "ba grobnik"]
    )
    assert null == empty == punctuation_only
    assert null.score < 0.1 and null.spans == []
    assert first.score == pytest.approx(second.score, abs=1e-12)


def test_annotated_spans_provide_token_labels(spark):
    rng = random.Random(4)
    prefixes = [random_text(rng, 20) for _ in range(40)]
    docs_df = documents(
        spark,
        [
            (i, f"{text} so dim witted" if i % 2 else text)
            for i, text in enumerate(prefixes)
        ],
    )
    labels = [
        (i, i % 2, [(len(text) + 4, len(text) + 14)] if i % 2 else None)
        for i, text in enumerate(prefixes)
    ]
    labels_df = spark.createDataFrame(
        labels, "doc_id bigint, label int, spans array<struct<start: int, end: int>>"
    )
    (prediction,) = found_in(
        spark, fit_toxicity_model(docs_df, labels_df), ["zö ba so dim witted"]
    )
    assert [(span.start, span.end) for span in prediction.spans] == [(9, 19)]


@pytest.mark.parametrize(
    ("marks", "share"), [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4), ([(1, 1)], 2 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, share):
    fitted_model = fit_toxicity_model(
        documents(spark, [(1, "ba de"), (2, "?")]), make_labels_df(spark, marks)
    )
    predictions = found_in(spark, fitted_model, ["ki lo", None])
    assert [row.score for row in predictions] == pytest.approx([share, share])
    assert not any(row.spans for row in predictions)


def test_empty_input_returns_no_scores(spark):
    assert (
        found_in(
            spark,
            fit_toxicity_model(documents(spark, []), make_labels_df(spark, [])),
            [],
        )
        == []
    )


def test_predicts_held_out_labels(spark, sample_dir):
    scores_df = toxicity_scores(spark, sample_dir)
    rows = scores_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == row.toxic
                for row in rows
                if row.held_out and row.toxic is not None
            ]
        )
        > 0.9
    )
