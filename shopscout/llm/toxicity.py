"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word as toxic or not, using the word, its prefixes and suffix, and its neighbours as
features. Forward-backward gives each word's marginal probability. Runs of high-probability words form the
toxic spans, and a document's marginals are aggregated into its calibrated score.

Training tags come from annotated spans when available. With only document-level labels, a word is tagged
toxic if it, or one of its prefixes, is significantly overrepresented in distinct toxic contexts compared
with clean ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf

from shopscout.llm.arrays import (
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_bounds,
)
from shopscout.llm.batches import TextBuffer, list_column, chunk_bounds, to_text_buffer
from shopscout.llm.calibration import Calibration, fit_calibration
from shopscout.llm.chain_crf import CrfWeights, fit_crf, compute_marginals
from shopscout.llm.corpus import sample_by_label, text_bytes
from shopscout.llm.words import LETTERS_AND_DIGITS, Words, hash_ranges, split_words

_TEMPLATES = _WORD, _PREFIX, _LONG_PREFIX, _SUFFIX, _PREVIOUS, _NEXT = range(6)
_AFFIX_BYTES = 4
_LONG_PREFIX_BYTES = 6
_FEATURE_SLOTS = 1 << 18

# Minimum lift (toxic vs. clean frequency) and minimum number of toxic documents for a feature to be a cue.
_CUE_LIFT = 20
_CUE_DOCUMENTS = 3

_SEQUENCE_TOKENS = 32
_PENALTY = 0.05
_ITERATIONS = 50

_RESULT_SCHEMA = (
    "score double, spans array<struct<start: bigint, end: bigint, probability: double>>"
)


class ToxicityModel(NamedTuple):
    """A fitted model: the feature hashes in weight order, the CRF weights and the document score calibration."""

    vocabulary: np.ndarray
    weights: CrfWeights
    calibration: Calibration


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 3000,
    max_bytes: int = 4 << 20,
    max_tokens: int = 120_000,
) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, label: 1 toxic, 0 clean, and optionally spans).

    ``spans`` is an array of (start, end) character offsets. At most ``max_docs`` documents and
    ``max_bytes`` are sampled per label, and the CRF is fitted on up to ``max_tokens`` of their words. Null
    labels and empty texts are ignored. If either class has no documents, every text is scored with the
    smoothed fraction of toxic labels, which is 0.5 when there are no labels.
    """
    has_spans = "spans" in labels.columns
    sample = sample_by_label(
        docs,
        labels.select("doc_id", "label", *["spans"] * has_spans),
        max_docs,
        max_bytes,
    )
    rows = [*sample.rows[0], *sample.rows[1]]
    n_clean = len(sample.rows[0])
    texts = to_text_buffer(pa.array([row.text for row in rows], pa.binary()))
    words = split_words(texts, LETTERS_AND_DIGITS)
    hashes = _feature_hashes(words)
    tags = (
        _tags_from_spans(texts, words, rows)
        if has_spans
        else _tags_from_cues(words, hashes, n_clean)
    )

    vocabulary = _select_frequent_features(hashes[:, tags])
    features = _FeatureTable(vocabulary).numbers(hashes)
    train_idx, offsets = _sample_training_sequences(tags, words.offsets, max_tokens)
    weights = fit_crf(
        features[:, train_idx],
        tags[train_idx],
        offsets,
        len(vocabulary),
        _PENALTY,
        _ITERATIONS,
    )
    feature_chunks = [np.zeros((0, 2))]
    for start, end in chunk_bounds(words.offsets, max_tokens):
        bounds = words.offsets[start : end + 1]
        chunk_offsets = bounds - bounds[0]
        feature_chunks.append(
            _document_features(
                compute_marginals(
                    weights, features[:, bounds[0] : bounds[-1]], chunk_offsets
                ),
                chunk_offsets,
            )
        )
    doc_features = np.concatenate(feature_chunks)
    return ToxicityModel(
        vocabulary,
        weights,
        fit_calibration(doc_features[:n_clean], doc_features[n_clean:], sample.totals),
    )


def predict_toxicity(
    model: ToxicityModel, text: Column | str = "text", span_threshold: float = 0.5
) -> Column:
    """Return a struct column of toxicity ``score`` and toxic ``spans``, treating each text as one sequence.

    A span is a run of words with marginals above ``span_threshold``. Its ``start`` and ``end`` are zero-based
    character offsets, and ``probability`` is its highest marginal. A null, empty or wordless text has no
    spans and scores like a text with no evidence of toxicity. The result is a column expression, so it needs
    no shuffle, is identical for duplicate rows and does not affect other columns.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def tag_toxic_spans(column: pa.Array) -> pa.Array:
        table = _FeatureTable(model.vocabulary)
        results = []
        for start, end in chunk_bounds(to_text_buffer(column).offsets):
            texts = to_text_buffer(column[start:end])
            words = split_words(texts, LETTERS_AND_DIGITS)
            marginals = compute_marginals(
                model.weights, table.numbers(_feature_hashes(words)), words.offsets
            )
            scores = pa.array(
                model.calibration.probabilities(
                    _document_features(marginals, words.offsets)
                )
            )
            spans = _extract_spans(texts, words, marginals, span_threshold)
            results.append(
                pa.StructArray.from_arrays([scores, spans], ["score", "spans"])
            )
        return pa.concat_arrays(results)

    return tag_toxic_spans(text_bytes(text))


class _FeatureTable:
    """Maps feature hashes to feature ids. Unknown features map to id 0."""

    def __init__(self, vocabulary: np.ndarray) -> None:
        self.vocabulary = vocabulary
        self.by_slot = np.zeros(_FEATURE_SLOTS, np.int32)
        self.by_slot[_hashes_to_slots(vocabulary[1:])] = np.arange(1, len(vocabulary))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        feature_ids = np.empty(hashes.shape, np.int32)
        for template, row in enumerate(hashes):
            candidate_ids = self.by_slot[_hashes_to_slots(row)]
            feature_ids[template] = candidate_ids * (
                self.vocabulary[candidate_ids] == row
            )
        return feature_ids


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_FEATURE_SLOTS - 1)


def _feature_hashes(words: Words) -> np.ndarray:
    """Return a matrix of feature hashes with one row per template and one column per word."""
    data, starts, ends, offsets = words
    hashes = np.zeros((len(_TEMPLATES), len(starts)), np.uint64)
    hashes[_WORD] = words.hashes()
    hashes[_PREFIX] = hash_ranges(data, starts, np.minimum(starts + _AFFIX_BYTES, ends))
    hashes[_LONG_PREFIX] = hash_ranges(
        data, starts, np.minimum(starts + _LONG_PREFIX_BYTES, ends)
    )
    hashes[_SUFFIX] = hash_ranges(data, np.maximum(ends - _AFFIX_BYTES, starts), ends)
    hashes[_PREVIOUS, 1:], hashes[_NEXT, :-1] = hashes[_WORD, :-1], hashes[_WORD, 1:]
    has_words = np.diff(offsets) > 0
    hashes[_PREVIOUS, offsets[:-1][has_words]] = hashes[
        _NEXT, offsets[1:][has_words] - 1
    ] = 0
    hashes ^= mix64(np.arange(1, len(_TEMPLATES) + 1, dtype=np.uint64))[:, None]
    return hashes


def _select_frequent_features(toxic_hashes: np.ndarray) -> np.ndarray:
    """Return a placeholder, then the toxic-word features seen at least twice, keeping the most frequent per slot."""
    hashes, counts = np.unique(toxic_hashes, return_counts=True)
    by_frequency = hashes[counts > 1][np.argsort(-counts[counts > 1], kind="stable")]
    _, first_per_slot = np.unique(_hashes_to_slots(by_frequency), return_index=True)
    return np.concatenate((np.zeros(1, np.uint64), by_frequency[first_per_slot]))


def _tags_from_spans(
    texts: TextBuffer, words: Words, rows: Sequence[Row]
) -> np.ndarray:
    """Tag the words that overlap an annotated span."""
    doc_idx = offsets_to_segment_ids(words.offsets)
    starts, ends = (
        _character_offsets(texts, doc_idx, positions)
        for positions in (words.starts, words.ends)
    )
    tags = np.zeros(len(doc_idx), bool)
    for row, start, end in zip(rows, words.offsets, words.offsets[1:], strict=False):
        for span in row.spans or ():
            if span and None not in (span.start, span.end):
                low = ends[start:end].searchsorted(span.start, "right")
                high = starts[start:end].searchsorted(span.end)
                tags[start + low : start + high] = True
    return tags


def _tags_from_cues(words: Words, hashes: np.ndarray, n_clean: int) -> np.ndarray:
    """Tag the words in toxic documents that match a cue. The first ``n_clean`` documents are the clean ones.

    Duplicates are excluded from the counts: a word counts once per context and once per document, and
    documents made up mostly of previously seen contexts are skipped.
    """
    doc_idx = offsets_to_segment_ids(words.offsets)
    is_counted = _first_occurrence_mask(
        mix64(mix64(hashes[_PREVIOUS]) + hashes[_WORD]) + hashes[_NEXT]
    )
    is_counted &= (
        2 * np.bincount(doc_idx, is_counted, len(words.offsets) - 1)
        >= np.diff(words.offsets)
    )[doc_idx]
    is_counted &= _first_occurrence_mask(hashes[_WORD] + doc_idx.astype(np.uint64))
    in_toxic_doc = doc_idx >= n_clean
    toxic_mask = is_counted & in_toxic_doc
    clean_mask = is_counted & ~in_toxic_doc
    tags = np.zeros(len(doc_idx), bool)
    if not toxic_mask.any() or not clean_mask.any():
        return tags

    toxic_prior = toxic_mask.sum() / is_counted.sum()
    for row in (hashes[_WORD], hashes[_PREFIX], hashes[_LONG_PREFIX]):
        cues, cue_ids, toxic_counts = np.unique(
            row[toxic_mask], return_inverse=True, return_counts=True
        )
        clean_hashes = np.sort(row[clean_mask])
        clean_counts = clean_hashes.searchsorted(
            cues, "right"
        ) - clean_hashes.searchsorted(cues)
        doc_freq = np.bincount(np.unique(cue_ids << 32 | doc_idx[toxic_mask]) >> 32)
        precision = toxic_counts / (toxic_counts + clean_counts)
        llr = toxic_counts * np.log(precision / toxic_prior) + clean_counts * np.log(
            (1 - precision + 1e-12) / (1 - toxic_prior)
        )
        is_cue = (
            toxic_counts * (1 - toxic_prior) >= _CUE_LIFT * clean_counts * toxic_prior
        ) & (doc_freq >= _CUE_DOCUMENTS)
        # Correct for multiple comparisons: the log-likelihood ratio must exceed the maximum expected by chance.
        is_cue &= llr > np.log(len(cues))
        tags[in_toxic_doc] |= np.isin(row[in_toxic_doc], cues[is_cue])
    return tags


def _first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(values), bool)
    is_first[np.unique(values, return_index=True)[1]] = True
    return is_first


def _sample_training_sequences(
    tags: np.ndarray, offsets: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and offsets of short random sequences. Those with a toxic word get up to half the budget."""
    bounds = np.union1d(offsets, np.arange(0, len(tags), _SEQUENCE_TOKENS))
    has_toxic = np.diff(sizes_to_offsets(tags)[bounds]) > 0
    shuffled = np.random.default_rng(0).permutation(len(has_toxic))
    max_sequences = max_tokens // _SEQUENCE_TOKENS
    positives = shuffled[has_toxic[shuffled]][: max_sequences // 2]
    sampled = np.concatenate(
        (positives, shuffled[~has_toxic[shuffled]][: max_sequences - len(positives)])
    )
    sizes = np.diff(bounds)[sampled]
    return concat_ranges(bounds[sampled], sizes), sizes_to_offsets(sizes)


def _document_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each document's maximum marginal and its saturating sum of squared marginals.

    Squaring stops the many small marginals of a long clean text from adding up to that of a toxic word.
    """
    features = np.zeros((len(offsets) - 1, 2))
    has_words = np.diff(offsets) > 0
    if has_words.any():
        features[has_words, 0] = np.maximum.reduceat(marginals, offsets[:-1][has_words])
        features[has_words, 1] = np.tanh(
            np.add.reduceat(marginals * marginals, offsets[:-1][has_words]) / 2
        )
    return features


def _extract_spans(
    texts: TextBuffer, words: Words, marginals: np.ndarray, threshold: float
) -> pa.Array:
    toxic_idx = np.flatnonzero(marginals > threshold)
    doc_idx = np.searchsorted(words.offsets, toxic_idx, "right") - 1
    run_starts, run_ends = run_bounds(toxic_idx - np.arange(len(toxic_idx)) + doc_idx)
    fields = {
        "start": _character_offsets(
            texts, doc_idx[run_starts], words.starts[toxic_idx[run_starts]]
        ),
        "end": _character_offsets(
            texts, doc_idx[run_starts], words.ends[toxic_idx[run_ends - 1]]
        ),
        "probability": np.maximum.reduceat(marginals[toxic_idx], run_starts),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return list_column(
        spans, np.searchsorted(doc_idx[run_starts], np.arange(len(words.offsets)))
    )


def _character_offsets(
    texts: TextBuffer, doc_idx: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Convert byte positions in the text buffer to character offsets within their documents."""
    continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
    doc_starts = texts.offsets[doc_idx]
    return (
        positions
        - doc_starts
        - (
            continuations.searchsorted(positions)
            - continuations.searchsorted(doc_starts)
        )
    )
