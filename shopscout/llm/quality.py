"""Text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is built from good documents and one from bad ones. Each text is compressed with both, in
chunks small enough for the dictionary to stay effective. The bytes saved by the good dictionary, per
input byte, are mapped to a probability by a calibration curve fitted on held-out labelled documents.
Repetitive text compresses well with either dictionary, so the compression ratio is a second feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shopscout.llm.calibration import Calibration, fit_calibration
from shopscout.llm.corpus import sample_by_label, text_bytes
from shopscout.llm.dictionaries import build_dictionary

_CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3
# Fixed overhead of a single-block frame (magic number and headers), which is independent of the text.
_FRAME_BYTES = 9


class QualityModel(NamedTuple):
    """The (bad, good) compression dictionaries, the calibration curve and the prior used for empty texts."""

    dictionaries: tuple[bytes, bytes]
    calibration: Calibration
    prior: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 4000,
    max_bytes: int = 12 << 20,
    dictionary_bytes: int = 64 << 10,
) -> QualityModel:
    """Fit the model on ``docs`` (doc_id, text) and ``labels`` (doc_id, label: 1 good, 0 bad).

    At most ``max_docs`` documents and ``max_bytes`` are sampled per label: half for the dictionary and
    half for calibration. Null labels and empty texts are ignored. If either label has fewer than two
    documents, every text gets the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    sample = sample_by_label(
        docs, labels.select("doc_id", "label"), max_docs, max_bytes
    )
    texts_by_label = [
        list(dict.fromkeys(bytes(row.text) for row in rows)) for rows in sample.rows
    ]
    chunks_by_label = [
        [chunk for text in texts[::2] for chunk in _split_into_chunks(text)]
        for texts in texts_by_label
    ]
    # Use the same size for both: a larger dictionary would compress better regardless of its content.
    dictionary_size = min(
        dictionary_bytes, *(sum(map(len, chunks)) for chunks in chunks_by_label)
    )
    bad_dict, good_dict = (
        build_dictionary(chunks, dictionary_size, _COMPRESSION_LEVEL)
        for chunks in chunks_by_label
    )
    held_out_features = (
        _compression_features((bad_dict, good_dict), texts[1::2])
        for texts in texts_by_label
    )
    prior = (sample.totals[1] + 1) / (sum(sample.totals) + 2)
    return QualityModel(
        (bad_dict, good_dict), fit_calibration(*held_out_features, sample.totals), prior
    )


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is good, scoring the full text without truncation.

    Null or empty texts get the model's prior. The score is a column expression, so it needs no shuffle,
    is identical for duplicate rows and does not affect other columns.
    """

    @arrow_udf("double")
    def compression_score(texts: pa.Array) -> pa.Array:
        features = _compression_features(
            model.dictionaries, (text.as_py() for text in texts)
        )
        is_empty = np.isnan(features[:, 0])
        return pa.array(
            np.where(
                is_empty,
                model.prior,
                model.calibration.probabilities(np.nan_to_num(features)),
            )
        )

    return compression_score(text_bytes(text))


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    """Split the text into chunks of nearly equal length."""
    n_chunks = -(-len(text) // _CHUNK_BYTES)
    return (
        text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    )


def _compression_features(
    dictionaries: Sequence[bytes], texts: Iterable[bytes]
) -> np.ndarray:
    """Return each text's bytes saved by the good dictionary and its smaller compressed size, per input byte."""
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        ).compress
        for dictionary in dictionaries
    )
    features = []
    for text in texts:
        bad_size = good_size = 0
        for chunk in _split_into_chunks(text):
            bad_size += len(compress_bad(chunk)) - _FRAME_BYTES
            good_size += len(compress_good(chunk)) - _FRAME_BYTES
        features.append(
            ((bad_size - good_size) / len(text), min(bad_size, good_size) / len(text))
            if text
            else (np.nan, np.nan)
        )
    return np.array(features, np.float64).reshape(-1, 2)
