"""Tests for the array-based tokenization, hashing and batching utilities shared by all text operators."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shopscout.llm.batches import split_batches, to_text_buffer, align_batches_to_groups
from shopscout.llm.shingle_sets import shingle_set
from shopscout.llm.words import (
    NON_WHITESPACE,
    LETTERS_AND_DIGITS,
    hash_shingles,
    split_words,
)

TEXTS = st.lists(st.none() | st.text("aAbé\x00 .\n\x1c", max_size=30), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_and_respects_text_boundaries(texts):
    tokenized = split_words(
        to_text_buffer(pa.array(["sliced off", *texts], pa.string())[1:]),
        LETTERS_AND_DIGITS,
    )
    tokens = tokenized.column().to_pylist()
    for text, start, end in zip(
        texts, tokenized.offsets, tokenized.offsets[1:], strict=False
    ):
        assert tokens[start:end] == re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    hashes, offsets = hash_shingles(
        split_words(to_text_buffer(pa.array(texts, pa.string())), NON_WHITESPACE), width
    )
    hash_sets = [
        set(hashes[start:end]) for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    shingle_sets = [shingle_set((text or "").encode(), width) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_word_hash_depends_on_every_byte():
    variants = [
        b"a" * i + b"b" + b"a" * (size - i - 1)
        for size in range(1, 80)
        for i in range(size)
    ]
    variants += [b"\x00" * size for size in range(1, 80)]
    hashes = split_words(
        to_text_buffer(pa.array([b" ".join(variants)] * 2)), NON_WHITESPACE
    ).hashes()
    assert len(np.unique(hashes)) == len(variants)


def test_split_batches_limits_size_without_splitting_rows():
    batch = pa.record_batch({"text": ["aaa", None, "bb", "c" * 9, "d"]})
    assert [chunk["text"].to_pylist() for chunk in split_batches([batch], 5)] == [
        ["aaa", None, "bb"],
        ["c" * 9],
        ["d"],
    ]


def test_batches_are_aligned_to_group_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3, 3])
    ]
    assert [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ] == [[1], [2, 2, 2], [3, 3]]
