"""Tests for byte-level BPE, using tiktoken's output on unsplit text as the reference."""

from __future__ import annotations

import base64
import hashlib
import random
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shopscout.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode,
    encode,
    round_trip,
    split_at_safe_boundaries,
)
from shopscout.llm.corpus import read_corpus_table
from shopscout.llm.jobs import RANK_FILE, byte_bpe_round_trip, tokenizer_path
from tests.llm.made_up import documents, random_text


@pytest.fixture(scope="module")
def rank_file():
    return tokenizer_path(RANK_FILE)


@pytest.fixture(scope="module")
def library(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=400)
@given(st.text("as't1 \n\t \x1c.!é好，😀", max_size=40), st.integers(1, 6))
def test_splitting_at_safe_boundaries_preserves_regex_matches(text, piece_chars):
    chunk_matches = [
        match
        for chunk in split_at_safe_boundaries(text, piece_chars)
        for match in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert chunk_matches == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("piece_chars", [5, 1 << 14])
def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, rank_file, library, piece_chars
):
    texts = [
        None,
        "",
        " ",
        "it's  they'll\n\n x ",
        "<|endoftext|>",
        "\x00\x1c😀　",
        "好吃的店，" * 9000,
        "a" * 70_000,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, texts[3]),
        (9, random_text(random.Random(1), 100_000)),
    ]
    encoded_df = encode(documents(spark, rows), rank_file, piece_chars)
    assert [tuple(row) for row in encoded_df.collect()] == [
        (doc_id, library.encode_ordinary(text or "")) for doc_id, text in rows
    ]
    assert [row.decoded for row in decode(encoded_df, rank_file).collect()] == [
        (text or "").encode() for _, text in rows
    ]


def test_encodes_whitespace_run_exceeding_tiktoken_regex_limit(spark, rank_file):
    text = "a" + " " * 1_100_000 + "b"
    assert (
        round_trip(documents(spark, [(1, text)]), rank_file).first().decoded
        == text.encode()
    )


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, rank_file, library):
    rows = [
        (1, [library.encode_single_token(b"\xf0")]),
        (2, None),
        (3, [10**6]),
        (4, [-1]),
        (5, [1, None]),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>"), rank_file
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xf0",
        b"",
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, rank_file):
    assert round_trip(documents(spark, []), rank_file).collect() == []


def test_job_reports_digests_of_token_ids_and_decoded_bytes(spark, tiny_dir, library):
    expected = []
    for row in read_corpus_table(spark, tiny_dir, "documents").collect():
        token_ids = library.encode_ordinary(row.text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), row.text)
        )
        expected.append((row.doc_id, len(token_ids), *digests))
    assert sorted(map(tuple, byte_bpe_round_trip(spark, tiny_dir).collect())) == sorted(
        expected
    )
