"""Tests for suffix arrays, anchors and substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopscout.llm.anchors import find_anchor_runs
from shopscout.llm.batches import to_text_buffer
from shopscout.llm.corpus import read_corpus_table
from shopscout.llm.jobs import repeated_substrings
from shopscout.llm.substring_dedup import remove_repeated_substrings
from shopscout.llm.suffix_array import build_suffix_array
from tests.llm.made_up import CLASHING_COLUMNS, documents, random_text, words
from tests.test_lost_executors import losing_shuffle_output

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([b"\x00", b"a", b"ab", b"abb", b"b", b"\xff"]), max_size=150
).map(b"".join)


def brute_force(docs, window_size):
    """Yield each document's ID, removed spans and retained bytes. ``docs`` must be in corpus order."""
    seen = set()
    for doc_id, text in docs:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if data[i : i + window_size] in seen:
                removed_mask[i : i + window_size] = b"\x01" * window_size
            seen.add(data[i : i + window_size])
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removed_mask))
        yield doc_id, spans, bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )


def collect_results(df):
    rows = df.collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.dedup.spans)), bytes(row.dedup.kept))
        for row in rows
    )


@settings(deadline=None, database=None, max_examples=300)
@given(SMALL_ALPHABET_BYTES | st.binary(max_size=400))
def test_suffix_array_matches_naive_sort(text):
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_suffix_array_matches_naive_sort_on_long_repeated_text():
    text = (random_text(random.Random(1), 700) * 2).encode()
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(SMALL_ALPHABET_BYTES, max_size=4), st.integers(1, 20), st.integers(0, 10)
)
def test_each_window_has_one_anchor_and_duplicate_windows_share_it(
    texts, ngram_size, extra_bytes
):
    window_size, anchored_windows, ngram_counts = (
        ngram_size + extra_bytes,
        [],
        Counter(),
    )
    for runs in find_anchor_runs(
        to_text_buffer(pa.array(texts, pa.binary())), window_size, ngram_size
    ):
        for text_index, start, end, anchor, count in zip(*runs, strict=True):
            anchored_windows += [
                (texts[text_index][i : i + window_size], anchor)
                for i in range(start, end)
            ]
            ngram_counts[anchor] += count
    windows = [
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    ]
    assert [content for content, _ in anchored_windows] == windows
    assert len(set(anchored_windows)) == len(set(windows))
    assert all(
        ngram_counts[anchor] > 1
        for (_, anchor), count in Counter(anchored_windows).items()
        if count > 1
    )


def test_edge_case_rows_match_brute_force_and_preserve_input_columns(spark):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 60_000)
    min_length_repeat = "".join(rng.choices("xyz", k=100))
    docs = [
        (-3, f"{passage} and again {passage}"),
        (0, None),
        (1, ""),
        (2, "a" * 100),
        (3, "b" * 101),
        (4, "ab" * 4000),
        (5, f"<{min_length_repeat}>"),
        (6, f"[{min_length_repeat[:99]}]"),
        (7, f"({min_length_repeat})"),
        (8, min_length_repeat[:50]),
        (9, min_length_repeat[50:]),
        (10, f"é{passage[:150]}é"),
        (11, f"ĩ{passage[:150]}è"),
        (12, long_text),
        (2**40, f"new {long_text[:200_000]} change {long_text[200_010:]}"),
        (None, f"no id {passage}"),
    ]
    deduplicated_df = remove_repeated_substrings(
        documents(spark, [*rng.sample(docs, len(docs)), docs[0]])
    )
    expected = list(brute_force(docs, 100))
    assert collect_results(deduplicated_df) == Counter([*expected, expected[0]])

    split_utf8_row = deduplicated_df.filter("doc_id = 11").first()
    assert (bytes(split_utf8_row.dedup.kept), split_utf8_row.dedup.text) == (
        b"\xc4\xa8",
        "",
    )
    assert all(
        split_utf8_row[name] == name for name in CLASHING_COLUMNS if name != "dedup"
    )


@pytest.mark.parametrize(("size", "block_bytes"), [(40, 3000), (5, 1 << 20)])
def test_large_near_duplicate_cluster_split_into_blocks_matches_brute_force(
    shuffling_spark, size, block_bytes
):
    rng = random.Random(3)
    original, docs = words(rng, 50), []
    for doc_id in range(300):
        variant = list(original)
        variant[rng.randrange(50)] = rng.choice(("x", "y", random_text(rng, 2)))
        docs.append((doc_id, " ".join(variant if doc_id % 3 else original)))
    deduplicated_df = remove_repeated_substrings(
        documents(shuffling_spark, docs), size, block_bytes=block_bytes
    )
    assert collect_results(deduplicated_df) == Counter(brute_force(docs, size))


def test_empty_input_returns_no_rows(spark):
    assert not collect_results(remove_repeated_substrings(documents(spark, [])))


def test_job_matches_brute_force_despite_task_retries(spark, tiny_dir):
    docs = sorted(
        map(
            tuple,
            read_corpus_table(spark, tiny_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained) in zip(
            docs, brute_force(docs, 100), strict=True
        )
    ]
    with losing_shuffle_output(spark):
        assert (
            sorted(map(tuple, repeated_substrings(spark, tiny_dir).collect()))
            == expected
        )
