"""Tests for the decontamination containment join against a brute-force reference."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shopscout.llm.decontamination import find_contamination
from tests.llm.made_up import (
    documents,
    random_text,
    table,
    with_clashing_columns,
    words,
)


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, item_id=pa.int64(), text=pa.string())
    )


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(doc_id, text, items, window_size, ngram_size, containment):
    doc_words = split_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        for window in (
            item_words[i : i + window_size]
            for i in range(max(len(item_words) - window_size + 1, 1))
            if item_words
        ):
            offsets = range(max(len(window) - ngram_size + 1, 1))
            for start in range(len(doc_words) - len(window) + 1):
                doc_window = doc_words[start : start + len(window)]
                overlap = sum(
                    doc_window[i : i + ngram_size] == window[i : i + ngram_size]
                    for i in offsets
                )
                if overlap >= math.ceil(containment * len(offsets)):
                    hits.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    starts = sorted(i for i in hits if i - 1 not in hits)
    ends = sorted(i + 1 for i in hits if i + 1 not in hits)
    spans = zip(starts, ends, strict=True)
    return (
        doc_id,
        len(doc_words),
        len(hits),
        tuple(spans),
        tuple(sorted(matched_ids - {None})),
    )


def collect_results(df):
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(map(tuple, row.spans)),
            tuple(row.item_ids),
        )
        for row in df.collect()
    )


@pytest.mark.parametrize(("size", "width", "containment"), [(10, 3, 1.0), (6, 2, 0.75)])
def test_matches_brute_force_on_repetitive_and_edge_case_rows(
    shuffling_spark, size, width, containment
):
    rng = random.Random(size)

    def make_repetitive_text(num_words):
        return "".join(
            rng.choice(("a", "A", "é", "É1")) + rng.choice((" ", "_", ".\n"))
            for _ in range(num_words)
        )

    items = [(i, make_repetitive_text(rng.randint(5, 16))) for i in range(12)]
    items += [
        items[0],
        (0, "Lonely"),
        (20, "two words"),
        (21, items[1][1]),
        (None, "no id"),
        (22, None),
        (23, "?!"),
    ]
    docs = [
        (
            i,
            f"{make_repetitive_text(i % 20)}{rng.choice(items)[1] or ''} {make_repetitive_text(i % 7)}",
        )
        for i in range(70)
    ]
    docs += [
        docs[3],
        (4, "lonely"),
        (None, "no id, LONELY"),
        (None, "clean"),
        (80, None),
        (81, ""),
    ]
    docs += [(82, "ends in two"), (83, "words begin it")]
    input_dfs = documents(shuffling_spark, docs), make_benchmark_df(
        shuffling_spark, items
    )
    result_df = find_contamination(*input_dfs, size, width, containment)
    assert collect_results(result_df) == Counter(
        brute_force(*doc, items, size, width, containment) for doc in docs
    )


def test_detects_passage_at_end_of_long_text_and_ignores_nine_word_overlap(spark):
    rng = random.Random(1)
    item_words = words(rng, 30)
    docs = [
        (1, f"{random_text(rng, 300_000)} x {' '.join(item_words[5:17])}"),
        (2, f"x {' '.join(item_words[:9])} x"),
    ]
    result_df = find_contamination(
        documents(spark, docs), make_benchmark_df(spark, [(7, " ".join(item_words))])
    )
    assert collect_results(result_df) == {
        (1, 300_013, 12, ((300_001, 300_013),), (7,)): 1,
        (2, 11, 0, (), ()): 1,
    }


def test_handles_empty_inputs(spark):
    assert collect_results(
        find_contamination(documents(spark, [(1, "a b")]), make_benchmark_df(spark, []))
    ) == {(1, 2, 0, (), ()): 1}
    assert not collect_results(
        find_contamination(documents(spark, []), make_benchmark_df(spark, [(1, "a b")]))
    )
