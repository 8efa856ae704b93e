"""Tests for the grouped prefix-filter join and connected components against a brute-force reference."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from shopscout.llm.corpus import select_text_columns
from shopscout.llm.jaccard_join import find_similar_pairs, find_similarity_components
from shopscout.llm.shingle_sets import build_shingle_profiles
from tests.llm.made_up import documents, random_text, words
from tests.test_components import compute_expected_components


def make_shingle_set(text, width):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    return [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in itertools.combinations(sorted(shingle_sets), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def generate_near_duplicates(seed):
    """Generate near-duplicates above and below the thresholds, a transitive chain, and boilerplate-only variants."""
    rng, texts = random.Random(seed), []
    for length in (12, 40, 90):
        original = words(rng, length)
        for _ in range(45):
            variant = list(original)
            for _ in range(rng.randrange(4)):
                i = rng.randrange(0, length, 4)
                variant[i : i + 1] = rng.choice(([], ["x"], words(rng, 1)))
            texts.append(" ".join(variant))
    chain_words = words(rng, 160)
    article = random_text(rng, 25)
    phrases = [random_text(rng, 8) for _ in range(4)]
    texts += [" ".join(chain_words[i : i + 80]) for i in range(0, 80, 3)]
    texts += [
        f"{article} {' '.join(permutation)}"
        for permutation in itertools.permutations(phrases, 3)
    ]
    texts += [
        f"{random_text(rng, 5)} {article[-60:]} {' '.join(rng.choices(phrases, k=60))}"
        for _ in range(30)
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one ",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a",
    ]
    return dict(zip(rng.sample(range(-50, 10_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "percent", "tile_groups"), [(3, 90, 256), (5, 80, 4), (1, 60, 256)]
)
def test_components_match_brute_force(
    spark, shuffling_spark, width, percent, tile_groups
):
    texts = generate_near_duplicates(width)
    shingle_sets = {
        doc_id: make_shingle_set(text, width) for doc_id, text in texts.items()
    }
    expected = compute_expected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, percent)
    )
    docs_df = documents(shuffling_spark if tile_groups == 4 else spark, texts.items())
    result_df = find_similarity_components(docs_df, width, percent / 100, tile_groups)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (doc_id, len(shingle_sets[doc_id]), expected[doc_id]) for doc_id in shingle_sets
    )


def test_pairs_and_membership_match_brute_force(spark):
    texts = generate_near_duplicates(7)
    shingle_sets = {doc_id: make_shingle_set(text, 3) for doc_id, text in texts.items()}
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, texts.items()), 3, 0.8, tile_groups=8
    )
    assert sorted(map(tuple, pairs_df.collect())) == brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 80
    )
    assert dict(membership_df.collect()) == {
        doc_id: canonical_ids[shingles]
        for doc_id, shingles in shingle_sets.items()
        if shingles
    }


def test_handles_threshold_ties_edge_case_ids_and_long_texts(spark):
    long_text = random_text(random.Random(1), 120_000)
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h z"),
    ]
    rows += [(None, rows[0][1]), (5, "p q"), (6, "p q"), (6, "r s"), (7, "r s")]
    rows += [(8, long_text), (9, f"{long_text} end")]
    result_df = find_similarity_components(documents(spark, rows), 1, 0.9).select(
        "doc_id", "component_id"
    )
    expected = [
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 3),
        (None, None),
        (5, 5),
        (6, 5),
        (6, 5),
        (7, 5),
        (8, 8),
        (9, 8),
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_links_pair_in_isolated_group_when_neither_matches_first_member(spark):
    common_words = [f"common{i}" for i in range(15)]
    suffixes = {1: common_words[:7], 2: common_words[7:14], 3: common_words[8:]}
    rows = [
        (doc_id, " ".join(["x", "y", "z", *suffix]))
        for doc_id, suffix in suffixes.items()
    ]
    result_df = find_similarity_components(
        documents(spark, [*rows, (4, " ".join(common_words * 50))]), 1, 0.8
    )
    assert {row.doc_id: row.component_id for row in result_df.collect()} == {
        1: 1,
        2: 2,
        3: 2,
        4: 4,
    }


def test_prefixes_exclude_passage_shared_by_all_documents(spark):
    rng = random.Random(2)
    passage = random_text(rng, 100)
    docs_df = documents(
        spark, [(i, f"{passage} {random_text(rng, 40)}") for i in range(50)]
    )
    token_counts = Counter(
        token
        for row in build_shingle_profiles(
            select_text_columns(docs_df), 5, Fraction(4, 5)
        ).collect()
        for token in row.prefix
    )
    assert max(token_counts.values()) <= 3


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []
