"""Tests for URL site rules and for association rule mining against a brute-force reference."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from shopscout.llm.corpus import read_corpus_table
from shopscout.llm.jobs import SITE_RULES, url_verdicts
from shopscout.llm.url_filter import (
    ALLOW,
    BLOCK,
    TokenRule,
    filter_urls,
    mine_token_rules,
)
from tests.llm.made_up import table, with_clashing_columns


def make_pages_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string())
    ).withColumnsRenamed({"row": "host", "rank": "verdict", "size": "rule"})


def make_labelled_urls_df(spark, rows):
    return table(spark, rows, url=pa.string(), verdict=pa.string())


def test_longest_matching_site_rule_takes_precedence(spark):
    long_path = "/fr/" + "x" * 100_000
    expected = {
        "https://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "://net/es/": ("net", "/es/", "net/es/", BLOCK),
        f"ftp://É.net{long_path}": ("É.net", long_path, "net/fr/", BLOCK),
        "http://a.net/fr/\nb": ("a.net", "/fr/\nb", "net/fr/", BLOCK),
        "http://a.net/fr": ("a.net", "/fr", None, ALLOW),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, ALLOW),
        "http://example.com?next=http://a.net/fr/": ("example.com", "", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    results = (
        filter_urls(make_pages_df(spark, enumerate(expected)), SITE_RULES, [])
        .orderBy("page_id")
        .collect()
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in results] == list(
        expected.values()
    )


def test_falls_back_to_first_fully_matching_token_rule(spark):
    rules = [
        TokenRule(ALLOW, ["path:news", "host:bet"], 1.0, 0.1),
        TokenRule(BLOCK, ["host:bet"], 0.9, 0.2),
    ]
    urls = [
        "http://bet.example/news",
        "http://BET.example/play",
        "http://news.example/bet",
        "http://bet.example.com/",
    ]
    verdicts_df = filter_urls(
        make_pages_df(spark, [*enumerate(urls), (1, urls[1]), (None, urls[1])]),
        SITE_RULES,
        rules,
    )
    assert Counter(
        (row.page_id, row.verdict, row.confidence) for row in verdicts_df.collect()
    ) == {
        (0, ALLOW, 1.0): 1,
        (1, BLOCK, 0.9): 2,
        (None, BLOCK, 0.9): 1,
        (2, ALLOW, None): 1,
        (3, ALLOW, None): 1,
    }


def test_mined_rules_are_frequent_confident_and_non_redundant(spark):
    rng, rows, transactions = random.Random(1), [], []
    for i in range(400):
        site = rng.choice("abc")
        section = rng.choice("pqr")
        ref = rng.choice("xy")
        verdict = (
            BLOCK
            if (site, section) == ("a", "p") or (site == "c" and rng.random() < 0.95)
            else ALLOW
        )
        rows.append((f"http://{site}/{section}/{i}?{ref}", verdict))
        transactions.append(
            ((f"host:{site}", f"path:{section}", f"query:{ref}"), verdict)
        )
    rule_counts = Counter(
        (frozenset(itemset), verdict)
        for tokens, verdict in transactions
        for size in (1, 2, 3)
        for itemset in itertools.combinations(tokens, size)
    )
    confidences = {
        (itemset, verdict): count
        / (rule_counts[itemset, ALLOW] + rule_counts[itemset, BLOCK])
        for (itemset, verdict), count in rule_counts.items()
        if count >= 12
    }
    expected = {
        (itemset, verdict): (confidence, rule_counts[itemset, verdict] / 400)
        for (itemset, verdict), confidence in confidences.items()
        if confidence >= 0.9
        and not any(
            s < itemset and v == verdict and c >= confidence
            for (s, v), c in confidences.items()
        )
    }

    ignored_rows = [
        rows[0],
        (None, BLOCK),
        ("http://a/p", None),
        ("http://a/p", "unsure"),
    ]
    mined_rules = mine_token_rules(
        make_labelled_urls_df(spark, rows + ignored_rows), min_support=0.03
    )
    assert {
        (frozenset(rule.tokens), rule.verdict): pytest.approx(rule[2:])
        for rule in mined_rules
    } == expected
    assert (frozenset({"host:a", "path:p"}), BLOCK) in expected


def test_rule_count_is_bounded_when_many_tokens_always_cooccur(spark):
    path = "/".join(f"step{i}" for i in range(60))
    rows = [(f"http://a/{path}?{i}", BLOCK) for i in range(50)] + [
        (f"http://b/?{i}", ALLOW) for i in range(50)
    ]
    assert (
        0
        < len(mine_token_rules(make_labelled_urls_df(spark, rows), min_support=0.1))
        <= 9
    )


def brute_force(transactions, min_count):
    """Mine rules from (words, verdict) pairs by counting every itemset; rank by confidence, then support."""
    rule_counts, itemset_counts = Counter(), Counter()
    for words, verdict in transactions:
        for size in range(1, len(words) + 1):
            for itemset in map(
                frozenset,
                itertools.combinations([f"path:{word}" for word in words], size),
            ):
                rule_counts[itemset, verdict] += 1
                itemset_counts[itemset] += 1
    frequent_rules = {
        key: count / itemset_counts[key[0]]
        for key, count in rule_counts.items()
        if count >= min_count
    }
    confident_rules = {
        key: confidence
        for key, confidence in frequent_rules.items()
        if confidence >= 0.9
    }
    rules = [
        TokenRule(
            verdict,
            sorted(
                itemset, key=lambda token: (itemset_counts[frozenset([token])], token)
            ),
            confidence,
            rule_counts[itemset, verdict] / len(transactions),
        )
        for (itemset, verdict), confidence in confident_rules.items()
        if not any(
            s < itemset and v == verdict and c >= confidence
            for (s, v), c in confident_rules.items()
        )
    ]
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def expand_rules(rules):
    return sorted(
        (rule.verdict, sorted(tokens), rule.confidence, round(rule.support, 12))
        for rule in rules
        for tokens in itertools.product(*(entry.split("|") for entry in rule.tokens))
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_urls_with_many_frequent_tokens_are_mined_and_classified_without_truncation(
    spark, seed
):
    rng, transactions = random.Random(seed), []
    for _ in range(200):
        words = {word for word in "abcdefghij" if rng.random() < 0.75}
        words |= {"y", "z"} if "a" in words else set()
        transactions.append(
            (
                sorted(words),
                (
                    BLOCK
                    if rng.random() < (0.93 if words >= set("abc") else 0.2)
                    else ALLOW
                ),
            )
        )
    assert sum(len(words) > 8 for words, _ in transactions) > 100
    rows = [
        (f"http:///{'/'.join(words)}#{i}", verdict)
        for i, (words, verdict) in enumerate(transactions)
    ]

    mined_rules = mine_token_rules(make_labelled_urls_df(spark, rows), min_support=0.05)
    expected = brute_force(transactions, 10)

    assert expand_rules(mined_rules) == expand_rules(expected) != []
    unseen_paths = [rng.sample("abcdefghijyz", rng.randint(3, 11)) for _ in range(200)]
    verdicts_df = filter_urls(
        make_pages_df(
            spark, enumerate(f"http:///{'/'.join(words)}" for words in unseen_paths)
        ),
        [],
        mined_rules,
    )
    for row in verdicts_df.collect():
        url_tokens = {f"path:{word}" for word in unseen_paths[row.page_id]}
        first_match = next(
            (rule for rule in expected if url_tokens >= set(rule.tokens)),
            TokenRule(ALLOW, [], None, None),
        )
        assert (row.verdict, row.confidence) == (
            first_match.verdict,
            first_match.confidence,
        )
        assert set(row.tokens or []) == set(first_match.tokens)


def test_rule_matches_any_token_of_a_cooccurring_group(spark):
    segments = [f"step{i}" for i in range(60)]
    rows = [(f"http://a/{'/'.join(segments)}?{i}", BLOCK) for i in range(50)]
    rows += [(f"http://b/?{i}", ALLOW) for i in range(50)]
    mined_rules = mine_token_rules(make_labelled_urls_df(spark, rows), min_support=0.1)

    urls = [*(f"http://c/{segment}" for segment in segments), "http://b/step0"]
    results = (
        filter_urls(make_pages_df(spark, enumerate(urls)), [], mined_rules)
        .orderBy("page_id")
        .collect()
    )

    expected = [
        *((BLOCK, [f"path:{segment}"]) for segment in segments),
        (ALLOW, ["host:b"]),
    ]
    assert [(row.verdict, row.tokens) for row in results] == expected


def test_deeply_nested_paths_yield_all_rules_without_combinatorial_explosion(spark):
    segments = [f"step{i}" for i in range(60)]
    rows = [
        (f"http:///{'/'.join(segments[: i + 1])}", BLOCK if i >= 30 else ALLOW)
        for i in range(60)
    ]
    expected = [
        TokenRule(BLOCK, [f"path:step{i}"], min(30 / (60 - i), 1), min(30, 60 - i) / 60)
        for i in range(27, 58)
    ]
    assert expand_rules(
        mine_token_rules(make_labelled_urls_df(spark, rows), min_support=0.05)
    ) == expand_rules(expected)


def test_empty_input_returns_no_rules_and_no_rows(spark):
    assert (
        mine_token_rules(make_labelled_urls_df(spark, []))
        == mine_token_rules(make_labelled_urls_df(spark, [("", BLOCK)]))
        == []
    )
    assert filter_urls(make_pages_df(spark, []), [], []).collect() == []


def test_job_classifies_every_page(spark, sample_dir):
    results = url_verdicts(spark, sample_dir).collect()
    assert len(results) == read_corpus_table(spark, sample_dir, "pages").count()
    assert {row.verdict for row in results} == {ALLOW, BLOCK}
    assert any(row.tokens for row in results) and not any(
        row.tokens and row.rule for row in results
    )
