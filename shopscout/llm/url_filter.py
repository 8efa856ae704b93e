"""URL filtering using manually curated host/path rules and association rules mined from labelled URLs.

FP-growth finds the URL token itemsets associated with a verdict. Rules are pruned if they have low
support, low confidence or no higher confidence than a more general rule. The rest go into an inverted
index keyed by their rarest token, so a URL is checked only against rules indexed under its own tokens.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from itertools import accumulate, combinations, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    forall,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from shopscout.llm.fp_growth import mine_label_rules
from shopscout.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

# Separates alternative tokens within a rule entry. It never occurs inside a token.
OR_SEPARATOR = "|"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


class SiteRule(NamedTuple):
    """A rule assigning a verdict to paths with the prefix ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


class TokenRule(NamedTuple):
    """A rule assigning a verdict to URLs that contain all ``tokens``, with the rarest token listed first.

    An entry such as ``host:a|path:b`` matches if any one of its tokens is present.
    """

    verdict: str
    tokens: list[str]
    confidence: float
    support: float


def apply_site_rules(pages: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and the longest matching ``rule`` with its ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches. The host runs from the first ``://`` to ``/``,
    ``?``, ``#`` or the end, with A-Z lowercased, and the path from there to ``?``, ``#`` or the end. Both
    are empty for a null URL or one without ``://``. Ties in rule length go to the first rule listed.
    All rows are preserved; other columns are ignored.
    """
    host, path, _ = _parse_url(col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    match_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed.select(
        "*",
        longest_match["rule"].alias("rule"),
        longest_match["verdict"].alias("verdict"),
    )


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct alphanumeric tokens, each prefixed with its component (host, path or query)."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(_TOKEN_PATTERN), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(*map(tokenize_part, ("host", "path", "query"), _parse_url(url)))
    )


def mine_token_rules(
    labelled_urls: DataFrame, min_support: float = 0.01, min_confidence: float = 0.9
) -> list[TokenRule]:
    """Mine rules from the distinct rows of ``labelled_urls`` (url, verdict), highest confidence and support first.

    Each transaction holds all of a URL's frequent tokens. Tokens that occur in exactly the same rows
    produce the same rules, so they are mined as one item and returned as alternatives. Rows with a null
    URL or a verdict other than allow or block are ignored. Empty input yields no rules.
    """
    spark = labelled_urls.sparkSession
    valid_urls = labelled_urls.select("url", "verdict").filter(
        col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    with scratch_scope(spark):
        examples = materialize(valid_urls.distinct())
        num_examples = examples.count()
        min_count = math.ceil(min_support * num_examples)
        # Key each token by a hash of its row to avoid copying a potentially very long URL.
        example_key = unhex(sha2(concat("verdict", "url"), 256)).alias("example")
        tokens = examples.select("*", example_key).select(
            "example", "verdict", explode(url_tokens(col("url")))
        )
        tokens = tokens.toDF("example", "label", "token")
        items = _frequent_items(tokens, min_count)
        if not items:
            return []
        item_ids = spark.createDataFrame(
            [(item[0], i) for i, item in enumerate(items)], "token string, item int"
        )
        encoded = tokens.join(broadcast(item_ids), "token")
        transactions = encoded.groupBy("example", "label").agg(
            sort_array(collect_list("item")).alias("items")
        )
        mined_rules = mine_label_rules(
            transactions, min_count, min_confidence
        ).collect()

    item_names = [OR_SEPARATOR.join(item) for item in items]
    rules = [
        TokenRule(
            verdict,
            [item_names[i] for i in sorted(itemset, reverse=True)],
            confidence,
            count / num_examples,
        )
        for verdict, itemset, count, confidence in mined_rules
    ]
    return sorted(
        _prune_redundant_rules(rules),
        key=lambda rule: (-rule.confidence, -rule.support, rule.tokens, rule),
    )


def filter_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    token_rules: Sequence[TokenRule],
    default: str = ALLOW,
) -> DataFrame:
    """Classify ``pages`` (page_id, url) by site rule, falling back to the first matching token rule, then ``default``.

    Returns the columns of ``apply_site_rules`` except ``url``, plus ``tokens`` and ``confidence`` when a
    token rule set the verdict. Null, empty or unparsable URLs get the default; long URLs are not
    truncated. Null ids and duplicate rows pass through, and other columns are ignored.
    """
    # Consecutive rules with equal confidence and support share a tier if they are sorted by tokens. Within a tier,
    # the URL's matched tokens break ties, so an alternative does not inherit the rank of the others in its entry.
    tier_boundaries = (
        (rule.confidence, rule.support) != (next_rule.confidence, next_rule.support)
        or rule.tokens > next_rule.tokens
        for rule, next_rule in pairwise(token_rules)
    )
    tiers = list(accumulate(tier_boundaries, initial=0))
    rule_rows = [
        (
            rank,
            tiers[rank],
            rule.verdict,
            [entry.split(OR_SEPARATOR) for entry in rule.tokens],
            rule.confidence,
        )
        for rank, rule in enumerate(token_rules)
    ]
    rules = pages.sparkSession.createDataFrame(
        rule_rows,
        "place int, tier int, verdict string, needs array<array<string>>, confidence double",
    )
    inverted_index = rules.select(explode(col("needs")[0]).alias("token"), "place")
    site_verdicts = apply_site_rules(pages, site_rules)
    unmatched_urls = site_verdicts.filter(col("rule").isNull()).select("url").distinct()
    exploded_tokens = unmatched_urls.withColumn(
        "own", url_tokens(col("url"))
    ).withColumn("token", explode("own"))
    candidates = exploded_tokens.join(broadcast(inverted_index), "token").join(
        broadcast(rules), "place"
    )
    matched_tokens = transform(
        "needs", lambda alternatives: array_min(array_intersect("own", alternatives))
    )
    matches = candidates.withColumn("tokens", matched_tokens).filter(
        forall("tokens", lambda token: token.isNotNull())
    )
    match_struct = struct("tier", "tokens", "place", "verdict", "confidence")
    best_matches = matches.groupBy("url").agg(F.min(match_struct).alias("mined"))
    return site_verdicts.join(materialize(best_matches), "url", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", "mined.verdict", lit(default)).alias("verdict"),
        "mined.tokens",
        "mined.confidence",
    )


def _parse_url(url: Column) -> tuple[Column, Column, Column]:
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path, query


def _frequent_items(tokens: DataFrame, min_count: int) -> list[list[str]]:
    """Group the frequent tokens that occur in exactly the same examples, most frequent group first.

    Each example set is fingerprinted by its size and two sums of 64-bit digest slices, which allows
    partial aggregation before the shuffle.
    """
    hash_parts = (
        conv(F.hex(substring("example", start, 8)), 16, 10).cast("decimal(38,0)")
        for start in (1, 9)
    )
    stats = tokens.groupBy("token").agg(
        F.count("*").alias("urls"), array(*map(F.sum, hash_parts)).alias("sums")
    )
    groups = (
        stats.filter(col("urls") >= min_count)
        .groupBy("urls", "sums")
        .agg(collect_list("token"))
    )
    sorted_groups = sorted(
        ((url_count, sorted(group)) for url_count, _, group in groups.collect()),
        reverse=True,
    )
    return [group for _, group in sorted_groups]


def _prune_redundant_rules(rules: list[TokenRule]) -> list[TokenRule]:
    """Drop a rule if a proper subset of its tokens gives the same verdict with at least the same confidence."""
    confidences = {
        (rule.verdict, frozenset(rule.tokens)): rule.confidence for rule in rules
    }

    def is_redundant(rule: TokenRule) -> bool:
        subsets = (
            subset
            for size in range(1, len(rule.tokens))
            for subset in combinations(rule.tokens, size)
        )
        return any(
            confidences.get((rule.verdict, frozenset(subset)), 0) >= rule.confidence
            for subset in subsets
        )

    return [rule for rule in rules if not is_redundant(rule)]
