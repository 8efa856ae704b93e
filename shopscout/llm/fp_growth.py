"""Parallel FP-growth for class association rules, pruning patterns that cannot improve confidence.

Enumerating all frequent itemsets takes ``2 ** n`` steps for ``n`` items that usually co-occur. Adding an item
only raises a rule's confidence if it excludes an example with another label, so most itemsets can be pruned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

_Itemset = tuple[int, ...]

# A conditional pattern base: example counts keyed by (prefix path, whether the example has the target label).
_PatternBase = Counter[tuple[_Itemset, bool]]


def mine_label_rules(
    baskets: DataFrame, min_support_count: int, min_confidence: float
) -> DataFrame:
    """Mine rules from ``baskets`` (items, label), returning ``label``, ``items``, ``hits`` and ``confidence``.

    Items must be numbered by descending frequency and sorted. The result includes every rule that meets the
    support and confidence thresholds and has higher confidence than all its sub-rules, and may include some
    redundant rules. One task grows all patterns with the same least frequent item, from its distinct prefix paths.
    """

    def mine_group(paths: pa.Table) -> pa.Table:
        root, rows, rules = (paths["item"][0].as_py(),), paths.to_pylist(), []
        for label in {row["label"] for row in rows}:
            pattern_base: _PatternBase = Counter()
            for row in rows:
                pattern_base[tuple(row["path"]), row["label"] == label] += row["count"]
            rules += [
                (label, *rule)
                for rule in _grow_rules(
                    root, pattern_base, 0, min_support_count, min_confidence
                )
            ]
        types = {
            "label": pa.string(),
            "items": pa.list_(pa.int32()),
            "hits": pa.int64(),
            "confidence": pa.float64(),
        }
        return pa.Table.from_pylist(
            [dict(zip(types, rule, strict=True)) for rule in rules], pa.schema(types)
        )

    exploded_df = baskets.select(
        "items", "label", posexplode("items").alias("place", "item")
    )
    paths = exploded_df.groupBy(
        "item", F.slice("items", 1, col("place")).alias("path"), "label"
    ).count()
    return paths.groupBy("item").applyInArrow(
        mine_group, "label string, items array<int>, hits bigint, confidence double"
    )


def _grow_rules(
    pattern: _Itemset,
    pattern_base: _PatternBase,
    best_confidence: float,
    min_support_count: int,
    min_confidence: float,
) -> Iterator[tuple[_Itemset, int, float]]:
    """Yield (items, support count, confidence) for rules that start with ``pattern`` and exceed ``best_confidence``."""
    totals = Counter()
    positive_counts = Counter()
    negative_counts = Counter()
    for (path, is_positive), count in pattern_base.items():
        totals[is_positive] += count
        (positive_counts if is_positive else negative_counts).update(
            dict.fromkeys(path, count)
        )
    if totals[True] < min_support_count:
        return
    confidence = totals[True] / totals.total()
    if confidence > best_confidence and confidence >= min_confidence:
        yield pattern, totals[True], confidence
    best_confidence = max(best_confidence, confidence)

    candidates = {
        item
        for item in positive_counts
        if positive_counts[item] >= min_support_count
        and negative_counts[item] < totals[False]
    }
    min_negatives = sum(
        count
        for (path, is_positive), count in pattern_base.items()
        if not is_positive and candidates.issubset(path)
    )
    confidence_upper_bound = totals[True] / (totals[True] + min_negatives)
    if (
        confidence_upper_bound <= best_confidence
        or confidence_upper_bound < min_confidence
    ):
        return
    # An item that raises the pattern's confidence to 1 on its own is excluded from longer rules.
    extendable_items = {item for item in candidates if negative_counts[item]}
    for item in candidates:
        conditional_base: _PatternBase = Counter()
        for (path, is_positive), count in pattern_base.items():
            if item in path:
                conditional_base[
                    tuple(
                        other
                        for other in path
                        if other < item and other in extendable_items
                    ),
                    is_positive,
                ] += count
        yield from _grow_rules(
            (*pattern, item),
            conditional_base,
            best_confidence,
            min_support_count,
            min_confidence,
        )
