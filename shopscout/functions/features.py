"""Encoding of the click model's eleven features.

In order: four one-hot age buckets, male and female indicators, the review score scaled to 0-1, and four
one-hot price buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, greatest, least, lit, when

from shopscout.functions.scoring import TOP_REVIEW_SCORE

FEATURE_COUNT = 11

# Inclusive lower bounds of the second, third and fourth buckets.
AGE_EDGES = (20, 35, 50)
PRICE_EDGES = (50, 100, 200)


def bucketize(value: Column, edges: Sequence[int]) -> Column:
    """Return the bucket index: the number of edges at or below ``value``. Nulls are preserved."""
    return sum((value >= edge).cast("int") for edge in edges)


def scale_review_score(score: Column) -> Column:
    """Divide a review score by the maximum possible score and clamp it to [0, 1]."""
    return least(greatest(score.cast("double") / TOP_REVIEW_SCORE, lit(0.0)), lit(1.0))


def decode_gender(code: Column) -> Column:
    """Map a member's gender code to the label used in impressions, or null if unknown."""
    return when(code == 1, "M").when(code == 2, "F")


@dataclass(frozen=True)
class FeatureEncoding:
    """Bucket edges for feature encoding. Training and serving must use the same edges."""

    age_edges: Sequence[int] = AGE_EDGES
    price_edges: Sequence[int] = PRICE_EDGES

    def __post_init__(self) -> None:
        for edges in (self.age_edges, self.price_edges):
            if len(edges) != 3 or list(edges) != sorted(edges):
                raise ValueError(
                    f"four buckets need three ascending edges, not {list(edges)}"
                )

    def features(
        self, age: Column, gender: Column, scaled_score: Column, price: Column
    ) -> Column:
        """Build the feature array. An unknown age or gender is encoded as all zeros."""
        return array(
            *_one_hot_encode(bucketize(age, self.age_edges), range(4)),
            *_one_hot_encode(gender, ("M", "F")),
            scaled_score,
            *_one_hot_encode(bucketize(price, self.price_edges), range(4)),
        )


def _one_hot_encode(value: Column, categories: Sequence[int | str]) -> list[Column]:
    return [value.eqNullSafe(category).cast("double") for category in categories]
