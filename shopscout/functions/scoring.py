"""Scoring formulas for ranking shops.

Both rankings add a shop's distance-independent base score to a proximity score that decays with distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    floor,
    greatest,
    lit,
    log,
    log10,
    try_divide,
)

from shopscout.functions.geo import EQUATORIAL_RADIUS_M, MEAN_RADIUS_M

# Weights of the relevance score.
NAME_WEIGHT = 0.1
DISTANCE_WEIGHT = 9.0
SHOP_REVIEW_WEIGHT = 0.2
SELLER_REVIEW_WEIGHT = 0.1
CATEGORY_BOOST = 3

# The distance component of the relevance score decays to DECAY times its weight at DECAY_SCALE_M.
DECAY = 0.5
DECAY_SCALE_M = 100_000.0

# BM25 (Robertson and Zaragoza, 2009): term saturation and length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75

# Weights of the proximity blend, and the maximum review score.
BLEND_NEARNESS_WEIGHT = 0.95
BLEND_REVIEW_WEIGHT = 0.05
TOP_REVIEW_SCORE = 5.0


def inverse_document_frequency(doc_freq: Column, n_docs: Column) -> Column:
    """Compute the BM25 IDF of a term found in ``doc_freq`` of ``n_docs`` documents; always positive."""
    return log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def term_saturation(term_freq: Column, doc_len: Column, avg_len: Column) -> Column:
    """Compute the BM25 saturation factor for a term that occurs ``term_freq`` times in a document."""
    return (
        (BM25_K1 + 1)
        * term_freq
        / (term_freq + BM25_K1 * (1 - BM25_B + BM25_B * doc_len / avg_len))
    )


def review_boost(shop_score: Column, seller_score: Column) -> Column:
    """Compute the contribution of shop and seller review scores to the relevance score."""
    return SHOP_REVIEW_WEIGHT * shop_score.cast(
        "double"
    ) + SELLER_REVIEW_WEIGHT * seller_score.cast("double")


def blend_review_boost(shop_score: Column) -> Column:
    """Compute the contribution of a shop's review score to the proximity blend."""
    return BLEND_REVIEW_WEIGHT / TOP_REVIEW_SCORE * shop_score.cast("double")


def quantize_score(score: Column, decimals: int) -> Column:
    """Return a sort key that ties scores that are equal when rounded to ``decimals`` places."""
    return floor(score * 10.0**decimals + 0.5)


@dataclass(frozen=True)
class ProximityScorer:
    """Distance and scoring functions of the central angle between a user and a shop.

    ``ceiling`` is non-increasing and is an upper bound on ``reward`` at the given angle or beyond.
    """

    distance_m: Callable[[Column], Column]
    reward: Callable[[Column], Column]
    ceiling: Callable[[Column], Column]
    decimals: int

    def best_first(self) -> list[Column]:
        """Return the sort order: quantized ``score`` descending with nulls last, then ``shop_id``."""
        return [
            quantize_score(col("score"), self.decimals).desc_nulls_last(),
            col("shop_id"),
        ]


def _floor_metres(angle: Column) -> Column:
    return floor(angle * MEAN_RADIUS_M).cast("int")


def _gaussian_decay(angle: Column) -> Column:
    return DISTANCE_WEIGHT * exp(
        math.log(DECAY) * F.pow(angle * (MEAN_RADIUS_M / DECAY_SCALE_M), 2)
    )


def _padded_metres(angle: Column) -> Column:
    return ceil(1 + angle * EQUATORIAL_RADIUS_M).cast("int")


def _inverse_log(metres: Column) -> Column:
    return try_divide(lit(BLEND_NEARNESS_WEIGHT), log10(metres))


RELEVANCE = ProximityScorer(
    distance_m=_floor_metres,
    reward=_gaussian_decay,
    ceiling=_gaussian_decay,
    decimals=6,
)

# A shop at the user's exact location gets a distance of 1 m and a null score, so it ranks last.
BLEND = ProximityScorer(
    distance_m=_padded_metres,
    reward=lambda angle: _inverse_log(_padded_metres(angle)),
    ceiling=lambda angle: _inverse_log(greatest(_padded_metres(angle), lit(2))),
    decimals=9,
)
