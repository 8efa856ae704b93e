"""Top-k maximum inner product search over users and shops, without scoring every pair.

A user's ranking depends only on the direction of their vector, so users are clustered into narrow *cones*
around sampled directions, as in the cone trees of Ram and Gray (2012). All angles and norms are measured
in the whitened space, where the shop vectors have zero mean and unit variance along every axis.

A cone's *seeds* are the top shops for its axis and the neighbouring axes. Scoring them gives a lower bound on
each user's k-th best score. A shop with norm ``r`` at an angle ``a`` outside the cone scores at most ``r cos a``
for any user in it, so it is a candidate only if that upper bound exceeds the cone's smallest lower bound.
The result is exact. Users are shuffled once, and cones narrow as the data grows, so the fraction of shops
scored per user keeps falling.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from shopscout.functions.constants import lookup_constant
from shopscout.operators.joins import get_shuffle_partitions
from shopscout.operators.ranking import top_k
from shopscout.session import run_concurrently
from shopscout.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHOPS_PER_TASK = 16_384
_USERS_PER_TASK = 50_000
# Bounds the data collected to the driver: an axis, a few statistics and k seeds per cone.
_MAX_CONES = 4096
# Number of nearest axes that supply a cone's seeds. Approximate search may need the larger value.
_SEEDING_AXES = (24, 96)
_PRODUCTS_PER_BATCH = 1 << 20
# Added to each cone's half-angle to allow for floating-point error.
_ANGLE_TOLERANCE = 1e-6

_Batches = Iterator[pa.RecordBatch]


class _Cones(NamedTuple):
    """The whitening transform, unit ``axes`` in whitened space, unwhitened seed vectors and seed indices per cone."""

    centre: np.ndarray
    whitening: np.ndarray
    axes: np.ndarray | None = None
    seed_ids: np.ndarray | None = None
    seeds: np.ndarray | None = None
    seeds_of: list[np.ndarray] | None = None

    def place_shops(self, shops: np.ndarray) -> np.ndarray:
        return (shops - self.centre) @ self.whitening

    def place_users(self, users: np.ndarray) -> np.ndarray:
        """Map users to unit vectors that preserve their rankings in whitened space. Zero maps to the first basis vector."""
        transformed = np.linalg.solve(self.whitening, users.T).T
        transformed[~transformed.any(axis=1), 0] = 1
        return transformed / np.linalg.norm(transformed, axis=1, keepdims=True)


class ConeAssignments(NamedTuple):
    """Materialized ``cone``, ``id`` and ``factors`` rows. Users are scored against their cone's seeds and ``shops``."""

    users: DataFrame
    shops: DataFrame
    cones: _Cones


def top_k_inner_products(
    users: DataFrame,
    shops: DataFrame,
    k: int,
    min_recall: float = 1.0,
    shops_per_task: int = SHOPS_PER_TASK,
    as_lists: bool = False,
) -> DataFrame:
    """Return the top ``k`` shops per ``user_id`` as ``pos``, ``shop_id`` and ``score``.

    Both inputs have ``id`` and ``factors`` columns. With ``min_recall`` below 1, users are scored only against
    their cone's seeds, provided the recall estimated from sampled users meets the target with a safe margin.
    Scores are always exact. With ``as_lists``, return one row of ``shop_ids`` and ``scores`` per user, best first.
    """
    lists = _top_k_lists(users, shops, k, min_recall, shops_per_task)
    if as_lists:
        return lists
    entries = lists.select(
        "user_id", posexplode(arrays_zip("shop_ids", "scores")).alias("at", "entry")
    )
    return entries.selectExpr(
        "user_id", "at + 1 AS pos", "entry.shop_ids AS shop_id", "entry.scores AS score"
    )


def _top_k_lists(
    users: DataFrame, shops: DataFrame, k: int, min_recall: float, shops_per_task: int
) -> DataFrame:
    """Build each user's top-k list in the scoring task. A merge is needed only if a cone's shops span several tasks."""
    assignments = assign_cones(users, shops, k, min_recall)
    schema = "user_id bigint, shop_ids array<bigint>, scores array<double>"
    if assignments is None:
        return users.sparkSession.createDataFrame([], schema).limit(0)
    cones = assignments.cones

    def count_buckets_per_cone(df: DataFrame, rows_per_task: int) -> list[int]:
        sizes = dict(df.groupBy("cone").count().collect())
        return [
            max(math.ceil(sizes.get(cone, 0) / rows_per_task), 1)
            for cone in range(len(cones.axes))
        ]

    user_buckets, shop_buckets = run_concurrently(
        users.sparkSession,
        lambda: count_buckets_per_cone(assignments.users, _USERS_PER_TASK),
        lambda: count_buckets_per_cone(assignments.shops, shops_per_task),
    )

    def assign_tiles(
        df: DataFrame,
        salt_col: str,
        salt_counts: list[int],
        replica_col: str,
        replica_counts: list[int],
    ) -> DataFrame:
        df = df.withColumn(
            salt_col, pmod(xxhash64("id"), lookup_constant(salt_counts, col("cone")))
        )
        df = df.withColumn(
            replica_col,
            explode(sequence(lit(0), lookup_constant(replica_counts, col("cone")) - 1)),
        )
        return df.withColumn("is_user", lit(salt_col == "team"))

    def score_tile(table: pa.Table) -> pa.Table:
        cone = table["cone"][0].as_py()
        is_user = table["is_user"].to_numpy()
        ids = table["id"].to_numpy()
        vectors = _to_matrix(table["factors"].combine_chunks())
        is_candidate = ~is_user & ~np.isin(ids, cones.seed_ids[cones.seeds_of[cone]])
        seed_indices = cones.seeds_of[cone] if table["part"][0].as_py() == 0 else []
        shop_ids = np.concatenate((cones.seed_ids[seed_indices], ids[is_candidate]))
        shop_vectors = np.concatenate(
            (cones.seeds[seed_indices], vectors[is_candidate])
        )
        return _score_top_k(ids[is_user], vectors[is_user], shop_ids, shop_vectors, k)

    tiled_users = assign_tiles(
        assignments.users, "team", user_buckets, "part", shop_buckets
    )
    combined = tiled_users.unionByName(
        assign_tiles(assignments.shops, "part", shop_buckets, "team", user_buckets)
    )
    tile_keys = ["cone", "team", "part"]
    top_shops = (
        combined.repartition(get_shuffle_partitions(users.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(score_tile, schema)
    )
    if max(shop_buckets) == 1:
        return top_shops
    entries = zip_with(
        "scores",
        "shop_ids",
        lambda score, shop_id: struct((-score).alias("lack"), shop_id.alias("id")),
    )
    merged = top_shops.groupBy("user_id").agg(
        F.slice(sort_array(flatten(collect_list(entries))), 1, k).alias("best")
    )
    return merged.select(
        "user_id", "best.id", transform("best.lack", lambda neg_score: -neg_score)
    ).toDF(*top_shops.columns)


def assign_cones(
    users: DataFrame, shops: DataFrame, k: int, min_recall: float = 1.0
) -> ConeAssignments | None:
    """Assign users to cones and find each cone's candidate shops. Return None if either input is empty."""
    spark = users.sparkSession
    shop_stats = shops.agg(F.count("*"), F.max(size("factors")))
    (shop_count, rank), user_count = run_concurrently(
        spark, shop_stats.first, users.count
    )
    if not shop_count or not user_count:
        return None
    sample_size = min(math.isqrt(math.isqrt(user_count * shop_count)), _MAX_CONES)
    sampled_users = users.orderBy(xxhash64("id"), "id").limit(sample_size)
    cones, sample = run_concurrently(
        spark, lambda: _fit_whitening(shops, rank), sampled_users.collect
    )
    axes = np.unique(
        cones.place_users(np.array([row.factors for row in sample])), axis=0
    )
    cones, seeds_by_axis = _with_seeds(cones._replace(axes=axes), shops, k)
    approx_axis_count = next(
        (
            count
            for count in _SEEDING_AXES
            if _recall_lower_bound(axes, seeds_by_axis, count) >= min_recall
        ),
        None,
    )
    neighbours = [
        _nearest_axes(axes, axis, approx_axis_count or _SEEDING_AXES[0])
        for axis in axes
    ]
    cones = cones._replace(
        seeds_of=[np.unique(seeds_by_axis[nearest]) for nearest in neighbours]
    )

    def assign_users(batches: _Batches) -> _Batches:
        seeds = cones.place_shops(cones.seeds)
        for batch in _split_batches(batches, len(cones.axes)):
            directions = cones.place_users(_to_matrix(batch["factors"]))
            cosines = directions @ cones.axes.T
            cone_ids = cosines.argmax(axis=1)
            lower_bounds = np.empty(len(batch))
            for cone_id in np.unique(cone_ids):
                scores = (
                    directions[cone_ids == cone_id] @ seeds[cones.seeds_of[cone_id]].T
                )
                lower_bounds[cone_ids == cone_id] = np.sort(scores)[:, -k:][:, 0]
            angles = np.arccos(np.clip(cosines.max(axis=1), -1, 1))
            yield pa.record_batch(
                [*batch.columns, cone_ids, angles, lower_bounds],
                ["id", "factors", "cone", "angle", "floor"],
            )

    schema = "id bigint, factors array<double>, cone bigint"
    assigned = materialize(
        users.select("id", "factors").mapInArrow(
            assign_users, f"{schema}, angle double, floor double"
        )
    )
    cone_users = assigned.drop("angle", "floor")
    if approx_axis_count:
        return ConeAssignments(cone_users, cone_users.limit(0), cones)
    half_angles = np.zeros(len(cones.axes))
    thresholds = np.full(len(cones.axes), np.inf)
    for cone, max_angle, threshold in (
        assigned.groupBy("cone").agg(F.max("angle"), F.min("floor")).collect()
    ):
        half_angles[cone], thresholds[cone] = (
            min(max_angle + _ANGLE_TOLERANCE, np.pi),
            threshold,
        )

    def assign_candidate_shops(batches: _Batches) -> _Batches:
        for batch in _split_batches(batches, len(cones.axes)):
            points = cones.place_shops(_to_matrix(batch["factors"]))
            norms = np.linalg.norm(points, axis=1)
            eligible = np.flatnonzero(norms > thresholds.min())
            norms = norms[eligible, None]
            projections = points[eligible] @ cones.axes.T
            boundary_scores = projections * np.cos(half_angles) + np.sqrt(
                np.maximum(norms**2 - projections**2, 0)
            ) * np.sin(half_angles)
            rows, cone_ids = np.nonzero(
                np.where(
                    projections >= norms * np.cos(half_angles), norms, boundary_scores
                )
                > thresholds
            )
            yield batch.take(eligible[rows]).append_column("cone", pa.array(cone_ids))

    return ConeAssignments(
        cone_users,
        materialize(
            shops.select("id", "factors").mapInArrow(assign_candidate_shops, schema)
        ),
        cones,
    )


def _fit_whitening(shops: DataFrame, rank: int) -> _Cones:
    covariances = ", ".join(
        f"covar_pop(factors[{i}], factors[{j}])"
        for i in range(rank)
        for j in range(i + 1)
    )
    means = ", ".join(f"avg(factors[{i}])" for i in range(rank))
    centre, lower_triangle = shops.selectExpr(
        f"array({means})", f"array({covariances})"
    ).first()
    covariance = np.zeros((rank, rank))
    covariance[np.tril_indices(rank)] = lower_triangle
    variances, axes = np.linalg.eigh(covariance)
    # The bounds hold for any positive scaling, so clamp the variances to handle a singular covariance matrix.
    return _Cones(np.array(centre), axes / np.sqrt(np.maximum(variances, 1e-12)))


def _with_seeds(cones: _Cones, shops: DataFrame, k: int) -> tuple[_Cones, np.ndarray]:
    """Return the cones with each axis's top ``k`` shops added as seeds, and the seed indices per axis.

    Each task prunes shops whose norm is too small to improve its running top ``k``.
    """

    def find_partition_top_k(batches: _Batches) -> _Batches:
        running_top_k, thresholds = None, -np.inf
        for batch in _split_batches(batches, len(cones.axes)):
            points = cones.place_shops(_to_matrix(batch["factors"]))
            eligible = np.flatnonzero(
                np.linalg.norm(points, axis=1) > np.min(thresholds)
            )
            scores = cones.axes @ points[eligible].T
            kth_scores = (
                np.partition(scores, -k, axis=1)[:, -k]
                if len(eligible) > k
                else np.full(len(scores), -np.inf)
            )
            cone_ids, rows = np.nonzero(
                scores >= np.maximum(kth_scores, thresholds)[:, None]
            )
            new_rows = batch.take(eligible[rows]).append_column(
                "cone", pa.array(cone_ids)
            )
            new_rows = new_rows.append_column("score", pa.array(scores[cone_ids, rows]))
            ranked = pa.concat_batches(
                [new_rows] if running_top_k is None else [running_top_k, new_rows]
            ).sort_by([("cone", "ascending"), ("score", "descending")])
            cone_ids = ranked["cone"].to_numpy()
            running_top_k = ranked.filter(
                np.arange(len(cone_ids)) - np.searchsorted(cone_ids, cone_ids) < k
            )
            if len(running_top_k) == k * len(cones.axes):
                thresholds = running_top_k["score"].to_numpy()[k - 1 :: k]
        if running_top_k is not None:
            yield running_top_k

    schema = "id bigint, factors array<double>, cone bigint, score double"
    candidates = shops.select("id", "factors").mapInArrow(find_partition_top_k, schema)
    top_shops = (
        top_k(candidates, ["cone"], [desc("score"), "id"], k).toArrow().sort_by("cone")
    )
    ids, first_indices, seed_indices = np.unique(
        top_shops["id"].to_numpy(), return_index=True, return_inverse=True
    )
    seeded = cones._replace(
        seed_ids=ids,
        seeds=_to_matrix(top_shops["factors"].combine_chunks())[first_indices],
    )
    return seeded, seed_indices.astype(np.int32).reshape(len(cones.axes), -1)


def _nearest_axes(axes: np.ndarray, direction: np.ndarray, count: int) -> np.ndarray:
    return np.argsort(-axes @ direction)[:count]


def _recall_lower_bound(
    axes: np.ndarray, seeds_by_axis: np.ndarray, num_neighbours: int
) -> float:
    """Return a lower confidence bound on the recall of scoring users against only their cone's seeds.

    Uses leave-one-out validation: each axis is a sampled user with known top shops, and is reassigned to another cone.
    """
    recalls = []
    for held_out, axis in enumerate(axes):
        neighbours = _nearest_axes(
            axes, axes[_nearest_axes(axes, axis, 2)[-1]], num_neighbours
        )
        recalls.append(
            np.isin(
                seeds_by_axis[held_out],
                seeds_by_axis[neighbours[neighbours != held_out]],
            ).mean()
        )
    return np.mean(recalls) - 3 * np.std(recalls) / math.sqrt(len(axes)) - 1 / len(axes)


def _split_batches(batches: _Batches, products_per_row: int) -> _Batches:
    batch_size = max(_PRODUCTS_PER_BATCH // products_per_row, 1)
    return (
        batch.slice(offset, batch_size)
        for batch in batches
        for offset in range(0, len(batch), batch_size)
    )


def _to_matrix(factors: pa.Array) -> np.ndarray:
    return factors.flatten().to_numpy().reshape(len(factors), -1)


def _score_top_k(
    user_ids: np.ndarray,
    users: np.ndarray,
    shop_ids: np.ndarray,
    shops: np.ndarray,
    k: int,
) -> pa.Table:
    """Score every user against the given shops and return each user's top ``k`` shop ids and scores."""
    k = min(k, len(shop_ids))
    best_ids = np.empty((len(users), k), np.int64)
    best_scores = np.empty((len(users), k))
    batch_size = max(_PRODUCTS_PER_BATCH // max(len(shop_ids), 1), 1)
    for start in range(0, len(users) if k else 0, batch_size):
        scores = users[start : start + batch_size] @ shops.T
        top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
        top_scores = np.take_along_axis(scores, top_indices, axis=1)
        order = np.lexsort((shop_ids[top_indices], -top_scores), axis=1)
        best_ids[start : start + batch_size] = np.take_along_axis(
            shop_ids[top_indices], order, axis=1
        )
        best_scores[start : start + batch_size] = np.take_along_axis(
            top_scores, order, axis=1
        )
    offsets = pa.array(k * np.arange(len(users) + 1), pa.int32())
    lists = (
        pa.ListArray.from_arrays(offsets, values.ravel())
        for values in (best_ids, best_scores)
    )
    return pa.table([user_ids, *lists], ["user_id", "shop_ids", "scores"])
