"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes several buckets per table. Queries
and vectors are grouped by bucket and scored exactly. The bucket count grows with the number of vectors,
and the probe count is tuned against brute-force results on a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shopscout.llm.arrays import offsets_to_segment_ids, concat_ranges, run_bounds
from shopscout.llm.batches import (
    Batches,
    group_offsets,
    list_column,
    flatten_list_column,
    align_batches_to_groups,
)
from shopscout.llm.corpus import staged
from shopscout.llm.cross_polytope import CrossPolytopeHash
from shopscout.operators.joins import get_shuffle_partitions
from shopscout.sources.scratch import materialize

# Per-task memory limits: coordinates held while hashing, and scored pairs buffered before a merge.
_HASH_CHUNK_SIZE = 1 << 18
_MAX_BUFFERED_PAIRS = 1 << 19

_TILE_KEYS = ["bucket", "vector_part", "query_part"]
_TOP_K_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


class VectorIndex(NamedTuple):
    """Materialized rows of ``id``, ``vector`` and ``buckets``, with the hash family used to index them."""

    rows: DataFrame
    family: CrossPolytopeHash
    dimensions: int


class _ScoredPairs(NamedTuple):
    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def build_index(
    vectors: DataFrame, n_tables: int = 16, bucket_size: int = 128, seed: int = 0
) -> VectorIndex:
    """Build an LSH index over ``vectors`` (vec_id, embedding) with about ``bucket_size`` vectors per bucket.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or contains a null or
    non-finite value. Shorter vectors are zero-padded. Duplicate ids keep the vector that sorts first.
    Other columns are ignored.
    """
    valid_vectors = materialize(_clean_vectors(vectors))
    n_vectors, dimensions = valid_vectors.agg(
        count("*"), coalesce(F.max(F.size("vector")), lit(1))
    ).first()
    family = CrossPolytopeHash.draw(
        dimensions, n_tables, max((n_vectors // bucket_size).bit_length(), 1), seed
    )
    return VectorIndex(
        materialize(_with_buckets(valid_vectors, family, dimensions, 1)),
        family,
        dimensions,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    tuning_queries: int = 200,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return the approximate top ``k`` (query_id, rank, vec_id, score) for each of ``queries`` (vec_id, embedding).

    Scores are double-precision inner products, with ties broken by the smaller id. Self-matches are
    excluded by id. Queries with fewer than ``k`` results are retried with more probes until they have ``k``
    or have probed every bucket. Queries are cleaned as in ``build_index``, and the result is empty if
    either input is. The probe count is tuned to reach ``target_recall`` on a sample of at most
    ``tuning_queries`` queries. Skewed buckets are split into tiles of about ``tile_rows`` rows per side.
    """

    def build() -> DataFrame:
        pending = materialize(_clean_vectors(queries))
        results = []
        n_probes = _tune_probe_count(
            index, _sample(pending, tuning_queries), k, target_recall
        )
        while True:
            hashed_queries = materialize(
                _with_buckets(pending, index.family, index.dimensions, n_probes)
            )
            neighbours = materialize(
                _rank_neighbours(_score_buckets(index, hashed_queries, k, tile_rows), k)
            )
            if n_probes >= index.family.buckets_per_table:
                return reduce(DataFrame.union, results, neighbours)
            completed_ids = neighbours.filter(col("rank") == k).select(
                col("query_id").alias("id")
            )
            pending = materialize(pending.join(completed_ids, "id", "left_anti"))
            if pending.isEmpty():
                return reduce(DataFrame.union, results, neighbours)
            results.append(
                neighbours.join(
                    pending.select(col("id").alias("query_id")), "query_id", "left_anti"
                )
            )
            n_probes *= 4

    return staged(queries.sparkSession, build)


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    neighbours: DataFrame,
    k: int,
    max_queries: int = 1000,
) -> float:
    """Compute recall@k of ``neighbours`` against brute-force results for at most ``max_queries`` sampled queries."""
    ground_truth = _brute_force_knn(
        index, _sample(_clean_vectors(queries), max_queries, seed=1), k
    )
    hits = ground_truth.join(
        neighbours.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    df = vectors.select(
        col("vec_id").cast("bigint").alias("id"), col("embedding").alias("vector")
    )
    is_valid = (
        col("id").isNotNull()
        & forall("vector", is_finite)
        & exists("vector", lambda value: value != 0)
    )
    partitioned = df.filter(is_valid).repartition(
        get_shuffle_partitions(vectors.sparkSession), "id"
    )
    return partitioned.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to float64 rows. Coordinates beyond ``dimensions`` would only multiply zeros and are dropped."""
    values, offsets = flatten_list_column(vectors)
    values = values.to_numpy()
    sizes = np.diff(offsets)
    if (sizes == dimensions).all():
        return values.astype(np.float64).reshape(-1, dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    sizes = np.minimum(sizes, dimensions)
    matrix[np.arange(dimensions) < sizes[:, None]] = values[
        concat_ranges(offsets[:-1], sizes)
    ]
    return matrix


def _to_nonzero_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Like ``_to_matrix``, but replace queries that are all zeros after truncation with a fixed unit vector."""
    matrix = _to_matrix(vectors, dimensions)
    matrix[~matrix.any(axis=1), 0] = 1
    return matrix


def _nearest_buckets(
    family: CrossPolytopeHash, vectors: pa.Array, dimensions: int, n_probes: int
) -> np.ndarray:
    chunk_size = max(
        _HASH_CHUNK_SIZE
        // (family.tables * max(dimensions, n_probes * min(n_probes, 2 * dimensions))),
        1,
    )
    chunks = (
        _to_nonzero_matrix(vectors[start : start + chunk_size], dimensions)
        for start in range(0, len(vectors), chunk_size)
    )
    return np.concatenate([family.buckets(chunk, n_probes) for chunk in chunks])


def _with_buckets(
    df: DataFrame, family: CrossPolytopeHash, dimensions: int, n_probes: int
) -> DataFrame:
    @arrow_udf("array<bigint>")
    def nearest_buckets(vectors: pa.Array) -> pa.Array:
        buckets = _nearest_buckets(family, vectors, dimensions, n_probes)
        return list_column(
            buckets.ravel(), buckets[0].size * np.arange(len(vectors) + 1)
        )

    return df.withColumn("buckets", nearest_buckets("vector"))


def _sample(df: DataFrame, size: int, seed: int = 0) -> pa.Table:
    return (
        df.orderBy(xxhash64("id", lit(seed)), "id").limit(size).toArrow().sort_by("id")
    )


def _tune_probe_count(
    index: VectorIndex, sample: pa.Table, k: int, target_recall: float
) -> int:
    """Return the minimum number of probes per table that reaches ``target_recall`` on the sampled queries."""
    ground_truth = _brute_force_knn(index, sample, k).select(
        "query_id", col("vec_id").alias("id")
    )
    # Safe to broadcast and collect: there are at most k rows per sampled query.
    true_neighbours = (
        index.rows.join(broadcast(materialize(ground_truth)), "id")
        .select("query_id", "buckets")
        .toArrow()
    )
    if not len(true_neighbours):
        return 1
    query_indices = np.searchsorted(
        sample["id"].to_numpy(), true_neighbours["query_id"].to_numpy()
    )
    neighbour_buckets = (
        true_neighbours["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(true_neighbours), -1)
    )
    max_probes = 16
    while True:
        probed_buckets = _nearest_buckets(
            index.family,
            sample["vector"].combine_chunks(),
            index.dimensions,
            max_probes,
        )
        is_hit = np.zeros(len(true_neighbours), bool)
        for probe in range(probed_buckets.shape[2]):
            is_hit |= (
                probed_buckets[query_indices, :, probe] == neighbour_buckets
            ).any(axis=1)
            if is_hit.sum() >= math.ceil(min(target_recall, 1) * len(is_hit)):
                return probe + 1
        max_probes *= 4


def _brute_force_knn(index: VectorIndex, sample: pa.Table, k: int) -> DataFrame:
    """Compute the exact nearest neighbours of a bounded query sample in a single scan of all vectors."""
    dimensions = index.dimensions
    query_ids = sample["id"].to_numpy()
    query_matrix = _to_matrix(sample["vector"].combine_chunks(), dimensions)

    def scan_vectors(batches: Batches) -> Batches:
        block_size = max(_MAX_BUFFERED_PAIRS // max(len(query_ids), 1), 1)
        blocks = (
            batch.slice(start, block_size).sort_by("id")
            for batch in batches
            for start in range(0, len(batch), block_size)
        )
        scored = (
            _score_top_k(
                query_ids,
                query_matrix,
                block["id"].to_numpy(),
                _to_matrix(block["vector"], dimensions),
                k,
            )
            for block in blocks
        )
        return _partition_top_k(scored, k)

    return _rank_neighbours(
        index.rows.select("id", "vector").mapInArrow(scan_vectors, _TOP_K_SCHEMA), k
    )


def _score_buckets(
    index: VectorIndex, hashed_queries: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Score queries against the vectors in their probed buckets and return per-partition top-k lists."""
    dimensions = index.dimensions
    is_query_row = col("asks")
    combined = index.rows.withColumn("asks", lit(False)).unionByName(
        hashed_queries.withColumn("asks", lit(True))
    )
    bucketed = combined.select(
        "id", "vector", "asks", explode("buckets").alias("bucket")
    )
    split_counts = [
        greatest(ceil(count_if(side) / tile_rows), lit(1))
        for side in (~is_query_row, is_query_row)
    ]
    bucket_splits = bucketed.groupBy("bucket").agg(
        split_counts[0].alias("vector_parts"), split_counts[1].alias("query_parts")
    )
    salted = bucketed.join(
        materialize(bucket_splits.filter("vector_parts * query_parts > 1")),
        "bucket",
        "left",
    )
    # Salt each row on its own side and replicate it across all salts of the other side.
    for salt_col, is_own_side in (
        ("vector_part", ~is_query_row),
        ("query_part", is_query_row),
    ):
        n_salts = coalesce(f"{salt_col}s", lit(1))
        salts = when(is_own_side, array(pmod(xxhash64("id"), n_salts))).otherwise(
            sequence(lit(0), n_salts - 1)
        )
        salted = salted.withColumn(salt_col, explode(salts)).drop(f"{salt_col}s")

    def score_tiles(batches: Batches) -> Iterable[_ScoredPairs]:
        for batch in align_batches_to_groups(batches, _TILE_KEYS):
            ids = batch["id"].to_numpy()
            matrix = _to_matrix(batch["vector"], dimensions)
            is_query = batch["asks"].to_numpy(zero_copy_only=False)
            offsets = group_offsets(batch, _TILE_KEYS)
            for start, end in zip(offsets, offsets[1:], strict=False):
                query_start = end - np.count_nonzero(is_query[start:end])
                if start < query_start < end:
                    yield _score_top_k(
                        ids[query_start:end],
                        matrix[query_start:end],
                        ids[start:query_start],
                        matrix[start:query_start],
                        k,
                    )

    def rerank_buckets(batches: Batches) -> Batches:
        return _partition_top_k(score_tiles(batches), k)

    tiles = salted.repartition(
        get_shuffle_partitions(hashed_queries.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "asks", "id")
    return tiles.mapInArrow(rerank_buckets, _TOP_K_SCHEMA)


def _score_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> _ScoredPairs:
    """Return a superset of each query's top ``k``, excluding self-matches. Vectors must be sorted by id."""
    # Unlike matmul, einsum gives a pair a bit-identical score wherever it is computed.
    scores = np.einsum("qd,vd->qv", queries, vectors)
    n_candidates = min(k + 1, len(vec_ids))
    cutoff = np.partition(scores, -n_candidates, axis=1)[:, [-n_candidates]]
    is_selected = scores >= cutoff
    if np.count_nonzero(is_selected) > n_candidates * len(query_ids):
        is_selected &= (scores > cutoff) | (
            np.cumsum(scores == cutoff, axis=1) <= n_candidates
        )
    rows, columns = np.nonzero(is_selected)
    not_self = query_ids[rows] != vec_ids[columns]
    return _ScoredPairs(
        query_ids[rows[not_self]],
        vec_ids[columns[not_self]],
        scores[rows[not_self], columns[not_self]],
    )


def _merge_top_k(chunks: list[_ScoredPairs], k: int) -> _ScoredPairs:
    """Return the top ``k`` distinct vectors for each query, ordered by query and rank."""
    pairs = _ScoredPairs(*map(np.concatenate, zip(*chunks, strict=True)))
    order = np.lexsort((pairs.vec_id, -pairs.score, pairs.query_id))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(pairs.query_id[order]) != 0) | (
        np.diff(pairs.vec_id[order]) != 0
    )
    order = order[is_first]
    starts, ends = run_bounds(pairs.query_id[order])
    return _ScoredPairs(
        *(
            column[order[concat_ranges(starts, np.minimum(ends - starts, k))]]
            for column in pairs
        )
    )


def _partition_top_k(scored: Iterable[_ScoredPairs], k: int) -> Batches:
    """Pre-aggregate scored pairs within a partition, so each buffer flush shuffles only one list per query."""

    def merge_to_batch(chunks: list[_ScoredPairs]) -> pa.RecordBatch:
        top_k = _merge_top_k(chunks, k)
        starts, _ = run_bounds(top_k.query_id)
        offsets = np.append(starts, len(top_k.score))
        columns = [
            pa.array(top_k.query_id[starts]),
            list_column(top_k.vec_id, offsets),
            list_column(top_k.score, offsets),
        ]
        return pa.record_batch(columns, ["query_id", "vec_ids", "scores"])

    buffer, n_buffered = [], 0
    for chunk in scored:
        buffer.append(chunk)
        n_buffered += len(chunk.score)
        if n_buffered >= _MAX_BUFFERED_PAIRS:
            yield merge_to_batch(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield merge_to_batch(buffer)


def _rank_neighbours(partial_top_k: DataFrame, k: int) -> DataFrame:
    def merge_lists(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, ["query_id"]):
            (vec_ids, offsets), scores = (
                flatten_list_column(batch["vec_ids"]),
                batch["scores"].flatten(),
            )
            query_ids = batch["query_id"].to_numpy()[offsets_to_segment_ids(offsets)]
            top_k = _merge_top_k(
                [_ScoredPairs(query_ids, vec_ids.to_numpy(), scores.to_numpy())], k
            )
            starts, ends = run_bounds(top_k.query_id)
            rank = concat_ranges(np.ones_like(starts), ends - starts).astype(np.int32)
            yield pa.record_batch(
                {
                    "query_id": top_k.query_id,
                    "rank": rank,
                    "vec_id": top_k.vec_id,
                    "score": top_k.score,
                }
            )

    by_query = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        merge_lists, "query_id bigint, rank int, vec_id bigint, score double"
    )
