"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis 2012).

Documents with identical shingle sets are deduplicated into one member. Members with the same size and
the same prefix of rare shingles form a group, which gets one posting per prefix token. Group pairs that
share a token are pruned with length, positional and bitmap filters. Only the remaining pairs are expanded
into member pairs and verified against their texts.

A cluster of near-duplicates has quadratically many edges, but only a few are needed to connect it, so
components are computed iteratively. The first pass checks only the best candidate for each group. Later
passes consider all pairs that are still in different components, until no such pair is left unverified.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from shopscout.llm.arrays import sizes_to_offsets, concat_ranges, run_bounds
from shopscout.llm.batches import (
    Batches,
    group_offsets,
    chunk_bounds,
    align_batches_to_groups,
)
from shopscout.llm.bloom import build_bloom_filter, might_contain
from shopscout.llm.corpus import staged, materialize_tables, select_text_columns
from shopscout.llm.shingle_sets import (
    SIGNATURE_WORDS,
    build_shingle_profiles,
    shingle_set,
)
from shopscout.operators.components import connected_components, relabel
from shopscout.operators.joins import get_shuffle_partitions
from shopscout.sources.scratch import materialize

# Growth factor for the per-group candidate limit from one pass to the next.
_PARTNER_GROWTH = 64
_PAIRS_PER_CHUNK = 1 << 17

_TILE_KEYS = ["token", "row", "column"]
_GROUP_KEYS = ["group", "component"]


def find_similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_groups: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (doc_id, text).

    Two documents are connected if the Jaccard similarity of their sets (see ``shingle_set``) is at least
    ``threshold``. A component's id is its smallest document id. Null, empty or blank texts have no
    shingles and match nothing; long texts are not truncated. Rows that share an id are treated as versions
    of one document and share a component. Rows with a null id are not matched and get a null component.
    Other columns are ignored. Comparisons run in tiles of up to about ``tile_groups`` groups per side.
    """
    texts = select_text_columns(docs)
    min_similarity = _as_fraction(threshold)

    def build() -> DataFrame:
        profiles, sets, postings = _build_prefix_index(
            texts, shingle_words, min_similarity
        )
        members = sets.select(
            "member", "group", "signature", col("member").alias("component")
        )
        leaders = materialize(
            sets.groupBy("group").agg(F.min("member").alias("leader"))
        )
        with_leader = members.join(leaders, "group")
        leader_pairs = with_leader.select(
            col("leader").alias("left"), col("member").alias("right")
        )
        seed_pairs = _find_candidate_group_pairs(
            postings,
            with_leader.filter("member = leader"),
            min_similarity,
            tile_groups,
            1,
            whole=False,
        )
        edges = _verify_candidates(
            leader_pairs.union(_expand_group_pairs(seed_pairs, members)),
            texts,
            shingle_words,
            min_similarity,
        )
        duplicate_edges = _map_docs_to_sets(profiles, sets).toDF("left", "right")
        labels = connected_components(
            edges.select("left", "right").union(duplicate_edges)
        )

        for iteration in count(1):
            relabelled = materialize(relabel(members, labels, "component"))
            pairs = _find_candidate_group_pairs(
                postings,
                relabelled,
                min_similarity,
                tile_groups,
                _PARTNER_GROWTH**iteration,
                whole=True,
            )
            if pairs.isEmpty():
                break
            edges = _verify_candidates(
                _expand_group_pairs(pairs, relabelled),
                texts,
                shingle_words,
                min_similarity,
            ).select("left", "right")
            merged = connected_components(
                relabel(relabel(edges, labels, "left"), labels, "right")
            )
            labels = materialize(
                relabel(labels, merged, "component").unionByName(merged)
            )
            if pairs.filter("has_more").isEmpty():
                break
        singletons = profiles.select(
            "doc_id",
            col("size").alias("n_shingles"),
            col("doc_id").alias("component_id"),
        )
        return relabel(singletons, labels, "component_id")

    return staged(docs.sparkSession, build)


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_groups: int = 256,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets and the document-to-set mapping. Ids must be unique.

    A set's id is its smallest document id. The first DataFrame has ``left`` < ``right`` with the sizes of
    their ``intersection`` and ``union``; the second has ``doc_id`` and the set id as ``member``. Documents
    with no shingles or a null id are excluded from both. Unlike components, pairs can grow quadratically.
    """
    texts = select_text_columns(docs)
    min_similarity = _as_fraction(threshold)
    profiles, sets, postings = _build_prefix_index(texts, shingle_words, min_similarity)

    def build() -> DataFrame:
        members = sets.select(
            "member", "group", "signature", col("group").alias("component")
        )
        cross_pairs = _find_candidate_group_pairs(
            postings, members, min_similarity, tile_groups, None, whole=True
        ).drop("has_more")
        self_pairs = (
            members.groupBy(*_GROUP_KEYS)
            .count()
            .filter("count > 1")
            .select(*_GROUP_KEYS, *_GROUP_KEYS)
        )
        return _verify_candidates(
            _expand_group_pairs(cross_pairs.union(self_pairs), members),
            texts,
            shingle_words,
            min_similarity,
        )

    return staged(docs.sparkSession, build), _map_docs_to_sets(profiles, sets)


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_prefix_index(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's ``set_key``, one ``member`` and ``group`` per distinct set, and the groups' postings."""

    def build() -> list[DataFrame]:
        profiles = materialize(
            build_shingle_profiles(texts, shingle_words, threshold).withColumn(
                "group", xxhash64("size", "prefix")
            )
        )
        valid_profiles = profiles.filter("size > 0 AND doc_id IS NOT NULL")
        sets = valid_profiles.groupBy("set_key", "group", "signature").agg(
            F.min("doc_id").alias("member")
        )
        has_multiple_sets = F.min(xxhash64("set_key")) != F.max(xxhash64("set_key"))
        groups = valid_profiles.groupBy("group", "size", "prefix").agg(
            has_multiple_sets.alias("has_several")
        )
        return [profiles.select("doc_id", "size", "set_key"), sets, groups]

    profiles, sets, groups = materialize_tables(texts.sparkSession, build)
    return profiles, sets, _shared_postings(groups)


def _map_docs_to_sets(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    return (
        profiles.filter("doc_id IS NOT NULL")
        .join(sets, "set_key")
        .select("doc_id", "member")
    )


def _shared_postings(groups: DataFrame) -> DataFrame:
    """Return ``group``, ``size``, ``position`` and ``token`` for prefix tokens shared by multiple members."""

    def build() -> DataFrame:
        postings = groups.select(
            "group",
            "size",
            "has_several",
            posexplode("prefix").alias("position", "token"),
        )
        token_counts = postings.groupBy("token").agg(
            F.sum(when(col("has_several"), 2).otherwise(1)).alias("members")
        )
        shared_tokens = materialize(token_counts.filter("members > 1").select("token"))
        prefiltered = postings.drop("has_several").filter(
            might_contain(build_bloom_filter(shared_tokens), col("token"))
        )
        return prefiltered.join(shared_tokens, "token", "left_semi")

    return staged(groups.sparkSession, build)


def _find_candidate_group_pairs(
    postings: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    tile_groups: int,
    max_candidates: int | None,
    whole: bool,
) -> DataFrame:
    """Return the pairs of groups in different components that pass all filters.

    A group that spans several components is treated as one group per component. Within a tile, each group
    keeps its best ``max_candidates`` pairs, and ``has_more`` flags that its candidates were truncated.
    """
    signature_words = [col("signature")[i] for i in range(SIGNATURE_WORDS)]
    # Signature bits that vary within a group cannot be used to prune any of its members.
    ambiguous_bits = sum(
        bit_count(bit_or(word).bitwiseXOR(bit_and(word))) for word in signature_words
    )
    groups = members.groupBy(*_GROUP_KEYS).agg(
        array(*map(bit_and, signature_words)).alias("signature"),
        ambiguous_bits.alias("unsure"),
    )

    def filter_group_pairs(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, _TILE_KEYS):
            for left, right, has_more in _filter_tile_pairs(
                batch, threshold, max_candidates
            ):
                keys = batch.select(_GROUP_KEYS)
                pair_columns = [
                    *keys.take(np.minimum(left, right)).columns,
                    *keys.take(np.maximum(left, right)).columns,
                ]
                yield pa.record_batch(
                    [*pair_columns, pa.array(has_more)],
                    [
                        *_group_keys_for_side("left"),
                        *_group_keys_for_side("right"),
                        "has_more",
                    ],
                )

    def build() -> DataFrame:
        indexed_groups = materialize(
            groups.join(postings.select("group").distinct(), "group", "left_semi")
        )
        # Signatures are wide, so join them only after dropping single-component posting lists.
        tiles = _assign_tiles(
            postings.join(indexed_groups.select(*_GROUP_KEYS), "group"),
            tile_groups,
            whole,
        ).join(indexed_groups, _GROUP_KEYS)
        sorted_tiles = tiles.repartition(
            get_shuffle_partitions(postings.sparkSession), *_TILE_KEYS
        ).sortWithinPartitions(*_TILE_KEYS, *_GROUP_KEYS)
        key_schema = ", ".join(
            f"{name} bigint"
            for name in (*_group_keys_for_side("left"), *_group_keys_for_side("right"))
        )
        return sorted_tiles.mapInArrow(
            filter_group_pairs, f"{key_schema}, has_more boolean"
        ).distinct()

    return staged(postings.sparkSession, build)


def _group_keys_for_side(side: str) -> list[str]:
    return [f"{side}_{name}" for name in _GROUP_KEYS]


def _assign_tiles(postings: DataFrame, tile_groups: int, whole: bool) -> DataFrame:
    """Hash-partition each token's groups into chunks and replicate each chunk to its tiles (chunk pairs).

    In a long posting list, the largest component gets dedicated chunks, which are never paired together.
    If ``whole`` is false, each chunk is paired only with itself.
    """
    component_counts = postings.groupBy("token", "component").count()
    token_stats = component_counts.groupBy("token").agg(
        F.sum("count").alias("total"),
        F.max("count").alias("inside"),
        max_by("component", "count").alias("largest"),
    )
    cross_component_tokens = materialize(token_stats.filter("inside < total"))

    def count_chunks(n_groups: Column) -> Column:
        return ceil(n_groups / tile_groups).cast("int")

    isolate_largest = lit(whole) & (col("total") > tile_groups)
    n_isolated = when(isolate_largest, col("inside")).otherwise(0)
    mixed_chunks = count_chunks(col("total") - n_isolated)
    isolated_chunks = count_chunks(n_isolated)
    group_hash = F.hash("token", *_GROUP_KEYS)
    is_isolated = isolate_largest & (col("component") == col("largest"))
    chunk = when(
        is_isolated, mixed_chunks + pmod(group_hash, isolated_chunks)
    ).otherwise(pmod(group_hash, mixed_chunks))
    paired_chunks = (
        sequence(
            lit(0),
            when(is_isolated, mixed_chunks).otherwise(mixed_chunks + isolated_chunks)
            - 1,
        )
        if whole
        else array(chunk)
    )
    with_stats = postings.join(cross_component_tokens, "token")
    replicated = with_stats.select(
        *postings.columns, chunk.alias("chunk"), explode(paired_chunks).alias("met")
    )
    return replicated.withColumns(
        {"row": least("chunk", "met"), "column": greatest("chunk", "met")}
    )


def _filter_tile_pairs(
    tiles: pa.RecordBatch, threshold: Fraction, max_candidates: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices of each tile's pairs that pass the filters, and whether the left row's were truncated."""
    size, position, component, chunk, paired_chunk, ambiguous_bits = (
        tiles[name].to_numpy()
        for name in ("size", "position", "component", "chunk", "met", "unsure")
    )
    signatures = (
        tiles["signature"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, SIGNATURE_WORDS)
    )
    offsets = group_offsets(tiles, _TILE_KEYS)
    lengths = np.diff(offsets)
    tile_starts = offsets[:-1].repeat(lengths)
    tile_sizes = lengths.repeat(lengths)
    for start, end in chunk_bounds(sizes_to_offsets(tile_sizes), _PAIRS_PER_CHUNK):
        left = np.arange(start, end).repeat(tile_sizes[start:end])
        right = concat_ranges(tile_starts[start:end], tile_sizes[start:end])
        size_sum = size[left] + size[right]
        min_overlap = -(
            -size_sum
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        # Positional filter: if this is the first shared token, earlier tokens add nothing to the overlap. This
        # subsumes the length filter, and a pair wrongly pruned here still passes on its first shared token.
        is_candidate = (
            np.minimum(size[left] - position[left], size[right] - position[right])
            >= min_overlap
        )
        is_candidate &= (component[left] != component[right]) & (
            paired_chunk[left] == chunk[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        max_distance = (size_sum - 2 * min_overlap)[is_candidate]
        excess_distance = (
            np.bitwise_count(signatures[left] ^ signatures[right]).sum(
                axis=1, dtype=np.int64
            )
            - max_distance
        )
        candidates = np.flatnonzero(
            excess_distance <= ambiguous_bits[left] + ambiguous_bits[right]
        )

        ranked = candidates[np.lexsort((excess_distance[candidates], left[candidates]))]
        starts, ends = run_bounds(left[ranked])
        n_selected = np.minimum(ends - starts, max_candidates or len(tiles))
        selected = ranked[concat_ranges(starts, n_selected)]
        yield left[selected], right[selected], (n_selected < ends - starts).repeat(
            n_selected
        )


def _expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs into (``left``, ``right``) member pairs."""
    for side in ("left", "right"):
        group_pairs = group_pairs.join(
            members.select(*_GROUP_KEYS, "member").toDF(
                *_group_keys_for_side(side), side
            ),
            _group_keys_for_side(side),
        )
    return group_pairs.select("left", "right")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, comparing actual shingles rather than hashes."""

    def compare_texts(batches: Batches) -> Batches:
        cached_text, left_shingles = None, set()
        for batch in batches:
            sizes = np.zeros((2, len(batch)), np.int64)
            for i, (left, right) in enumerate(
                zip(batch["left_text"], batch["right_text"], strict=True)
            ):
                if (text := left.as_py()) != cached_text:
                    cached_text = text
                    left_shingles = shingle_set(text, shingle_words)
                right_shingles = shingle_set(right.as_py(), shingle_words)
                overlap = len(left_shingles & right_shingles)
                sizes[:, i] = (
                    overlap,
                    len(left_shingles) + len(right_shingles) - overlap,
                )
            is_match = (sizes[0] > 0) & (
                sizes[0] * threshold.denominator >= sizes[1] * threshold.numerator
            )
            columns = {
                "left": batch["left"],
                "right": batch["right"],
                "intersection": sizes[0],
                "union": sizes[1],
            }
            yield pa.record_batch(columns).filter(is_match)

    def build() -> DataFrame:
        ordered_ids = [
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        ]
        pairs = materialize(
            candidates.filter("left != right").select(*ordered_ids).distinct()
        )
        id_filter = build_bloom_filter(
            pairs.select(explode(array(xxhash64("left"), xxhash64("right"))))
        )
        candidate_texts = materialize(
            texts.select("doc_id", "text")
            .filter(might_contain(id_filter, xxhash64("doc_id")))
            .distinct()
        )
        for side in ("right", "left"):
            pairs = pairs.join(candidate_texts.toDF(side, f"{side}_text"), side)
        return pairs.mapInArrow(
            compare_texts,
            "left bigint, right bigint, intersection bigint, union bigint",
        )

    return staged(texts.sparkSession, build)
