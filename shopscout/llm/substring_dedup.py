"""Exact substring deduplication with suffix arrays, keeping the first occurrence of each long byte string.

A single suffix array over the corpus would have to fit on one machine. Instead, the corpus is partitioned
so that identical windows are always co-located, and each partition gets its own small suffix array:

1. Every window has a content-defined anchor. A window whose anchor occurs once is unique.
2. Every other anchor is assigned a bucket (``home``) from the location of one of its occurrences. Adjacent
   windows usually share a bucket, so they are shuffled as whole passages, which are deduplicated first.
3. The suffix array of a bucket's passages makes identical windows adjacent. Only the earliest is kept.

A skewed bucket is salted into several blocks. The first occurrences within each block then go through
the same steps again, using the full window as the anchor, until no bucket needs salting.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    length,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shopscout.llm.anchors import AnchorRuns, find_anchor_runs
from shopscout.llm.arrays import (
    sliding_uint64_view,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_bounds,
)
from shopscout.llm.batches import (
    Batches,
    TextBuffer,
    binary_column,
    group_offsets,
    flatten_list_column,
    chunk_bounds,
    split_batches,
    to_text_buffer,
    align_batches_to_groups,
)
from shopscout.llm.corpus import staged, text_bytes, text_variant_id
from shopscout.llm.suffix_array import build_suffix_array
from shopscout.operators.joins import get_shuffle_partitions
from shopscout.sources.scratch import materialize

# Small buckets are packed into one suffix array of about this size, which still fits in the CPU cache.
_PACKED_BYTES = 1 << 18

# The document keys identify and order documents; ``base`` is a passage's byte offset within its document.
_DOCUMENT_KEYS = ["rank", "variant"]
_LOCATION_KEYS = [*_DOCUMENT_KEYS, "base"]
_LOCATION_SCHEMA = "rank bigint, variant int, base int"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    output: str = "dedup",
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Deduplicate substrings in ``docs`` (doc_id, text, ...), adding or replacing the struct column ``output``.

    A byte of UTF-8 text is removed if it lies in a window of ``min_bytes`` bytes that also occurs earlier,
    either in a document with a smaller id or in the same document. Matches are found in the original input,
    may overlap and never cross documents. The struct holds the maximal removed ``spans`` (start, end,
    zero-based), the ``kept`` bytes, and those bytes decoded as ``text`` with partial characters dropped.

    Null text is treated as empty, and long texts are not truncated. Null ids sort last. Rows with the same
    id and text count as one document and get the same result; different texts with the same id are ordered
    by hash. No suffix array is much longer than ``block_bytes``.
    """
    if not 0 < 2 * min_bytes <= block_bytes:
        raise ValueError("min_bytes must be positive and at most half of block_bytes")
    rank = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1)).alias("rank")
    sources = docs.select(
        rank,
        text_variant_id().alias("variant"),
        lit(0).alias("base"),
        text_bytes().alias("text"),
    )
    removals = staged(
        docs.sparkSession, lambda: _find_removal_ranges(sources, min_bytes, block_bytes)
    )

    @arrow_udf("spans array<struct<start: int, end: int>>, kept binary, text string")
    def remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
        pairs = zip(texts, removed, strict=True)
        results = [
            _remove_ranges(text.as_py(), spans.as_py()) if spans.is_valid else None
            for text, spans in pairs
        ]
        span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        return pa.array(
            results,
            pa.struct({"spans": span_type, "kept": pa.binary(), "text": pa.string()}),
        )

    # Wrap the input columns in a struct to avoid name collisions with the intermediate columns.
    joined = docs.select(
        struct("*").alias("row"), rank, text_variant_id().alias("variant")
    ).join(removals, _DOCUMENT_KEYS, "left")
    text = text_bytes("row.text")
    has_removals = col("removed").isNotNull()
    deduped = joined.select(
        "row", remove_spans(when(has_removals, text), "removed").alias("cut")
    )
    empty_spans = array().cast("array<struct<start: int, end: int>>")
    unchanged = struct(
        empty_spans.alias("spans"),
        text.alias("kept"),
        text.cast("string").alias("text"),
    )
    return deduped.select(
        col("row").withField(f"`{output}`", coalesce("cut", unchanged)).alias("row")
    ).select("row.*")


def _find_removal_ranges(
    sources: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return the ``removed`` byte ranges of each document with duplicates, sorted but not yet merged."""
    range_dfs = []
    # Cap the distinct windows per bucket so that each salted pass is guaranteed to reduce the window count.
    windows_per_bucket = block_bytes // (2 * window)
    for iteration in count():
        gram_size = max(window // 3, 1) if iteration == 0 else window
        shared_runs = _find_shared_runs(
            sources, window, gram_size, windows_per_bucket, iteration
        )
        passages = materialize(
            _extract_passages(
                sources.join(shared_runs, _LOCATION_KEYS), window, windows_per_bucket
            )
        )
        earliest = passages.groupBy("text").agg(
            F.min(struct(*_LOCATION_KEYS, "home")).alias("first")
        )
        distinct = materialize(earliest.select("first.*", "text"))
        duplicates = passages.drop("text").join(
            distinct.select(*_LOCATION_KEYS), _LOCATION_KEYS, "left_anti"
        )
        block_ranges = materialize(
            _find_block_duplicates(distinct, window, block_bytes)
        )
        range_dfs += [
            df.select(*_LOCATION_KEYS, "end")
            for df in (duplicates, block_ranges.filter(col("text").isNull()))
        ]
        sources = block_ranges.filter(col("text").isNotNull()).select(
            *_LOCATION_KEYS, "text"
        )
        if sources.isEmpty():
            break
    removed = sort_array(collect_list(struct(col("base").alias("start"), "end")))
    return (
        reduce(DataFrame.union, range_dfs)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(removed.alias("removed"))
    )


def _find_shared_runs(
    sources: DataFrame, window: int, gram_size: int, windows_per_bucket: int, seed: int
) -> DataFrame:
    """Return each source's ``runs`` (start, size, home) of windows whose anchor occurs more than once."""

    def find_anchors(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            parts = list(
                find_anchor_runs(to_text_buffer(batch["text"]), window, gram_size)
            )
            if parts:
                runs = AnchorRuns(*map(np.concatenate, zip(*parts, strict=True)))
                values = [
                    *np.int32([runs.start, runs.end - runs.start]),
                    runs.anchor,
                    runs.grams,
                ]
                locations = batch.select(_LOCATION_KEYS).take(runs.text).columns
                yield pa.record_batch(
                    [*locations, *map(pa.array, values)],
                    [*_LOCATION_KEYS, "start", "size", "anchor", "grams"],
                )

    def build_shared_runs() -> DataFrame:
        # Computing the anchors twice is cheaper than materializing them.
        runs = sources.mapInArrow(
            find_anchors,
            f"{_LOCATION_SCHEMA}, start int, size int, anchor bigint, grams bigint",
        )
        segment_id = floor((col("base") + col("start")) / windows_per_bucket)
        bucket_id = shiftleft(xxhash64(*_DOCUMENT_KEYS, lit(seed)), 20).bitwiseXOR(
            segment_id
        )
        anchors = runs.groupBy("anchor").agg(
            F.sum("grams").alias("grams"), F.min(bucket_id).alias("home")
        )
        anchor_buckets = materialize(anchors.filter("grams > 1").drop("grams"))
        sorted_runs = sort_array(collect_list(struct("start", "size", "home")))
        shared_runs = runs.drop("grams").join(anchor_buckets, "anchor")
        return (
            shared_runs.repartition(*_LOCATION_KEYS)
            .groupBy(*_LOCATION_KEYS)
            .agg(sorted_runs.alias("runs"))
        )

    return staged(sources.sparkSession, build_shared_runs)


def _extract_passages(
    sources_with_runs: DataFrame, window: int, max_windows: int
) -> DataFrame:
    """Merge adjacent runs of a bucket into passages of at most ``max_windows`` windows and extract their bytes."""

    def build_passages(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            texts, (runs, offsets) = to_text_buffer(batch["text"]), flatten_list_column(
                batch["runs"]
            )
            source = offsets_to_segment_ids(offsets)
            start, size, bucket = (
                runs.field(name).to_numpy() for name in ("start", "size", "home")
            )
            start = start + texts.offsets[source]
            # Duplicate rows produce duplicate runs, so runs may overlap.
            max_end = np.maximum.accumulate(start + size)
            is_boundary = (
                (start[1:] > max_end[:-1])
                | (bucket[1:] != bucket[:-1])
                | (source[1:] != source[:-1])
            )
            first_runs = np.flatnonzero(np.append(True, is_boundary))
            merged_ends = max_end[np.append(first_runs[1:], len(start)) - 1]
            n_passages = -((start[first_runs] - merged_ends) // max_windows)
            run_idx = first_runs.repeat(n_passages)
            passage_starts = start[run_idx] + max_windows * concat_ranges(
                np.zeros_like(n_passages), n_passages
            )
            passage_ends = (
                np.minimum(passage_starts + max_windows, merged_ends.repeat(n_passages))
                + window
                - 1
            )
            for low, high in chunk_bounds(
                sizes_to_offsets(passage_ends - passage_starts)
            ):
                chunk = slice(low, high)
                rows = _to_document_ranges(
                    batch,
                    texts.offsets,
                    source[run_idx[chunk]],
                    passage_starts[chunk],
                    passage_ends[chunk],
                )
                rows = rows.append_column("home", pa.array(bucket[run_idx[chunk]]))
                yield rows.append_column(
                    "text",
                    binary_column(
                        texts.data, passage_starts[chunk], passage_ends[chunk]
                    ),
                )

    return sources_with_runs.mapInArrow(
        build_passages, f"{_LOCATION_SCHEMA}, end int, home bigint, text binary"
    )


def _to_document_ranges(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Convert byte ranges in a batch's text buffer to document keys and document-relative ``base`` and ``end``."""
    shift = batch["base"].to_numpy()[rows] - offsets[rows]
    bounds = [
        pa.array((positions + shift).astype(np.int32)) for positions in (starts, ends)
    ]
    return pa.record_batch(
        [*batch.select(_DOCUMENT_KEYS).take(rows).columns, *bounds],
        [*_LOCATION_KEYS, "end"],
    )


def _find_block_duplicates(
    passages: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return ranges duplicated within a block (null ``text``) and possible cross-block duplicates (with ``text``)."""
    block_counts = passages.groupBy("home").agg(
        ceil(F.sum(length("text")) / block_bytes).alias("blocks")
    )
    skewed_buckets = materialize(block_counts.filter("blocks > 1"))
    block = coalesce(pmod(xxhash64(*_LOCATION_KEYS), "blocks"), lit(-1))
    salted = passages.join(skewed_buckets, "home", "left").select(
        *passages.columns, block.alias("block")
    )

    def find_duplicates(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, ["home", "block"]):
            bounds = group_offsets(batch, ["home", "block"])
            for start, end in chunk_bounds(
                to_text_buffer(batch["text"]).offsets[bounds], _PACKED_BYTES
            ):
                pack = batch.slice(bounds[start], bounds[end] - bounds[start])
                yield from _find_pack_duplicates(
                    pack.sort_by([(name, "ascending") for name in _LOCATION_KEYS]),
                    window,
                )

    partitioned = salted.repartition(
        get_shuffle_partitions(passages.sparkSession), "home", "block"
    )
    schema = f"{_LOCATION_SCHEMA}, end int, text binary"
    return partitioned.sortWithinPartitions("home", "block").mapInArrow(
        find_duplicates, schema
    )


def _find_pack_duplicates(pack: pa.RecordBatch, window: int) -> Batches:
    """Find duplicate windows. Passages must be in corpus order, so that earlier windows have smaller positions."""
    data, offsets = to_text_buffer(pack["text"])
    window_counts = np.diff(offsets) - window + 1
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], window_counts)] = True
    is_candidate = _may_repeat(TextBuffer(data, offsets), window)
    positions = concat_ranges(
        offsets[:-1][is_candidate], np.diff(offsets)[is_candidate]
    )
    order = positions[build_suffix_array(data[positions])]
    order = order[is_window_start[order]]
    is_first = is_window_start.copy()
    is_first[order] = False
    is_first[
        np.minimum.reduceat(
            order, np.flatnonzero(~_equals_previous(data, order, window))
        )
    ] = True

    is_salted = pack["block"].to_numpy() >= 0
    salted_windows = concat_ranges(offsets[:-1][is_salted], window_counts[is_salted])
    duplicates = np.flatnonzero(is_window_start & ~is_first)
    first_in_block = salted_windows[is_first[salted_windows]]
    for windows, needs_recheck in ((duplicates, False), (first_in_block, True)):
        rows = np.searchsorted(offsets, windows, "right") - 1
        run_starts, run_ends = run_bounds(windows - np.arange(len(windows)) + rows)
        starts = windows[run_starts]
        ends = windows[run_ends - 1] + window
        text = (
            binary_column(data, starts, ends)
            if needs_recheck
            else pa.nulls(len(starts), pa.binary())
        )
        yield _to_document_ranges(
            pack, offsets, rows[run_starts], starts, ends
        ).append_column("text", text)


def _may_repeat(passages: TextBuffer, window: int) -> np.ndarray:
    """Flag passages that share an anchor of nearly a full window. The rest only matched on a shorter phrase."""
    parts = find_anchor_runs(passages, window, window - window // 6)
    runs = AnchorRuns(*map(np.concatenate, zip(*parts, strict=True)))
    _, anchor_ids = np.unique(runs.anchor, return_inverse=True)
    is_shared = np.bincount(anchor_ids, runs.grams)[anchor_ids] > 1
    return np.bincount(runs.text[is_shared], minlength=len(passages.offsets) - 1) > 0


def _equals_previous(data: np.ndarray, order: np.ndarray, window: int) -> np.ndarray:
    """Return whether each suffix in ``order`` shares its first ``window`` bytes with the previous suffix."""
    step = 8 if window >= 8 else 1
    values = sliding_uint64_view(data).copy() if step == 8 else data
    matches = np.arange(1, len(order))
    current, previous = order[1:], order[:-1]
    for offset in (window - step, *range(0, window - step, step)):
        is_match = values[offset:][current] == values[offset:][previous]
        if not is_match.all():
            matches = matches[is_match]
            current = current[is_match]
            previous = previous[is_match]
    is_equal = np.zeros(len(order), bool)
    is_equal[matches] = True
    return is_equal


def _remove_ranges(text: bytes, ranges: list[dict[str, int]]) -> dict[str, object]:
    spans: list[dict[str, int]] = []
    for span in ranges:
        if spans and span["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append(span)
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    parts = [text[start:end] for start, end in zip(starts, ends, strict=True)]
    return {
        "spans": spans,
        "kept": b"".join(parts),
        "text": "".join(p.decode(errors="ignore") for p in parts),
    }
