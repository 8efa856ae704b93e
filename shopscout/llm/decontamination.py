"""Benchmark decontamination as a prefix-filtered containment join.

Each window of a benchmark item is a set of word shingles. A document span that meets the containment
threshold must contain one of the window's rarest shingles, its *prefix*; for full containment that is a
single shingle. Documents are joined with the prefixes only. Each match determines the window's alignment,
length and position filters prune out-of-bounds candidates, and the rest are verified word by word.

Documents are scanned twice, to count shingles and to probe, and never shuffled. A Bloom filter of bounded
size drops nearly all non-matching shingles before the join, so the benchmark itself may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from shopscout.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, concat_ranges
from shopscout.llm.batches import Batches, list_column, split_batches, to_text_buffer
from shopscout.llm.bloom import build_bloom_filter, find_candidate_indices
from shopscout.llm.corpus import staged, text_bytes, select_text_columns
from shopscout.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    hash_ngrams,
    hash_shingles,
    split_words,
)
from shopscout.sources.scratch import materialize

_PROBES_PER_BATCH = 20_000
_PROBE_SCHEMA = "doc_id bigint, variant int, n_words bigint, shingle bigint, at bigint, context array<binary>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Find the spans in each row of ``docs`` (doc_id, text) that match windows of ``benchmark`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if shorter. It matches a span of equal
    length that has at least the fraction ``containment`` of its shingles at the same positions.

    Returns ``doc_id``, ``variant`` (see ``corpus.text_variant_id``), ``n_words``, ``n_hit`` (words covered by a
    match), ``spans`` (merged matches, as zero-based word offsets) and the sorted ``item_ids``. Null or empty
    texts have no words, and such items have no windows. Long texts are not truncated. An item with a null
    id still matches but is omitted from ``item_ids``. Null ids and duplicate rows in ``docs`` are preserved,
    duplicate items count once, and other columns are ignored.
    """
    if not 0 < shingle_words <= window_words or not 0 < containment <= 1:
        raise ValueError(
            "a shingle must fit into a window, and containment must be above 0 and at most 1"
        )
    texts = select_text_columns(docs)

    def build() -> DataFrame:
        item_windows = materialize(
            _build_benchmark_windows(benchmark, window_words, shingle_words)
        )
        windows = item_windows.select("words", "shingles").distinct()
        widths_df = item_windows.select(
            least(size("words"), lit(shingle_words))
        ).distinct()
        widths = sorted(width for (width,) in widths_df.collect())
        prefixes = materialize(
            _select_prefix_shingles(texts, materialize(windows), widths, containment)
        )
        probes = materialize(
            _build_probes(
                texts,
                build_bloom_filter(prefixes.select("shingle")),
                widths,
                window_words,
            )
        )
        matches = materialize(
            _verify_matches(
                probes.join(prefixes, "shingle"), window_words, shingle_words
            )
        )
        return _summarise(probes.filter(col("shingle").isNull()), matches, item_windows)

    return staged(docs.sparkSession, build)


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return ``item_id``, ``words`` and ``shingles`` for each distinct sliding window of each item."""

    def extract_windows(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = split_words(to_text_buffer(batch["text"]), LETTERS_AND_DIGITS)
            hashes, hash_offsets = hash_shingles(words, shingle_words)
            lengths = np.diff(words.offsets)
            offsets = sizes_to_offsets(
                np.maximum(lengths - window_words + 1, lengths > 0)
            )
            item_indices = offsets_to_segment_ids(offsets)
            starts = np.arange(len(item_indices)) - offsets[item_indices]
            sizes = np.minimum(lengths, window_words)[item_indices]
            shingle_counts = np.maximum(sizes - shingle_words + 1, 1)
            window_hashes = hashes[
                concat_ranges(hash_offsets[item_indices] + starts, shingle_counts)
            ].view(np.int64)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_indices),
                    "words": _word_lists(
                        words.column(), words.offsets[item_indices] + starts, sizes
                    ),
                    "shingles": list_column(
                        window_hashes, sizes_to_offsets(shingle_counts)
                    ),
                }
            )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", text_bytes().alias("text"))
    return items.mapInArrow(
        extract_windows,
        f"item_id {id_type}, words array<binary>, shingles array<bigint>",
    ).distinct()


def _select_prefix_shingles(
    texts: DataFrame, windows: DataFrame, widths: Sequence[int], containment: float
) -> DataFrame:
    """Select each window's prefix: its rarest shingles in the corpus, at least one of which is in any match."""
    postings = windows.select(
        "words", posexplode("shingles").alias("offset", "shingle")
    )
    bloom = build_bloom_filter(postings.select("shingle"))

    def count_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = split_words(to_text_buffer(batch["text"]), LETTERS_AND_DIGITS)
            for _, hashes in _filter_shingles(words, bloom.value, widths):
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["shingle", "count"]
                )

    # Count the benchmark windows too, so prefixes spread over different shingles when none occur in the corpus.
    corpus_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, count bigint"
    )
    combined_counts = corpus_counts.union(postings.select("shingle", lit(1)))
    frequencies = materialize(
        combined_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle", "offset")))
    ranked_shingles = (
        postings.join(frequencies, "shingle")
        .groupBy("words")
        .agg(rarest_first.alias("ordered"))
    )
    min_overlap = greatest(ceil(size("ordered") * containment - 1e-9), lit(1)).cast(
        "int"
    )
    prefix = F.slice("ordered", 1, size("ordered") - min_overlap + 1)
    return ranked_shingles.select(
        "words", min_overlap.alias("needed"), inline(prefix)
    ).drop("count")


def _filter_shingles(
    words: Words, bloom: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and hashes of shingles that pass the Bloom filter, in bounded batches."""
    word_hashes = words.hashes()
    for width in widths:
        hashes = hash_ngrams(word_hashes, width).view(np.int64)
        starts = find_candidate_indices(bloom, hashes)
        starts = starts[
            starts + width
            <= words.offsets[np.searchsorted(words.offsets, starts, "right")]
        ]
        for offset in range(0, len(starts), _PROBES_PER_BATCH):
            batch_starts = starts[offset : offset + _PROBES_PER_BATCH]
            yield batch_starts, hashes[batch_starts]


def _build_probes(
    texts: DataFrame, bloom: Broadcast, widths: Sequence[int], window_words: int
) -> DataFrame:
    """Emit one row with a null shingle per document, plus one row per candidate prefix shingle.

    ``at`` is the shingle's starting word offset in the document, and ``context`` holds all words fewer
    than ``window_words`` positions from that offset.
    """

    def probe_prefixes(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = split_words(to_text_buffer(batch["text"]), LETTERS_AND_DIGITS)
            word_counts = batch.select(["doc_id", "variant"]).append_column(
                "n_words", pa.array(np.diff(words.offsets))
            )
            nulls = pa.nulls(len(batch), pa.int64())
            yield _append_probe_columns(
                word_counts, nulls, nulls, pa.nulls(len(batch), pa.list_(pa.binary()))
            )
            for starts, hashes in _filter_shingles(words, bloom.value, widths):
                doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
                context_starts = np.maximum(
                    starts - window_words + 1, words.offsets[doc_indices]
                )
                sizes = (
                    np.minimum(starts + window_words, words.offsets[doc_indices + 1])
                    - context_starts
                )
                positions = pa.array(starts - words.offsets[doc_indices])
                context = _word_lists(words.column(), context_starts, sizes)
                yield _append_probe_columns(
                    word_counts.take(doc_indices), pa.array(hashes), positions, context
                )

    return texts.mapInArrow(probe_prefixes, _PROBE_SCHEMA)


def _append_probe_columns(
    batch: pa.RecordBatch, shingles: pa.Array, positions: pa.Array, context: pa.Array
) -> pa.RecordBatch:
    return (
        batch.append_column("shingle", shingles)
        .append_column("at", positions)
        .append_column("context", context)
    )


def _word_lists(words: pa.Array, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return list_column(
        words.take(concat_ranges(starts, sizes)).cast(pa.binary()),
        sizes_to_offsets(sizes),
    )


def _verify_matches(
    candidates: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the probe-prefix candidates that meet the containment threshold, with their ``start`` and ``end``."""
    length = size("words")
    start = col("at") - col("offset")
    in_bounds = (
        (length <= col("n_words")) & (start >= 0) & (start + length <= col("n_words"))
    )
    start_in_context = (
        least("at", lit(window_words - 1)).cast("int") - col("offset") + 1
    )
    aligned_df = candidates.filter(in_bounds).withColumn(
        "seen", when(in_bounds, F.slice("context", start_in_context, length))
    )
    positions = sequence(lit(1), greatest(length - shingle_words + 1, lit(1)))
    overlap = F.filter(
        positions,
        lambda pos: F.slice("seen", pos, shingle_words)
        == F.slice("words", pos, shingle_words),
    )
    matches = aligned_df.filter(
        (col("seen") == col("words")) | (size(overlap) >= col("needed"))
    )
    return matches.select(
        "doc_id",
        "variant",
        "words",
        start.alias("start"),
        (start + length).alias("end"),
    )


def _summarise(
    word_counts: DataFrame, matches: DataFrame, item_windows: DataFrame
) -> DataFrame:
    doc_keys = ["doc_id", "variant"]
    window_spec = Window.partitionBy(*doc_keys).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest_spans = matches.groupBy(*doc_keys, "start").agg(F.max("end").alias("end"))
    flagged_spans = longest_spans.withColumn(
        "opens", when(coalesce(prev_max_end < col("start"), lit(True)), col("start"))
    )
    grouped_spans = flagged_spans.withColumn("start", F.max("opens").over(window_spec))
    merged_spans = grouped_spans.groupBy(*doc_keys, "start").agg(
        F.max("end").alias("end")
    )
    matched_items = (
        matches.select(*doc_keys, "words")
        .join(item_windows, "words")
        .select(*doc_keys, "item_id")
    )

    # Union and aggregate instead of joining so that null ids group together; ``copies`` restores duplicate rows.
    combined_df = (
        word_counts.select(*doc_keys, "n_words")
        .unionByName(merged_spans, True)
        .unionByName(matched_items, True)
    )
    summary = combined_df.groupBy(*doc_keys).agg(
        count("n_words").alias("copies"),
        F.max("n_words").alias("n_words"),
        coalesce(F.sum(col("end") - col("start")), lit(0)).alias("n_hit"),
        sort_array(
            collect_list(when(col("start").isNotNull(), struct("start", "end")))
        ).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return summary.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )
