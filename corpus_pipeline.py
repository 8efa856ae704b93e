"""Turn raw documents into token IDs: filter by quality, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output and the data directory, which also contains
``labels`` and ``benchmark``. All stages but the last preserve the input columns. Null text is treated as
empty, long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    min_by,
    sha2,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from shopscout.cli import main
from shopscout.llm.bloom import build_bloom_filter, might_contain
from shopscout.llm.byte_bpe import round_trip
from shopscout.llm.corpus import read_corpus_table, text_variant_id
from shopscout.llm.decontamination import find_contamination
from shopscout.llm.jaccard_join import find_similarity_components
from shopscout.llm.jobs import RANK_FILE, SCORE_THRESHOLD, tokenizer_path
from shopscout.llm.quality import fit_quality_model, quality_score
from shopscout.llm.substring_dedup import remove_repeated_substrings
from shopscout.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the compression classifier. Empty text is scored as the fraction of positive labels."""
    labels = read_corpus_table(spark, sf_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return docs.filter(
        quality_score(fit_quality_model(docs, labels)) >= SCORE_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    If several rows share that ID, the first in sort order is kept. Rows with a null ID cannot be
    clustered, so only their exact duplicates are removed.
    """
    components = find_similarity_components(docs, shingle_words=5, threshold=0.8)
    counts = components.groupBy("doc_id", "component_id").count()
    duplicates = materialize(
        counts.filter((F.col("doc_id") != F.col("component_id")) | (F.col("count") > 1))
    )
    # Most documents have no duplicates and can skip the shuffle.
    id_hash = xxhash64(F.col("doc_id").cast("bigint"))
    is_candidate = might_contain(
        build_bloom_filter(duplicates.select(id_hash)), id_hash
    )
    rows = docs.filter(is_candidate).select(struct("*").alias("row"))
    same_id = F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
    deduped = rows.join(duplicates, same_id, "left_anti")
    repeated_ids = duplicates.filter("doc_id <=> component_id")
    if not repeated_ids.isEmpty():
        keys = [
            F.col("row.doc_id"),
            when(F.col("row.doc_id").isNull(), F.col("row.text")),
        ]
        first = min_by("row", to_json("row")).alias("row")
        deduped = deduped.union(
            rows.join(repeated_ids, same_id, "left_semi")
            .groupBy(*keys)
            .agg(first)
            .select("row")
        )
    return docs.filter(~is_candidate).union(deduped.select("row.*"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 100-byte substrings, update ``n_chars``, and drop documents that become empty."""
    output_col = "_" * max(map(len, docs.columns)) + "dedup"
    result = F.col(output_col)
    has_spans = size(result["spans"]) > 0
    changes = {"text": result["text"], "n_chars": length(result["text"])}
    updates = {
        col: when(has_spans, changes[col]).otherwise(F.col(col))
        for col in changes
        if col in docs.columns
    }
    deduplicated = remove_repeated_substrings(docs, min_bytes=100, output=output_col)
    return (
        deduplicated.filter(~has_spans | (result["text"] != ""))
        .withColumns(updates)
        .drop(output_col)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    matches = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    contaminated = materialize(matches.filter("n_hit > 0").select("doc_id", "variant"))
    rows = docs.select(struct("*").alias("row"), text_variant_id().alias("own_variant"))
    join_condition = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("own_variant") == F.col("variant")
    )
    return rows.join(contaminated, join_condition, "left_anti").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's byte-level BPE token IDs and a SHA-256 digest of the decoded text."""
    return round_trip(docs, tokenizer_path(RANK_FILE)).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run}, program="corpus_pipeline")
