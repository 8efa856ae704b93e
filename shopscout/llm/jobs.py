"""Jobs that run the corpus operators with production settings on full tables in a data directory.

Each job returns one narrow row per input row. Use the underlying operator for the texts, spans and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from shopscout.llm import byte_bpe, fixity, nearest, token_store, url_filter
from shopscout.llm.corpus import read_corpus_table
from shopscout.llm.decontamination import find_contamination
from shopscout.llm.jaccard_join import find_similarity_components
from shopscout.llm.quality import fit_quality_model, quality_score
from shopscout.llm.substring_dedup import remove_repeated_substrings
from shopscout.llm.toxicity import fit_toxicity_model, predict_toxicity
from shopscout.llm.url_filter import ALLOW, BLOCK, SiteRule
from shopscout.session import run_concurrently
from shopscout.sources.scratch import new_scratch_path

# Minimum score for a document to be classified as good (quality) or toxic (toxicity).
SCORE_THRESHOLD = 0.3

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("pass the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a compression-based quality score per document, holding out 20% of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, _training_labels(spark, data_dir, "quality", held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", _predicted_label())


def warc_fixity_audit(
    spark: SparkSession, primary_dir: str, replica_dir: str
) -> DataFrame:
    """Build Merkle trees for two directories of WARC files and return the records that differ."""
    trees = run_concurrently(
        spark,
        lambda: fixity.build_merkle_tree(spark, primary_dir, new_scratch_path(spark)),
        lambda: fixity.build_merkle_tree(spark, replica_dir, new_scratch_path(spark)),
    )
    return fixity.audit_replica(*trees)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarize each document's remaining text."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("dedup.kept")).alias("n_removed"),
        size("dedup.spans").cast("bigint").alias("n_spans"),
        sha2("dedup.kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest.search(
        nearest.build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return find_similarity_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, using URLs matched by site rules as labels to mine token rules for the rest."""
    pages = read_corpus_table(spark, data_dir, "pages")
    token_rules = url_filter.mine_token_rules(
        url_filter.apply_site_rules(pages, SITE_RULES)
    )
    return url_filter.filter_urls(pages, SITE_RULES, token_rules).withColumn(
        "tokens", array_join("tokens", " ")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return byte_bpe.round_trip(docs, tokenizer_path(RANK_FILE, tokenizer_dir)).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to a compressed store, read them back and return counts and checksums."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store_path = store_dir or new_scratch_path(spark)
    token_store.write_token_store(
        docs,
        store_path,
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
        by_word=True,
    )
    return token_store.read_tokens(
        token_store.read_index(spark, store_path), store_path, packed=True
    ).select(
        "doc_id",
        "start",
        (length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a toxicity score and toxic span count per document, holding out 25% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, _training_labels(spark, data_dir, "toxic", held_out)
    )
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), predict_toxicity(model).alias("found")
    )
    scored = predictions.select("doc_id", "held_out", "found.*")
    return scored.withColumns(
        {"predicted": _predicted_label(), "n_spans": size("spans")}
    ).drop("spans")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _predicted_label() -> Column:
    return (col("score") >= SCORE_THRESHOLD).cast("int")
