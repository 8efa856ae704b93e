"""Text analysis of shop names, tags and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, desc, explode, lit

from shopscout.functions.text import coarse_ngrams, fine_ngrams, fingerprint, split_tags
from shopscout.operators.analysis import infer_categories, name_terms, query_terms
from shopscout.operators.candidates import Candidates, unfiltered_searches
from shopscout.operators.documents import (
    explode_category_tags,
    get_indexed_shops,
    is_searchable,
)
from shopscout.operators.facets import FACETS_PER_SEARCH
from shopscout.operators.hits import text_hits
from shopscout.operators.joins import repartition_for_compute, join_aggregated
from shopscout.operators.lexicon import Lexicon
from shopscout.operators.ranking import top_k
from shopscout.operators.requests import get_distinct_keywords
from shopscout.operators.word_lattice import FunctionWords, segment_with_viterbi
from shopscout.plans.search import open_index, get_postings_table, read_lexicon
from shopscout.sources.outputs import Outputs
from shopscout.sources.scratch import materialize
from shopscout.sources.tables import read_catalog, read_table


def name_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an inverted index of shop names, mapping each term and synonym to its shops and term frequencies.

    Writes ``name_postings``, sorted by term within each file to enable data skipping on lookups.
    ``search_index_build`` can reuse this table.
    """
    postings = name_terms(
        get_indexed_shops(read_catalog(spark, data_dir), "name"),
        read_lexicon(spark, data_dir),
    )
    return (
        get_postings_table(Outputs(spark, out_dir))
        .replace(postings.sortWithinPartitions("term"))
        .read()
    )


def term_statistics(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Compute the per-term corpus statistics used to score names.

    Shops of disabled sellers are included so that disabling a seller does not change any scores.
    """
    index = open_index(spark, data_dir, read_catalog(spark, data_dir), index_dir)
    return index.lexicon.spell_out(index.vocabulary).select(
        "term",
        "df",
        "total_tf",
        lit(index.corpus.n_docs).cast("bigint").alias("n_docs"),
        lit(index.corpus.avg_len).cast("double").alias("avg_len"),
        index.corpus.idf().alias("idf"),
    )


def keyword_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the query terms for each logged keyword.

    Han text is segmented by longest lexicon match, and synonyms are expanded. Useful for debugging search results.
    """
    return query_terms(
        _read_logged_keywords(spark, data_dir), read_lexicon(spark, data_dir)
    )


def keyword_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories inferred from each logged keyword, with the matching terms.

    Intent queries such as "hungry" match no shop name, so labelled words map them to a category.
    """
    return infer_categories(
        _read_logged_keywords(spark, data_dir), read_lexicon(spark, data_dir)
    )


def name_match_scores(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Rank the top ten shop names for each logged keyword by text relevance alone.

    Filters, distance and reviews are ignored, which isolates the effect of a lexicon change.
    """
    index = open_index(spark, data_dir, read_catalog(spark, data_dir), index_dir)
    searches = unfiltered_searches(_read_logged_keywords(spark, data_dir))
    hits = text_hits(Candidates.find(index, searches))
    return hits.join(searches, "search_id").select(
        "keyword", "pos", "shop_id", "text_score"
    )


def name_ngram_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise shop names into n-grams without a lexicon: fine-grained for indexing, coarse-grained for querying.

    Character bigrams match out-of-vocabulary brands at the cost of lower precision.
    """
    name = col("name")
    tokens_by_mode = create_map(
        lit("fine"), fine_ngrams(name), lit("coarse"), coarse_ngrams(name)
    )
    return (
        repartition_for_compute(read_table(spark, data_dir, "shops"), "id")
        .select(
            col("id").alias("shop_id"), explode(tokens_by_mode).alias("mode", "tokens")
        )
        .select("shop_id", "mode", explode("tokens").alias("token"))
        .groupBy("shop_id", "mode", "token")
        .agg(count("*").cast("int").alias("tf"))
    )


def name_segmentation_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment every shop name and keyword into its most probable word sequence.

    ``text_id`` is the shop id, or the id of the first request that used the keyword.
    """
    names = read_table(spark, data_dir, "shops").select(
        lit("shop").alias("source"),
        col("id").alias("text_id"),
        col("name").alias("text"),
    )
    keywords = (
        read_table(spark, data_dir, "shop_requests")
        .filter(col("keyword").isNotNull())
        .groupBy(col("keyword").alias("text"))
        .agg(F.min("request_id").alias("text_id"))
        .withColumn("source", lit("keyword"))
    )
    return _segment_distinct_texts(
        names.unionByName(keywords), read_lexicon(spark, data_dir), FunctionWords()
    )


def phrase_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment every free-text search phrase into its most probable word sequence.

    Numerals, measure words and stop words come from ``word_classes``. Dropping a phrase's stop words and
    quantities leaves its search terms.
    """
    phrases = read_table(spark, data_dir, "search_phrases").withColumnRenamed(
        "phrase", "text"
    )
    function_words = FunctionWords.listed_in(
        read_table(spark, data_dir, "word_classes")
    )
    return _segment_distinct_texts(
        phrases, read_lexicon(spark, data_dir), function_words
    )


def tag_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an inverted index of shop tags, mapping each tag to its shops and document frequency.

    Writes ``tag_postings``, sorted by tag within each file to enable data skipping on lookups.
    ``search_index_build`` can reuse this table.
    """
    shops = get_indexed_shops(read_catalog(spark, data_dir), "tags")
    occurrences = shops.select(
        explode(split_tags(col("tags"))).alias("tag"), col("id").alias("shop_id")
    )
    tag_counts = materialize(
        occurrences.groupBy("tag", "shop_id").agg(count("*").cast("int").alias("tf"))
    )
    postings = join_aggregated(
        tag_counts, tag_counts.groupBy("tag").agg(count("*").alias("df")), "tag"
    )
    return (
        Outputs(spark, out_dir)
        .table("tag_postings")
        .replace(postings.sortWithinPartitions("tag"))
        .read()
    )


def tag_facets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's ten most frequent tags, as precomputed facets for searches matching the whole category.

    Approximate counts would suffice, but with map-side aggregation exact counts cost no more than a sketch,
    so the results are exact.
    """
    catalog = read_catalog(spark, data_dir)
    tag_counts = (
        explode_category_tags(catalog)
        .groupBy("category_id", "tag")
        .agg(count("*").alias("num"))
    )
    sizes = (
        get_indexed_shops(catalog)
        .filter(is_searchable())
        .groupBy("category_id")
        .agg(count("*").alias("shop_count"))
    )
    top_tags = top_k(
        tag_counts, ["category_id"], [desc("num"), "tag"], FACETS_PER_SEARCH
    )
    return top_tags.join(sizes, "category_id").select(
        "category_id", "pos", "tag", "num", "shop_count"
    )


def _segment_distinct_texts(
    texts: DataFrame, lexicon: Lexicon, function_words: FunctionWords
) -> DataFrame:
    keyed = texts.withColumn("key", fingerprint("text"))
    tokens = materialize(
        segment_with_viterbi(
            keyed.select("key", "text").distinct(), lexicon, function_words
        )
    )
    return keyed.drop("text").join(tokens, "key").drop("key")


def _read_logged_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_keywords(read_table(spark, data_dir, "shop_requests"))
