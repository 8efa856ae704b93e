"""Building, storing and incrementally updating the index tables for relevance search."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from shopscout.functions.scoring import (
    inverse_document_frequency,
    review_boost,
    term_saturation,
)
from shopscout.functions.text import distinct_tags
from shopscout.operators.analysis import name_senses
from shopscout.operators.documents import get_indexed_shops, is_searchable
from shopscout.operators.lexicon import Lexicon, han_lengths
from shopscout.operators.lookups import filter_by_keys
from shopscout.session import run_concurrently
from shopscout.sources.files import join_path
from shopscout.sources.outputs import StoredTable, VersionedFolder
from shopscout.sources.scratch import materialize
from shopscout.sources.tables import Catalog

# Document fields besides name and category, used for filtering and ranking.
DETAIL_COLUMNS = ("tags", "latitude", "longitude", "price_per_man", "reviews")


class CorpusStats(NamedTuple):
    """The total document count, the count of documents whose name has tokens, and their mean token count."""

    size: int
    n_docs: int
    avg_len: float | None

    @classmethod
    def of(cls, documents: DataFrame) -> CorpusStats:
        """Compute the statistics from the documents of an index."""
        return cls(*documents.agg(count("*"), count("doc_len"), avg("doc_len")).first())

    def idf(self) -> Column:
        """Return the BM25 inverse document frequency for the ``df`` column."""
        return inverse_document_frequency(col("df"), lit(self.n_docs))

    def saturation(self, tf: Column) -> Column:
        """Return the BM25 term frequency saturation for ``tf`` and the ``doc_len`` column."""
        return term_saturation(tf, col("doc_len"), lit(self.avg_len))


@dataclass(frozen=True)
class SearchIndex:
    """A search index over the shop catalogue.

    ``documents`` has one row per indexed shop, with its filter and scoring fields and the ``senses`` of its name
    with their term frequencies. ``vocabulary`` has each sense's document frequency ``df`` and its ``total_tf``.
    """

    lexicon: Lexicon
    documents: DataFrame
    vocabulary: DataFrame
    corpus: CorpusStats

    @classmethod
    def build(
        cls,
        catalog: Catalog,
        lexicon: Lexicon,
        name_postings: DataFrame | None = None,
        tag_postings: DataFrame | None = None,
        details: Sequence[str] = DETAIL_COLUMNS,
    ) -> SearchIndex:
        """Index all shops whose seller and category exist. Precomputed postings, if given, replace text analysis.

        Documents include only the given ``details``. An index built without tags cannot serve tag filters.
        """
        documents = _build_documents(
            catalog, lexicon, name_postings, tag_postings, details
        )
        vocabulary, corpus = run_concurrently(
            documents.sparkSession,
            lambda: materialize(
                _sum_frequencies(_get_signed_frequencies(documents, 1))
            ),
            lambda: CorpusStats.of(documents),
        )
        return cls(lexicon, documents, vocabulary, corpus)

    def searchable(self) -> SearchIndex:
        """Filter out the shops of disabled sellers. They still count towards the statistics."""
        return replace(self, documents=self.documents.filter("searchable"))


class StoredIndex:
    """A persisted search index. Each build creates a new version, and updates are merged into the latest one."""

    def __init__(self, spark: SparkSession, path: str):
        self.words = StoredTable(spark, join_path(path, "words"))
        self.documents = StoredTable(
            spark, join_path(path, "documents"), ["shop_id"], cluster_by=["shop_id"]
        )
        self.vocabulary = StoredTable(
            spark, join_path(path, "vocabulary"), ["sense"], cluster_by=["sense"]
        )

    @classmethod
    def open(cls, folder: VersionedFolder) -> StoredIndex:
        """Open the latest version of the index in the folder."""
        return cls(folder.spark, folder.latest())

    @classmethod
    def create(cls, folder: VersionedFolder, index: SearchIndex) -> StoredIndex:
        """Write all tables of an index and publish them as one version."""

        def write_tables(path: str) -> None:
            stored_index = cls(folder.spark, path)
            run_concurrently(
                folder.spark,
                lambda: stored_index.words.replace(index.lexicon.words),
                lambda: stored_index.documents.replace(index.documents),
                lambda: stored_index.vocabulary.replace(index.vocabulary),
            )

        return cls(folder.spark, folder.publish(write_tables))

    @cached_property
    def lexicon(self) -> Lexicon:
        """The lexicon that the index was built with."""
        words = self.words.read()
        return Lexicon(words, han_lengths(words))

    def read(self) -> SearchIndex:
        """Read the index as of the last batch committed to both the documents and vocabulary tables."""
        last_batch = self.vocabulary.folder.versions()[-1].batch
        incomplete_batch = None if self.documents.holds(last_batch) else last_batch
        documents = self.documents.read(before=incomplete_batch)
        vocabulary = self.vocabulary.read(before=incomplete_batch)
        lexicon, corpus = run_concurrently(
            documents.sparkSession,
            lambda: self.lexicon,
            lambda: CorpusStats.of(documents),
        )
        return SearchIndex(lexicon, documents, vocabulary, corpus)

    def update(
        self, affected_catalog: Catalog, changed_ids: DataFrame, batch_id: str
    ) -> None:
        """Replace the documents for ``changed_ids`` with the shops in ``affected_catalog`` and apply frequency deltas."""
        changed_ids = changed_ids.toDF("shop_id")
        new_docs = _build_documents(affected_catalog, self.lexicon)
        old_docs = filter_by_keys(self.documents.read(before=batch_id), changed_ids)
        deltas = materialize(
            _sum_frequencies(
                _get_signed_frequencies(new_docs, 1).union(
                    _get_signed_frequencies(old_docs, -1)
                )
            ).filter("df != 0 OR total_tf != 0")
        )
        old_frequencies = filter_by_keys(
            self.vocabulary.read(before=batch_id), deltas.select("sense")
        )
        self.vocabulary.merge(
            _sum_frequencies(old_frequencies.unionByName(deltas)).filter("df > 0"),
            deltas,
            batch_id,
        )
        self.documents.merge(new_docs, changed_ids, batch_id)


def _build_documents(
    catalog: Catalog,
    lexicon: Lexicon,
    name_postings: DataFrame | None = None,
    tag_postings: DataFrame | None = None,
    details: Sequence[str] = DETAIL_COLUMNS,
) -> DataFrame:
    shops = get_indexed_shops(
        catalog, "tags", "latitude", "longitude", "remark_score", "price_per_man"
    )
    senses = (
        name_senses(catalog.shops, lexicon)
        if name_postings is None
        else lexicon.condense(name_postings)
    )
    senses_by_shop = senses.groupBy("shop_id", "doc_len").agg(
        sort_array(collect_list(struct("sense", "tf"))).alias("senses")
    )
    # Force a sort-merge join: Spark underestimates the size of the analysed names and must not broadcast them.
    documents = shops.withColumnRenamed("id", "shop_id").join(
        senses_by_shop.hint("merge"), "shop_id", "left"
    )
    tags = distinct_tags(col("tags"))
    if tag_postings is not None:
        tags_by_shop = tag_postings.groupBy("shop_id").agg(
            sort_array(collect_list("tag")).alias("posted")
        )
        documents = documents.join(tags_by_shop, "shop_id", "left")
        tags = coalesce("posted", array())

    return materialize(
        documents.select(
            "shop_id",
            "doc_len",
            "senses",
            "category_id",
            tags.alias("tags"),
            col("latitude").cast("double"),
            col("longitude").cast("double"),
            "price_per_man",
            review_boost(col("remark_score"), col("seller_remark_score")).alias(
                "reviews"
            ),
            is_searchable().alias("searchable"),
        ).drop(*(name for name in DETAIL_COLUMNS if name not in details))
    )


def _get_signed_frequencies(documents: DataFrame, sign: int) -> DataFrame:
    senses = documents.select(inline("senses"))
    return senses.select(
        "sense", lit(sign).alias("df"), (sign * col("tf")).alias("total_tf")
    )


def _sum_frequencies(frequencies: DataFrame) -> DataFrame:
    return frequencies.groupBy("sense").agg(
        F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf")
    )
