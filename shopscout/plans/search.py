"""Relevance search over a request log.

A shop is a candidate if its seller is enabled, it passes any category and tag filters, and either its name
shares a term with the keyword or the keyword implies its category.

If ``index_dir`` is set, jobs search the index stored there instead of building one from the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when

from shopscout.operators.candidates import Candidates, with_search_id
from shopscout.operators.documents import with_nested_parents, with_shops
from shopscout.operators.facets import top_tags
from shopscout.operators.hits import (
    SCORING_DETAILS,
    boosted_hits,
    cheapest_hits,
    ranked_hits,
    relevance_hits,
)
from shopscout.operators.joins import join_aggregated
from shopscout.operators.lexicon import Lexicon
from shopscout.operators.ranking import collect_ordered
from shopscout.operators.requests import (
    SEARCH,
    uses_default_order,
    get_rejected_requests,
    get_search_requests,
)
from shopscout.operators.search_index import DETAIL_COLUMNS, SearchIndex, StoredIndex
from shopscout.session import run_concurrently
from shopscout.sources.outputs import Outputs, StoredTable
from shopscout.sources.schemas import SCHEMAS
from shopscout.sources.scratch import materialize
from shopscout.sources.tables import Catalog, read_catalog, read_table


def read_lexicon(spark: SparkSession, data_dir: str, synonyms: bool = True) -> Lexicon:
    """Read and compile the lexicon table."""
    return Lexicon.compile(read_table(spark, data_dir, "lexicon"), synonyms)


def get_postings_table(outputs: Outputs) -> StoredTable:
    """Return the ``name_postings`` table shared by the batch and streaming index jobs."""
    return outputs.table("name_postings", "shop_id")


def open_index(
    spark: SparkSession,
    data_dir: str,
    catalog: Catalog,
    index_dir: str | None = None,
    details: Sequence[str] = DETAIL_COLUMNS,
) -> SearchIndex:
    """Load the index from ``index_dir`` if set, or build one from the catalog with the ``details`` columns."""
    if index_dir:
        return StoredIndex.open(Outputs(spark, index_dir).folder("search_index")).read()
    return SearchIndex.build(catalog, read_lexicon(spark, data_dir), details=details)


def get_or_build_index(outputs: Outputs, data_dir: str) -> StoredIndex:
    """Return the output directory's ``search_index``, building it on first use."""
    folder = outputs.folder("search_index")
    spark = outputs.spark
    if folder.versions():
        return StoredIndex.open(folder)
    return StoredIndex.create(
        folder,
        SearchIndex.build(read_catalog(spark, data_dir), read_lexicon(spark, data_dir)),
    )


def load_logged_searches(
    spark: SparkSession,
    data_dir: str,
    catalog: Catalog,
    predicate: Column | None = None,
    index_dir: str | None = None,
    details: Sequence[str] = DETAIL_COLUMNS,
) -> tuple[Candidates, DataFrame]:
    """Return ``(candidates, requests)`` for the logged search requests, optionally filtered by ``predicate``."""
    request_log = read_table(spark, data_dir, "shop_requests")
    index, requests = run_concurrently(
        spark,
        lambda: open_index(spark, data_dir, catalog, index_dir, details),
        lambda: materialize(
            with_search_id(
                get_search_requests(
                    request_log if predicate is None else request_log.filter(predicate)
                )
            )
        ),
    )
    return Candidates.find(index.searchable(), requests), requests


def search_index_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_dir: str | None = None,
    name_postings_dir: str | None = None,
    tag_postings_dir: str | None = None,
) -> DataFrame:
    """Build and save the search index for later searches, and return its documents.

    Writes ``search_index``. ``catalog_dir`` overrides the catalog location, e.g. with a streaming job's replica.
    ``name_postings_dir`` and ``tag_postings_dir`` are the output directories of jobs that maintain
    ``name_postings`` and ``tag_postings`` for that catalog.
    """
    index = SearchIndex.build(
        read_catalog(spark, catalog_dir or data_dir),
        read_lexicon(spark, data_dir),
        (
            get_postings_table(Outputs(spark, name_postings_dir)).read()
            if name_postings_dir
            else None
        ),
        (
            Outputs(spark, tag_postings_dir).table("tag_postings").read()
            if tag_postings_dir
            else None
        ),
    )
    StoredIndex.create(Outputs(spark, out_dir).folder("search_index"), index)
    return index.documents.select(
        "shop_id", "category_id", "doc_len", "reviews", "searchable"
    )


def search_relevance(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the top 10 shops per request, ranked by name match, distance and review scores.

    Handles requests with the default sort order. Distance has the highest weight, so a nearby partial match
    outranks a distant exact match. Scores are compared to six decimal places, with ties going to the lower shop id.
    """
    catalog = read_catalog(spark, data_dir)
    hits = relevance_hits(
        *load_logged_searches(
            spark, data_dir, catalog, uses_default_order(), index_dir, SCORING_DETAILS
        )
    )
    return with_shops(hits, catalog, "name").select(
        "request_id",
        "pos",
        "shop_id",
        "name",
        "category_name",
        "seller_name",
        "score",
        "distance_m",
    )


def search_low_price(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the 10 cheapest candidates for each request that specifies a sort order.

    Price is the only alternative sort order, so any ``orderby`` selects it. Distance is returned but not ranked on.
    """
    catalog = read_catalog(spark, data_dir)
    hits = cheapest_hits(
        *load_logged_searches(
            spark, data_dir, catalog, ~uses_default_order(), index_dir
        )
    )
    return with_shops(hits, catalog, "name").select(
        "request_id",
        "pos",
        "shop_id",
        "name",
        "category_name",
        "seller_name",
        "price_per_man",
        "distance_m",
    )


def search_category_boost(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Rank name matches only, boosting the categories implied by the keyword.

    In this stricter mode, category-labeled terms affect ranking but never expand the candidate set.
    """
    catalog = read_catalog(spark, data_dir)
    hits = boosted_hits(
        *load_logged_searches(
            spark, data_dir, catalog, uses_default_order(), index_dir, SCORING_DETAILS
        )
    )
    return hits.select("request_id", "pos", "shop_id", "boost", "score")


def search_tag_facets(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return the top 10 tag facets for each request, with the shop count per tag.

    Counts cover all candidates, not just the top 10 hits.
    """
    catalog = read_catalog(spark, data_dir)
    candidates, requests = load_logged_searches(
        spark, data_dir, catalog, index_dir=index_dir, details=["tags"]
    )
    facets = join_aggregated(
        requests.select("request_id", "search_id"), top_tags(candidates), "search_id"
    )
    return facets.select("request_id", "pos", "tag", "num")


def search_candidates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Count each request's candidates matched by name and by implied category.

    Shows the size of the candidate set before ranking, and how much of it comes from category-labeled terms.
    """
    catalog = read_catalog(spark, data_dir)
    candidates, requests = load_logged_searches(
        spark, data_dir, catalog, index_dir=index_dir, details=["tags"]
    )
    counts = join_aggregated(
        requests.select("request_id", "search_id"),
        candidates.counts(),
        "search_id",
        "left",
    )
    by_category = col("total") - col("by_name")
    return counts.fillna(0, ["by_name", "total"]).select(
        "request_id",
        "by_name",
        by_category.alias("by_category"),
        "total",
        "min_shop_id",
        "max_shop_id",
    )


def search_response(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Build the result page for each search request: shops, tag facets and the category menu.

    Requests missing a keyword or location get the status ``rejected``.

    Writes ``search_responses`` and ``rejected_searches``.
    """
    outputs = Outputs(spark, out_dir)
    catalog = read_catalog(spark, data_dir)
    candidates, requests = load_logged_searches(
        spark, data_dir, catalog, index_dir=index_dir
    )
    pages, rejected_table = run_concurrently(
        spark,
        lambda: build_result_pages(candidates, requests),
        lambda: outputs.table("rejected_searches").replace(
            get_rejected_requests(read_table(spark, data_dir, "shop_requests"), SEARCH)
        ),
    )

    menu = catalog.categories.withColumn("pos", -col("sort_weight").cast("bigint")).agg(
        collect_ordered("id")
    )
    display_columns = ["shop_ids", "distances_m", "tags", "tag_counts"]
    accepted = pages.select(
        "request_id",
        lit("ok").alias("status"),
        *display_columns,
        menu.scalar().alias("category_ids"),
    )
    rejected = rejected_table.read().select(
        "request_id", lit("rejected").alias("status")
    )
    return (
        outputs.table("search_responses")
        .replace(accepted.unionByName(rejected, allowMissingColumns=True))
        .read()
    )


def search_hits_hydrate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Search a stored index and hydrate each hit with the full shop record and its nested seller and category.

    The index is only used for ranking; values come from the catalog tables, and hits no longer in the catalog
    are dropped. If ``index_dir`` is not set, uses the output directory's index, building it on first use.

    Writes ``hydrated_hits``.
    """
    outputs = Outputs(spark, out_dir)
    catalog = read_catalog(spark, data_dir)
    if not index_dir:
        get_or_build_index(outputs, data_dir)
    hits = ranked_hits(
        *load_logged_searches(
            spark, data_dir, catalog, index_dir=index_dir or outputs.root
        )
    )
    enriched_hits = with_nested_parents(
        hits.join(catalog.shops.withColumnRenamed("id", "shop_id"), "shop_id"), catalog
    )
    hydrated_hits = enriched_hits.dropna(subset=["seller", "category"]).select(
        "request_id",
        "pos",
        "shop_id",
        "distance_m",
        *SCHEMAS["shops"].names[1:],
        "seller",
        "category",
    )
    return outputs.table("hydrated_hits").replace(hydrated_hits).read()


def build_result_pages(candidates: Candidates, requests: DataFrame) -> DataFrame:
    """Add each request's hits and facets as array columns. ``scores`` is null for requests sorted by price."""
    hits, facets = run_concurrently(
        requests.sparkSession,
        lambda: ranked_hits(candidates, requests),
        lambda: materialize(
            _collect_ranked_arrays(
                top_tags(candidates), "search_id", tags="tag", tag_counts="num"
            )
        ),
    )
    hit_arrays = _collect_ranked_arrays(
        hits, "request_id", shop_ids="shop_id", scores="score", distances_m="distance_m"
    )
    pages = (
        requests.drop("tags")
        .join(facets, "search_id", "left")
        .join(hit_arrays, "request_id", "left")
    )
    arrays = {
        name: coalesce(name, array())
        for name in ("shop_ids", "scores", "distances_m", "tags", "tag_counts")
    }
    return pages.withColumns(
        arrays | {"scores": when(uses_default_order(), arrays["scores"])}
    )


def _collect_ranked_arrays(
    ranked: DataFrame, group_key: str, **columns: str
) -> DataFrame:
    return ranked.groupBy(group_key).agg(
        *(collect_ordered(column).alias(name) for name, column in columns.items())
    )
