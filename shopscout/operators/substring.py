"""Substring search on shop names, without a lexicon or an index.

In a keyword, ``%`` matches any text and ``_`` matches one character, and ASCII case is ignored.
Keywords and names are co-partitioned into tiles by each keyword's rarest literal n-gram (``fragment``). A name is
shuffled there once, however many keywords share the n-gram, and matches are found, counted and reduced to the top
few before the next shuffle. A wildcard-only keyword only constrains the length, and is keyed by the empty n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    bit_or,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    pmod,
    regexp_replace,
    replace,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from shopscout.functions.geo import central_angle, point_from_columns
from shopscout.functions.scoring import BLEND, blend_review_boost
from shopscout.functions.text import ascii_lower, find_all, fingerprint
from shopscout.operators.joins import (
    join_exploded,
    repartition_for_compute,
    join_aggregated,
)
from shopscout.operators.name_patterns import find_matches
from shopscout.operators.postings import (
    ListMembers,
    select_cheapest_members,
    deduplicate_lists,
    expand_ranges,
)
from shopscout.operators.proximity import MOST_SHOPS_IN_TILES, best_nearby, with_scores
from shopscout.operators.ranking import top_k
from shopscout.operators.requests import uses_default_order
from shopscout.operators.shortlists import (
    BY_BLEND,
    MEETING_COLUMNS,
    Placed,
    meetings,
    shortlist,
)
from shopscout.operators.tiles import to_schema_ddl, map_by_key
from shopscout.sources.scratch import materialize

MATCHES_PER_REQUEST = 20
ORDER_BY_PRICE = 1

_BLEND, _PRICE, _ID = "blend", "price", "id"

# Short n-grams suit Han keywords, and long ones suit Latin keywords.
_NGRAM_SIZES = (1, 2, 3, 5, 8)
_LITERAL_CHAR_PATTERN = "[^%_]"

# Any single n-gram of a keyword finds all its matches, so this many candidates are enough to pick a rare one.
_MAX_CANDIDATE_NGRAMS = 64

# Maximum Bloom filter size in 64-bit words. A fuller filter has more false positives, which then match nothing.
_MAX_BLOOM_FILTER_WORDS = 1 << 16

# The columns that a task needs to compute a match list.
_LIST_DEFINITION_COLUMNS = ["list_id", "fragment", "pattern", "category_id", "tags"]


def with_list_id(requests: DataFrame) -> DataFrame:
    """Add the normalized keyword as ``pattern``, and a ``list_id`` shared by requests with the same matches."""
    keyword = ascii_lower(col("keyword"))
    collapsed_keyword = btrim(regexp_replace(keyword, "%+", "%"), lit("%"))
    pattern = when(keyword.rlike(_LITERAL_CHAR_PATTERN), collapsed_keyword).otherwise(
        replace(keyword, lit("%"))
    )
    return requests.withColumn("pattern", pattern).withColumn(
        "list_id", fingerprint("pattern", "category_id", "tags")
    )


def find_substring_matches(
    requests: DataFrame, shops: DataFrame, *columns: str
) -> DataFrame:
    """Return each matching ``shop_id``, its ``tags`` and the given columns per ``list_id`` of the materialized requests.

    A category filter must equal the shop's category, and a tags filter must equal its entire tags string.
    """
    return _find_list_matches(
        *_key_by_ngram(requests, shops, *columns), "tags", *columns
    )


def rank_substring_matches(
    requests: DataFrame, shops: DataFrame, k: int = MATCHES_PER_REQUEST
) -> DataFrame:
    """Return each request's top ``k`` matches with ``distance_m``, ``score`` and the ``total`` match count.

    The default order is by blended proximity score; ``orderby`` 1 sorts by price and any other value by id. A
    match list is ranked only in the sort orders that its requests use.
    """
    sort_order = (
        when(uses_default_order(), _BLEND)
        .when(col("orderby") == ORDER_BY_PRICE, _PRICE)
        .otherwise(_ID)
    )
    coordinates = [
        coordinate.alias(name)
        for name, coordinate in point_from_columns()._asdict().items()
    ]
    request_columns = (
        "request_id",
        "list_id",
        "pattern",
        "category_id",
        "tags",
        sort_order.alias("order"),
        *coordinates,
    )
    ranking_columns = (
        "price_per_man",
        blend_review_boost(col("remark_score")).alias("merit"),
        *coordinates,
    )
    keyed_shops, keyed_requests = _key_by_ngram(
        materialize(with_list_id(requests).select(*request_columns)),
        shops,
        *ranking_columns,
    )

    is_hot_ngram = col("reach") > MOST_SHOPS_IN_TILES
    columns = ["request_id", "pos", "shop_id", "distance_m", "score", "total"]
    top_matches = _top_k_by_ngram(
        keyed_shops, keyed_requests.filter(~is_hot_ngram), k
    ).select(*columns)
    if keyed_requests.filter(is_hot_ngram).isEmpty():
        return top_matches
    return top_matches.union(
        _top_k_for_long_lists(
            keyed_shops, materialize(keyed_requests.filter(is_hot_ngram)), k
        ).select(*columns)
    )


def _top_k_by_ngram(keyed_shops: DataFrame, requests: DataFrame, k: int) -> DataFrame:
    """Rank matches in the tiles where they are found, so full match lists are never shuffled or materialized."""

    def rank_tile(tile_shops: pa.Table, tile_requests: pa.Table) -> Iterator[pa.Table]:
        lists, list_indices = deduplicate_lists(tile_requests)
        sort_orders = tile_requests["order"].to_numpy()
        passthrough = tile_requests.select(["request_id", "order"])
        request_points = Placed.of(
            tile_requests,
            "request_id",
            np.where(sort_orders == _BLEND, list_indices, -1),
            np.zeros(len(tile_requests)),
        )
        requests_by_order = {
            sort_order: np.flatnonzero(sort_orders == sort_order)
            for sort_order in (_PRICE, _ID)
        }
        shop_locations = tile_shops.select(["shop_id", "latitude", "longitude"])
        review_boosts = tile_shops["merit"].to_numpy()

        def get_shop_points(matches: ListMembers) -> Placed:
            return Placed.of(
                shop_locations.take(matches.postings),
                "shop_id",
                matches.lists,
                review_boosts[matches.postings],
            )

        def select_candidates(
            matches: ListMembers,
        ) -> Iterator[tuple[ListMembers, np.ndarray, np.ndarray]]:
            if len((members := matches.among(request_points.lists)).lists):
                yield from (
                    (members, *pairs)
                    for pairs in shortlist(
                        request_points, get_shop_points(members), BY_BLEND, k
                    )
                )
            for sort_order, request_rows in requests_by_order.items():
                members, shop_ids = (
                    matches.among(list_indices[request_rows]),
                    tile_shops["shop_id"].to_numpy(),
                )
                top_members = (
                    select_cheapest_members(members, tile_shops, k)
                    if sort_order == _PRICE
                    else members.first(k, shop_ids[members.postings], shop_ids)
                )
                request_indices, shop_indices = expand_ranges(
                    *np.searchsorted(
                        top_members.lists,
                        (list_indices[request_rows], list_indices[request_rows] + 1),
                    )
                )
                yield top_members, request_rows[request_indices], shop_indices

        for matches in find_matches(tile_shops, lists):
            list_sizes = np.bincount(matches.lists)
            for members, request_indices, shop_indices in select_candidates(matches):
                # Only one row per request holds its match count for this tile, so the counts can be summed.
                match_counts = np.zeros(len(request_indices), np.int64)
                first_indices = np.unique(request_indices, return_index=True)[1]
                match_counts[first_indices] = list_sizes[
                    list_indices[request_indices[first_indices]]
                ]
                pair_table = meetings(
                    passthrough,
                    request_points,
                    get_shop_points(members),
                    request_indices,
                    shop_indices,
                ).append_column("total", pa.array(match_counts))
                yield pair_table.append_column(
                    "price_per_man",
                    tile_shops["price_per_man"].take(members.postings[shop_indices]),
                )

    output_schema = f"request_id bigint, order string, {MEETING_COLUMNS}, total bigint, price_per_man int"
    candidates = map_by_key(
        keyed_shops,
        requests.drop("reach"),
        "fragment",
        ("shop_id", "request_id"),
        rank_tile,
        output_schema,
    )
    sort_order = col("order")
    scored_df = with_scores(candidates, BLEND).withColumn(
        "price_per_man", when(sort_order == _PRICE, col("price_per_man"))
    )
    counted_df = scored_df.withColumn(
        "total", F.sum("total").over(Window.partitionBy("request_id"))
    )
    sort_keys = [
        "price_per_man",
        when(sort_order != _BLEND, col("shop_id")),
        *BLEND.best_first(),
    ]
    return top_k(counted_df, ["request_id"], sort_keys, k)


def _top_k_for_long_lists(
    keyed_shops: DataFrame, requests: DataFrame, k: int
) -> DataFrame:
    """Materialize and rank matches once for hot n-grams, which span too many tiles to replicate requests to."""
    matches = materialize(
        _find_list_matches(
            keyed_shops, requests, "latitude", "longitude", "merit", "price_per_man"
        )
    )
    match_counts = matches.groupBy("list_id").agg(count("*").alias("total"))
    request_locations = requests.select(
        "request_id", "list_id", "latitude", "longitude", "order"
    )
    matched_requests = materialize(
        join_aggregated(request_locations, match_counts, "list_id")
    )

    is_blend = col("order") == _BLEND
    matches_by_order = join_exploded(
        matches,
        materialize(matched_requests.select("list_id", "order").distinct()),
        "list_id",
    )
    max_list_size = matched_requests.agg(F.max("total")).first()[0]
    blend_results = best_nearby(
        matched_requests.filter(is_blend),
        matches_by_order.filter(is_blend),
        BLEND,
        k,
        longest_list=max_list_size,
        ranking=BY_BLEND,
    )
    fixed_order_results = _top_k_in_fixed_order(
        matched_requests.filter(~is_blend), matches_by_order.filter(~is_blend), k
    )
    return blend_results.union(fixed_order_results.select(*blend_results.columns))


def _top_k_in_fixed_order(requests: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    price = when(col("order") == _PRICE, col("price_per_man"))
    top_matches = top_k(matches, ["list_id", "order"], [price, "shop_id"], k)
    origins = requests.withColumnsRenamed(
        {"latitude": "from_latitude", "longitude": "from_longitude"}
    )
    angle = central_angle(point_from_columns("from_"), point_from_columns())
    return join_aggregated(origins, top_matches, ["list_id", "order"]).withColumns(
        {
            "distance_m": BLEND.distance_m(angle),
            "score": col("merit") + BLEND.reward(angle),
        }
    )


def _find_list_matches(
    keyed_shops: DataFrame, requests: DataFrame, *columns: str
) -> DataFrame:
    """Return the matches of every list, with ``list_id``, ``shop_id`` and the given shop columns."""
    shop_columns = ["shop_id", *columns]

    def match_tile(tile_shops: pa.Table, tile_lists: pa.Table) -> Iterator[pa.Table]:
        for matches in find_matches(tile_shops, tile_lists):
            shops = tile_shops.select(shop_columns).take(matches.postings)
            yield shops.add_column(
                0, "list_id", tile_lists["list_id"].take(matches.lists)
            )

    lists = materialize(requests.select(*_LIST_DEFINITION_COLUMNS).distinct())
    output_schema = (
        f"list_id binary, {to_schema_ddl(keyed_shops.select(*shop_columns))}"
    )
    return map_by_key(
        keyed_shops,
        lists,
        "fragment",
        ("shop_id", "list_id"),
        match_tile,
        output_schema,
    )


def _key_by_ngram(
    requests: DataFrame, shops: DataFrame, *columns: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Key shops by each selected n-gram in their name, and requests that can match by their pattern's n-gram.

    A pattern's join key ``fragment`` is a rare one of its longest n-grams. ``reach`` counts the names containing it.
    """
    text = col("text")
    pattern = col("pattern")
    empty_ngram = array(lit(""))
    ngrams_by_size = (
        when(
            pattern.rlike(f"{_LITERAL_CHAR_PATTERN}{{{size}}}"),
            _extract_ngrams(pattern, size),
        )
        for size in _NGRAM_SIZES
    )
    pattern_ngrams = F.slice(
        array_distinct(coalesce(*reversed(list(ngrams_by_size)), empty_ngram)),
        1,
        _MAX_CANDIDATE_NGRAMS,
    )
    patterns = requests.select("pattern").filter(pattern.isNotNull()).distinct()
    candidate_ngrams = materialize(
        patterns.withColumn("fragment", explode(pattern_ngrams))
    )

    lowercase_name = ascii_lower(col("name")).alias("text")
    shop_names = shops.select(
        col("id").alias("shop_id"), lowercase_name, "category_id", "tags", *columns
    )
    name_ngrams = array_distinct(
        concat(*(_extract_ngrams(text, size) for size in _NGRAM_SIZES), empty_ngram)
    )
    shops_with_ngrams = materialize(
        repartition_for_compute(shop_names, "shop_id").withColumn(
            "fragment", F.filter(name_ngrams, _build_bloom_filter(candidate_ngrams))
        )
    )
    keyed_shops = shops_with_ngrams.withColumn("fragment", explode("fragment"))

    frequencies = keyed_shops.groupBy("fragment").agg(count("*").alias("reach"))
    # An n-gram that occurs in no name has a null count and sorts first, so its pattern is dropped.
    rarest_ngrams = materialize(
        join_aggregated(candidate_ngrams, frequencies, "fragment", "left")
        .groupBy("pattern")
        .agg(F.min(struct("reach", "fragment")).alias("rarest"))
        .select("pattern", "rarest.*")
        .filter(col("reach").isNotNull())
    )
    return keyed_shops.filter(
        _build_bloom_filter(rarest_ngrams)(col("fragment"))
    ), requests.join(rarest_ngrams, "pattern")


def _build_bloom_filter(rows: DataFrame) -> Callable[[Column], Column]:
    """Build a Bloom filter predicate on ``fragment`` of the materialized rows. Unlike a join, it shuffles no names."""
    num_words = min(rows.count() + 1, _MAX_BLOOM_FILTER_WORDS)

    def get_bit_position(ngram: Column) -> tuple[Column, Column]:
        hash_value = xxhash64(ngram)
        return pmod(shiftright(hash_value, 6), lit(num_words)).cast(
            "int"
        ), hash_value.bitwiseAND(63).cast("int")

    word_index, bit_index = get_bit_position(col("fragment"))
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    bitmask_by_word = dict(rows.groupBy(word_index).agg(bitmask).collect())
    bitset = split(
        lit(",".join(str(bitmask_by_word.get(i, 0)) for i in range(num_words))), ","
    ).cast("array<bigint>")

    def might_contain(ngram: Column) -> Column:
        word_index, bit_index = get_bit_position(ngram)
        return bit_get(get(bitset, word_index), bit_index) == 1

    return might_contain


def _extract_ngrams(text: Column, size: int) -> Column:
    return find_all(
        text, f"(?=({_LITERAL_CHAR_PATTERN}{{{size}}})){_LITERAL_CHAR_PATTERN}", 1
    )
