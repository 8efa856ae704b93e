"""Match lists against the postings of their anchors within one tile.

A posting is a document indexed under one of its anchors. It stores the ``senses`` of its name, including repeats, and
its ``tags``, both delimited by ``SEPARATOR``. A list's members are the postings of its ``anchor`` within its ``scope``
that contain ``least`` or more of its ``earlier`` senses.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from shopscout.functions.scoring import BM25_B, BM25_K1

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Never occurs in a sense or a tag.
SEPARATOR = "\t"
MATCHES_PER_BATCH = 250_000


class ListMembers(NamedTuple):
    """All members of a batch of lists, sorted by list. ``lists`` and ``postings`` are row indices into those tables."""

    lists: np.ndarray
    postings: np.ndarray
    text_scores: np.ndarray
    times: np.ndarray

    def among(self, list_indices: np.ndarray) -> ListMembers:
        """Return only the members of the given lists."""
        mask = np.isin(self.lists, list_indices)
        return ListMembers(*(values[mask] for values in self))

    def first(self, k: int, sort_keys: np.ndarray, shop_ids: np.ndarray) -> ListMembers:
        """Return the ``k`` members per list with the lowest ``sort_keys``, breaking ties by the postings' ``shop_ids``."""
        order = np.lexsort((shop_ids[self.postings], sort_keys, self.lists))
        selected = order[
            np.arange(len(order)) - np.searchsorted(self.lists, self.lists) < k
        ]
        return ListMembers(*(values[selected] for values in self))


def find_members(
    postings: pa.Table, lists: pa.Table, avg_len: float | None
) -> Iterator[ListMembers]:
    """Yield the members of all lists in bounded batches."""
    earlier = pc.list_flatten(lists["earlier"]).combine_chunks()
    senses = pc.unique(
        pa.concat_arrays([lists["anchor"].combine_chunks(), earlier.field("sense")])
    )
    wildcard_sense = len(senses)
    stride = len(senses) + 1
    min_matches = lists["least"].to_numpy()
    anchor_weights = lists["weight"].to_numpy()
    bm25_keys, bm25_factors = _compute_bm25_factors(postings, senses, avg_len)

    def lookup_bm25_factors(rows: np.ndarray, sense_codes: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(bm25_keys, rows * stride + sense_codes)
        return np.where(
            bm25_keys[positions] == rows * stride + sense_codes,
            bm25_factors[positions],
            0.0,
        )

    list_groups, rows, row_groups = _group_by_anchor_and_scope(postings, lists, senses)
    anchor_factors = lookup_bm25_factors(
        np.arange(len(postings)), _encode_values(postings["anchor"], senses)
    )

    # A shop matching two earlier senses must match one besides the most frequent, so that sense's check is deferred.
    counts = pc.list_value_length(lists["earlier"]).to_numpy()
    term_offsets = np.cumsum(counts) - counts
    parent_lists = np.repeat(np.arange(len(lists)), counts)
    terms = np.append(_encode_values(earlier.field("sense"), senses), wildcard_sense)
    weights = np.append(earlier.field("weight").to_numpy(), 0.0)
    deferred_terms = np.where(min_matches == 2, term_offsets, -1)
    probe_terms = np.flatnonzero(
        np.arange(len(parent_lists)) != deferred_terms[parent_lists]
    )
    anchor_only = np.flatnonzero(min_matches == 0)
    probe_lists = np.concatenate((parent_lists[probe_terms], anchor_only))
    order = np.argsort(probe_lists, kind="stable")
    probe_lists = probe_lists[order]
    probe_terms = np.concatenate((probe_terms, np.full(len(anchor_only), -1)))[order]
    probe_keys = list_groups[probe_lists] * stride + terms[probe_terms]

    # Build an inverted index of the postings in each (anchor, scope) group, limited to the senses probed in that group.
    posting_offsets = np.searchsorted(bm25_keys, np.arange(len(postings) + 1) * stride)
    row_indices, positions = expand_ranges(
        posting_offsets[rows], posting_offsets[rows + 1]
    )
    index_keys = row_groups[row_indices] * stride + bm25_keys[positions] % stride
    order = np.flatnonzero(
        _encode_values(pa.array(index_keys), pa.array(probe_keys)) >= 0
    )
    order = order[np.argsort(index_keys[order])]
    index_keys = index_keys[order]
    index_postings = rows[row_indices[order]]
    index_factors = bm25_factors[positions[order]]
    starts, ends = np.searchsorted(index_keys, (probe_keys, probe_keys + 1))

    batch_ids = (np.cumsum(ends - starts) // MATCHES_PER_BATCH)[
        np.searchsorted(probe_lists, probe_lists)
    ]
    for batch in np.split(
        np.arange(len(probe_lists)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        probe_indices, positions = expand_ranges(starts[batch], ends[batch])
        pairs, pair_indices = np.unique(
            probe_lists[batch][probe_indices] * len(postings)
            + index_postings[positions],
            return_inverse=True,
        )
        scores = np.bincount(
            pair_indices,
            weights[probe_terms[batch]][probe_indices] * index_factors[positions],
        )
        match_counts = np.bincount(pair_indices)
        list_indices, rows = np.divmod(pairs, len(postings))
        has_deferred = min_matches[list_indices] == 2
        deferred_factors = np.zeros(len(pairs))
        deferred_factors[has_deferred] = lookup_bm25_factors(
            rows[has_deferred], terms[deferred_terms[list_indices[has_deferred]]]
        )
        scores = anchor_weights[list_indices] * anchor_factors[rows] + (
            scores + weights[deferred_terms[list_indices]] * deferred_factors
        )
        multiplicities = np.where(
            has_deferred, match_counts + (deferred_factors > 0) - 1, 1
        ).astype(np.int32)
        is_member = multiplicities > 0
        if is_member.any():
            yield ListMembers(
                list_indices[is_member],
                rows[is_member],
                scores[is_member],
                multiplicities[is_member],
            )


def select_cheapest_members(
    members: ListMembers, postings: pa.Table, k: int
) -> ListMembers:
    """Return the ``k`` cheapest members of each list. Null prices sort first, as in Spark."""
    prices = np.nan_to_num(
        postings["price_per_man"].to_numpy()[members.postings], nan=-np.inf
    )
    return members.first(k, prices, postings["shop_id"].to_numpy())


def select_min_max_id_members(members: ListMembers, postings: pa.Table) -> ListMembers:
    """Return each list's members with the lowest and highest shop id. The first carries the list's total ``times``."""
    order = np.lexsort(
        (postings["shop_id"].to_numpy()[members.postings], members.lists)
    )
    starts = np.flatnonzero(np.diff(members.lists, prepend=-1))
    selected = order[
        np.column_stack((starts, np.append(starts[1:], len(order)) - 1)).ravel()
    ]
    multiplicities = np.zeros(len(selected), np.int32)
    multiplicities[::2] = np.add.reduceat(members.times, starts)
    return ListMembers(
        members.lists[selected],
        members.postings[selected],
        members.text_scores[selected],
        multiplicities,
    )


def deduplicate_lists(requests: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return one row per ``list_id``, and each input row's index into the deduplicated table."""
    list_indices = _encode_values(requests["list_id"], pc.unique(requests["list_id"]))
    return requests.take(np.unique(list_indices, return_index=True)[1]), list_indices


def find_frequent_tags(
    postings: pa.Table, lists: pa.Table, avg_len: float | None, k: int
) -> Iterator[pa.Table]:
    """Yield each ``tag`` and its count ``num`` per list, pruning tags too rare to be among a search's top tags.

    A list is split into ``pieces`` shards, and a search reads at most ``sources`` lists. A tag is pruned if its count
    is below the ``k``-th highest divided by both. A row with a null tag gives the upper bound on pruned counts.
    """
    tag_rows, posting_tags = _split_and_flatten(postings["tags"])
    tags = pc.unique(posting_tags)
    offsets = np.searchsorted(tag_rows, np.arange(len(postings) + 1))
    posting_tags = _encode_values(posting_tags, tags)
    divisors = lists["pieces"].to_numpy() * lists["sources"].to_numpy()

    def build_table(
        list_indices: np.ndarray, tag_values: pa.Array, tag_counts: np.ndarray
    ) -> pa.Table:
        passthrough = {
            name: lists[name].take(list_indices) for name in ("list_id", "pieces")
        }
        return pa.table({**passthrough, "tag": tag_values, "num": tag_counts})

    for members in find_members(postings, lists, avg_len):
        count_keys, counts = _count_tags_by_list(
            members, offsets, posting_tags, len(tags)
        )
        list_indices, tag_codes = np.divmod(count_keys, len(tags))
        unique_lists, starts, sizes = np.unique(
            list_indices, return_index=True, return_counts=True
        )
        sorted_counts = counts[np.lexsort((-counts, list_indices))]
        kth_counts = np.where(
            sizes >= k, sorted_counts[starts + np.minimum(sizes, k) - 1], 1
        )
        thresholds = (kth_counts - 1) // divisors[unique_lists]
        is_frequent = counts > np.repeat(thresholds, sizes)
        yield build_table(
            list_indices[is_frequent],
            tags.take(tag_codes[is_frequent]),
            counts[is_frequent],
        )
        yield build_table(
            unique_lists, pa.nulls(len(unique_lists), tags.type), thresholds
        )


def count_tags(
    postings: pa.Table, requests: pa.Table, avg_len: float | None
) -> Iterator[pa.Table]:
    """Yield partial sums ``num`` of the signed list counts for each ``search_id`` and each ``tag`` in ``wanted``."""
    lists, list_indices = deduplicate_lists(requests.drop_columns("wanted"))
    # Signed counts of lists with the same anchor offset each other, so count those lists together.
    anchor_order = pc.sort_indices(lists["anchor"]).to_numpy()
    lists = lists.take(anchor_order)
    list_indices = np.argsort(anchor_order)[list_indices]
    request_rows = pc.list_parent_indices(requests["wanted"]).to_numpy()
    requested_tags = pc.list_flatten(requests["wanted"])
    tags = pc.unique(requested_tags)
    search_ids = pc.unique(requests["search_id"])
    keys = list_indices[request_rows] * len(tags) + _encode_values(requested_tags, tags)
    order = np.argsort(keys)
    keys = keys[order]
    request_rows = request_rows[order]
    signs = requests["sign"].to_numpy()
    request_searches = _encode_values(requests["search_id"], search_ids)

    tag_rows, posting_tags = _split_and_flatten(postings["tags"])
    posting_tags = _encode_values(posting_tags, tags)
    offsets = np.searchsorted(tag_rows[posting_tags >= 0], np.arange(len(postings) + 1))
    posting_tags = posting_tags[posting_tags >= 0]
    for members in find_members(postings, lists, avg_len):
        count_keys, counts = _count_tags_by_list(
            members, offsets, posting_tags, len(tags)
        )
        count_indices, positions = expand_ranges(
            *np.searchsorted(keys, (count_keys, count_keys + 1))
        )
        sum_keys, sums = _sum_by_key(
            request_searches[request_rows[positions]] * len(tags)
            + keys[positions] % len(tags),
            signs[request_rows[positions]] * counts[count_indices],
        )
        search_codes, tag_codes = np.divmod(sum_keys[sums != 0], len(tags))
        yield pa.table(
            {
                "search_id": search_ids.take(search_codes),
                "tag": tags.take(tag_codes),
                "num": sums[sums != 0],
            }
        )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two parallel arrays: each element's range index and its value."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
    )


def _count_tags_by_list(
    members: ListMembers, offsets: np.ndarray, tag_codes: np.ndarray, num_tags: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (list, tag) keys and their counts. ``offsets`` delimits each posting's slice of ``tag_codes``."""
    member_indices, positions = expand_ranges(
        offsets[members.postings], offsets[members.postings + 1]
    )
    return _sum_by_key(
        members.lists[member_indices] * num_tags + tag_codes[positions],
        members.times[member_indices],
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


def _compute_bm25_factors(
    postings: pa.Table, senses: pa.Array, avg_len: float | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (posting, sense) keys and their BM25 factors. Every posting also gets a zero-score wildcard sense."""
    rows, tokens = _split_and_flatten(postings["senses"])
    codes = _encode_values(tokens, senses)
    stride = len(senses) + 1
    wildcard_keys = np.arange(len(postings)) * stride + len(senses)
    keys, tf = np.unique(
        np.concatenate(((rows * stride + codes)[codes >= 0], wildcard_keys)),
        return_counts=True,
    )
    doc_len = postings["doc_len"].fill_null(0).to_numpy()[keys // stride]
    factors = (
        (BM25_K1 + 1)
        * tf
        / (tf + BM25_K1 * (1 - BM25_B + BM25_B * doc_len / (avg_len or 1)))
    )
    return keys, np.where(keys % stride == len(senses), 0.0, factors)


def _group_by_anchor_and_scope(
    postings: pa.Table, lists: pa.Table, senses: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's (anchor, scope) group id, and the row indices and group ids of the matching postings."""
    scopes = pc.extract_regex(
        lists["scope"].combine_chunks(),
        "(?s)(?P<category>[^#]*)(?P<mark>#?)(?P<tag>.*)",
    )
    category, tag = scopes.field("category"), pc.if_else(
        pc.equal(scopes.field("mark"), ""), None, scopes.field("tag")
    )
    category = pc.if_else(pc.equal(category, ""), None, category).cast(pa.int64())
    categories, tags = (pc.unique(values).drop_null() for values in (category, tag))

    def build_group_key(
        anchor: np.ndarray, category: np.ndarray | int, tag: np.ndarray
    ) -> np.ndarray:
        """Combine three codes into a composite key. A category or tag code of -1 means no filter."""
        return (
            (anchor * (len(categories) + 1) + category + 1) * (len(tags) + 1) + tag + 1
        )

    list_keys = build_group_key(
        _encode_values(lists["anchor"], senses),
        _encode_values(category, categories),
        _encode_values(tag, tags),
    )
    list_keys, list_groups = np.unique(list_keys, return_inverse=True)

    tag_rows, posting_tags = _split_and_flatten(postings["tags"])
    posting_tags = _encode_values(posting_tags, tags)
    rows = np.concatenate((np.arange(len(postings)), tag_rows[posting_tags >= 0]))
    posting_tags = np.concatenate(
        (np.full(len(postings), -1), posting_tags[posting_tags >= 0])
    )
    anchor_codes = _encode_values(postings["anchor"], senses)[rows]
    category_codes = _encode_values(postings["category_id"], categories)[rows]
    posting_keys = np.concatenate(
        (
            build_group_key(anchor_codes, -1, posting_tags),
            build_group_key(anchor_codes, category_codes, posting_tags)[
                category_codes >= 0
            ],
        )
    )
    rows = np.concatenate((rows, rows[category_codes >= 0]))
    row_groups = _encode_values(pa.array(posting_keys), pa.array(list_keys))
    return list_groups, rows[row_groups >= 0], row_groups[row_groups >= 0]


def _split_and_flatten(texts: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    tokens = pc.split_pattern(texts.cast(pa.string()).combine_chunks(), SEPARATOR)
    return pc.list_parent_indices(tokens).to_numpy(), pc.list_flatten(tokens)


def _encode_values(
    values: pa.Array | pa.ChunkedArray, dictionary: pa.Array
) -> np.ndarray:
    """Return the index of each value in ``dictionary``, or -1 if it is absent."""
    return pc.index_in(values, dictionary).fill_null(-1).to_numpy().astype(np.int64)
