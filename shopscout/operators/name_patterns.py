"""Match substring search patterns against names within one tile.

Each name has a lower-cased ``text`` and a ``fragment`` that it contains. A list's members are the names that share its
``fragment``, match its ``pattern`` and pass its optional ``category_id`` and ``tags`` filters.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from shopscout.operators.postings import MATCHES_PER_BATCH, ListMembers

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow rejects very long regexes. Prefilter on a prefix of this length, then check the full pattern on the matches.
_PREFILTER_LENGTH = 200


def find_matches(names: pa.Table, lists: pa.Table) -> Iterator[ListMembers]:
    """Yield the members of all lists in bounded batches. A list is never split across batches."""
    buffer, size = {}, 0
    for list_idx, rows in _iter_matches_by_list(names, lists):
        buffer[list_idx], size = rows, size + len(rows)
        if size >= MATCHES_PER_BATCH:
            yield _build_members(buffer)
            buffer, size = {}, 0
    if size:
        yield _build_members(buffer)


def _build_members(matches_by_list: dict[int, np.ndarray]) -> ListMembers:
    list_indices = sorted(matches_by_list)
    rows = np.concatenate([matches_by_list[list_idx] for list_idx in list_indices])
    lists = np.repeat(
        list_indices, [len(matches_by_list[list_idx]) for list_idx in list_indices]
    )
    return ListMembers(lists, rows, np.zeros(len(rows)), np.ones(len(rows), np.int32))


def _iter_matches_by_list(
    names: pa.Table, lists: pa.Table
) -> Iterator[tuple[int, np.ndarray]]:
    def encode_column(column: str) -> list[np.ndarray]:
        dictionary = pc.unique(lists[column]).drop_null()
        return [
            pc.index_in(table[column], dictionary).fill_null(-1).to_numpy()
            for table in (names, lists)
        ]

    (name_fragments, list_fragments), filters = encode_column("fragment"), [
        encode_column("category_id"),
        encode_column("tags"),
    ]
    order = np.argsort(name_fragments, kind="stable")
    starts, ends = np.searchsorted(
        name_fragments[order], (list_fragments, list_fragments + 1)
    )
    texts = names["text"].take(order).combine_chunks()
    patterns = lists["pattern"].to_pylist()
    for pattern, group in groupby(
        sorted(range(len(lists)), key=patterns.__getitem__), patterns.__getitem__
    ):
        list_indices = list(group)
        start = starts[list_indices[0]]
        end = ends[list_indices[0]]
        matches = order[start:end][_find_matching_indices(texts[start:end], pattern)]
        for list_idx in list_indices:
            rows = matches
            for name_codes, filter_codes in filters:
                if filter_codes[list_idx] >= 0:
                    rows = rows[name_codes[rows] == filter_codes[list_idx]]
            yield list_idx, rows


def _find_matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return the indices of the texts that contain a match for the pattern."""
    wildcards = {"%": ".*", "_": "."}
    prefilter = "".join(
        wildcards.get(char) or rf"\x{{{ord(char):x}}}"
        for char in pattern[:_PREFILTER_LENGTH]
    )
    indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, f"(?s){prefilter}")
    ).to_numpy()
    if len(pattern) <= _PREFILTER_LENGTH or not len(indices):
        return indices
    # Atomic groups commit each segment to its first occurrence, so many % wildcards cannot cause backtracking.
    segments = (
        ".".join(map(re.escape, segment.split("_"))) for segment in pattern.split("%")
    )
    full_regex = re.compile(
        "".join(f"(?>.*?{segment})" for segment in segments), re.DOTALL
    )
    return indices[
        [full_regex.match(text) is not None for text in texts.take(indices).to_pylist()]
    ]
