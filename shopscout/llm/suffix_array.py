"""Non-recursive suffix sorting by Lyndon grouping (Baier 2016; Bertram, Ellert and Fischer 2021).

Suffixes are initially grouped by their first byte, and the groups are processed in descending order. When
a group is processed, its shared prefix is its members' longest Lyndon prefix. That prefix is appended to
the prefix of each member's previous smaller suffix, which splits that suffix's group. A second, ascending
pass sorts each group by the suffixes that follow the shared prefix, whose ranks are final by then.

Neighbouring groups whose prefixes are not adjacent in the text are independent, so they are processed
together in one vectorized batch, called a *wave*.
"""

from __future__ import annotations

import numpy as np

from shopscout.llm.arrays import run_bounds

_MIN_LOOKAHEAD = 128


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order of the suffixes."""
    groups = _LyndonGroups(text)
    waves = []
    high, lookahead = len(text) + 2, _MIN_LOOKAHEAD
    while high > 2:
        low = groups.wave_below(high, lookahead)
        groups.append_to_previous_smaller(low, high)
        waves.append((low, high))
        high, lookahead = low, max(_MIN_LOOKAHEAD, min(3 * (high - low), 4 * lookahead))
    for low, high in reversed(waves):
        groups.emit_order(low, high)
    return groups.order[2:] - 1


class _LyndonGroups:
    """Suffix groups of a text padded with a sentinel at each end. The sentinels fill the first two slots of ``order``.

    A group is a range of slots in ``order``, identified by its first slot. The prefixes of the unprocessed
    suffixes partition the text and form a doubly linked list through ``before`` and ``after``.
    """

    def __init__(self, text: np.ndarray) -> None:
        symbols = np.zeros(len(text) + 2, np.uint16)
        symbols[1:-1] = text
        symbols[1:-1] += 1
        counts = np.bincount(symbols)
        group_starts = np.cumsum(counts) - counts
        self.places = np.arange(len(symbols))
        self.order = np.argsort(symbols, kind="stable")
        self.slot = np.empty(len(symbols), np.int32)
        self.slot[self.order] = self.places
        self.group = group_starts.astype(np.int32)[symbols]
        self.group_end = np.zeros(len(symbols), np.int32)
        self.group_end[group_starts[counts > 0]] = np.cumsum(counts)[counts > 0]
        self.before = self.places - 1
        self.after = self.places + 1
        self.repeats = np.zeros(len(symbols), np.int32)

    def wave_below(self, high: int, lookahead: int) -> int:
        """Return the first slot of the independent groups ending at ``high``, scanning about ``lookahead`` slots."""
        low = int(self.group[self.order[max(high - lookahead, 2)]])
        members = self.order[low:high]
        member_groups = self.group[members]
        left_groups = self.group[self.before[members]]
        conflict_group = int(
            (
                np.minimum(left_groups, member_groups) * (left_groups != member_groups)
            ).max()
        )
        return low if conflict_group < low else int(self.group_end[conflict_group])

    def append_to_previous_smaller(self, low: int, high: int) -> None:
        """Process one wave. A run of equal prefixes shares a previous smaller suffix and is appended as a unit."""
        members = np.sort(self.order[low:high])
        parents = self.before[members]
        ends = self.after[members]
        split_keys = self.group[members]
        is_adjacent = ends[:-1] == members[1:]
        if is_adjacent.any():
            heads = np.flatnonzero(np.concatenate(([True], ~is_adjacent)))
            tails = np.concatenate((heads[1:], [len(members)])) - 1
            member_tails = tails.repeat(tails - heads + 1)
            self.repeats[members] = member_tails - self.places[: len(members)]
            self.after[members] = ends[member_tails]
            # A run is no longer than its group, so the sum sorts by group first and by run length second.
            parents = parents[heads]
            ends = ends[tails]
            split_keys = split_keys[heads] + (tails - heads)
        self.after[parents] = ends
        self.before[ends] = parents
        self._split_off(parents, split_keys)

    def _split_off(self, suffixes: np.ndarray, split_keys: np.ndarray) -> None:
        """Move ``suffixes`` to the end of their groups, creating one subgroup per distinct split key."""
        keys = self.group[suffixes].astype(np.int64) << 32 | split_keys
        key_order = keys.argsort()
        # The leading sentinel is the only parent in group 0 and is never moved.
        key_order = key_order[1:] if suffixes[0] == 0 else key_order
        if not len(key_order):
            return
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        old_groups = keys >> 32
        old_starts, old_ends = run_bounds(old_groups)
        n_moved = old_ends - old_starts
        target_slots = (
            self.group_end[old_groups]
            - old_ends.repeat(n_moved)
            + self.places[: len(old_groups)]
        )
        self.group_end[old_groups[old_starts]] -= n_moved
        free_slots = self.slot[suffixes]
        free_slots = free_slots[free_slots < self.group_end[old_groups]]

        self.slot[suffixes] = -1
        displaced = self.order[target_slots]
        displaced = displaced[self.slot[displaced] >= 0]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[target_slots], self.slot[suffixes] = suffixes, target_slots

        starts, ends = run_bounds(keys)
        new_groups = target_slots[starts]
        sizes = ends - starts
        self.group[suffixes] = new_groups.repeat(sizes)
        self.group_end[new_groups] = new_groups + sizes

    def emit_order(self, low: int, high: int) -> None:
        """Sort the suffixes of one wave into their final slots. All lower waves must already be sorted."""
        members = self.order[low:high]
        keys = (self.group[members] + self.repeats[members]).astype(
            np.int64
        ) << 32 | self.slot[self.after[members]]
        members[:] = members[keys.argsort()]
        self.slot[members] = self.places[low:high]
