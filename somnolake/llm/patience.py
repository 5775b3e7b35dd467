"""Align two sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def patience_matches(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching items, in ascending order in both sequences.

    Items that are unique on each side and in the same relative order become anchors. Anchors are
    extended over adjacent equal items, and the remaining gaps are aligned in the same way. Common
    prefixes and suffixes are matched on their own only where no anchor exists.
    """
    matches: list[Match] = []
    gaps = [(range(len(a)), range(len(b)), False)]
    while gaps:
        left, right, no_anchors = gaps.pop()
        match_prefix = no_anchors or left.start > 0
        match_suffix = no_anchors or left.stop < len(a)
        while match_prefix and left and right and a[left[0]] == b[right[0]]:
            matches.append((left[0], right[0]))
            left, right = left[1:], right[1:]
        while match_suffix and left and right and a[left[-1]] == b[right[-1]]:
            matches.append((left[-1], right[-1]))
            left, right = left[:-1], right[:-1]

        unique_a, unique_b = _unique_item_positions(a, left), _unique_item_positions(
            b, right
        )
        anchors = _longest_increasing_subsequence(
            [(i, unique_b[item]) for item, i in unique_a.items() if item in unique_b]
        )
        for i, j in anchors:
            gaps.append((range(left.start, i), range(right.start, j), False))
            left = range(i + 1, left.stop)
            right = range(j + 1, right.stop)
        if anchors or not (match_prefix and match_suffix):
            gaps.append((left, right, not anchors))
        matches += anchors
    return sorted(matches)


def _unique_item_positions(
    items: Sequence[Hashable], span: range
) -> dict[Hashable, int]:
    positions: dict[Hashable, int | None] = {}
    for i in span:
        positions[items[i]] = None if items[i] in positions else i
    return {item: i for item, i in positions.items() if i is not None}


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Find the longest subsequence of pairs with increasing second index, by patience sorting."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and (previous := predecessors[subsequence[-1]]):
        subsequence.append(previous)
    return subsequence[::-1]
