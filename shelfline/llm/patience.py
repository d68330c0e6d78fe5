"""Patience diff: align two sequences using items that occur exactly once in each as anchors."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import groupby, pairwise


def find_matching_blocks(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the matching blocks in order, as ``(old_start, new_start, length)`` tuples."""
    matches = []
    stack = [(0, len(old), 0, len(new))]
    while stack:
        old_start, old_end, new_start, new_end = stack.pop()
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_start] == new[new_start]
        ):
            matches.append((old_start, new_start))
            old_start, new_start = old_start + 1, new_start + 1
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_end - 1] == new[new_end - 1]
        ):
            old_end, new_end = old_end - 1, new_end - 1
            matches.append((old_end, new_end))

        local_anchors = _longest_increasing_subsequence(
            _find_anchors(old[old_start:old_end], new[new_start:new_end])
        )
        if anchors := [
            (old_start + old_idx, new_start + new_idx)
            for old_idx, new_idx in local_anchors
        ]:
            matches += anchors
            boundaries = [(old_start - 1, new_start - 1), *anchors, (old_end, new_end)]
            stack += [
                (low[0] + 1, high[0], low[1] + 1, high[1])
                for low, high in pairwise(boundaries)
                if low[0] + 1 < high[0] and low[1] + 1 < high[1]
            ]

    def run_key(indexed_match: tuple[int, tuple[int, int]]) -> tuple[int, int]:
        rank, (old_idx, new_idx) = indexed_match
        return old_idx - rank, new_idx - rank

    runs = (list(run) for _, run in groupby(enumerate(sorted(matches)), run_key))
    return [(*run[0][1], len(run)) for run in runs]


def _find_anchors(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of items that occur exactly once in each sequence.

    If there are none, fall back to pairing the n-th occurrences of every shared item.
    """
    (old_positions, old_counts), (new_positions, new_counts) = _index_occurrences(
        old
    ), _index_occurrences(new)
    shared = [
        (old_positions[key], position)
        for key, position in new_positions.items()
        if key in old_positions
    ]
    unique = [
        pair
        for pair in shared
        if old_counts[new[pair[1]]] == new_counts[new[pair[1]]] == 1
    ]
    return unique or shared


def _index_occurrences(items: Sequence[Hashable]) -> tuple[dict, Counter]:
    positions, counts = {}, Counter()
    for position, item in enumerate(items):
        positions[item, counts[item]] = position
        counts[item] += 1
    return positions, counts


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence with increasing first elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[0])
        pile_tops[pile : pile + 1] = [pair[0]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]
