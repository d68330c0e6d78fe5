"""Per-shard step of adding a batch to a suffix index: sort, merge-scan and report long matches.

Each row is a sampled suffix. Its ``excerpt`` holds ``lead`` bytes of left context followed by the
suffix itself, truncated to the length needed to detect matches that include its first byte.
"""

import heapq
from bisect import bisect
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

#: Sentinel level for rows in the batch being added.
NEW_SUFFIX = -1


def merge_scan(
    shard: pa.Table, length: int, seed_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the new suffixes and merge them with the existing levels, already ordered by ``rank``.

    Returns the row indices in suffix order and, per row, how many bytes on each side of the suffix
    start are covered by a match of at least ``length`` bytes.
    """
    excerpts = shard["excerpt"].to_numpy().tolist()
    anchor_offsets = shard["lead"].to_numpy().tolist()
    levels = shard["level"].to_numpy().tolist()
    suffixes = [excerpt[offset:] for excerpt, offset in zip(excerpts, anchor_offsets)]

    stored_order = np.lexsort([shard["rank"].to_numpy(), levels]).tolist()
    rows_by_level = {
        level: list(rows) for level, rows in groupby(stored_order, levels.__getitem__)
    }
    rows_by_level.get(NEW_SUFFIX, []).sort(key=suffixes.__getitem__)
    merged = list(heapq.merge(*rows_by_level.values(), key=suffixes.__getitem__))

    before = [0] * len(merged)
    after = [0] * len(merged)
    for _, seed_group in groupby(merged, lambda row: suffixes[row][:seed_size]):
        rows = list(seed_group)
        if len(rows) > 1 and NEW_SUFFIX in map(levels.__getitem__, rows):
            reversed_contexts = [
                excerpts[row][: anchor_offsets[row]][::-1] for row in rows
            ]
            for pair, left, right in _iter_best_matches(
                [suffixes[row] for row in rows], reversed_contexts
            ):
                if left + right >= length:
                    for row in map(rows.__getitem__, pair):
                        before[row], after[row] = max(before[row], left), max(
                            after[row], right
                        )
    return np.array(merged, np.int64), np.array([before, after], np.int64)


def _common_prefix_length(first: bytes, second: bytes) -> int:
    size = min(len(first), len(second))
    if first[:size] == second[:size]:
        return size
    diff_bits = int.from_bytes(first[:size], "big") ^ int.from_bytes(
        second[:size], "big"
    )
    return size - (diff_bits.bit_length() + 7) // 8


def _iter_best_matches(
    suffixes: list[bytes], reversed_contexts: list[bytes]
) -> Iterator[tuple[tuple[int, int], int, int]]:
    """Yield index pairs of sorted suffixes with their left and right match lengths in bytes.

    Adjacent blocks are merged small-to-large in descending order of longest common prefix (LCP),
    and each block is kept sorted by reversed left context. Only rows that become adjacent in that
    order are paired. This gives n log n pairs, one of which matches each row at least as far in
    both directions as any other row does.
    """
    lcp_lengths = [_common_prefix_length(*pair) for pair in pairwise(suffixes)]
    blocks = [
        [entry] for entry in zip(reversed_contexts, range(len(reversed_contexts)))
    ]
    for boundary in sorted(
        range(len(lcp_lengths)), key=lcp_lengths.__getitem__, reverse=True
    ):
        first = boundary + 1 - len(blocks[boundary])
        last = boundary + len(blocks[boundary + 1])
        smaller, larger = sorted(blocks[boundary : boundary + 2], key=len)
        for entry in smaller:
            insert_pos = bisect(larger, entry)
            for other_context, other_row in larger[
                max(insert_pos - 1, 0) : insert_pos + 1
            ]:
                yield (entry[1], other_row), _common_prefix_length(
                    entry[0], other_context
                ), lcp_lengths[boundary]
            larger.insert(insert_pos, entry)
        blocks[first] = blocks[last] = larger
