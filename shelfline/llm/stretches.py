"""Split texts into overlapping segments so that identical windows share the same seed.

Each window of a text is anchored at the first occurrence of its seed: its minimizer, or k-gram with
the smallest hash. This depends only on the window's content, so all occurrences of a window have
the same seed at the same offset. Consecutive windows usually share an anchor, and together they
form a segment. Partitioning segments by seed therefore co-locates all repeats, with far fewer rows
than one per window.
"""

from typing import NamedTuple

import numpy as np

from shelfline.llm import arrays

_BLOCK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)


class AnchoredSegments(NamedTuple):
    """Segment offsets into a flattened batch, with each segment's text index in ``owners``.

    Periodic text yields runs of identical segments. Only the first of each run is kept, and
    ``slides`` holds the distance from it to the last.
    """

    owners: np.ndarray
    seeds: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray
    slides: np.ndarray


def find_anchored_segments(
    tokens: np.ndarray, bounds: np.ndarray, window: int, seed_size: int
) -> AnchoredSegments:
    """Segment texts given as bytes or word hashes. Each window belongs to exactly one segment."""
    run_starts, anchors, seeds = _find_anchor_runs(tokens, window, seed_size)
    text_indices = np.searchsorted(bounds, anchors, side="right") - 1
    starts = np.maximum(run_starts, bounds[text_indices])
    ends = np.minimum(
        np.append(run_starts[1:] + window - 1, len(tokens)), bounds[text_indices + 1]
    )
    has_full_window = ends - starts >= window
    text_indices, seeds, starts, anchors, ends = (
        values[has_full_window]
        for values in (text_indices, seeds, starts, anchors, ends)
    )

    is_repeat = np.zeros(len(starts) + 1, bool)
    view = memoryview(tokens)
    for i in np.flatnonzero(
        (np.diff(seeds) == 0) & (np.diff(text_indices) == 0)
    ).tolist():
        segment = view[starts[i] : ends[i]]
        next_segment = view[starts[i + 1] : ends[i + 1]]
        is_repeat[i + 1] = segment.tobytes() == next_segment.tobytes()
    is_first = ~is_repeat[:-1]
    is_last = ~is_repeat[1:]
    return AnchoredSegments(
        *(
            values[is_first]
            for values in (text_indices, seeds.view(np.int64), starts, anchors, ends)
        ),
        slides=starts[is_last] - starts[is_first],
    )


def _find_anchor_runs(
    tokens: np.ndarray, window: int, seed_size: int
) -> list[np.ndarray]:
    """Return the start, anchor and seed of each run of windows, ignoring text boundaries."""
    seeds_per_window = window - seed_size + 1
    runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(tokens) - window + 1, _BLOCK_SIZE):
        seeds = _hash_seeds(tokens[start : start + _BLOCK_SIZE + window - 1], seed_size)
        minimizers = seeds & ~_POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
        width = 1
        while width < seeds_per_window:
            step = min(width, seeds_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        run_starts = arrays.find_run_starts(minimizers)
        anchors = (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
        runs.append((start + run_starts, start + anchors, seeds[anchors]))
    columns = [np.concatenate(column) for column in zip(*runs)]
    return [column[arrays.find_run_starts(columns[1])] for column in columns]


def _hash_seeds(tokens: np.ndarray, size: int) -> np.ndarray:
    hashes, width = tokens, 1
    if tokens.dtype == np.uint8:
        width = min(size, 8)
        hashes = arrays.keep_leading_bytes(arrays.sliding_uint64(tokens), width)
    return arrays.mix64(
        arrays.hash_ngrams(hashes, size, width)[: len(tokens) - size + 1]
    )
