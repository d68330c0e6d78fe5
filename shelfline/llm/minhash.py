"""Task-local operations on shingle sets: MinHash, node splitting and Jaccard comparison."""

import math
import random
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations, product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm import arrays
from shelfline.llm.links import label_components

#: Number of two-byte MinHash values in a signature.
SIGNATURE_LENGTH = 128

_MAX_STD_DEVIATIONS = 5
_GROUP_SHINGLES = 2**20
_MATRIX_CELLS = 2**22


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, plus the per-text bounds."""
    words, hashes = arrays.tokenize_on_whitespace(
        *arrays.flatten_bytes(pc.ascii_lower(texts))
    )
    starts = words.bounds[:-1]
    counts = np.diff(words.bounds)
    ngrams = np.resize(arrays.hash_ngrams(hashes, size), len(hashes))
    is_short = (counts > 0) & (counts < size)
    ngrams[starts[is_short]] = arrays.digests(
        hashes, starts[is_short], (starts + counts)[is_short]
    )
    counts = np.maximum(counts - size + 1, is_short)
    shingles = arrays.mix64(ngrams[arrays.concat_ranges(starts, counts)])
    sorted_shingles, distinct, bounds = arrays.sort_and_find_runs(
        shingles, arrays.sizes_to_bounds(counts)
    )
    return sorted_shingles[distinct], bounds


def sketch(texts: pa.Array, size: int, trees: int) -> tuple:
    """Return each text's shingle count, set digest, root MinHash per tree, and signature."""
    shingles, bounds = build_shingle_sets(texts, size)
    non_empty = np.diff(bounds) > 0

    def compute_minhashes(values: np.ndarray, n_hashes: int) -> np.ndarray:
        multipliers = (
            arrays.mix64(arrays.mix64(np.arange(1, n_hashes + 1, dtype=np.uint64))) | 1
        )
        minhashes = np.zeros((len(texts), n_hashes), values.dtype)
        for i, multiplier in enumerate(multipliers.astype(values.dtype)):
            minhashes[non_empty, i] = np.minimum.reduceat(
                values * multiplier, bounds[:-1][non_empty]
            )
        return minhashes.ravel()

    row_bounds = np.arange(len(texts) + 1)
    return (
        np.diff(bounds),
        arrays.digests(shingles, bounds[:-1], bounds[1:]).view(np.int64),
        arrays.to_list_array(
            compute_minhashes(shingles, trees).view(np.int64), row_bounds * trees
        ),
        arrays.to_binary_array(
            compute_minhashes(shingles.astype(np.uint32), SIGNATURE_LENGTH).astype(
                "<u2"
            ),
            row_bounds * SIGNATURE_LENGTH,
        ),
    )


def iter_leaves(
    signatures: np.ndarray,
    labels: np.ndarray,
    seed: int,
    branches: Sequence[int],
    leaf_size: int,
) -> Iterator[np.ndarray]:
    """Split a node on ``branches[level]`` MinHash values per level and yield each leaf's members.

    Splitting stops at the last level, or once at most ``leaf_size`` members lack the node's most
    common label. Those members are then paired with all other members.
    """
    random_index = random.Random(seed).randrange
    stack = [(np.arange(len(labels)), 0)]
    while stack:
        members, level = stack.pop()
        unique_labels, counts = np.unique(labels[members], return_counts=True)
        minority = members[labels[members] != unique_labels[counts.argmax()]]
        if len(minority) <= leaf_size or level == len(branches):
            row_blocks, column_blocks = (
                [
                    side[start : start + leaf_size]
                    for start in range(0, len(side), leaf_size)
                ]
                for side in (minority, members)
            )
            yield from starmap(np.union1d, product(row_blocks, column_blocks))
            continue
        for _ in range(branches[level]):
            minhashes = signatures[members, random_index(SIGNATURE_LENGTH)]
            order = np.argsort(minhashes, kind="stable")
            children = np.split(
                members[order], arrays.find_run_starts(minhashes[order])
            )
            stack += [(child, level + 1) for child in children if len(child) > 1]


def iter_candidate_groups(
    signatures: np.ndarray, labels: np.ndarray, sizes: np.ndarray, similarity: float
) -> Iterator[np.ndarray]:
    """Yield groups of a node's members that cover all candidate pairs for exact comparison.

    A pair is skipped if it already shares a label, or if its signature match count is more than
    five standard deviations below the count expected at ``similarity``. Groups with too many
    shingles are split into chunks and yielded as pairs of chunks.
    """
    min_matches = SIGNATURE_LENGTH * similarity - _MAX_STD_DEVIATIONS * math.sqrt(
        SIGNATURE_LENGTH * similarity * (1 - similarity)
    )
    minhashes = np.ascontiguousarray(signatures.T)
    n_members = len(labels)
    is_candidate = labels[:, None] != labels
    step = max(_MATRIX_CELLS // (SIGNATURE_LENGTH * n_members), 1)
    for start in range(0, n_members, step):
        matches = (minhashes[:, start : start + step, None] == minhashes[:, None]).view(
            np.uint8
        )
        is_candidate[start : start + step] &= (
            matches.sum(axis=0, dtype=np.uint8) >= min_matches
        )
    groups = label_components(n_members, *np.nonzero(np.triu(is_candidate)))
    for group in np.flatnonzero(np.bincount(groups) > 1):
        members = np.flatnonzero(groups == group)
        chunks = [
            members[chunk]
            for chunk in arrays.chunk_slices(sizes[members], _GROUP_SHINGLES)
        ]
        yield from map(np.concatenate, combinations(chunks, min(len(chunks), 2)))


def cluster_similar_sets(
    shingles: np.ndarray, bounds: np.ndarray, similarity: float
) -> np.ndarray:
    """Cluster a small number of sets by exact Jaccard similarity.

    Returns the smallest index in each set's connected component.
    """
    sizes = np.diff(bounds)
    order = np.argsort(shingles)
    counts = np.diff(arrays.find_run_starts(shingles[order]), append=len(order))
    set_idx = arrays.owners(bounds)[order[np.repeat(counts > 1, counts)]]
    shingle_idx = arrays.owners(arrays.sizes_to_bounds(counts[counts > 1]))

    # Multiply the set-by-shared-shingle matrix by its transpose to count all intersections at once.
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    width = max(_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, np.count_nonzero(counts > 1), width):
        chunk = slice(*np.searchsorted(shingle_idx, [start, start + width]))
        matrix = np.zeros((len(sizes), shingle_idx[chunk][-1] - start + 1), np.float32)
        matrix[set_idx[chunk], shingle_idx[chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)

    numerator, denominator = Fraction(similarity).limit_denominator().as_integer_ratio()
    is_similar = denominator * intersections >= numerator * (
        sizes[:, None] + sizes - intersections
    )
    return label_components(len(sizes), *np.nonzero(is_similar))
