"""NumPy views of a batch of texts, for use inside tasks.

A batch is one flat array plus ``bounds``: item ``i`` lies from ``bounds[i]`` to ``bounds[i + 1]``.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_SHORT_SPAN = 32


class WordSpans(NamedTuple):
    """Byte ranges of words, and which of the words belong to each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive items of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each position of the flat array, the item it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """``size`` numbers from each start, one range after the other."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - step * bounds[:-1], sizes) + np.arange(
        0, step * bounds[-1], step
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def chunk_slices(sizes: np.ndarray, chunk_size: int = 2**20) -> list[slice]:
    """Consecutive items in groups of about ``chunk_size``. No item is divided."""
    cuts = find_run_starts(sizes_to_bounds(sizes)[:-1] // chunk_size).tolist()
    return [slice(first, last) for first, last in pairwise([*cuts, len(sizes)])]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The memory of each item as one binary value."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Each item as one list."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def find_words(inside: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """The longest runs of bytes marked ``inside`` that stay within one text."""
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[bounds] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(inside & ~joined[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def tokenize_on_whitespace(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[WordSpans, np.ndarray]:
    """The words between ASCII white space, and their hashes."""
    words = find_words((data != 0x20) & ((data < 0x09) | (data > 0x0D)), bounds)
    return words, hash_words(data, words)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one number."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def keep_leading_bytes(numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Of each of the :func:`octets`, only so many bytes."""
    return numbers & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def mix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit numbers."""
    numbers = numbers * _HASH_MULTIPLIER
    numbers ^= numbers >> 32
    return numbers


def digests(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of a contiguous array."""
    view = memoryview(values)
    spans = map(slice, starts.tolist(), ends.tolist())
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(view.__getitem__, spans)), np.uint64
    )


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """A 64-bit hash of each word. Short words are hashed together, eight bytes at a time."""
    view = sliding_uint64(data)
    sizes = words.ends - words.starts
    hashes = mix64(keep_leading_bytes(view[words.starts], sizes)) + sizes.astype(
        np.uint64
    )
    rest = np.flatnonzero(sizes > 8)
    for done in range(8, _SHORT_SPAN, 8):
        more = keep_leading_bytes(view[words.starts[rest] + done], sizes[rest] - done)
        hashes[rest] = mix64(mix64(hashes[rest]) ^ more)
        rest = rest[sizes[rest] > done + 8]
    hashes[rest] = digests(data, words.starts[rest], words.ends[rest])
    return mix64(mix64(hashes))


def hash_ngrams(hashes: np.ndarray, size: int, covered: int = 1) -> np.ndarray:
    """A hash of the ``size`` units from each position, given hashes of ``covered`` units each."""
    while covered < size:
        step = min(covered, size - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes


def ngram_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions from which ``size`` units stay within one text, and their bounds."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    return concat_ranges(bounds[:-1], counts), sizes_to_bounds(counts)


def sort_and_find_runs(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Each item's values sorted, where each distinct one starts, and the bounds of those starts."""
    ordered = values.copy()
    for start, end in pairwise(bounds.tolist()):
        ordered[start:end].sort()
    changed = np.ones(len(ordered) + 1, bool)
    changed[1:-1] = ordered[1:] != ordered[:-1]
    changed[bounds] = True
    firsts = np.flatnonzero(changed[:-1])
    return ordered, firsts, np.searchsorted(firsts, bounds)
