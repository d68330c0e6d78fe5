"""Byte-level BPE encoding and decoding, without a shuffle.

Each task pre-tokenizes its texts into pieces (:mod:`shelfline.llm.pretokenize`), applies the BPE
merges once per distinct piece, and caches the result for later texts.
"""

import base64
import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_bounds,
    flatten_bytes,
)
from shelfline.llm.corpus import compute_arrow_columns, text
from shelfline.llm.pretokenize import PreTokenizer, code_point_classes

_NO_MERGE = 2**31 - 1
_LONG_PIECE = 32
_MAX_CACHED_PIECES = 2**18


def read_vocabulary(path: str) -> list[bytes]:
    """Read tokens in rank order from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        fields = filter(None, map(bytes.split, lines))
        tokens = {int(rank): base64.b64decode(token) for token, rank in fields}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"the ranks in {path} do not count up from 0")
    return [tokens[rank] for rank in range(len(tokens))]


def encode(
    docs: DataFrame, vocabulary: Sequence[bytes], verify: bool = False
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``token_offsets`` (each token's start byte).

    ``vocabulary`` lists the tokens by rank, which is also their id. There are no special tokens.
    Null or empty texts produce no tokens, and invalid UTF-8 is treated as U+FFFD. Each row is
    encoded in full and independently, regardless of ids, duplicates or other columns. Existing
    output columns are overwritten. Ties between equal pairs are merged leftmost first.

    ``verify`` decodes the ids in the same task and adds ``round_trip``: whether the text matches.
    """
    tables = (list(vocabulary), *_build_merge_tables(vocabulary), code_point_classes())
    tables_bc = docs.sparkSession.sparkContext.broadcast(tables)
    encode_fn = _Encoder.encode
    schema = "token_ids array<int>, token_offsets array<int>"
    if verify:
        encode_fn = _Encoder.encode_verified
        schema = f"{schema}, round_trip boolean"
    valid_text = F.make_valid_utf8(text())
    columns = compute_arrow_columns(
        encode_fn, schema, valid_text, setup=lambda: _Encoder(*tables_bc.value)
    )
    return docs.withColumns(columns)


def decode(df: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    A slice of a text's ids decodes to the bytes between the matching ``token_offsets``, which may
    end mid-character. Null lists and null ids produce no bytes; an unknown id raises an error.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(pa.array(vocabulary, pa.binary()))
    columns = compute_arrow_columns(
        lambda ids: _decode(vocab_bc.value, ids), "decoded binary", F.col("token_ids")
    )
    return df.withColumns(columns)


def _decode(tokens: pa.Array, ids: pa.Array) -> tuple:
    data, token_bounds = flatten_bytes(tokens.take(ids.flatten()).fill_null(b""))
    counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    return (to_binary_array(data, token_bounds[sizes_to_bounds(counts)]),)


def _build_merge_tables(
    vocabulary: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the single-byte token ids, the packed mergeable id pairs, and their merged ids."""
    ids = {token: rank for rank, token in enumerate(vocabulary)}
    byte_ids = [ids.get(bytes([byte])) for byte in range(256)]
    if None in byte_ids:
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    merges = {
        ids[token[:split]] << 32 | ids[token[split:]]: rank
        for token, rank in ids.items()
        for split in range(1, len(token))
        if token[:split] in ids and token[split:] in ids
    }
    return (
        np.array(byte_ids),
        np.fromiter(merges, np.int64),
        np.fromiter(merges.values(), np.int64),
    )


class _Encoder:
    """Per-task BPE encoder that caches each piece's token ids, packed as 32-bit integers."""

    def __init__(self, tokens, byte_ids, pairs, merged_ids, classes):
        self._splitter = PreTokenizer(classes)
        self._byte_ids = byte_ids
        self._pairs = pd.Index(pairs)
        self._merged = np.append(merged_ids, _NO_MERGE)
        self._tokens = pa.array(tokens, pa.binary())
        self._sizes = np.fromiter(map(len, tokens), np.int32)
        self._whole = dict(zip(tokens, _pack_ids(np.arange(len(tokens))[:, None])))
        self._cache = dict(self._whole)

    def encode(self, texts: pa.Array) -> tuple:
        data, bounds = flatten_bytes(texts)
        pieces = to_binary_array(
            data, self._splitter.split(data, bounds)
        ).dictionary_encode()
        packed_ids = pa.array(self._ids_of(pieces.dictionary), pa.large_binary())
        ids = flatten_bytes(packed_ids.take(pieces.indices))[0].view("<i4")

        offsets = sizes_to_bounds(self._sizes.take(ids))
        token_bounds = np.searchsorted(offsets, bounds)
        relative_offsets = offsets[:-1] - np.repeat(bounds[:-1], np.diff(token_bounds))
        return to_list_array(ids, token_bounds), to_list_array(
            relative_offsets.astype(np.int32), token_bounds
        )

    def encode_verified(self, texts: pa.Array) -> tuple:
        ids, offsets = self.encode(texts)
        return (
            ids,
            offsets,
            pc.equal(*_decode(self._tokens, ids), texts.cast(pa.binary())),
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> list[bytes]:
        if len(self._cache) > len(self._whole) + _MAX_CACHED_PIECES:
            self._cache = dict(self._whole)
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        cached = list(map(self._cache.get, pieces))
        short_misses = [
            piece
            for piece, ids in zip(pieces, cached)
            if not ids and len(piece) <= _LONG_PIECE
        ]
        self._cache.update(self._merge_together(short_misses))
        return [
            ids or self._cache.get(piece) or self._merge_alone(piece)
            for piece, ids in zip(pieces, cached)
        ]

    def _merge_together(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Merge a batch of short pieces as rows of a matrix that shrinks by one column per step.

        A piece is added when the width equals its length, and yielded once no pair can be merged.
        """
        sizes = np.fromiter(map(len, pieces), np.int64)
        byte_ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        starts = sizes_to_bounds(sizes)
        max_width = sizes.max(initial=0)
        active = np.empty(0, np.int64)
        ids = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(sizes == width)
            active = np.concatenate([active, new_indices])
            ids = np.concatenate(
                [ids, byte_ids[starts[new_indices, None] + np.arange(width)]]
            )

            pairs = ids[:, :-1] << 32 | ids[:, 1:]
            ranks = np.full(ids.shape, _NO_MERGE)
            pair_indices = self._pairs.get_indexer(pairs.ravel())
            ranks[:, :-1] = self._merged[pair_indices].reshape(pairs.shape)
            merge_pos = ranks.argmin(axis=1)
            rows = np.arange(len(ids))
            min_ranks = ranks[rows, merge_pos]
            done = min_ranks == _NO_MERGE
            yield from zip(
                map(pieces.__getitem__, active[done].tolist()), _pack_ids(ids[done])
            )

            ids[rows, merge_pos] = min_ranks
            active = active[~done]
            keep_mask = (np.arange(width) != merge_pos[:, None] + 1) & ~done[:, None]
            ids = ids[keep_mask].reshape(len(active), width - 1)

    def _merge_alone(self, piece: bytes) -> bytes:
        """Merge a single long piece in O(n log n) time using a heap of candidate pairs."""
        size = len(piece)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int, middle: int) -> None:
            end = ends[middle]
            if (
                start >= 0
                and end <= size
                and (token := self._whole.get(piece[start:end]))
            ):
                heapq.heappush(
                    heap, (int.from_bytes(token, "little"), start, middle, end)
                )

        for start in range(size - 1):
            push_candidate(start, start + 1)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start], start)
                push_candidate(start, end)
        return b"".join(
            self._whole[piece[pos:end]] for pos, end in enumerate(ends[:size]) if end
        )


def _pack_ids(ids: np.ndarray) -> list[bytes]:
    return ids.astype("<i4").view(f"V{4 * ids.shape[1]}").ravel().tolist()
