"""Deduplicate blocks of lines across documents using pairwise alignment.

Each document containing a rare line is paired with the first document that contains it, so the
number of candidate pairs is at most linear in the number of lines. A frequent line alone is
boilerplate, not evidence of overlap. Minimal blocks (runs of lines that just reach the size
threshold) generate pairs the same way, regardless of their frequency or where their lines first
appeared. Each pair is aligned by patience diff on line hashes, so no text is shuffled for alignment.
The diff misses moved and repeated blocks, so unmatched lines get a second pass by minimal block.
A document below the size threshold is hashed whole, so its exact duplicates are found too.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm import corpus
from shelfline.llm.arrays import to_list_array, sizes_to_bounds, digests, owners
from shelfline.llm.corpus import KEY_COLUMNS, let, stored
from shelfline.llm.patience import find_matching_blocks
from shelfline.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    complement_spans,
    spans_or_empty,
    merge_spans,
)
from shelfline.operators.joins import attach

_EARLIER_KEY_COLUMNS = ["earlier_id", "earlier_variant"]


def remove_duplicate_blocks(
    docs: DataFrame, min_block_bytes: int = 100, rare_count: int = 100
) -> DataFrame:
    """Remove blocks of at least ``min_block_bytes`` that also occur under a smaller ``doc_id``.

    A block of any size is removed if it covers all non-blank lines of both documents.

    Lines are compared after trimming spaces, tabs and carriage returns. Blank lines are removed
    only inside a block. A line is rare if it occurs at most ``rare_count`` times. Adds or replaces
    ``n_lines``, ``n_removed``, ``removed_spans`` (zero-based line ranges) and ``kept_text``.

    Null and empty texts have no lines and an empty ``kept_text``; long texts are not truncated.
    Duplicates are detected against the original input. Rows with the same id are not deduplicated
    against each other, and rows with a null id are excluded from matching.
    """
    outlines = corpus.select_texts_with_id(docs).select(
        *KEY_COLUMNS, _line_metadata().alias("lines")
    )
    outlines = stored(outlines.dropDuplicates(KEY_COLUMNS), "outlines")
    earlier = outlines.select(*KEY_COLUMNS, "lines.hash").toDF(
        *_EARLIER_KEY_COLUMNS, "earlier_lines"
    )
    pairs = _pairs(outlines, min_block_bytes, rare_count)
    pairs = attach(attach(pairs, earlier, _EARLIER_KEY_COLUMNS), outlines, KEY_COLUMNS)

    align = partial(_align_lines, min_block_bytes=min_block_bytes)
    blocks = corpus.compute_arrow_columns(
        align, f"blocks {SPANS_TYPE}", F.col("lines"), F.col("earlier_lines")
    )
    duplicate_spans = (
        pairs.select(*KEY_COLUMNS, F.explode(blocks["blocks"]).alias("block"))
        .groupBy(*KEY_COLUMNS)
        .agg(merge_spans(F.collect_set("block")).alias("spans"))
    )
    return corpus.join_doc_results(
        docs,
        duplicate_spans,
        lambda result: _remove_line_spans(spans_or_empty(result["spans"])),
    )


def _split_lines() -> Column:
    return F.when(corpus.text() != "", F.split(corpus.text(), "\n")).otherwise(
        F.array()
    )


def _line_metadata() -> Column:
    """Return the hash, line number and byte size of each non-blank line."""

    def to_struct(line: Column, line_number: Column) -> Column:
        size = F.octet_length(line).alias("size")
        return F.struct(
            F.xxhash64(line).alias("hash"), line_number.alias("number"), size
        )

    trimmed = F.transform(_split_lines(), lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.filter(F.transform(trimmed, to_struct), lambda line: line["size"] > 0)


def _pairs(outlines: DataFrame, min_block_bytes: int, rare_count: int) -> DataFrame:
    """Pair each document with the earlier documents to align it against."""
    hash_blocks = partial(_hash_minimal_blocks, min_block_bytes=min_block_bytes)
    block_hashes = corpus.compute_arrow_columns(
        hash_blocks, "runs array<long>", F.col("lines")
    )["runs"]
    block_hashes = stored(
        outlines.select(*KEY_COLUMNS, F.array_distinct(block_hashes).alias("hashes")),
        "runs",
    )
    line_hashes = outlines.select(*KEY_COLUMNS, F.col("lines.hash").alias("hashes"))
    rare_line_pairs = _find_candidate_pairs(line_hashes, F.count("*") <= rare_count)
    return rare_line_pairs.union(
        _find_candidate_pairs(block_hashes, F.lit(True))
    ).distinct()


def _find_candidate_pairs(docs: DataFrame, agg_condition: Column) -> DataFrame:
    """Pair each document with the first document containing each of its ``hashes``.

    Only hashes that satisfy the aggregate predicate ``agg_condition`` generate pairs.
    """
    doc_hashes = docs.select(*KEY_COLUMNS, F.explode("hashes").alias("hash"))
    first_occurrences = (
        doc_hashes.groupBy("hash")
        .agg(
            F.min(F.struct(*KEY_COLUMNS)).alias("first"),
            F.max("doc_id").alias("last_id"),
            agg_condition.alias("pairs"),
        )
        .filter("pairs AND first.doc_id < last_id")
    )
    return (
        attach(doc_hashes, first_occurrences, ["hash"])
        .filter("first.doc_id < doc_id")
        .select(*KEY_COLUMNS, "first.*")
        .toDF(*KEY_COLUMNS, *_EARLIER_KEY_COLUMNS)
    )


def _find_minimal_blocks(
    sizes: np.ndarray, bounds: np.ndarray, min_block_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the starts and ends of the shortest blocks that begin or end at each line.

    Every block is the union of the minimal blocks it contains, and there are at most two per line.
    """
    byte_offsets = sizes_to_bounds(sizes)
    line_idx = np.arange(len(sizes))
    doc_idx = owners(bounds)
    min_bytes = max(min_block_bytes, 1)
    starts = np.searchsorted(byte_offsets, byte_offsets[1:] - min_bytes, "right") - 1
    ends = np.searchsorted(byte_offsets, byte_offsets[:-1] + min_bytes)
    is_valid = np.column_stack(
        [ends <= bounds[doc_idx + 1], (starts >= bounds[doc_idx]) & (sizes < min_bytes)]
    )
    return (
        np.column_stack([line_idx, starts])[is_valid],
        np.column_stack([ends, line_idx + 1])[is_valid],
    )


def _hash_minimal_blocks(outlines: pa.Array, min_block_bytes: int) -> tuple:
    """Hash each document's minimal blocks, or the whole document if it is too short for one."""
    hashes, _, sizes = (field.to_numpy() for field in outlines.flatten().flatten())
    bounds = sizes_to_bounds(pc.list_value_length(outlines).to_numpy())
    starts, ends = _find_minimal_blocks(sizes, bounds, min_block_bytes)
    doc_bytes = np.diff(sizes_to_bounds(sizes)[bounds])
    short_docs = np.flatnonzero((doc_bytes > 0) & (doc_bytes < min_block_bytes))
    starts = np.append(starts, bounds[short_docs])
    ends = np.append(ends, bounds[short_docs + 1])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    block_hashes = digests(hashes, starts, ends).view(np.int64)
    return (to_list_array(block_hashes, np.searchsorted(starts, bounds)),)


def _align_lines(later: pa.Array, earlier: pa.Array, min_block_bytes: int) -> tuple:
    """Align each pair and return the later document's line spans that qualify as duplicates."""
    hashes, line_numbers, sizes = (
        field.to_numpy().tolist() for field in later.flatten().flatten()
    )
    earlier_hashes = earlier.flatten().to_numpy()
    bounds = (
        sizes_to_bounds(pc.list_value_length(side).to_numpy())
        for side in (later, earlier)
    )
    spans = []
    for (new_start, new_end), (old_start, old_end) in zip(*map(pairwise, bounds)):
        old = earlier_hashes[old_start:old_end].tolist()
        new = hashes[new_start:new_end]
        blocks = _find_duplicate_blocks(
            old, new, sizes[new_start:new_end], min_block_bytes
        )
        batch_ranges = ((new_start + start, new_start + end) for start, end in blocks)
        spans.append(
            [
                (line_numbers[start], line_numbers[end - 1] + 1)
                for start, end in batch_ranges
            ]
        )
    return (spans,)


def _find_duplicate_blocks(
    old: list[int], new: list[int], new_sizes: list[int], min_block_bytes: int
) -> list[tuple[int, int]]:
    """Return index ranges of ``new`` that cover every block it shares with ``old``."""
    if old == new:
        return [(0, len(new))]
    aligned = (
        (start, start + length) for _, start, length in find_matching_blocks(old, new)
    )
    blocks = [
        (start, end)
        for start, end in aligned
        if sum(new_sizes[start:end]) >= min_block_bytes
    ]
    old_lines = set(old)
    unmatched = [line in old_lines for line in new]
    for start, end in blocks:
        unmatched[start:end] = [False] * (end - start)
    if not any(unmatched):
        return blocks
    size_by_line = dict(zip(new, new_sizes))

    def iter_minimal_blocks(lines: list[int]) -> Iterator[tuple[int, int]]:
        # A line missing from ``new`` cannot be in a shared block, so its default size is arbitrary.
        line_sizes = np.array([size_by_line.get(line, 1) for line in lines])
        starts, ends = _find_minimal_blocks(
            line_sizes, np.array([0, len(lines)]), min_block_bytes
        )
        return zip(starts.tolist(), ends.tolist())

    old_blocks = {tuple(old[start:end]) for start, end in iter_minimal_blocks(old)}
    return blocks + [
        (start, end)
        for start, end in iter_minimal_blocks(new)
        if any(unmatched[start:end]) and tuple(new[start:end]) in old_blocks
    ]


def _remove_line_spans(spans: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        def slice_lines(gap: Column) -> Column:
            return F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"])

        return F.array_join(
            F.flatten(F.transform(complement_spans(spans, F.size(lines)), slice_lines)),
            "\n",
        )

    return {
        "n_lines": F.size(_split_lines()).cast("long"),
        "n_removed": total_span_length(spans),
        "removed_spans": spans,
        "kept_text": F.when(
            F.size(spans) > 0, let(_split_lines(), join_remaining_lines)
        ).otherwise(corpus.text()),
    }
