"""Remove passages that appear in an earlier document, using sharded Aho-Corasick automata.

1. Split every document into segments (:mod:`shelfline.llm.stretches`).
2. Compare segments whose seed occurs in several documents, to confirm which passages are repeated
   and find the first document containing each.
3. Compile the passages into one automaton per shard of seeds, and stream all documents through
   them. Each segment goes only to its seed's shard, so the work is linear regardless of the shard
   count. Each word is encoded as a single letter, which keeps the shuffle and the automata small.
4. Verify each occurrence against its document's actual words, and remove it.
"""

from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm import arrays, corpus
from shelfline.llm.corpus import KEY_COLUMNS, plan_shards, stored
from shelfline.llm.spans import SPANS_TYPE
from shelfline.llm.stretches import find_anchored_segments
from shelfline.operators.joins import attach

_ALPHABET_SIZE = 16
_SEGMENT_SCHEMA = "seed long, digest long, start int, slide int, byte_start int, byte_end int, code binary"
_PASSAGE_SCHEMA = "seed long, digest long, first_doc long, code binary"
_OCCURRENCE_SCHEMA = "doc_id long, variant long, start int, size int, slide int, digest long, first_doc long"
_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)


class _SegmentedCorpus(NamedTuple):
    """All segments, the repeated or skewed seeds, and the distinct segments of repeated seeds."""

    stretches: DataFrame
    seeds: DataFrame
    distinct: DataFrame


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_rows: int = 25_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Adds or replaces
    ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word offsets) and ``kept_text``, which
    preserves the original spacing. A task holds about ``shard_rows`` segments at a time; this does
    not affect the result.

    Null and empty texts have no words, and long texts are not truncated. Repeats within one
    document are kept, as are repeats between rows with the same id. Rows with a null id are
    excluded from matching and keep all their words.
    """
    if window < 1:
        raise ValueError("the window must hold at least one word")
    texts = corpus.select_texts_with_id(docs)
    segmented = _segment_corpus(texts, window, shard_rows, crowded=[])
    # Safe to collect: at most one seed per shard can exceed the target shard size.
    crowded = segmented.distinct.groupBy("seed").count()
    crowded = crowded.where(
        F.col("count") > plan_shards(segmented.distinct, shard_rows)[1]
    ).collect()
    if crowded:
        segmented = _segment_corpus(
            texts, window, shard_rows, [row.seed for row in crowded]
        )

    passages_df = (
        corpus.with_excerpts(segmented.distinct, texts)
        .groupBy(F.pmod("seed", F.lit(plan_shards(segmented.distinct, shard_rows)[0])))
        .applyInArrow(
            lambda shard: _find_repeated_passages(shard, window), _PASSAGE_SCHEMA
        )
    )
    occurrences_df = (
        _find_passage_occurrences(
            segmented, stored(passages_df, "passages"), shard_rows
        )
        .where(F.col("first_doc") < F.col("doc_id"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.collect_set(F.struct("start", "size", "slide", "digest")).alias(
                "occurrences"
            )
        )
    )
    return corpus.join_doc_results(
        docs,
        occurrences_df,
        lambda result: corpus.compute_arrow_columns(
            _remove_occurrences, _RESULT_SCHEMA, corpus.text(), result["occurrences"]
        ),
        bulky=True,
    )


def _segment_corpus(
    texts: DataFrame, window: int, shard_rows: int, crowded: list[int]
) -> _SegmentedCorpus:
    segment_fn = partial(
        _segment_texts, window=window, crowded=np.array(crowded, np.int64)
    )
    segments_df = stored(
        corpus.flat_map_texts(texts, segment_fn, _SEGMENT_SCHEMA), "stretches"
    )
    n_salts = F.ceil(F.count("*") / plan_shards(segments_df, shard_rows)[1]).alias(
        "lanes"
    )
    in_multiple_docs = (F.min("doc_id") < F.max("doc_id")).alias("recurs")
    seeds_df = segments_df.groupBy("seed").agg(n_salts, in_multiple_docs)
    seeds_df = stored(seeds_df.where("recurs OR lanes > 1"), "seeds")
    first_occurrence = F.min(F.struct(*KEY_COLUMNS, "byte_start", "byte_end")).alias(
        "first"
    )
    distinct_df = (
        attach(segments_df, seeds_df.where("recurs"), ["seed"], "left_semi")
        .groupBy("seed", "digest")
        .agg(first_occurrence, F.max("doc_id").alias("last_doc"))
        .select("seed", "first.*", "last_doc")
    )
    return _SegmentedCorpus(segments_df, seeds_df, stored(distinct_df, "distinct"))


def _encode_word_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Return the digest and the one-letter-per-word code of each word range."""
    letters = (hashes % _ALPHABET_SIZE + ord("a")).astype(np.uint8)[
        arrays.concat_ranges(starts, ends - starts)
    ]
    codes = arrays.to_binary_array(letters, arrays.sizes_to_bounds(ends - starts))
    return arrays.digests(hashes, starts, ends).view(np.int64), codes


def _segment_texts(texts: pa.Array, window: int, crowded: np.ndarray) -> tuple:
    """Split a batch of texts into segments.

    Segments with a skewed seed (listed in ``crowded``) are split further into single windows, each
    using its own digest as the seed.
    """
    data, bounds = arrays.flatten_bytes(texts)
    words, hashes = arrays.tokenize_on_whitespace(data, bounds)
    segments = find_anchored_segments(hashes, words.bounds, window, max(window // 3, 1))

    is_skewed = np.isin(segments.seeds, crowded)
    n_parts = np.where(is_skewed, segments.ends - segments.starts - window + 1, 1)
    starts = arrays.concat_ranges(segments.starts, n_parts)
    is_skewed, text_indices, seeds, ends, slides = (
        np.repeat(values, n_parts)
        for values in (
            is_skewed,
            segments.owners,
            segments.seeds,
            segments.ends,
            segments.slides,
        )
    )
    ends = np.where(is_skewed, starts + window, ends)
    digests, codes = _encode_word_ranges(hashes, starts, ends)
    return (
        text_indices,
        np.where(is_skewed, digests, seeds),
        digests,
        starts - words.bounds[text_indices],
        slides,
        words.starts[starts] - bounds[text_indices],
        words.ends[ends - 1] - bounds[text_indices],
        codes,
    )


def _find_repeated_passages(shard: pa.Table, window: int) -> pa.Table:
    """Find the repeated passages in a shard of distinct segments.

    A passage is a maximal run of windows that always occur together. Wherever one of its windows
    occurs, the whole passage does, so matching whole passages misses no window.
    """
    shard = shard.sort_by("doc_id")
    words, hashes = arrays.tokenize_on_whitespace(
        *arrays.flatten_bytes(shard["excerpt"].combine_chunks())
    )
    starts, bounds = arrays.ngram_starts(words.bounds, window)
    seeds, first_docs, last_docs = (
        np.repeat(shard[name].to_numpy(), np.diff(bounds))
        for name in ("seed", "doc_id", "last_doc")
    )
    _, first_indices, window_ids, counts = np.unique_all(
        arrays.hash_ngrams(hashes, window)[starts]
    )

    next_ids = np.roll(window_ids, -1)
    next_ids[bounds[1:] - 1] = -1
    expected_next_ids = next_ids[first_indices]
    can_extend = (expected_next_ids >= 0) & (counts[expected_next_ids] == counts)
    can_extend[window_ids[next_ids != expected_next_ids[window_ids]]] = False
    is_repeated = np.zeros(len(window_ids), bool)
    is_repeated[
        first_indices[window_ids[last_docs > first_docs[first_indices[window_ids]]]]
    ] = True

    last_windows = np.flatnonzero(~can_extend[window_ids])
    first_windows = np.append(0, last_windows[:-1] + 1)
    first_windows, last_windows = (
        first_windows[is_repeated[first_windows]],
        last_windows[is_repeated[first_windows]],
    )
    digests, codes = _encode_word_ranges(
        hashes, starts[first_windows], starts[last_windows] + window
    )
    return pa.table(
        {
            "seed": seeds[first_windows],
            "digest": digests,
            "first_doc": first_docs[first_windows],
            "code": codes,
        }
    )


def _find_passage_occurrences(
    segmented: _SegmentedCorpus, passages_df: DataFrame, shard_rows: int
) -> DataFrame:
    """Find every occurrence of each passage's code.

    A skewed seed is salted: its segments are spread over ``lanes`` shards, and its passages are
    replicated to each of them. There is at most one such seed per shard.
    """
    n_shards = F.lit(plan_shards(segmented.stretches, shard_rows)[0])
    skewed_seeds_df = F.broadcast(
        segmented.seeds.where("lanes > 1").select("seed", "lanes")
    )
    n_salts = F.nvl("lanes", F.lit(1))

    def assign_shards(df: DataFrame, salts: Column, *columns: str) -> DataFrame:
        salted_df = df.join(skewed_seeds_df, "seed", "left").withColumn(
            "lane", F.explode(salts)
        )
        shard = F.pmod(F.pmod("seed", n_shards) + F.col("lane"), n_shards)
        return salted_df.select(shard.alias("shard"), "code", *columns)

    single_salt = F.array(F.pmod(F.xxhash64("doc_id", "start"), n_salts))
    segments_df = assign_shards(
        segmented.stretches, single_salt, *KEY_COLUMNS, "start", "slide"
    )
    patterns_df = assign_shards(
        passages_df, F.sequence(F.lit(0), n_salts - 1), "digest", "first_doc"
    )
    output_schema = corpus.arrow_schema(_OCCURRENCE_SCHEMA)
    return (
        patterns_df.groupBy("shard")
        .cogroup(segments_df.groupBy("shard"))
        .applyInArrow(
            lambda left, right: _match_shard_passages(left, right, output_schema),
            _OCCURRENCE_SCHEMA,
        )
    )


def _match_shard_passages(
    passages: pa.Table, segments: pa.Table, layout: pa.Schema
) -> pa.Table:
    """Build an automaton from one shard's passages and match the shard's segments against it."""
    if not len(passages) or not len(segments):
        return layout.empty_table()
    codes = passages["code"].combine_chunks().cast(pa.string()).dictionary_encode()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for code_id, code in enumerate(codes.dictionary.to_pylist()):
        automaton.add_word(code, code_id)
    automaton.make_automaton()

    letters, bounds = arrays.flatten_bytes(segments["code"].combine_chunks())
    matches = np.array(
        list(automaton.iter(letters.tobytes().decode())), np.int64
    ).reshape(-1, 2)
    # Different passages may share a code.
    passage_lookup = pd.DataFrame(
        {"code": codes.indices, "passage": np.arange(len(passages))}
    )
    last_positions, _, passage_indices = (
        pd.DataFrame(matches, columns=["last", "code"])
        .merge(passage_lookup)
        .to_numpy()
        .T
    )

    sizes = pc.binary_length(passages["code"]).to_numpy()[passage_indices]
    segment_indices = np.searchsorted(bounds, last_positions, side="right") - 1
    offsets = last_positions + 1 - sizes - bounds[segment_indices]
    matched_segments = segments.drop("code").take(segment_indices)
    matched_passages = passages.drop("code").take(passage_indices)
    columns = [
        *matched_segments.select(KEY_COLUMNS).columns,
        matched_segments["start"].to_numpy() + offsets,
        sizes,
        matched_segments["slide"],
        matched_passages["digest"],
        matched_passages["first_doc"],
    ]
    return pa.table(columns, schema=layout).filter(offsets >= 0)


def _remove_occurrences(texts: pa.Array, occurrences: pa.Array) -> tuple:
    """Remove occurrences whose words match their passage's digest, plus trailing whitespace."""
    data, bounds = arrays.flatten_bytes(texts)
    words, hashes = arrays.tokenize_on_whitespace(data, bounds)
    starts, sizes, slides, digests = (
        field.to_numpy() for field in occurrences.flatten().flatten()
    )
    counts = pc.list_value_length(occurrences).fill_null(0).to_numpy()
    starts = starts + np.repeat(words.bounds[:-1], counts)
    is_verified = (
        arrays.digests(hashes, starts, starts + sizes).view(np.int64) == digests
    )

    start_counts, end_counts = (
        np.bincount(positions[is_verified], minlength=len(hashes) + 1)
        for positions in (starts, starts + sizes + slides)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    runs = arrays.find_words(is_removed, words.bounds)
    text_indices = arrays.owners(runs.bounds)
    spans = pa.StructArray.from_arrays(
        [
            runs.starts - words.bounds[text_indices],
            runs.ends - words.bounds[text_indices],
        ],
        ["start", "end"],
    )

    byte_starts = words.starts[runs.starts]
    lengths = (
        np.minimum(
            np.append(words.starts, len(data))[runs.ends], bounds[text_indices + 1]
        )
        - byte_starts
    )
    kept_bytes = np.delete(data, arrays.concat_ranges(byte_starts, lengths))
    return (
        np.diff(words.bounds),
        np.diff(arrays.sizes_to_bounds(is_removed)[words.bounds]),
        arrays.to_list_array(spans, runs.bounds),
        arrays.to_binary_array(
            kept_bytes, bounds - arrays.sizes_to_bounds(lengths)[runs.bounds]
        ).view(pa.string()),
    )
