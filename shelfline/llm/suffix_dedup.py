"""Remove long repeated byte strings using log-structured suffix arrays.

Each new batch gets a suffix array and is merge-scanned against the existing levels for long
matches. Levels of equal size then merge, like the digits of a binary counter, so n batches make
log n levels and a suffix is rewritten log n times.

The arrays are sparse: they hold the suffixes at the anchors of :mod:`shelfline.llm.stretches`,
about one in 170 at the default length. Every repeat of that length has an anchor at the same offset
in all its occurrences, so the result matches that of a full suffix array. A level is a Parquet
table sharded by the first bytes of each suffix, and a task merges one shard of every level.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm import arrays, corpus
from shelfline.llm.corpus import KEY_COLUMNS, let, stored
from shelfline.llm.spans import (
    total_span_length,
    complement_spans,
    spans_or_empty,
    span,
    merge_spans,
)
from shelfline.llm.stretches import find_anchored_segments
from shelfline.llm.suffix_scan import NEW_SUFFIX, merge_scan
from shelfline.operators.joins import attach
from shelfline.settings import get_shuffle_partitions

_ANCHOR_SCHEMA = "seed long, byte_start int, lead int, byte_end int, slide int"
_SUFFIX_COLUMNS = [*KEY_COLUMNS, "seed", "byte_start", "lead", "excerpt"]
_SCAN_RESULT_SCHEMA = (
    "doc_id long, variant long, seed long, byte_start int, lead int, excerpt binary, "
    "rank int, before int, after int"
)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, batches: int = 4, shard_rows: int = 25_000
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those in the same document. Adds or
    replaces ``n_bytes``, ``n_removed``, ``removed_spans`` (zero-based byte offsets) and
    ``kept_bytes``, which may contain partial characters. Documents are added to a
    :class:`SuffixIndex` in ``batches`` batches, and a task holds about ``shard_rows`` suffixes at a
    time; neither affects the result.

    Null and empty texts have no bytes, and long texts are not truncated. Duplicate rows and rows
    that share an id are treated as separate documents. Rows with a null id are excluded from
    matching and keep all their bytes.
    """
    if length < 1 or batches < 1:
        raise ValueError("the length and the number of batches must be positive")
    texts = corpus.select_texts_with_id(docs)
    anchors_df = stored(_find_anchors(texts, length), "anchors")
    # The whole corpus is known up front, so suffixes with a unique seed need not be fetched.
    seeds_df = anchors_df.groupBy("seed").agg(
        (F.count("*") + F.max("slide") > 1).alias("recurs")
    )
    candidates_df = attach(anchors_df, seeds_df.filter("recurs"), ["seed"], "left_semi")
    suffixes_df = stored(corpus.with_excerpts(candidates_df, texts), "suffixes")

    index = SuffixIndex(length, shard_rows)
    for batch_id in range(batches):
        index = index.add_suffixes(
            suffixes_df.filter(F.pmod(F.hash("doc_id"), batches) == batch_id)
        )
    return index.remove_from(docs)


class SuffixArrayLevel(NamedTuple):
    """A suffix array over one or more batches. Within a shard, ``rank`` orders the ``suffixes``."""

    suffixes: DataFrame
    batches: int


@dataclass(frozen=True)
class SuffixIndex:
    """An incremental suffix array index and the repeats found so far.

    Adding a batch returns a new index and leaves this one valid. ``crowded`` lists the skewed seeds
    that would overflow a shard. Their suffixes go to ``set_aside`` and are compared window by
    window instead.
    """

    length: int = 400
    shard_rows: int = 25_000
    shards: int = 0
    size: int = 0
    levels: tuple[SuffixArrayLevel, ...] = ()
    repeats: tuple[DataFrame, ...] = ()
    crowded: tuple[int, ...] = ()
    set_aside: tuple[DataFrame, ...] = ()

    def add(self, docs: DataFrame) -> "SuffixIndex":
        """Index a batch of documents, finding repeats within it and against earlier batches."""
        texts = corpus.select_texts_with_id(docs)
        suffixes_df = corpus.with_excerpts(_find_anchors(texts, self.length), texts)
        return self.add_suffixes(stored(suffixes_df, "suffixes"))

    def add_suffixes(self, batch_df: DataFrame) -> "SuffixIndex":
        """Index a materialized batch of sampled suffixes."""
        size = self.size + batch_df.count()
        n_shards = self.shards
        n_shards = n_shards or get_shuffle_partitions(batch_df.sparkSession)
        while n_shards * self.shard_rows < size:
            # Doubling splits each shard in two, so the stored ranks stay in order.
            n_shards *= 2
        skew_threshold = corpus.plan_shards(batch_df, self.shard_rows)[1]
        skewed_seeds_df = (
            batch_df.groupBy("seed").count().filter(F.col("count") > skew_threshold)
        )
        skewed_seeds = tuple(
            {*self.crowded, *(row.seed for row in skewed_seeds_df.collect())}
        )
        is_skewed = F.col("seed").isin(*skewed_seeds)

        n_retained_levels, n_batches = len(self.levels), 1
        while (
            n_retained_levels
            and self.levels[n_retained_levels - 1].batches == n_batches
        ):
            n_retained_levels = n_retained_levels - 1
            n_batches = 2 * n_batches
        scanned_df = stored(
            self._scan(batch_df, ~is_skewed, n_shards, n_retained_levels), "level"
        )

        anchor = F.col("byte_start") + F.col("lead")
        start = anchor - F.col("before")
        end = anchor + F.col("after")
        matched_df = _select_spans(scanned_df.filter("after > 0"), start, end)
        periodic_df = _select_spans(
            batch_df.filter("slide > 0"),
            F.col("byte_start"),
            F.expr("byte_end + slide"),
        )
        level = SuffixArrayLevel(
            scanned_df.filter("excerpt IS NOT NULL").select(*_SUFFIX_COLUMNS, "rank"),
            n_batches,
        )
        return replace(
            self,
            shards=n_shards,
            size=size,
            levels=(*self.levels[:n_retained_levels], level),
            repeats=(*self.repeats, matched_df, periodic_df),
            crowded=skewed_seeds,
            set_aside=(*self.set_aside, *self._crowds(batch_df, skewed_seeds)),
        )

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """Add the output columns of :func:`remove_repeated_bytes` to already indexed documents."""
        repeats = list(self.repeats) or [
            _select_spans(corpus.select_keyed_texts(docs).limit(0), F.lit(0), F.lit(0))
        ]
        if self.crowded:
            repeats.append(
                _find_skewed_repeats(
                    reduce(DataFrame.union, self.set_aside), self.length
                )
            )
        spans_df = (
            reduce(DataFrame.union, repeats)
            .groupBy(*KEY_COLUMNS)
            .agg(merge_spans(F.collect_set("span")).alias("spans"))
        )
        return corpus.join_doc_results(
            docs,
            spans_df,
            lambda result: _remove_byte_spans(spans_or_empty(result["spans"])),
        )

    def _scan(
        self,
        batch_df: DataFrame,
        predicate: Column,
        n_shards: int,
        n_retained_levels: int,
    ) -> DataFrame:
        runs = [
            batch_df.select(
                *_SUFFIX_COLUMNS,
                F.lit(0).alias("rank"),
                F.lit(NEW_SUFFIX).alias("level"),
            )
        ]
        runs += [
            level.suffixes.withColumn("level", F.lit(i))
            for i, level in enumerate(self.levels)
        ]
        length = self.length
        output_schema = corpus.arrow_schema(_SCAN_RESULT_SCHEMA)
        return (
            reduce(DataFrame.union, runs)
            .filter(predicate)
            .groupBy(F.pmod("seed", F.lit(n_shards)))
            .applyInArrow(
                lambda shard: _scan_shard(
                    shard, length, n_retained_levels, output_schema
                ),
                _SCAN_RESULT_SCHEMA,
            )
        )

    def _crowds(self, batch_df: DataFrame, crowded: tuple[int, ...]) -> list[DataFrame]:
        """Return batch suffixes with skewed seeds and indexed suffixes with newly skewed seeds."""
        newly_skewed = set(crowded).difference(self.crowded)
        sources = [
            (batch_df, crowded),
            *((level.suffixes, newly_skewed) for level in self.levels),
        ]
        return [
            df.filter(F.col("seed").isin(*seeds)).select(*_SUFFIX_COLUMNS)
            for df, seeds in sources
            if seeds
        ]


def _seed_size(length: int) -> int:
    return min(64, (length + 1) // 2)


def _find_anchors(texts: DataFrame, length: int) -> DataFrame:
    return corpus.flat_map_texts(
        texts, partial(_sample_anchors, length=length), _ANCHOR_SCHEMA
    )


def _sample_anchors(texts: pa.Array, length: int) -> tuple:
    data, bounds = arrays.flatten_bytes(texts)
    segments = find_anchored_segments(data, bounds, length, _seed_size(length))
    text_starts = bounds[segments.owners]
    anchor_offsets = segments.anchors - segments.starts
    return (
        segments.owners,
        segments.seeds,
        segments.starts - text_starts,
        anchor_offsets,
        segments.ends - text_starts,
        segments.slides,
    )


def _scan_shard(
    shard: pa.Table, length: int, n_retained_levels: int, layout: pa.Schema
) -> pa.Table:
    """Return one shard of the new level, plus matched rows of other levels with null excerpts."""
    order, (before, after) = merge_scan(shard, length, _seed_size(length))
    levels = shard["level"].to_numpy()
    in_new_level = (levels == NEW_SUFFIX) | (levels >= n_retained_levels)
    columns = [
        *shard.select(_SUFFIX_COLUMNS[:-1]).columns,
        pc.if_else(in_new_level, shard["excerpt"].combine_chunks(), None),
        np.argsort(order),
        before,
        after,
    ]
    return pa.table(columns, schema=layout).take(
        order[(in_new_level | (after > 0))[order]]
    )


def _select_spans(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return df.select(*KEY_COLUMNS, span(start, end).alias("span"))


def _find_skewed_repeats(suffixes_df: DataFrame, length: int) -> DataFrame:
    """Find repeats for seeds too skewed for one task by counting each distinct excerpt's windows.

    All windows of an excerpt contain its anchor, so the repeated ones form a single span.
    """

    def build_hash_columns(prefix: str, data: Column) -> dict[str, Column]:
        return {f"{prefix}_{i}": F.xxhash64(F.lit(i), data) for i in (0, 1)}

    start, excerpt = F.col("start"), F.col("excerpt")
    excerpt_key = build_hash_columns("kind", excerpt)
    window_key = build_hash_columns("window", F.substring(excerpt, start + 1, length))
    starts = F.sequence(F.lit(0), F.length(excerpt) - length)
    unique_windows_df = (
        suffixes_df.groupBy("excerpt")
        .count()
        .withColumns(excerpt_key)
        .withColumn("start", F.explode(starts))
        .groupBy(*window_key.values())
        .agg(
            F.sum("count").alias("count"),
            *(F.min(name).alias(name) for name in [*excerpt_key, "start"]),
        )
        .filter("count = 1")
        .groupBy(*excerpt_key)
        .agg(F.collect_list("start").alias("unique"))
    )
    keyed_df = suffixes_df.withColumns(
        {**excerpt_key, "last": F.length(excerpt) - length}
    )
    repeated_starts = F.array_except(
        F.sequence(F.lit(0), "last"), F.coalesce("unique", F.array())
    )
    joined_df = attach(
        keyed_df, unique_windows_df, list(excerpt_key), "left"
    ).withColumn("repeated", repeated_starts)
    return _select_spans(
        joined_df.filter(F.size("repeated") > 0),
        F.col("byte_start") + F.array_min("repeated"),
        F.col("byte_start") + F.array_max("repeated") + length,
    )


def _remove_byte_spans(spans: Column) -> dict[str, Column]:
    def extract_kept_bytes(data: Column) -> Column:
        def slice_gap(gap: Column) -> Column:
            return F.substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            )

        return F.array_join(
            F.transform(complement_spans(spans, F.length(data)), slice_gap), ""
        ).cast("binary")

    return {
        "n_bytes": F.octet_length(corpus.text()).cast("long"),
        "n_removed": total_span_length(spans),
        "removed_spans": spans,
        "kept_bytes": let(corpus.text().cast("binary"), extract_kept_bytes),
    }
