"""Split CSV files into records in parallel, with support for multiline quoted fields.

The same grammar applies to batches, streams and files of any size. A record ends at an LF, CR or
CRLF outside a quoted field. A quote opens a quoted field only at the start of the field; anywhere
else it is a literal character, like the inch mark in ``6" pan``.

Files are read as lines, in any number of input splits. A task that starts mid-file cannot know
whether it is inside quotes, so a first pass computes each split's end state for both cases. Each
task then assembles its own lines into records, and only records that span splits are shuffled.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.cells import has_unclosed_quote
from shelfline.settings import get_file_listing_settings, preferring

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_COLUMNS = ("file_path", "modified_at", "record_no", "row_no", "csv_text")

_LINE_COLUMNS = [
    "split",
    "is_whole",
    "from_outside",
    "from_inside",
    "is_filled",
    "line",
]
# Parser state before a line: (inside a quoted field, line count, non-blank record count).
_ParserState = tuple[bool, int, int]
_INITIAL_PARSER_STATE: _ParserState = (False, 0, 0)


def split_records(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read every record of a file, directory or list of files as ``csv_text``, including blanks.

    ``record_no`` is the line on which a record starts. ``row_no`` numbers a file's non-blank
    records from 0 (the header) and is null for blank ones. The result also includes ``file_path``,
    ``modified_at`` and any ``name=value`` partition columns. A quoted field that is still open at
    the end of its file raises an error.
    """
    if not isinstance(path, str):
        path = [re.sub(r"[][{}*?\\]", r"\\\g<0>", name) for name in path]
    string_partition_settings = {
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
    }
    with preferring(
        spark, get_file_listing_settings(spark) | string_partition_settings
    ):
        text_df = spark.read.text(path, lineSep="\n")
    lines, start_states, fragment_partition_ids = _parse_lines(text_df), {}, set()
    if not text_df.filter(
        F.col("_metadata.file_size") > _get_min_split_bytes(spark)
    ).isEmpty():
        lines = _with_fixed_splits(lines)
        start_states, fragment_partition_ids = _compute_split_start_states(lines)

    metadata_df = lines.drop(*_LINE_COLUMNS)
    schema = (
        f"{metadata_df.schema.toDDL()}, "
        "record_no long, row_no long, csv_text string, is_fragment boolean"
    )
    broadcast_states = spark.sparkContext.broadcast(start_states)
    records = lines.mapInArrow(
        lambda batches: _joined(batches, broadcast_states.value), schema
    )
    if fragment_partition_ids:

        def parse_fragment_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if TaskContext.get().partitionId() in fragment_partition_ids:
                yield from _joined(batches, broadcast_states.value)

        sorted_fragments = F.sort_array(
            F.collect_list(F.struct("record_no", "csv_text"))
        )["csv_text"]
        record_text = F.array_join(sorted_fragments, "")
        reassembled_df = (
            lines.mapInArrow(parse_fragment_partitions, schema)
            .filter("is_fragment")
            .groupBy(*metadata_df.columns, "row_no")
            .agg(F.min("record_no").alias("record_no"), record_text.alias("csv_text"))
        )
        records = records.filter("NOT is_fragment").unionByName(
            reassembled_df, allowMissingColumns=True
        )
    return records.drop("is_fragment").withColumn(
        "csv_text", F.rtrim("csv_text", F.lit("\r\n"))
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into the ``product_csv`` table schema, for the audit and validating loads.

    ``file_id`` is a hash of ``file_path``, and ``delivered_at`` is the file's modification time.
    """
    return split_records(spark, path).select(
        F.xxhash64("file_path").alias("file_id"),
        "record_no",
        F.col("modified_at").alias("delivered_at"),
        "csv_text",
        "file_path",
    )


def _parse_lines(text_df: DataFrame) -> DataFrame:
    """Return each line with its terminator and its ending quote state for both starting states."""
    value = F.concat("value", F.lit("\n"))
    line = F.col("line")
    split_lines = F.when(
        value.contains("\r"), F.split(value, "(?<=\r)(?!\n)")
    ).otherwise(F.array(value))
    has_quote = line.contains('"')
    return text_df.select(
        "_metadata.file_path",
        F.col("_metadata.file_modification_time").alias("modified_at"),
        *text_df.drop("value"),
        F.col("_metadata.file_block_start").alias("split"),
        F.expr("_metadata.file_block_length = _metadata.file_size").alias("is_whole"),
        F.explode(split_lines).alias("line"),
    ).withColumns(
        {
            "from_outside": has_quote & has_unclosed_quote(line),
            "from_inside": ~has_quote | has_unclosed_quote(F.concat(F.lit('"'), line)),
            "is_filled": ~line.isin("\n", "\r\n", "\r"),
            "line": F.make_valid_utf8(line),
        }
    )


def _get_min_split_bytes(spark: SparkSession) -> int:
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())


def _with_fixed_splits(lines: DataFrame) -> DataFrame:
    """Pin the input splits so that they match in every pass, even if the executor count changes."""
    spark = lines.sparkSession
    java_df = spark._jsparkSession.createDataFrame(
        lines._jdf.rdd(), lines._jdf.schema()
    )
    return DataFrame(java_df, spark)


def _compute_split_start_states(lines: DataFrame) -> tuple[dict, set[int]]:
    """Return each split's start state and last-in-file flag, plus the partitions with fragments.

    Collects one row per split, as many as the driver already tracks to schedule the scan.
    """
    schema = (
        "file_path string, split long, task int, lines long, ends array<array<long>>"
    )
    summaries = sorted(
        lines.filter("NOT is_whole").mapInArrow(_summarize_splits, schema).collect()
    )
    start_states, fragment_partition_ids = {}, set()
    for _, splits in groupby(summaries, lambda summary: summary.file_path):
        in_quotes, line_no, row_no = _INITIAL_PARSER_STATE
        for file_path, offset, partition_id, line_count, end_states in splits:
            start_states[file_path, offset] = (in_quotes, line_no, row_no), False
            ends_in_quotes, row_count = end_states[in_quotes]
            if in_quotes or ends_in_quotes:
                fragment_partition_ids.add(partition_id)
            in_quotes = bool(ends_in_quotes)
            line_no = line_no + line_count
            row_no = row_no + row_count
        start_states[file_path, offset] = start_states[file_path, offset][0], True
    return start_states, fragment_partition_ids


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator]]:
    """Group a task's line batches by input split, keyed by file path and offset."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["file_path"], batch["split"]
            key_changes = (pc.not_equal(key[1:], key[:-1]) for key in keys)
            boundaries = np.flatnonzero(pc.or_(*key_changes)) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        slice_batches(),
        lambda lines: (lines["file_path"][0].as_py(), lines["split"][0].as_py()),
    )


def _compute_quote_states(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether a quoted field is open before each line and after the last.

    Each line either resets the state regardless of its previous value, preserves it or toggles it.
    """
    from_outside = np.append(starts_in_quotes, lines["from_outside"])
    is_reset = from_outside == np.append(starts_in_quotes, lines["from_inside"])
    last_reset_index = np.maximum.accumulate(
        np.where(is_reset, np.arange(len(is_reset)), 0)
    )
    toggle_counts = np.cumsum(from_outside & ~is_reset)
    return from_outside[last_reset_index] ^ (
        (toggle_counts - toggle_counts[last_reset_index]) % 2 == 1
    )


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    for (file_path, offset), split_batches in _group_by_split(batches):
        line_count, end_states = 0, [[0, 0], [1, 0]]
        for lines in split_batches:
            line_count += len(lines)
            for state in end_states:
                in_quotes = _compute_quote_states(lines, bool(state[0]))
                state[:] = int(in_quotes[-1]), state[1] + int(
                    np.sum(~in_quotes[:-1] & lines["is_filled"])
                )
        yield pa.record_batch(
            dict(
                file_path=[file_path],
                split=[offset],
                task=partition_id,
                lines=[line_count],
                ends=[end_states],
            )
        )


def _joined(
    batches: Iterator[pa.RecordBatch], start_states: dict
) -> Iterator[pa.RecordBatch]:
    """Assemble a task's lines into records, marking those that span splits as fragments."""
    for split_key, split_batches in _group_by_split(batches):
        state, is_last_split = start_states.get(
            split_key, (_INITIAL_PARSER_STATE, True)
        )
        pending_batches: list[pa.RecordBatch] = []
        for lines in split_batches:
            boundaries = np.flatnonzero(
                ~_compute_quote_states(lines, state[0] or bool(pending_batches))
            )
            if last_boundary := boundaries.max(initial=0):
                complete_batch = pa.concat_batches(
                    [*pending_batches, lines[:last_boundary]]
                )
                pending_batches = []
                records, state = _assemble_records(complete_batch, state)
                yield records
            if last_boundary < len(lines):
                pending_batches.append(lines[last_boundary:])
        if pending_batches and is_last_split:
            raise ValueError(
                f"a quoted field is still open at the end of {split_key[0]}"
            )
        if pending_batches:
            yield _assemble_records(pa.concat_batches(pending_batches), state)[0]


def _assemble_records(
    lines: pa.RecordBatch, state: _ParserState
) -> tuple[pa.RecordBatch, _ParserState]:
    """Concatenate consecutive lines into records and return them with the updated parser state."""
    starts_in_quotes, line_no, row_no = state
    in_quotes = _compute_quote_states(lines, starts_in_quotes)
    boundaries = np.r_[0, np.flatnonzero(~in_quotes[1:-1]) + 1, len(lines)]
    start_indices = boundaries[:-1]
    is_new_row = (
        ~in_quotes[start_indices] & np.asarray(lines["is_filled"])[start_indices]
    )
    columns = {
        "record_no": line_no + start_indices + 1,
        "row_no": pa.array(
            row_no + np.cumsum(is_new_row) - 1,
            mask=~is_new_row & ~in_quotes[start_indices],
        ),
        "csv_text": pc.binary_join(
            pa.LargeListArray.from_arrays(boundaries, lines["line"]), ""
        ),
        "is_fragment": in_quotes[start_indices] | in_quotes[boundaries[1:]],
    }
    metadata = lines.drop_columns(_LINE_COLUMNS).take(start_indices)
    records = pa.record_batch(
        dict(zip(metadata.column_names, metadata.columns)) | columns
    )
    return records, (in_quotes[-1], line_no + len(lines), row_no + is_new_row.sum())
