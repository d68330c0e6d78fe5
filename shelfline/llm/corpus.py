"""Shared helpers for text operators: document keys, materialization and joining results."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfline.llm.arrays import chunk_slices
from shelfline.operators.joins import attach, broadcast_if_small
from shelfline.schema import to_struct_type
from shelfline.settings import preferring, get_shuffle_partitions
from shelfline.workspace import materialize_to_parquet

#: Document key. ``variant`` is a hash of the text that distinguishes rows sharing an id.
KEY_COLUMNS = ["doc_id", "variant"]

_BROADCAST_BYTES = 48 * 2**20
_MIN_KEY_ROW_LIMIT = 256
_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are no longer needed once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": 16 * 2**20,
}


def text() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the :data:`KEY_COLUMNS` and the text of every row."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text()), text()).toDF(
        *KEY_COLUMNS, "text"
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Return the :func:`select_keyed_texts` rows with a non-null id; only these are compared."""
    return select_keyed_texts(docs).where(F.col("doc_id").isNotNull())


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage so they survive executor loss."""
    with preferring(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize_to_parquet(rows, label)


def measured(rows: DataFrame) -> DataFrame:
    """Prepare materialized rows for a join: broadcast if small enough, otherwise shuffled."""
    return broadcast_if_small(rows, _BROADCAST_BYTES)


def plan_shards(rows: DataFrame, rows_per_shard: int) -> tuple[int, int]:
    """Return the shard count for materialized rows and the per-key row limit within a shard."""
    row_count = rows.count()
    num_shards = max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(row_count / rows_per_shard)
    )
    return num_shards, max(
        math.ceil(row_count / num_shards), min(rows_per_shard, _MIN_KEY_ROW_LIMIT)
    )


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    bulky: bool = False,
) -> DataFrame:
    """Left-join ``results`` and add the columns built from each result struct (null if unmatched).

    ``results`` must be unique on :data:`KEY_COLUMNS`. It is broadcast if small (:func:`measured`),
    unless ``bulky`` indicates that its size grows with text length.
    """
    max_name_length = max(map(len, docs.columns))
    variant_col, result_col = (
        "_" * max_name_length + name for name in ("variant", "found")
    )
    results = stored(results, "findings")
    result_structs = (results if bulky else measured(results)).select(
        F.struct("*").alias(result_col)
    )
    join_condition = [
        F.col("doc_id").eqNullSafe(F.col(result_col)["doc_id"]),
        F.col(variant_col) == F.col(result_col)["variant"],
    ]
    joined = docs.withColumn(variant_col, F.xxhash64(text())).join(
        result_structs, join_condition, "left"
    )
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        variant_col, result_col
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_excerpts(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``excerpt``: the bytes of the document from ``byte_start`` up to ``byte_end``.

    Spans are grouped by document before the join to avoid copying the text for each span.
    """
    span_columns = [name for name in spans.columns if name not in KEY_COLUMNS]
    spans_by_doc = spans.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct(*span_columns)).alias("places")
    )

    def extract_excerpts(data: Column) -> Column:
        def add_excerpt(span: Column) -> Column:
            start, end = span["byte_start"], span["byte_end"]
            return span.withField("excerpt", F.substring(data, start + 1, end - start))

        return F.transform("places", add_excerpt)

    joined = attach(texts, stored(spans_by_doc, "places"), KEY_COLUMNS)
    return joined.select(
        *KEY_COLUMNS, F.inline(let(F.col("text").cast("binary"), extract_excerpts))
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(to_struct_type(schema))


def _sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def compute_arrow_columns(
    func: Callable[..., Sequence],
    schema: str,
    *columns: Column,
    setup: Callable[[], object] | None = None,
) -> dict[str, Column]:
    """Apply ``func`` as a scalar Arrow UDF and return one column per field of ``schema``.

    Input is chunked to about a megabyte of the first column to bound memory use. If given,
    ``setup`` runs once per task and its result is passed to ``func`` as the first argument. UDFs
    without ``setup`` can share a Python worker.
    """
    output_schema = arrow_schema(schema)

    def apply_in_chunks(
        chunk_fn: Callable[..., Sequence], arrays: tuple
    ) -> Iterator[pa.Array]:
        for chunk in chunk_slices(_sizes(arrays[0])):
            result = chunk_fn(*(array[chunk] for array in arrays))
            yield pa.record_batch(list(result), schema=output_schema).to_struct_array()

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(apply_in_chunks(func, arrays)))

    def process_partition(
        batches: Iterator[tuple[pa.Array, ...]],
    ) -> Iterator[pa.Array]:
        chunk_fn = partial(func, setup())
        for batch in batches:
            yield from apply_in_chunks(
                chunk_fn, batch if isinstance(batch, tuple) else (batch,)
            )

    result_struct = F.arrow_udf(process_partition if setup else process_batch, schema)(
        *columns
    )
    return {name: result_struct[name] for name in output_schema.names}


def flat_map_texts(
    texts: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Flat-map :func:`select_keyed_texts` rows to the document key plus the ``schema`` columns.

    ``func`` receives about a megabyte of texts at a time. It returns the index of each output
    row's source text within that chunk, followed by the output columns.
    """
    schema = f"doc_id long, variant long, {schema}"
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(_sizes(batch["text"])):
                source_indices, *values = func(batch["text"][chunk])
                keys = batch[chunk].select(KEY_COLUMNS).take(source_indices)
                yield pa.record_batch([*keys.columns, *values], schema=output_schema)

    return texts.mapInArrow(process_partition, schema)
