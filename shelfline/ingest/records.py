"""Parse archived CSV records, given as rows of ``file_id``, ``record_no`` and ``csv_text``.

The record with the lowest ``record_no`` in each file is its header.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfline.functions.cells import (
    field_text,
    parse_cell,
    parse_displayed,
    split_csv_record,
)
from shelfline.operators.joins import attach, broadcast_if_small
from shelfline.schema import PRODUCT_COLUMNS, PRODUCT_SCHEMA, to_struct_type
from shelfline.workspace import checkpoint_dataframe


def extract_file_headers(records: DataFrame) -> DataFrame:
    """Return each file's ``header_no`` and its space-trimmed, lowercased ``header_names``."""
    header_names = F.transform(
        split_csv_record(F.min_by("csv_text", "record_no")),
        lambda field: F.lower(F.trim(F.coalesce(field_text(field), F.lit("")))),
    )
    return records.groupBy("file_id").agg(
        F.min("record_no").alias("header_no"), header_names.alias("header_names")
    )


def data_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-header records, joined with their file's remaining ``headers`` columns."""
    joined = attach(
        records, broadcast_if_small(checkpoint_dataframe(headers)), ["file_id"]
    )
    return joined.filter(F.col("record_no") != F.col("header_no")).drop("header_no")


def raw_cell(name: str) -> Column:
    """Return a product column's raw text from :func:`parse_by_position`; null if absent or empty."""
    return F.col(f"{name}_cell")


def _with_product_columns(
    records: DataFrame,
    positions: Sequence[Column | int],
    parse: Callable[[Column, DataType], Column],
) -> DataFrame:
    # Use a separate projection per step so that the type checks do not repeat the unquoting.
    raw_columns = {
        f"{name}_cell": field_text(F.get("fields", position))
        for name, position in zip(PRODUCT_COLUMNS, positions)
    }
    schema = to_struct_type(PRODUCT_SCHEMA)
    typed_columns = {
        field.name: parse(raw_cell(field.name), field.dataType) for field in schema
    }
    split_records = records.withColumn("fields", split_csv_record("csv_text"))
    return split_records.withColumns(raw_columns).withColumns(typed_columns)


def parse_by_position(records: DataFrame) -> DataFrame:
    """Add each record's raw ``fields`` and parse the first eight as unformatted product columns."""
    return _with_product_columns(records, range(len(PRODUCT_COLUMNS)), parse_cell)


def by_header(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the non-empty data records into product rows, resolving columns by header name.

    Numbers may be formatted for display. Columns missing from the header are null.
    """
    layout = F.array(
        *(F.array_position("header_names", name) - 1 for name in PRODUCT_COLUMNS)
    )
    file_layouts = headers.select(
        "file_id", "header_no", layout.cast("array<int>").alias("layout")
    )
    non_empty_records = data_records(records, file_layouts).filter(
        F.col("csv_text") != ""
    )
    positions = [F.col("layout")[index] for index in range(len(PRODUCT_COLUMNS))]
    parsed = _with_product_columns(non_empty_records, positions, parse_displayed)
    return parsed.select("file_id", "record_no", *PRODUCT_COLUMNS)
