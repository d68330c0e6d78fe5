"""Audit of delivered CSV files: header validation, record counts and duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.ingest.records import parse_by_position, extract_file_headers
from shelfline.operators.cleaning import is_clean
from shelfline.operators.joins import attach
from shelfline.operators.running import with_row_number
from shelfline.schema import PRODUCT_COLUMNS
from shelfline.workspace import checkpoint_dataframe


def _header_status(header_names: Column) -> Column:
    expected = F.lit(list(PRODUCT_COLUMNS))
    return (
        F.when(header_names == expected, "ok")
        .when(F.slice(header_names, 1, len(PRODUCT_COLUMNS)) == expected, "extra")
        .when(F.size(F.array_except(expected, header_names)) == 0, "reordered")
        .otherwise("missing")
    )


def _fingerprint(position: Column, content: Column) -> Column:
    """Aggregate a sequence into a 240-bit fingerprint, independent of row processing order."""
    digest = F.sha2(F.concat(content, position.cast("string").cast("binary")), 256)
    chunks = (
        F.conv(F.substring(digest, start, 15), 16, 10) for start in (1, 16, 31, 46)
    )
    return F.array(*(F.bit_xor(chunk.cast("bigint")) for chunk in chunks))


def audit_deliveries(records: DataFrame) -> DataFrame:
    """Return one row per file with its header status, record counts and any file it duplicates.

    ``same_as_file`` is the lowest id among the files with the same records in the same order,
    regardless of record numbering. Files are compared by fingerprint, so their contents are never
    collected.
    """
    hashed_records = parse_by_position(records).select(
        "file_id",
        "record_no",
        F.unhex(F.sha2("csv_text", 256)).alias("digest"),
        (F.col("csv_text") != "").alias("filled"),
        is_clean().alias("kept"),
    )
    is_data = F.col("position") > 1
    file_stats = checkpoint_dataframe(
        with_row_number(hashed_records, ["file_id"], ["record_no"], "position")
        .groupBy("file_id")
        .agg(
            F.count_if(is_data & F.col("filled")).alias("data_records"),
            F.count_if(is_data & F.col("kept")).alias("kept_records"),
            _fingerprint(F.col("position"), F.col("digest")).alias("fingerprint"),
        )
    )
    canonical_files = file_stats.groupBy("fingerprint").agg(
        F.min("file_id").alias("same_as_file")
    )
    return (
        attach(file_stats, canonical_files, ["fingerprint"])
        .join(extract_file_headers(records), "file_id")
        .select(
            "file_id",
            _header_status(F.col("header_names")).alias("header_status"),
            "data_records",
            "kept_records",
            "same_as_file",
        )
    )
