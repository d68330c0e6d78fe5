"""Load delivered CSV data as is, with validation and quarantine, or by each file's header."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.ingest.records import (
    by_header,
    parse_by_position,
    raw_cell,
    data_records,
    extract_file_headers,
)
from shelfline.operators.cleaning import (
    all_of,
    has_category,
    is_complete,
    has_positive_price_and_rating,
)
from shelfline.schema import NUMBER_COLUMNS, PRODUCT_COLUMNS, PRODUCT_SCHEMA
from shelfline.sources.csv import read_typed
from shelfline.sources.folders import require_disjoint_paths
from shelfline.sources.parquet import store
from shelfline.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

ACCEPTED = "accepted"


def land_files(
    spark: SparkSession,
    source: str,
    target: str,
    schema: StructType | str = PRODUCT_SCHEMA,
) -> DataFrame:
    """Overwrite ``target`` with the uncleaned CSV rows from ``source`` and return the table."""
    require_disjoint_paths(spark, source, target)
    return store(read_typed(spark, source, schema), target)


def _validation_status() -> Column:
    """Return the first rejection reason for a :func:`parse_by_position` record, or ``accepted``."""
    has_valid_numbers = all_of(
        F.col(name).isNotNull() | raw_cell(name).isNull() for name in NUMBER_COLUMNS
    )
    return (
        F.when(F.col("csv_text") == "", "blank")
        .when(F.size("fields") < len(PRODUCT_COLUMNS), "short")
        .when(~has_valid_numbers, "bad_number")
        .when(~has_category(), "no_category")
        .when(~has_positive_price_and_rating(), "not_positive")
        .when(~is_complete(), "incomplete")
        .otherwise(ACCEPTED)
    )


@dataclass(frozen=True)
class ValidatedLoadResult:
    """The two tables written by :func:`load_with_quarantine`."""

    accepted: DataFrame
    quarantine: DataFrame

    def statuses(self) -> DataFrame:
        """Return the status of every data record: ``accepted`` or its rejection reason."""
        accepted = self.accepted.select(
            "file_id", "record_no", F.lit(ACCEPTED).alias("status")
        )
        return accepted.union(self.quarantine.select("file_id", "record_no", "reason"))


def load_with_quarantine(records: DataFrame, target: str) -> ValidatedLoadResult:
    """Write the valid records and quarantine the rest with their raw text and rejection reason.

    Overwrites ``accepted`` and ``quarantine`` under ``target``, and raises an error if their row
    counts do not reconcile with the number of input data records.
    """
    validated = (
        parse_by_position(
            data_records(records, extract_file_headers(records).drop("header_names"))
        )
        .withColumn("reason", F.nullif(_validation_status(), F.lit(ACCEPTED)))
        .withColumn("csv_text", F.when(F.col("reason").isNotNull(), F.col("csv_text")))
        .select("file_id", "record_no", "csv_text", "reason", *PRODUCT_COLUMNS)
        .persist()
    )
    try:
        is_rejected = F.col("reason").isNotNull()
        result = ValidatedLoadResult(
            store(
                validated.filter(~is_rejected).drop("csv_text", "reason"),
                f"{target}/accepted",
            ),
            store(
                validated.filter(is_rejected).drop(*PRODUCT_COLUMNS),
                f"{target}/quarantine",
            ),
        )
    finally:
        validated.unpersist()

    input_count = records.agg(F.count("*") - F.count_distinct("file_id")).first()[0]
    accepted_count = result.accepted.count()
    quarantined_count = result.quarantine.count()
    summary = f"{input_count} records read, {accepted_count} accepted, {quarantined_count} quarantined"
    if accepted_count + quarantined_count != input_count:
        raise RuntimeError(f"the outputs in {target} do not add up: {summary}")
    log.info("%s", summary)
    return result


@dataclass(frozen=True)
class HeaderLoadResult:
    """The two tables written by :func:`load_by_header`."""

    products: DataFrame
    drifted_files: DataFrame


def load_by_header(records: DataFrame, target: str) -> HeaderLoadResult:
    """Load files with any column order and number format into one typed, uncleaned table.

    Overwrites ``products`` and ``drifted_files`` under ``target``. The latter reports schema drift:
    each file whose header is missing product columns or has unknown ones.
    """
    headers = checkpoint_dataframe(extract_file_headers(records))
    expected_columns = F.lit(list(PRODUCT_COLUMNS))
    drifted_files = headers.select(
        "file_id",
        F.array_except(expected_columns, "header_names").alias("absent_columns"),
        F.array_except("header_names", expected_columns).alias("unknown_columns"),
    ).filter(F.size("absent_columns") + F.size("unknown_columns") > 0)
    result = HeaderLoadResult(
        store(by_header(records, headers), f"{target}/products"),
        store(drifted_files, f"{target}/drifted_files"),
    )
    log.info("%d files have absent or unknown columns", result.drifted_files.count())
    return result
