"""Jobs for the wide export, whose values are strings in the shop's display format."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.cells import parse_displayed, strip_formatting
from shelfline.functions.text import empty_as_null
from shelfline.operators.cleaning import all_of, is_clean
from shelfline.operators.counting import RowCounts
from shelfline.operators.evaluation import evaluated_once
from shelfline.reports.categories import report_metrics
from shelfline.schema import (
    NUMBER_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_SCHEMA,
    TEXT_COLUMNS,
    to_struct_type,
)
from shelfline.sources.csv import read_as_strings, write_csv
from shelfline.sources.folders import require_disjoint_paths
from shelfline.sources.parquet import store, write_parquet

log = logging.getLogger(__name__)


def rewrite_export(
    spark: SparkSession, source: str, target: str, preview_rows: int = 5
) -> None:
    """Print a preview of the downloaded CSV files and overwrite ``target`` with a copy of them.

    Values stay strings and are not reformatted: ``12`` in a column with nulls never becomes ``12.0``.
    """
    require_disjoint_paths(spark, source, target)
    listings = read_as_strings(spark, source)
    if preview_rows:
        listings.show(preview_rows)
    write_csv(listings, target)


def _parse_number_columns() -> list[Column]:
    schema = to_struct_type(PRODUCT_SCHEMA)
    return [
        parse_displayed(F.col(name), schema[name].dataType).alias(name)
        for name in NUMBER_COLUMNS
    ]


def repair_numbers(listings: DataFrame) -> DataFrame:
    """Return typed product columns, an ``unparsed_cells`` count and the raw ``cells`` as a struct.

    Values are neither derived from other columns nor range-checked.
    """
    parsed = listings.select(
        *TEXT_COLUMNS,
        *_parse_number_columns(),
        F.struct(*PRODUCT_COLUMNS).alias("cells"),
    )
    unparsed_count = sum(
        F.when((F.col("cells")[name] != "") & F.col(name).isNull(), 1).otherwise(0)
        for name in NUMBER_COLUMNS
    )
    return parsed.withColumn("unparsed_cells", unparsed_count)


def write_repaired_products(listings: DataFrame, target: str) -> DataFrame:
    """Overwrite ``products`` under ``target`` with the typed rows and return that table.

    Rows in which a number failed to parse also have their raw values written to ``unparsed``.
    """
    repaired = repair_numbers(listings)
    parse_failures = repaired.filter(F.col("unparsed_cells") > 0).select(
        "cells.*", "unparsed_cells"
    )
    write_parquet(parse_failures, f"{target}/unparsed")
    return store(repaired.drop("cells"), f"{target}/products")


def build_export_category_report(listings: DataFrame) -> DataFrame:
    """Build the category report from the repaired rows.

    ``plain_products`` counts the rows that needed no repair, the only ones a typed read would keep.
    """
    is_unformatted = all_of(
        strip_formatting(F.col(name)) == F.col(name) for name in NUMBER_COLUMNS
    )
    parsed = listings.select(
        *(empty_as_null(F.col(name)).alias(name) for name in TEXT_COLUMNS),
        *_parse_number_columns(),
        (is_unformatted & ~F.col("rating_count").contains(".")).alias("is_plain"),
    )
    return (
        evaluated_once(parsed)
        .filter(is_clean())
        .groupBy("category")
        .agg(*report_metrics(), F.count_if("is_plain").alias("plain_products"))
    )


def write_category_report(
    listings: DataFrame, target: str
) -> tuple[DataFrame, RowCounts]:
    """Overwrite ``target`` with :func:`build_export_category_report`; return it and row counts."""
    report = store(build_export_category_report(listings), target)
    valid_count = report.agg(F.zeroifnull(F.sum("total_products"))).first()[0]
    counts = RowCounts(listings.count(), valid_count)
    log.info("wrote the category report to %s: %s", target, counts)
    return report, counts
