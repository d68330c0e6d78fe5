"""Write cleaned and deduplicated versions of the typed catalogue for downstream jobs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import descending_sort_key
from shelfline.operators.cleaning import is_clean, is_filled
from shelfline.operators.counting import RowCounts, filter_and_count
from shelfline.operators.unique import TIE_BREAK_COLUMNS, get_first_per_key
from shelfline.schema import PRODUCT_COLUMNS
from shelfline.sources.parquet import store, write_parquet

log = logging.getLogger(__name__)


def write_clean_products(
    products: DataFrame, target: str
) -> tuple[DataFrame, RowCounts]:
    """Overwrite ``target`` with the clean rows; return the written table and row counts."""
    clean_products, observation = filter_and_count(products, is_clean())
    stored = store(clean_products, target)
    counts = RowCounts(**observation.get)
    log.info("wrote the clean products to %s: %s", target, counts)
    return stored, counts


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep the most complete row per product id, breaking ties by highest rating count.

    Adds ``copies`` (total rows) and ``versions`` (distinct rows) per id. The input need not be
    clean. The selected row is kept intact; values are never merged across rows.
    """
    missing_count = sum((~is_filled(name)).cast("int") for name in PRODUCT_COLUMNS)
    dedup_order = [
        missing_count,
        F.isnull("rating_count"),
        descending_sort_key("rating_count"),
    ]
    for name in TIE_BREAK_COLUMNS:
        dedup_order += [F.isnull(name), name]
    versions = (
        products.filter(F.col("product_id").isNotNull())
        .groupBy(*PRODUCT_COLUMNS)
        .count()
    )
    deduplicated = get_first_per_key(
        versions,
        ["product_id"],
        dedup_order,
        copies=F.sum("count"),
        versions=F.count("*"),
    )
    return deduplicated.drop("count")


def write_deduplicated_products(products: DataFrame, target: str) -> DataFrame:
    """Overwrite ``products`` under ``target`` with :func:`deduplicate_products`; return that table.

    Rows with a null id are written separately to ``without_id``.
    """
    write_parquet(products.filter(F.col("product_id").isNull()), f"{target}/without_id")
    return store(deduplicate_products(products), f"{target}/products")
