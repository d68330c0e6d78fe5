"""Cleaning rules for product rows. All of them also work on streaming DataFrames."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import is_finite
from shelfline.schema import DOUBLE_COLUMNS, PRODUCT_COLUMNS


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions)


def is_filled(column_name: str) -> Column:
    """Check that a product column is neither null nor NaN. Empty strings pass."""
    is_not_null = F.col(column_name).isNotNull()
    return (
        is_not_null & ~F.isnan(column_name)
        if column_name in DOUBLE_COLUMNS
        else is_not_null
    )


def has_category() -> Column:
    """Check that ``category`` is not null (cleaning rule 1)."""
    return is_filled("category")


def has_positive_price_and_rating() -> Column:
    """Check that the selling price and rating are positive (cleaning rule 2). NaN passes."""
    return (F.col("discounted_price") > 0) & (F.col("rating") > 0)


def is_complete() -> Column:
    """Check that none of the eight product columns is null or NaN (cleaning rule 3)."""
    return all_of(is_filled(name) for name in PRODUCT_COLUMNS)


def is_clean() -> Column:
    """Check that a row passes all three cleaning rules. Never evaluates to null."""
    return is_complete() & has_positive_price_and_rating()


def has_finite_numbers() -> Column:
    """Check that prices, discount and rating are all finite."""
    return all_of(is_finite(F.col(name)) for name in DOUBLE_COLUMNS)


def clean(df: DataFrame) -> DataFrame:
    """Keep rows that pass the cleaning rules. Duplicates and implausible values are not removed."""
    return df.filter(is_clean())


def filter_clean_finite_rows(df: DataFrame) -> DataFrame:
    """Keep clean rows with no infinite values, so they are safe for arithmetic."""
    return df.filter(is_clean() & has_finite_numbers())


def filter_priced_events(events: DataFrame) -> DataFrame:
    """Keep events with a product id and a positive, finite selling price, ignoring other columns."""
    price = F.col("discounted_price")
    return events.filter(
        F.col("product_id").isNotNull() & (price > 0) & is_finite(price)
    )
