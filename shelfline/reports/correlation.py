"""Correlation of discounts with ratings and popularity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.cleaning import filter_clean_finite_rows
from shelfline.operators.joins import attach
from shelfline.operators.running import before, with_running

_ZERO_TOLERANCE = 1e-9


def compute_discount_correlations(products: DataFrame) -> DataFrame:
    """Correlate the discount with the rating and the rating count in each category.

    ``rating_corr`` is the Pearson correlation and ``rating_slope`` the least-squares slope of the
    rating on the discount. Counts are heavy-tailed, so ``popularity_corr`` uses the Spearman
    correlation. A metric is null when a column in its denominator has zero variance.
    """
    clean_rows = ranked = filter_clean_finite_rows(products).select(
        "category", "discount_percentage", "rating", "rating_count"
    )
    for column, rank_col in (
        ("discount_percentage", "discount_rank"),
        ("rating_count", "count_rank"),
    ):
        ranked = attach(
            ranked,
            _compute_average_ranks(clean_rows, column, rank_col),
            ["category", column],
        )

    slope = F.when(
        _has_variance("discount_percentage"),
        F.regr_slope("rating", "discount_percentage"),
    )
    return ranked.groupBy("category").agg(
        F.count("*").alias("row_count"),
        _snap_to_zero(_pearson("discount_percentage", "rating")).alias("rating_corr"),
        _snap_to_zero(slope).alias("rating_slope"),
        _snap_to_zero(_pearson("discount_rank", "count_rank")).alias("popularity_corr"),
    )


def _compute_average_ranks(df: DataFrame, column: str, rank_col: str) -> DataFrame:
    """Rank each distinct value within its category, assigning ties their average rank."""
    value_counts = df.groupBy("category", column).agg(F.count("*").alias("tied"))
    running_counts = with_running(
        value_counts, ["category"], [column], lower=before(F.sum, "tied")
    )
    rank = F.zeroifnull("lower") + (F.col("tied") + 1) / 2
    return running_counts.select("category", column, rank.alias(rank_col))


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)


def _pearson(left: str, right: str) -> Column:
    # F.corr raises on a constant column in ANSI mode.
    correlation = F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    return F.when(_has_variance(left) & _has_variance(right), correlation)


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)
