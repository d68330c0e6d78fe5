"""Price analysis by category: quartiles, outliers, Pareto frontier and cheaper alternatives."""

import math
import sys
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import as_decimal, multiply_as_decimal
from shelfline.operators.joins import attach
from shelfline.operators.running import after, before, with_running
from shelfline.operators.skyline import compute_skyline
from shelfline.operators.trailing import with_trailing_minimum
from shelfline.operators.unique import catalogue
from shelfline.workspace import checkpoint_dataframe


def compute_price_quartiles(offers: DataFrame) -> DataFrame:
    """Compute exact quartiles per category: the prices at positions n/4 and 3n/4, rounded up.

    Uses cumulative counts over distinct prices, so no task holds all of a category's prices.
    """
    price_counts = offers.groupBy("category", "discounted_price").agg(
        F.count("*").alias("equal")
    )
    running_counts = with_running(
        price_counts,
        ["category"],
        ["discounted_price"],
        lower=before(F.sum, "equal"),
        higher=after(F.sum, "equal"),
    )
    cumulative_count = F.zeroifnull("lower") + F.col("equal")
    total = cumulative_count + F.zeroifnull("higher")

    def compute_quartile(quartile: int) -> Column:
        return F.min(
            F.when(4 * cumulative_count >= quartile * total, F.col("discounted_price"))
        )

    return running_counts.groupBy("category").agg(
        compute_quartile(1).alias("lower_quartile"),
        compute_quartile(3).alias("upper_quartile"),
    )


def find_price_outliers(products: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find products priced more than ``iqr_multiplier`` IQRs outside their category's quartiles."""

    def compute_fence(near_quartile: str, far_quartile: str) -> Column:
        quartiles = F.col(near_quartile), F.col(far_quartile)
        exact, approximate = (
            a + (a - b) * iqr_multiplier
            for a, b in (map(as_decimal, quartiles), quartiles)
        )
        return F.coalesce(exact.cast("double"), approximate)

    offers = checkpoint_dataframe(
        catalogue(products).select("product_id", "category", "discounted_price")
    )
    fences = compute_price_quartiles(offers).withColumns(
        {
            "low_fence": compute_fence("lower_quartile", "upper_quartile"),
            "high_fence": compute_fence("upper_quartile", "lower_quartile"),
        }
    )
    price = F.col("discounted_price")
    side = F.when(price < F.col("low_fence"), "low").when(
        price > F.col("high_fence"), "high"
    )
    return (
        attach(offers, fences, ["category"])
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
        .drop("low_fence", "high_fence")
    )


def find_pareto_frontier(products: DataFrame) -> DataFrame:
    """Find each category's non-dominated products by price, rating and popularity."""
    offers = catalogue(products).select(
        "product_id", "category", "discounted_price", "rating", "rating_count"
    )
    return compute_skyline(
        offers,
        ["category"],
        cost="discounted_price",
        grade="rating",
        merit="rating_count",
    )


def find_cheaper_alternatives(products: DataFrame, min_percent: int = 80) -> DataFrame:
    """Find a slightly cheaper, higher-rated alternative in the same category for each product.

    Candidates cost less, but at least ``min_percent`` of the product's price. The highest-rated
    candidate is selected, with ties broken by lowest price. The alternative's columns are null if
    no candidate is rated higher than the product.
    """
    if not 0 < min_percent < 100:
        raise ValueError("min_percent must lie between 0 and 100")
    max_price_ratio = Fraction(100, min_percent)
    # Keep blocks slightly narrower than the range to absorb rounding error in the logarithm.
    block_width = 0.999 * math.log(max_price_ratio)
    price = F.col("discounted_price")
    matched = with_trailing_minimum(
        catalogue(products).select(
            "product_id", "category", "discounted_price", "rating"
        ),
        "best",
        keys=["category"],
        row_id="product_id",
        value=F.struct((-F.col("rating")).alias("negated_rating"), price, "product_id"),
        position=price,
        reach=F.least(
            multiply_as_decimal(price, max_price_ratio), F.lit(sys.float_info.max)
        ),
        block_of=lambda amount: F.floor(F.log(amount) / block_width),
    )
    alternative = F.when(-F.col("best.negated_rating") > F.col("rating"), F.col("best"))
    return matched.select(
        "product_id",
        "discounted_price",
        "rating",
        alternative["product_id"].alias("alternative_id"),
        alternative["discounted_price"].alias("alternative_price"),
        (-alternative["negated_rating"]).alias("alternative_rating"),
    )
