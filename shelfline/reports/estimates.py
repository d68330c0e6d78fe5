"""Approximate metrics over the whole feed, computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import is_finite
from shelfline.functions.text import department
from shelfline.functions.times import utc_date


def build_daily_product_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of product ids per department and UTC send date.

    A sketch has ``2 ** precision`` registers; the default gives a standard error of 0.8%.
    """
    # Hash first because the sketch ignores the empty string, which is a valid product id.
    sketch = F.hll_sketch_agg(F.xxhash64("product_id"), precision)
    return (
        events.dropna(subset=["product_id", "category"])
        .groupBy(
            department().alias("department"), utc_date("sent_at").alias("sent_date")
        )
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct products over a department and week cube."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.withColumn("week_start", F.trunc("sent_date", "week"))
        .cube("department", "week_start")
        .agg(estimate.alias("approx_products"))
    )


def estimate_price_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate price percentiles per category.

    Each estimate is an observed price with a rank error of at most ``row_count / accuracy``.
    """
    price = F.col("discounted_price")
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        events.filter(F.col("category").isNotNull() & (price > 0) & is_finite(price))
        .groupBy("category")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(price, quantiles, accuracy).alias("prices"),
        )
        .select(
            "category",
            "row_count",
            F.posexplode("prices").alias("index", "approx_price"),
        )
        .withColumn("percent_point", F.get(F.lit(list(percentiles)), F.col("index")))
        .select("category", "percent_point", "row_count", "approx_price")
    )
