"""Trends in rankings, popularity and prices across snapshots."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import department
from shelfline.history.downloads import (
    join_previous_snapshot,
    date_array,
    deduplicate_snapshots,
    get_snapshot_dates,
)
from shelfline.operators.ranking import get_top_n_per_group
from shelfline.reports.leaders import (
    DEFAULT_TOP_RATED_RULE,
    TopRatedRule,
    get_top_rated_per_group,
)
from shelfline.workspace import checkpoint_dataframe


def get_top_rated_changes(
    snapshots: DataFrame, rule: TopRatedRule = DEFAULT_TOP_RATED_RULE
) -> DataFrame:
    """Return products that ``entered``, ``stayed`` in or ``left`` each snapshot's top-rated list."""
    top_rated = get_top_rated_per_group(
        deduplicate_snapshots(snapshots), ["snapshot_date"], rule
    )
    compared = join_previous_snapshot(
        checkpoint_dataframe(top_rated.select("snapshot_date", "product_id", "place")),
        list(pairwise(get_snapshot_dates(snapshots))),
    )
    movement = (
        F.when(F.isnull("then"), "entered")
        .when(F.isnull("now"), "left")
        .otherwise("stayed")
    )
    return compared.select(
        "snapshot_date",
        "product_id",
        "now.place",
        F.col("then.place").alias("previous_place"),
        movement.alias("movement"),
    )


def get_fastest_growing_products(snapshots: DataFrame, size: int = 5) -> DataFrame:
    """Return the top products per snapshot and category by new ratings per day since last seen."""
    product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
    new_ratings = F.col("rating_count") - F.lag("rating_count").over(product_window)
    days = F.datediff("snapshot_date", F.lag("snapshot_date").over(product_window))
    growing_products = (
        deduplicate_snapshots(snapshots)
        .withColumns(
            {"new_ratings": new_ratings, "ratings_per_day": new_ratings / days}
        )
        .filter(F.col("new_ratings") > 0)
    )
    keys = ["snapshot_date", "category"]
    top_products = get_top_n_per_group(
        growing_products, keys, [F.desc("ratings_per_day"), "product_id"], size
    )
    return top_products.select(
        *keys, "place", "product_id", "new_ratings", "ratings_per_day"
    )


def price_index(snapshots: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index per category, with base 100 at the first snapshot.

    Each link is the geometric mean of the price ratios of products in the category on both dates,
    so products that enter or leave do not affect the index. With no matched products, the link is 1.
    """
    dates = get_snapshot_dates(snapshots)
    log_prices = deduplicate_snapshots(snapshots).select(
        "snapshot_date",
        "product_id",
        "category",
        F.log("discounted_price").alias("log_price"),
    )
    log_change = F.when(
        F.col("now.category") == F.col("then.category"),
        F.col("now.log_price") - F.col("then.log_price"),
    )
    links = checkpoint_dataframe(
        join_previous_snapshot(log_prices, list(pairwise(dates)), "left")
        .groupBy("now.category", "snapshot_date")
        .agg(
            F.count(log_change).alias("matched_products"),
            F.avg(log_change).alias("log_link"),
        )
    )
    dense_links = (
        links.select("category")
        .distinct()
        .withColumn("snapshot_date", F.explode(date_array(dates)))
        .join(links, ["category", "snapshot_date"], "left")
    )
    log_link = F.zeroifnull("log_link")
    log_level = F.sum(log_link).over(
        Window.partitionBy("category").orderBy("snapshot_date")
    )
    return dense_links.select(
        "category",
        "snapshot_date",
        F.zeroifnull("matched_products").alias("matched_products"),
        F.exp(log_link).alias("price_link"),
        (100 * F.exp(log_level)).alias("price_index"),
    )


def estimate_price_elasticity(snapshots: DataFrame) -> DataFrame:
    """Estimate the percent change in new ratings per day for a 1% price increase, per department.

    Each interval between a product's consecutive appearances in which its rating count grew is one
    observation, at its starting price. The log-log regression uses product fixed effects, so a
    cheap bestseller's popularity is not attributed to its price. Products with no price variation
    are excluded.
    """
    product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
    new_ratings = F.lead("rating_count").over(product_window) - F.col("rating_count")
    days = F.datediff(F.lead("snapshot_date").over(product_window), "snapshot_date")
    observations = (
        deduplicate_snapshots(snapshots)
        .withColumn("pace", new_ratings / days)
        .filter(F.col("pace") > 0)
    )
    log_rate = F.log("pace")
    log_price = F.log("discounted_price")
    return (
        observations.groupBy(department().alias("department"), "product_id")
        .agg(
            (F.min(log_price) < F.max(log_price)).alias("repriced"),
            F.count("*").alias("spans"),
            F.regr_sxy(log_rate, log_price).alias("covariation"),
            F.regr_sxx(log_rate, log_price).alias("variation"),
        )
        .filter("repriced")
        .groupBy("department")
        .agg(
            F.count("*").alias("repriced_products"),
            F.sum("spans").alias("observations"),
            (F.sum("covariation") / F.sum("variation")).alias("elasticity"),
        )
    )
