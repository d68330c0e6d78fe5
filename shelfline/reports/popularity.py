"""Distribution of rating counts, the catalogue's only proxy for sales, by product and brand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import descending_sort_key
from shelfline.functions.text import brand
from shelfline.operators.joins import attach
from shelfline.operators.running import after, before, with_running
from shelfline.operators.unique import build_rated_catalogue
from shelfline.workspace import checkpoint_dataframe


def assign_abc_classes(
    products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank rated products by popularity and assign ABC classes by cumulative share of ratings.

    A product is in class A if higher-ranked products hold less than ``a_percent`` of all ratings,
    in B if they hold less than ``b_percent``, and otherwise in C, the long tail.
    """
    count = F.col("rating_count").cast("decimal(20,0)")
    ranked = with_running(
        build_rated_catalogue(products).select("product_id", "rating_count"),
        [],
        [descending_sort_key("rating_count"), "product_id"],
        products_ahead=before(F.sum, F.lit(1)),
        ratings_ahead=before(F.sum, count),
        ratings_behind=after(F.sum, count),
    )
    preceding_count = F.zeroifnull("ratings_ahead")
    total = preceding_count + count + F.zeroifnull("ratings_behind")
    abc_class = (
        F.when(preceding_count * 100 < total * a_percent, "A")
        .when(preceding_count * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        (F.zeroifnull("products_ahead") + 1).alias("place"),
        "rating_count",
        ((preceding_count + count).cast("double") / total.cast("double")).alias(
            "running_share"
        ),
        abc_class.alias("abc_class"),
    )


def compute_brand_shares(products: DataFrame) -> DataFrame:
    """Compute each brand's share of its category's ratings and the category's Herfindahl index."""
    brand_totals = checkpoint_dataframe(
        build_rated_catalogue(products)
        .filter(F.trim("product_name") != "")
        .groupBy("category", brand().alias("brand"))
        .agg(
            F.count("*").alias("product_count"),
            F.sum("rating_count").alias("total_rating_count"),
        )
    )
    rating_count = F.col("total_rating_count").cast("double")
    category_stats = brand_totals.groupBy("category").agg(
        F.sum(rating_count).alias("category_ratings"),
        (F.sum(rating_count**2) / F.sum(rating_count) ** 2).alias("concentration"),
    )
    share = (rating_count / F.col("category_ratings")).alias("rating_share")
    return attach(brand_totals, category_stats, ["category"]).select(
        *brand_totals.columns, share, "concentration"
    )
