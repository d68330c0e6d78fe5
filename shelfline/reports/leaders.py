"""Product rankings. "Top rated" means filtered to high ratings, then ordered by popularity."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import department
from shelfline.operators.joins import attach
from shelfline.operators.ranking import get_top_n_per_group, get_top_n
from shelfline.operators.unique import TIE_BREAK_COLUMNS, build_rated_catalogue


@dataclass(frozen=True)
class TopRatedRule:
    """Result size and exclusive rating and rating count thresholds for a top-rated list."""

    size: int = 20
    rating_above: float = 4.5
    count_above: int = 35_000

    def qualifies(self) -> Column:
        """Return a predicate that matches rows strictly above both thresholds."""
        return (F.col("rating") > self.rating_above) & (
            F.col("rating_count") > self.count_above
        )


DEFAULT_TOP_RATED_RULE = TopRatedRule()


def popularity_order() -> list[Column | str]:
    """Return sort keys for descending rating count, with tie-breakers for a deterministic top N."""
    return [F.desc("rating_count"), "product_id", *TIE_BREAK_COLUMNS]


def get_most_rated(
    clean_df: DataFrame, size: int = DEFAULT_TOP_RATED_RULE.size
) -> DataFrame:
    """Return the top rows by rating count, ranked in ``place``. Duplicates rank separately."""
    return get_top_n(clean_df, popularity_order(), size)


def get_top_rated(
    clean_df: DataFrame, rule: TopRatedRule = DEFAULT_TOP_RATED_RULE
) -> DataFrame:
    """Return the most popular rows that satisfy ``rule``."""
    return get_most_rated(clean_df.filter(rule.qualifies()), rule.size)


def get_top_rated_per_group(
    clean_df: DataFrame,
    keys: Sequence[str],
    rule: TopRatedRule = DEFAULT_TOP_RATED_RULE,
) -> DataFrame:
    """Return the most popular rows that satisfy ``rule`` in each group defined by ``keys``."""
    return get_top_n_per_group(
        clean_df.filter(rule.qualifies()), keys, popularity_order(), rule.size
    )


def get_top_by_weighted_rating(
    products: DataFrame, size: int = 20, prior_weight: int = 1000
) -> DataFrame:
    """Return each department's top products by Bayesian average rating.

    A product's score is its mean rating after adding ``prior_weight`` ratings at the mean of its
    category, so a 5.0 from three buyers ranks below a 4.8 from fifty thousand.
    """
    rated_products = build_rated_catalogue(products).select(
        "product_id", "category", "rating", "rating_count"
    )
    category_means = rated_products.groupBy("category").agg(
        F.avg("rating").alias("category_rating")
    )
    count = F.col("rating_count").cast("double")
    weighted_sum = count * F.col("rating") + prior_weight * F.col("category_rating")
    scored = attach(rated_products, category_means, ["category"]).withColumns(
        {"department": department(), "score": weighted_sum / (count + prior_weight)}
    )
    # Round so that floating-point error does not break ties between equal scores.
    order = [F.desc(F.round("score", 9)), "product_id"]
    return get_top_n_per_group(scored, ["department"], order, size).select(
        "department",
        "place",
        "product_id",
        "rating",
        "rating_count",
        "category_rating",
        "score",
    )
