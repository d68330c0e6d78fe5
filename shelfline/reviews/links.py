"""Explode the export's comma-separated review and reviewer ids into rows."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import empty_as_null, split_comma_list
from shelfline.operators.joins import attach
from shelfline.sources.parquet import store
from shelfline.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)


def _extract_links(
    listings: DataFrame, input_column: str, output_column: str
) -> DataFrame:
    return (
        listings.filter(F.col("product_id").isNotNull())
        .select(
            "product_id", F.explode(split_comma_list(input_column)).alias(output_column)
        )
        .filter(F.col(output_column) != "")
        .distinct()
    )


def extract_review_links(listings: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``product_id`` and ``review_id``."""
    return _extract_links(listings, "review_ids", "review_id")


def extract_reviewer_links(listings: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``product_id`` and ``reviewer_id``."""
    return _extract_links(listings, "reviewer_ids", "reviewer_id")


def _list_lengths_match() -> Column:
    """Check whether the review and reviewer lists have the same length; null if either is null."""
    return F.array_size(F.split("review_ids", ",")) == F.array_size(
        F.split("reviewer_ids", ",")
    )


def unpack_reviews(listings: DataFrame) -> DataFrame:
    """Return one row per product and review, with the reviewer and the review's product count.

    Reviewers are matched by position, and are null where the two lists differ in length.
    """
    reviews = checkpoint_dataframe(
        listings.filter(F.col("product_id").isNotNull())
        .select(
            "product_id",
            split_comma_list("review_ids").alias("review_id"),
            F.when(_list_lengths_match(), split_comma_list("reviewer_ids"))
            .otherwise(F.array())
            .alias("author"),
        )
        .select("product_id", F.inline(F.arrays_zip("review_id", "author")))
        .filter(F.col("review_id") != "")
        .groupBy("product_id", "review_id")
        .agg(F.min(empty_as_null(F.col("author"))).alias("reviewer_id"))
    )
    product_counts = reviews.groupBy("review_id").agg(
        F.count("*").alias("product_count")
    )
    return attach(reviews, product_counts, ["review_id"])


def store_reviews(listings: DataFrame, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``reviews`` and ``misaligned`` under ``output_path`` and return both tables.

    ``misaligned`` holds the rows whose review and reviewer lists differ in length.
    """
    id_lists = listings.select("product_id", "review_ids", "reviewer_ids").dropna()
    misaligned = store(
        id_lists.filter(~_list_lengths_match()), f"{output_path}/misaligned"
    )
    log.info(
        "%d rows have unequal numbers of reviews and reviewers", misaligned.count()
    )
    return store(unpack_reviews(listings), f"{output_path}/reviews"), misaligned
