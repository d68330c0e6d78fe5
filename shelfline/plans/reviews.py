"""Analyses of the reviews in the listings export."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import sql
from shelfline.reviews.families import assign_variant_families
from shelfline.reviews.influence import compute_pagerank
from shelfline.reviews.links import extract_reviewer_links, store_reviews
from shelfline.reviews.neighbours import find_nearest_neighbours
from shelfline.reviews.themes import extract_department_themes
from shelfline.sources.tables import read_table
from shelfline.workspace import new_folder


def listing_reviews_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the comma-separated review lists and write a table of product, review and reviewer."""
    listings_df = read_table(spark, data_dir, "source_listings")
    reviews_df, _ = store_reviews(listings_df, new_folder(spark, "reviews"))
    return reviews_df


LISTING_REVIEWS_UNPACK_SQL = """
WITH lists AS (
    SELECT product_id, string_split(review_ids, ',') AS reviews,
        string_split(reviewer_ids, ',') AS reviewers
    FROM source_listings WHERE product_id IS NOT NULL),
items AS (
    SELECT product_id, trim(reviews[n], ' ') AS review_id,
        if(len(reviews) = len(reviewers), nullif(trim(reviewers[n], ' '), ''), NULL) AS reviewer
    FROM (SELECT *, generate_subscripts(reviews, 1) AS n FROM lists))
SELECT product_id, review_id, min(reviewer) AS reviewer_id,
    count(*) OVER (PARTITION BY review_id) AS product_count
FROM items WHERE review_id <> '' GROUP BY product_id, review_id"""


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five products that share the most reviewers with it."""
    return find_nearest_neighbours(
        extract_reviewer_links(read_table(spark, data_dir, "source_listings"))
    )


CO_REVIEWED_PRODUCTS_SQL = f"""
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS reviewers
    FROM {sql.links("reviewer_ids", "reviewer_id")})
SELECT a.product_id,
    row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS place,
    b.product_id AS other_id, count(*) AS shared_reviewers,
    count(*) / (min(a.reviewers + b.reviewers) - count(*)) AS overlap
FROM links a JOIN links b ON a.reviewer_id = b.reviewer_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id QUALIFY place <= 5"""


def variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids into variant families using connected components over shared reviews."""
    return assign_variant_families(read_table(spark, data_dir, "source_listings"))


VARIANT_FAMILIES_SQL = f"""
WITH RECURSIVE links AS {sql.links("review_ids", "review_id")},
reach AS (
    SELECT product_id, product_id AS reached FROM source_listings WHERE product_id IS NOT NULL
    UNION
    SELECT reach.product_id, b.product_id
    FROM reach JOIN links a ON a.product_id = reached JOIN links b ON b.review_id = a.review_id),
members AS (SELECT product_id, min(reached) AS family_id FROM reach GROUP BY product_id),
families AS (
    SELECT family_id, count(DISTINCT product_id) AS family_size,
        count(DISTINCT review_id) AS family_reviews
    FROM members LEFT JOIN links USING (product_id) GROUP BY family_id)
SELECT * FROM members JOIN families USING (family_id)"""


def product_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the graph of shared reviewers."""
    return compute_pagerank(
        extract_reviewer_links(read_table(spark, data_dir, "source_listings"))
    )


def review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract positive and negative review themes per department."""
    return extract_department_themes(read_table(spark, data_dir, "source_listings"))
