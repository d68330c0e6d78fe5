"""Group product variants into families based on shared reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.components import group_by_shared_values
from shelfline.operators.joins import attach
from shelfline.reviews.links import extract_review_links
from shelfline.workspace import checkpoint_dataframe


def assign_variant_families(listings: DataFrame) -> DataFrame:
    """Assign each product to a family: its connected component in the shared-review graph.

    The family id is its smallest product id. A product with no shared reviews is its own family.
    """
    links = checkpoint_dataframe(extract_review_links(listings))
    # Attribute each review to a single product to avoid double counting in family totals.
    review_counts = (
        links.groupBy("review_id")
        .agg(F.min("product_id").alias("product_id"))
        .unionByName(listings.select("product_id").dropna(), allowMissingColumns=True)
        .groupBy("product_id")
        .agg(F.count("review_id").alias("reviews"))
    )
    members = checkpoint_dataframe(
        review_counts.join(
            group_by_shared_values(links, "product_id", "review_id"),
            "product_id",
            "left",
        ).select(
            "product_id",
            "reviews",
            F.coalesce("group_id", "product_id").alias("group_id"),
        )
    )
    families = members.groupBy("group_id").agg(
        F.min("product_id").alias("family_id"),
        F.count("*").alias("family_size"),
        F.sum("reviews").alias("family_reviews"),
    )
    return attach(members, families, ["group_id"]).drop("reviews", "group_id")
