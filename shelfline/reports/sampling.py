"""Deterministic sampling of the catalogue, stratified by category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.numbers import floor_div
from shelfline.operators.cleaning import clean
from shelfline.operators.unique import deduplicate_products
from shelfline.schema import PRODUCT_COLUMNS
from shelfline.workspace import checkpoint_dataframe

_BUCKET_DIGITS = 4


def stratified_sample(products: DataFrame, sampling_factor: int = 10) -> DataFrame:
    """Sample exactly one in ``sampling_factor`` products per category, rounded up, with weights.

    Selects the products whose ids have the smallest SHA-256 digests. Digests are uniform, so their
    prefixes split each category evenly into 65,536 buckets. Cumulative bucket counts identify the
    buckets needed to fill the quota, and only those are ranked, each in its own window partition.
    """
    hashed_products = checkpoint_dataframe(
        deduplicate_products(clean(products))
        .withColumn("digest", F.sha2("product_id", 256))
        .withColumn("bucket", F.substring("digest", 1, _BUCKET_DIGITS))
    )
    category_window = Window.partitionBy("category")
    selected_buckets = (
        hashed_products.groupBy("category", "bucket")
        .agg(F.count("*").alias("size"))
        .withColumns(
            {
                "ahead": F.sum("size").over(category_window.orderBy("bucket"))
                - F.col("size"),
                "population": F.sum("size").over(category_window),
            }
        )
        .withColumn(
            "quota",
            floor_div(F.col("population") + (sampling_factor - 1), sampling_factor),
        )
        .filter(F.col("ahead") < F.col("quota"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("category", "bucket").orderBy("digest")
    )
    return (
        hashed_products.join(selected_buckets, ["category", "bucket"])
        .withColumn("position", F.col("ahead") + rank_in_bucket)
        .filter(F.col("position") <= F.col("quota"))
        .select(
            *PRODUCT_COLUMNS,
            (F.col("population") / F.col("quota")).alias("sample_weight")
        )
    )
