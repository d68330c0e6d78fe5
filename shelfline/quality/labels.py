"""Detection of spelling variants that split one category across several report rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import descending_sort_key
from shelfline.functions.text import without_accents
from shelfline.operators.joins import attach
from shelfline.workspace import checkpoint_dataframe


def normalize_label(category: Column) -> Column:
    """Lowercase a category path, strip accents, trim each level and drop empty levels."""
    levels = F.transform(
        F.split(F.lower(without_accents(category)), r"\|"), lambda level: F.trim(level)
    )
    return F.array_join(F.array_remove(levels, ""), "|")


def find_label_variants(products: DataFrame) -> DataFrame:
    """Map each variant of a category label to its canonical (most frequent) spelling."""
    labels = checkpoint_dataframe(
        products.filter(F.isnotnull("category"))
        .groupBy("category")
        .agg(
            F.count("*").alias("row_count"),
            normalize_label(F.col("category")).alias("plain"),
        )
    )
    canonical_labels = labels.groupBy("plain").agg(
        F.min_by(
            "category", F.struct(descending_sort_key("row_count"), "category")
        ).alias("usual_category"),
        F.max("row_count").alias("usual_row_count"),
    )
    matched = attach(labels, canonical_labels, ["plain"]).drop("plain")
    return matched.filter(F.col("category") != F.col("usual_category"))
