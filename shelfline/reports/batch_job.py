"""Batch job that builds the category and top-rated reports from delivered CSV files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.cleaning import is_clean
from shelfline.operators.counting import RowCounts
from shelfline.reports.categories import (
    REPORT_SCHEMA,
    merge_partial_aggregates,
    sort_by_product_count,
    to_partial_aggregates,
    rank_categories,
)
from shelfline.reports.leaders import (
    DEFAULT_TOP_RATED_RULE,
    TopRatedRule,
    get_most_rated,
    get_top_rated,
)
from shelfline.schema import PRODUCT_COLUMNS, PRODUCT_SCHEMA, to_struct_type
from shelfline.sources.csv import read_typed
from shelfline.sources.parquet import read_parquet, write_parquet
from shelfline.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

# Output directory names that downstream consumers depend on.
CATEGORY_REPORT = "sales_by_category"
TOP_RATED_REPORT = "top_rated_products"


def write_reports(
    spark: SparkSession,
    source: str,
    target: str,
    rule: TopRatedRule = DEFAULT_TOP_RATED_RULE,
    partition_by: str | Sequence[str] | None = None,
) -> RowCounts:
    """Clean the CSV files at ``source`` and overwrite both report directories under ``target``.

    The files are read once for both reports. Monitor the returned counts: rows with formatted
    numbers or shifted columns are dropped during cleaning without raising an error.
    """
    aggregated = checkpoint_dataframe(_pre_aggregate(read_typed(spark, source), rule))
    row_count = F.col("total_products")
    is_valid = F.col("category").isNotNull()
    totals = (
        F.zeroifnull(F.sum(value)) for value in (row_count, F.when(is_valid, row_count))
    )
    counts = RowCounts(*aggregated.agg(*totals).first())

    valid_groups = aggregated.filter(is_valid)
    categories = merge_partial_aggregates(valid_groups, ["category"]).select(
        *to_struct_type(REPORT_SCHEMA).names
    )
    write_parquet(
        sort_by_product_count(categories), f"{target}/{CATEGORY_REPORT}", partition_by
    )
    candidates = F.array_repeat(
        "candidate", F.least(row_count, F.lit(rule.size)).cast("int")
    )
    top_rated = get_top_rated(valid_groups.select(F.inline(candidates)), rule).drop(
        "place"
    )
    write_parquet(top_rated, f"{target}/{TOP_RATED_REPORT}", partition_by)
    log.info("wrote the reports to %s: %s", target, counts)
    return counts


def _pre_aggregate(products: DataFrame, rule: TopRatedRule) -> DataFrame:
    """Aggregate by category, with a separate group for each distinct top-rated candidate.

    Both reports can be derived from the result, so the input is not cached. Invalid rows are
    nulled out, so they are counted under a null category.
    """
    masked = products.select(
        F.inline(F.array(F.when(is_clean(), F.struct(*PRODUCT_COLUMNS))))
    )
    candidate = F.when(rule.qualifies(), F.struct(*PRODUCT_COLUMNS))
    keys = ["category", "candidate"]
    return merge_partial_aggregates(
        to_partial_aggregates(masked.withColumn("candidate", candidate), keys), keys
    )


def read_reports(
    spark: SparkSession, target: str, rule: TopRatedRule = DEFAULT_TOP_RATED_RULE
) -> DataFrame:
    """Read and union both reports, recomputing ``place`` as Parquet does not preserve row order."""
    categories = rank_categories(
        read_parquet(spark, f"{target}/{CATEGORY_REPORT}", REPORT_SCHEMA)
    )
    top_rated = get_most_rated(
        read_parquet(spark, f"{target}/{TOP_RATED_REPORT}", PRODUCT_SCHEMA), rule.size
    )
    return top_rated.select(F.lit(TOP_RATED_REPORT).alias("report"), "*").unionByName(
        categories.withColumn("report", F.lit(CATEGORY_REPORT)),
        allowMissingColumns=True,
    )
