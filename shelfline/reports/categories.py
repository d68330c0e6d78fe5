"""The category report, its rollup over the category tree, and the dashboard cube."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import (
    MEAN_TERM_TYPES,
    descending_sort_key,
    mean_terms,
    rounded_mean,
    rounded_mean_of,
)
from shelfline.functions.text import category_ancestors, department
from shelfline.operators.cleaning import clean, filter_clean_finite_rows
from shelfline.operators.rollup import count_distinct_per_node
from shelfline.operators.running import with_row_number

REPORT_SCHEMA = (
    "category string, total_products bigint, avg_discounted_price double, avg_rating double, "
    "total_rating_count bigint"
)
_METRIC_COLUMNS = (
    "total_products",
    "avg_discounted_price",
    "avg_rating",
    "total_rating_count",
)
_AVERAGED_COLUMNS = ("discounted_price", "rating")

PARTIAL_AGGREGATE_TYPES = {
    "total_products": "bigint",
    "total_rating_count": "bigint",
} | {
    f"{column}_{name}": dtype
    for column in _AVERAGED_COLUMNS
    for name, dtype in MEAN_TERM_TYPES.items()
}
# The report columns plus the exact sums behind the means, to support incremental updates.
REPORT_STATE_SCHEMA = ", ".join(
    ["category string, avg_discounted_price double, avg_rating double"]
    + [f"{name} {dtype}" for name, dtype in PARTIAL_AGGREGATE_TYPES.items()]
)


def report_metrics() -> list[Column]:
    """Return the report's four aggregates. Duplicate rows are counted and means are unweighted."""
    return [
        F.count("product_id").alias("total_products"),
        rounded_mean(F.col("discounted_price")).alias("avg_discounted_price"),
        rounded_mean(F.col("rating")).alias("avg_rating"),
        F.sum("rating_count").alias("total_rating_count"),
    ]


def build_category_report(
    clean_rows: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate metrics by ``group_cols`` and category. Also supports streaming DataFrames."""
    return clean_rows.groupBy(*group_cols, "category").agg(*report_metrics())


def _product_count_order() -> list[Column | str]:
    return [descending_sort_key("total_products"), "category"]


def sort_by_product_count(report: DataFrame) -> DataFrame:
    """Sort a category report by descending product count, breaking ties by category name."""
    return report.orderBy(*_product_count_order())


def rank_categories(report: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add each category's rank as ``place``, in :func:`sort_by_product_count` order."""
    report_cols = [name for name in report.columns if name not in group_cols]
    return with_row_number(report, group_cols, _product_count_order()).select(
        *group_cols, "place", *report_cols
    )


def to_partial_aggregates(
    clean_rows: DataFrame, keys: Sequence[str], sign: int = 1
) -> DataFrame:
    """Convert each row to additive partial aggregates. Use ``sign=-1`` to retract the rows."""
    terms = {"total_products": F.lit(1), "total_rating_count": F.col("rating_count")}
    for column in _AVERAGED_COLUMNS:
        terms |= {
            f"{column}_{name}": term for name, term in mean_terms(F.col(column)).items()
        }
    signed_terms = (
        (term if sign > 0 else -term).alias(name) for name, term in terms.items()
    )
    return clean_rows.select(*keys, *signed_terms)


def merge_partial_aggregates(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum :func:`to_partial_aggregates` output or previously merged results, and derive means."""
    sums = partials.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in PARTIAL_AGGREGATE_TYPES)
    )
    for column in _AVERAGED_COLUMNS:
        totals = {name: F.col(f"{column}_{name}") for name in MEAN_TERM_TYPES}
        sums = sums.withColumn(f"avg_{column}", rounded_mean_of(totals))
    return sums


def _roll_up_metrics(
    clean_rows: DataFrame, keys: list[str], nodes: Column
) -> DataFrame:
    """Roll up metrics to ``nodes``, pre-aggregating by ``keys`` to avoid exploding input rows."""
    partials = merge_partial_aggregates(to_partial_aggregates(clean_rows, keys), keys)
    metrics = merge_partial_aggregates(
        partials.withColumn("node", F.explode(nodes)), ["node"]
    )
    return metrics.join(
        count_distinct_per_node(clean_rows, "product_id", keys, nodes), "node"
    ).select(
        "node.*", *_METRIC_COLUMNS, F.col("distinct_count").alias("distinct_products")
    )


def build_category_tree_report(products: DataFrame) -> DataFrame:
    """Compute metrics for every node of the category tree. The root has depth 0 and a null path."""
    nodes = F.transform(
        F.array_prepend(category_ancestors(), F.lit(None).cast("string")),
        lambda path, depth: F.struct(depth.alias("depth"), path.alias("category_path")),
    )
    return _roll_up_metrics(clean(products), ["category"], nodes)


def build_dashboard_cube(products: DataFrame) -> DataFrame:
    """Compute a metrics cube over department, discount band and rating band.

    Discounts are bucketed into ten-point bands from 0 to 90, and ratings are floored and capped
    at 5. Rolled-up dimensions are null.
    """
    discount = F.least(F.greatest("discount_percentage", F.lit(0.0)), F.lit(90.0))
    dimensions = {
        "department": department(),
        "discount_band": (discount - discount % 10).cast("int"),
        "rating_band": F.floor(F.least("rating", F.lit(5.0))).cast("int"),
    }
    grouping_sets = (
        F.struct(
            *(
                F.when(F.lit(included), F.col(name)).alias(name)
                for name, included in zip(dimensions, mask)
            )
        )
        for mask in itertools.product([True, False], repeat=len(dimensions))
    )
    return _roll_up_metrics(
        filter_clean_finite_rows(products).withColumns(dimensions),
        list(dimensions),
        F.array(*grouping_sets),
    )
