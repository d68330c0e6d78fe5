"""Catalogue data quality: dropped row counts, rule violations and column profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.numbers import as_decimal, is_finite
from shelfline.operators.cleaning import (
    clean,
    has_category,
    has_finite_numbers,
    is_clean,
    is_complete,
    has_positive_price_and_rating,
)
from shelfline.schema import DOUBLE_COLUMNS, PRODUCT_COLUMNS, TEXT_COLUMNS


def count_dropped_rows(products: DataFrame) -> DataFrame:
    """Count dropped rows per category, attributing each to the first cleaning rule it fails."""
    is_positive = has_positive_price_and_rating().eqNullSafe(True)
    return products.groupBy("category").agg(
        F.count("*").alias("input_rows"),
        F.count_if(~has_category()).alias("lost_no_category"),
        F.count_if(has_category() & ~is_positive).alias("lost_not_positive"),
        F.count_if(has_category() & is_positive & ~is_complete()).alias(
            "lost_incomplete"
        ),
        F.count_if(is_clean()).alias("kept_rows"),
    )


def _has_discount_mismatch() -> Column:
    """Check whether the stated and price-implied discounts differ by over one percentage point."""

    def exceeds_tolerance(
        discount: Column, price: Column, list_price: Column
    ) -> Column:
        # Multiply through by the list price to avoid rounding errors from division.
        return F.abs((discount - 100) * list_price + price * 100) > list_price

    values = [
        F.col(name)
        for name in ("discount_percentage", "discounted_price", "actual_price")
    ]
    # Keep the precision low enough that multiplying two decimals is exact.
    decimals = [as_decimal(value, "decimal(17,7)") for value in values]
    return (F.col("actual_price") > 0) & F.coalesce(
        exceeds_tolerance(*decimals), exceeds_tolerance(*values)
    )


def plausibility_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. The conditions assume finite values."""
    return {
        "rating_above_5": F.col("rating") > 5,
        "negative_count": F.col("rating_count") < 0,
        "price_above_list": F.col("discounted_price") > F.col("actual_price"),
        "discount_out_of_range": ~F.col("discount_percentage").between(0, 100),
        "discount_mismatch": _has_discount_mismatch(),
    }


def count_rule_violations(products: DataFrame) -> DataFrame:
    """Count violations in clean rows by product and rule. Rows with infinities skip other rules."""
    violations = F.array(
        *(F.when(condition, name) for name, condition in plausibility_rules().items())
    )
    findings = F.when(has_finite_numbers(), violations).otherwise(
        F.array(F.lit("infinite_value"))
    )
    return (
        clean(products)
        .select("product_id", F.explode(findings).alias("rule_name"))
        .filter(F.col("rule_name").isNotNull())
        .groupBy("product_id", "rule_name")
        .agg(F.count("*").alias("row_count"))
    )


def _to_profile_struct(name: str) -> Column:
    """Wrap a column in a common struct schema, with one field per type to avoid lossy casts."""
    value = F.col(name)
    if name in TEXT_COLUMNS:
        column_type, is_usable, size = "string", F.trim(value) != "", F.length(value)
    elif name in DOUBLE_COLUMNS:
        column_type, is_usable, size = "double", is_finite(value), value + 0.0
    else:
        column_type, is_usable, size = "bigint", value.isNotNull(), value
    typed_fields = (
        (value if dtype == column_type else F.lit(None)).cast(dtype).alias(dtype)
        for dtype in ("string", "double", "bigint")
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        F.when(value.isNotNull(), is_usable).alias("usable"),
        F.when(is_usable, size.cast("double")).alias("size"),
        *typed_fields,
    )


def profile_columns(df: DataFrame, group_col: str = "snapshot_date") -> DataFrame:
    """Profile the nulls, distinct count and range of each product column, by ``group_col``.

    NaN, infinity and blank strings count as unusable and are excluded from the distinct count and
    the range. For string columns, the range is the minimum and maximum length.
    """
    unpivoted = df.select(
        group_col, F.inline(F.array(*map(_to_profile_struct, PRODUCT_COLUMNS)))
    )
    is_usable = F.col("usable")
    frequency = F.col("count")
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy(group_col, "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(is_usable.isNull(), frequency).otherwise(0)).alias(
                "null_count"
            ),
            F.sum(F.when(~is_usable, frequency).otherwise(0)).alias("unusable_count"),
            F.count_if(is_usable).alias("distinct_count"),
            F.min("size").alias("min_value"),
            F.max("size").alias("max_value"),
        )
    )
