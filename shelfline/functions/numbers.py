"""Exact arithmetic on doubles that represent decimal values, such as prices and ratings.

A price of 10.005 has no exact double representation, and floating-point sums are order-dependent.
These expressions use decimal arithmetic so that results do not depend on partitioning. Values that
do not fit a decimal type fall back to floating point rather than failing the job.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TYPE = "decimal(27,12)"
_DECIMAL_LIMIT = 1e15

MEAN_TERM_TYPES = {
    "count": "bigint",
    "sum": "decimal(38,12)",
    "huge_count": "bigint",
    "huge_sum": "double",
}


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return (value > -math.inf) & (value < math.inf)


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide an integer, staying exact beyond a double's 53 bits of precision."""
    quotient = F.call_function("div", value, F.lit(divisor))
    return F.when(value % divisor < 0, quotient - 1).otherwise(quotient)


def descending_sort_key(value: Column | str) -> Column:
    """Return a descending sort key for integers. Unlike negation, it cannot overflow."""
    return F.bitwise_not(value)


def as_decimal(value: Column, decimal_type: str = _DECIMAL_TYPE) -> Column:
    """Cast a double to ``decimal_type``, or return null if the cast is lossy."""
    decimal_value = value.try_cast(decimal_type)
    return F.when(decimal_value.cast("double") == value, decimal_value)


def multiply_as_decimal(value: Column, ratio: Fraction) -> Column:
    """Return the double nearest the decimal ``value * ratio``, for exact threshold comparisons."""
    # Fast path: integers below 2**53 are exact as doubles, and a single division rounds correctly.
    # This covers typical prices without the cost of decimal arithmetic.
    millionths = F.rint(value * 1e6)
    fits_fast_path = (millionths / 1e6 == value) & (
        F.abs(millionths) < 2**53 / max(ratio.numerator, 1)
    )
    return F.coalesce(
        F.when(
            fits_fast_path, millionths * ratio.numerator / (1e6 * ratio.denominator)
        ),
        (as_decimal(value) * ratio.numerator / ratio.denominator).cast("double"),
        value * float(ratio),
    )


def mean_terms(value: Column) -> dict[str, Column]:
    """Return a row's partial aggregates for a mean. They can be added or retracted in any order."""
    overflows_decimal = is_finite(value) & (F.abs(value) >= _DECIMAL_LIMIT)
    return {
        "count": is_finite(value).cast("bigint"),
        "sum": value.try_cast(_DECIMAL_TYPE),
        "huge_count": overflows_decimal.cast("bigint"),
        "huge_sum": F.when(overflows_decimal, value),
    }


def rounded_mean_of(totals: Mapping[str, Column]) -> Column:
    """Compute the mean from summed :func:`mean_terms`, rounded half up to two decimal places."""
    count, total = totals["count"], totals["sum"]
    # Truncate to three decimal places. Plain division would round, causing double rounding for a
    # mean just below a half cent.
    thousandths = F.call_function("div", total, count.cast("decimal(19,0)") / 1000)
    exact_mean = F.round(thousandths.cast("decimal(19,0)") / 1000, 2).cast("double")
    approx_mean = (
        F.coalesce(total.cast("double"), F.lit(0.0)) + totals["huge_sum"]
    ) / count
    return F.when(totals["huge_count"] > 0, F.round(approx_mean, 2)).when(
        count > 0, exact_mean
    )


def rounded_mean(value: Column) -> Column:
    """Aggregate finite values into their exact mean to two decimals; null if there are none."""
    return rounded_mean_of(
        {name: F.sum(term) for name, term in mean_terms(value).items()}
    )
