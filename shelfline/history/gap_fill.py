"""Forward-fill missing values and snapshot gaps from each product's last known values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.numbers import descending_sort_key, is_finite
from shelfline.history.downloads import date_array, get_snapshot_dates
from shelfline.operators.unique import TIE_BREAK_COLUMNS, get_first_per_key
from shelfline.schema import DOUBLE_COLUMNS, PRODUCT_COLUMNS

_VALUE_COLUMNS = PRODUCT_COLUMNS[1:]
_POSITIVE_COLUMNS = ("discounted_price", "rating")


def forward_fill_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per product and snapshot, from the product's first appearance to its last.

    Each column is forward-filled with no age limit and is never backfilled. NaN, infinity and
    non-positive prices or ratings count as missing. ``listed`` indicates whether the product was in
    the snapshot, and ``filled_cells`` counts the values carried forward from earlier snapshots.
    """
    non_null_count = sum(F.isnotnull(name).cast("int") for name in _VALUE_COLUMNS)
    dedup_order = [
        -non_null_count,
        F.isnull("rating_count"),
        descending_sort_key("rating_count"),
    ]
    dedup_order += [
        sort_key for name in TIE_BREAK_COLUMNS for sort_key in (F.isnull(name), name)
    ]
    cleaned = snapshots.dropna(subset="product_id").withColumns(
        {name: _null_if_invalid(name) for name in DOUBLE_COLUMNS}
    )
    deduplicated = get_first_per_key(
        cleaned, ["snapshot_date", "product_id"], dedup_order
    )

    # A product now has at most one row per snapshot, so its window partition is small.
    product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
    snapshot_date = F.col("snapshot_date")
    filled = deduplicated.select(
        snapshot_date,
        "product_id",
        *(
            F.last(name, ignorenulls=True).over(product_window).alias(name)
            for name in _VALUE_COLUMNS
        ),
        non_null_count.alias("own_cells"),
        F.lead(snapshot_date).over(product_window).alias("next_listed"),
    )
    covered_dates = F.filter(
        date_array(get_snapshot_dates(snapshots)),
        lambda day: (day == snapshot_date)
        | (day > snapshot_date) & (day < F.col("next_listed")),
    )
    is_listed = F.col("date") == snapshot_date
    return filled.withColumn("date", F.explode(covered_dates)).select(
        F.col("date").alias("snapshot_date"),
        *PRODUCT_COLUMNS,
        is_listed.alias("listed"),
        (non_null_count - F.when(is_listed, F.col("own_cells")).otherwise(0)).alias(
            "filled_cells"
        ),
    )


def _null_if_invalid(name: str) -> Column:
    value = F.col(name)
    return F.when(
        is_finite(value) & (value > 0 if name in _POSITIVE_COLUMNS else True), value
    )
